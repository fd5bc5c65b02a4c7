"""Drop lines that earlier documents already hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import WHITE_SPACE, lower_ascii, stored


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with repeated lines removed, and how many lines each row had and lost.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    A key of ``min_chars`` characters or more that ``min_docs`` documents hold
    stays only in the document with the smallest ``doc_id``, there with all
    its lines.  The other lines keep their order.

    Adds ``n_lines`` and ``n_dropped``; other columns pass through, save that
    a column with one of these names is replaced;
    any other name is free.  A null text counts as one
    empty line and comes back as an empty text.  Rows that share a ``doc_id``
    are one document in the counts and are each cleaned on their own.  Rows
    without a ``doc_id`` keep all lines and are not counted.

    The shuffles move line hashes; texts move once, to meet the positions of
    their dropped lines.  A line that a third of the corpus holds is reduced
    in each task before it is counted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64(text).alias("version"),
                     F.posexplode(F.split(lower_ascii(text), "\n", -1)).alias("place", "line"))
             .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
             .where(F.char_length("line") >= min_chars)
             .select("doc_id", "version", "place", F.xxhash64("line").alias("key"),
                     F.xxhash64(F.lit(1), "line").alias("key2")))
    holders = lines.groupBy("key", "key2")
    if min_docs == 2:
        shared = holders.agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
                             ).where("owner < last").drop("last")
    else:
        shared = (lines.select("key", "key2", "doc_id").distinct().groupBy("key", "key2")
                  .agg(F.min("doc_id").alias("owner"), F.count("*").alias("holders"))
                  .where(F.col("holders") >= min_docs).drop("holders"))
    shared = stored(shared, "shared-lines")
    dropped = (lines.join(shared, ["key", "key2"]).where("doc_id > owner")
               .groupBy("doc_id", "version").agg(F.collect_set("place").alias("_places"))
               .select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "_places"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_places")),
        lambda i: F.col("_lines")[i])
    return (docs.join(dropped, (F.col("doc_id") == F.col("_doc"))
                      & (F.xxhash64(text) == F.col("_version")), "left")
            .withColumn("_lines", F.split(text, "\n", -1))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("_places"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_places").isNull(), text)
                        .otherwise(F.array_join(kept, "\n")))
            .drop("_doc", "_version", "_lines", "_places"))
