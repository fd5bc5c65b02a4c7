"""Unique slugs for a whole feed: the first free of ``base``, ``base-1``, ``base-2``, ... in feed order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.ordered import fold_batches, sorted_by_key
from stockyard.functions.ranking import rank_within
from stockyard.functions.text import slugify
from stockyard.session import new_work_dir

# A counter as this module appends it: no leading zero.
_COUNTER = r"-([1-9][0-9]*)$"
_COUNTERS = r"((?:-[1-9][0-9]*)*)$"


def _written(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "slugs")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(rows: DataFrame) -> DataFrame:
    slug = F.when(F.col("_number") == 0, F.col("base_slug")).otherwise(
        F.concat("base_slug", F.lit("-"), F.col("_number").cast("string")))
    return rows.select("sku", "first_row_no", "base_slug", slug.alias("slug"))


def _lost_numbers(batches):
    """For blocked numbers sorted by base and number: keep those that the base hasn't used by then.

    A base has passed a number when more of its rows came before than it had
    free numbers below; the state is how many numbers it has lost so far.
    """
    def fold_rows(base, lost, pdf, a, b):
        lost, out = lost or 0, []
        part = pdf.iloc[a:b]
        for number, earlier in zip(part["number"].tolist(), part["earlier"].tolist()):
            if earlier <= number - lost:
                out.append({"base_slug": base, "_place": number - lost})
                lost += 1
        return lost, out

    yield from fold_batches(batches, "base_slug", fold_rows, lambda base, lost: [], ["base_slug", "_place"])


def _unblocked(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Slugs for rows whose numbers no other base is spelled like."""
    first = taken.select("base_slug", F.lit(1).alias("_first"))
    return _numbered(rows.join(first, "base_slug", "left")
                     .withColumn("_number", F.col("_n") - 1 + F.coalesce("_first", F.lit(0))))


def _number_level(rows: DataFrame, blocks: DataFrame, taken: DataFrame) -> DataFrame:
    """Slugs for ``rows`` (with their ``_n``-th place in their base), given what other bases hold.

    ``blocks`` lists the numbers that are also a base of their own, with that
    base's first row; ``taken`` the bases whose plain form is gone already.
    """
    first = taken.select("base_slug", F.lit(1).alias("_first"))
    start = F.coalesce("_first", F.lit(0))
    claims = blocks.join(first, "base_slug", "left").select(
        "base_slug", (F.col("number") - start).alias("number"), "first_row_no")
    both = rows.select("base_slug", F.lit(None).cast("long").alias("number"), "first_row_no").unionByName(claims)
    among_all = rank_within(both, ["base_slug"], [F.col("first_row_no")], "_all", "long").where("number is not null")
    earlier = rank_within(among_all, ["base_slug"], [F.col("first_row_no")], "_own", "long").select(
        "base_slug", "number", (F.col("_all") - F.col("_own")).alias("earlier"))
    lost = sorted_by_key(earlier, ["base_slug"], ["number"]).mapInPandas(
        _lost_numbers, "base_slug string, _place long")
    # a row's number is its place among the base's rows and the numbers lost before it
    slots = (rows.select("base_slug", (F.col("_n") - 1).alias("_place"), "sku", "first_row_no")
             .unionByName(lost, allowMissingColumns=True))
    placed = rank_within(slots, ["base_slug"], [F.col("_place"), F.col("sku").isNotNull(), F.col("sku")], "_rank", "long")
    return _numbered(placed.where("sku is not null").join(first, "base_slug", "left")
                     .withColumn("_number", F.col("_rank") - 1 + start))


def assign_unique_slugs(winners: DataFrame) -> DataFrame:
    """(sku, first_row_no, base_slug, slug): each row, in ``first_row_no`` order, takes the
    first of base, base-1, base-2, ... that no earlier row has taken.

    The n-th row of a base takes ``base-(n-1)`` unless another base is spelled
    like one of these (``tea-2`` beside ``tea``).  A slug can belong to at most
    two bases: the one spelled so, and the one without the last counter.
    Whether ``tea`` loses number 2 depends only on when ``tea-2`` first comes;
    whether ``tea-2`` finds its plain form gone depends on the numbers of
    ``tea``.  So bases are numbered in rounds by how many counters end them,
    and only those spelled like another base's number take part.  Every step
    is a join or a rank that splits large bases over tasks; one pass per base
    goes over its contested numbers and keeps a single count.
    """
    rows = winners.select("sku", "first_row_no", slugify("name").alias("base_slug"))
    ranked = rank_within(rows, ["base_slug"], [F.col("first_row_no"), F.col("sku")], "_n", "long")
    bases = _written(ranked.groupBy("base_slug").agg(
        F.min("first_row_no").alias("first_row_no"), F.count("*").alias("_rows")))
    own = F.col("base_slug")
    blocks = bases.select(
        F.regexp_replace(own, _COUNTER, "").alias("_parent"), own.alias("_base"), "first_row_no",
        F.regexp_extract(own, _COUNTER, 1).try_cast("long").alias("number")).where("number is not null")
    blocks = _written(blocks.join(bases.select(own.alias("_parent"), "_rows"), "_parent"))
    contested = blocks.select(F.col("_parent").alias("base_slug")).unionByName(
        blocks.select(F.col("_base").alias("base_slug"))).distinct()
    simple = _numbered(ranked.join(contested, "base_slug", "left_anti").withColumn("_number", F.col("_n") - 1))
    counters = lambda c: F.size(F.split(F.regexp_extract(c, _COUNTERS, 1), "-")) - 1
    contested = _written(ranked.join(contested, "base_slug", "left_semi").withColumn("_level", counters(own)))
    taken = bases.select("base_slug").where("false")
    for (level,) in contested.select("_level").distinct().orderBy("_level").collect():
        level_rows = contested.where(F.col("_level") == level)
        claims = blocks.where(counters(F.col("_parent")) == level).select(
            F.col("_parent").alias("base_slug"), "number", "first_row_no")
        here = _written(_number_level(level_rows, claims, taken) if not claims.isEmpty()
                        else _unblocked(level_rows, taken))
        simple = simple.unionByName(here)
        gone = here.select(F.col("slug").alias("base_slug"), F.col("first_row_no").alias("_when"))
        taken = bases.join(gone, "base_slug").where("_when < first_row_no").select("base_slug")
    return simple
