"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import new_work_dir, ship_package

#: The characters that separate words and pad lines: space and \t \n \v \f \r.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Frees the shuffle files of a query when it ends, not when the driver next collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back; its shuffle files are freed at once."""
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint storage and read it back.

    Later steps then start from the files, whatever executors are lost.
    ``files`` bounds their number where the rows are known to be few.
    """
    spark = df.sparkSession
    ship_package(spark)
    return written(df.coalesce(files) if files else df, new_work_dir(spark, name))


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``df`` that meet ``condition``, with each column of ``df`` computed once.

    In a plain filter the optimizer repeats the expressions behind its columns,
    which costs a long text's word or line list anew for every word or line.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda reads it repeatedly."""
    return F.transform(F.array(value), body)[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``max_rows`` labelled documents.

    The labels are sampled before they meet the texts, so that their number,
    and with it the broadcast, is bounded and no text is shuffled.
    """
    known = labels.where(f"doc_id is not null and {label} is not null").select("doc_id", label)
    part = min(1.0, max_rows / max(known.count(), 1))
    return docs.select("doc_id", "text").join(F.broadcast(known.sample(part, seed)), "doc_id")
