"""Clean, deduplicate, decontaminate and mix a folder of documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import queries
from stockyard.llm.common import documents, rows_where, stored, written
from stockyard.llm.decontaminate import contaminated
from stockyard.llm.line_dedup import drop_repeated_lines
from stockyard.llm.near_duplicates import near_duplicates
from stockyard.llm.quality import quality_rules
from stockyard.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return rows_where(quality_rules(docs), F.col("kept"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that earlier documents hold; documents left without text go."""
    has_text = (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (rows_where(drop_repeated_lines(docs), has_text, docs.columns)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    groups = near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(stored(leaks, "benchmark-leaks"), "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix uses, each with its number of ``copies``."""
    return queries.mix_languages(docs, queries.reviewed_languages(spark, sf_dir)).where("copies > 0")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``; each starts from the written result of the one before.

    That result goes as soon as the next one is written, so the texts are on disk twice at most.
    """
    docs, last = documents(spark, sf_dir), None
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        docs = written(stage(spark, docs, sf_dir), folder)
        if last:
            path = spark._jvm.org.apache.hadoop.fs.Path(last)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        last = folder
    return docs
