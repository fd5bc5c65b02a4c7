"""Corpus jobs over a folder of tables: one function (spark, folder) each."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import documents, lower_ascii
from stockyard.llm.decontaminate import contaminated
from stockyard.llm.language import fit_languages, label_languages
from stockyard.llm.licenses import scan_licenses
from stockyard.llm.line_dedup import drop_repeated_lines
from stockyard.llm.manifest import digest, fold, merkle_manifest, row_digest, siblings
from stockyard.llm.mixing import mix_documents
from stockyard.llm.near_duplicates import near_duplicates
from stockyard.llm.personal_data import KINDS, find_personal_data, fit_personal_data
from stockyard.llm.quality import quality_rules
from stockyard.llm.secrets import fit_findings, label_findings, scan_secrets
from stockyard.llm.substrings import remove_repeated_bytes
from stockyard.llm.toxicity import fit_toxicity, score_toxicity
from stockyard.llm.whitening import fit_whitening, whiten, whole_steps
from stockyard.session import ship_package

log = logging.getLogger(__name__)

#: A fixed quarter of the ids is never learned from, so that held-out accuracy can be measured.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of what is left."""
    kept = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word counts, whether the base rules fail, and the cascade's verdict."""
    return quality_rules(documents(spark, folder).select("doc_id", "text")).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return contaminated(documents(spark, folder), benchmark)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of license phrases, and all license labels."""
    texts, spans = scan_licenses(documents(spark, folder))
    labels = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    per_row = spans.groupBy("row").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("score").alias("score"))
    return (texts.join(per_row, "row", "left").drop("row")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted main language and its share of the letters."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(f"not coalesce({HELD_OUT}, true)"))
    return (label_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"),
                    "lang_pred", "score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic, and the decision at 0.3."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = fit_toxicity(docs, labels.where(f"not coalesce({HELD_OUT}, true)"))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


#: Shares of the training tokens that each language should get.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how often to use it so that the languages reach their target shares."""
    return mix_languages(documents(spark, folder).select("doc_id", "text"), reviewed_languages(spark, folder)).drop("text")


def mix_languages(docs: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``docs`` with the ``copies`` that bring the languages to ``LANGUAGE_TARGETS``.

    Languages without a reviewed document get no share; with fewer than two
    there is nothing to weigh and each document is used once.
    """
    known = {r["domain"] for r in docs.select("doc_id").join(reviewed, "doc_id").select("domain").distinct().collect()}
    targets = {name: share for name, share in LANGUAGE_TARGETS.items() if name in known}
    if len(known - {None}) < 2 or not targets:
        return docs.withColumn("copies", F.lit(1))
    return mix_documents(docs, reviewed, targets)


def reviewed_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document that the label table lists."""
    reviewed = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id").distinct()
    return (documents(spark, folder).select("doc_id", F.col("lang").alias("domain"))
            .join(reviewed, "doc_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles and its group of near duplicates."""
    return near_duplicates(documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes before, bytes and runs removed, and a digest of what is left."""
    return (remove_repeated_bytes(documents(spark, folder))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def reviewed_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a scan for secrets stopped, some with a reviewer's label."""
    return spark.read.parquet(f"{folder.rstrip('/')}/secret_findings.parquet").select("finding_id", "before", "value", "is_secret")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Likely credentials in all documents, judged by a forest trained on the reviewed findings."""
    docs = documents(spark, folder)
    return scan_secrets(docs, fit_findings(reviewed_findings(spark, folder).where("is_secret is not null")))


def labelled_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding with a label, the reviewer's or else a learned one."""
    ship_package(spark)
    labelled, right = label_findings(reviewed_findings(spark, folder))
    log.info("share of right labels on reviewed findings kept out of the learning: %s", right)
    return labelled.select("finding_id", "is_secret", "learned")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its digest, its source's, the dataset's, and whether its proof holds.

    A fixed fifth of the documents is checked with its text in lower case, as
    if somebody had changed it; their proofs fail where that alters the text.
    """
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    leaves = documents(spark, folder).select(
        "doc_id", "source", row_digest(fields(F.col("text"))).alias("leaf"),
        F.when(F.expr("crc32(cast(doc_id as string)) % 5 = 0"),
               row_digest(fields(lower_ascii(F.col("text"))))).alias("tampered"))
    folded = fold(F.coalesce("tampered", "leaf"), F.col("path"))
    return (merkle_manifest(leaves, "source", [F.col("doc_id"), F.col("leaf")])
            .select("doc_id", "leaf", "subroot", "root", digest(siblings(F.col("path"))).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data the plain patterns find, and all spans as text."""
    docs = documents(spark, folder).select("doc_id", "text")
    spans = F.col("spans")
    text = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter(spans, lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (find_personal_data(docs, fit_personal_data(docs))
            .select("doc_id", *counts, F.sha2(text(plain), 256).alias("base_sha256"), text(spans).alias("spans")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and leading component: its whitened coordinate."""
    ship_package(spark)
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    steps = whole_steps(vectors, "embedding")
    return whiten(steps, "embedding", fit_whitening(steps, "embedding"), ["vec_id"])
