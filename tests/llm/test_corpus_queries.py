"""The corpus queries and the pipeline on whole small tables, and cases that once went wrong."""

import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockyard.llm import queries
from stockyard.llm.decontaminate import contaminated
from stockyard.llm.language import fit_languages, label_languages
from stockyard.llm.licenses import scan_licenses
from stockyard.llm.line_dedup import drop_repeated_lines
from stockyard.llm.mixing import mix_documents
from stockyard.llm.toxicity import PRIOR, ToxicityModel, score_toxicity
from tests.conftest import data_dir

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()


def held_out(doc_id) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_quality_measures(spark, docs):
    got = {r.doc_id: r for r in queries.document_quality(spark, data_dir("sf0.001")).collect()}
    assert len(got) == len(docs) and "text" not in next(iter(got.values()))
    for doc in docs:
        text, row = doc.text or "", got[doc.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        twice = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)} if len(runs) < 3000 else None
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        if twice is not None:
            assert row.n_repeat_words == len(twice)
            assert row.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_license_places(spark, docs):
    got = {r.doc_id: r for r in queries.license_mentions(spark, data_dir("sf0.001")).collect()}
    for doc in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), doc.text or ""))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i: i + len(phrase.split())] == phrase.split()]
        row, starts = got[doc.doc_id], [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not row.base_labels


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = queries.document_languages(spark, folder).join(docs, "doc_id").where("lang is not null and text rlike '[a-z]{3}'").collect()
    assert all(r.held_out == held_out(r.doc_id) for r in rows)
    unseen = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert sum(unseen) > 0.95 * len(unseen)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_toxicity(spark, folder).join(labels, "doc_id").collect()
    assert all(r.predicted == (r.score >= 0.3) and r.held_out == held_out(r.doc_id) for r in rows)
    clean = [r.predicted for r in rows if r.held_out and r.toxic == 0]
    assert sum(clean) < 0.1 * len(clean)


def test_pipeline_stages_only_take_away(spark):
    folder = data_dir("sf0.001")
    before = corpus_pipeline.documents(spark, folder)
    columns = before.columns
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, before, folder), "stage")
        assert 0 < after.count() <= before.count(), name
        assert after.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
        assert after.columns[:len(columns)] == columns
        before = after
    assert before.where("copies <= 0").isEmpty()


def test_cleaning_stages_write_no_second_copy_of_the_texts(spark, monkeypatch):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, good), (2, good), (3, good + "\nand a line of its own"), (4, "too short"), (5, None)],
                                 "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    keep = corpus_pipeline.stored

    def without_texts(df, name, files=None):
        assert "text" not in df.columns, name
        return keep(df, name, files)

    monkeypatch.setattr(corpus_pipeline, "stored", without_texts)
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    left = corpus_pipeline.drop_shared_lines(spark, kept, "")
    assert sorted(tuple(r) for r in left.collect()) == [(1, good, len(good)), (3, "and a line of its own", 21)]


def test_pipeline_keeps_only_its_last_result(spark):
    def results():
        root = spark.conf.get("spark.checkpoint.dir")
        return {p.name for name, _ in corpus_pipeline.STAGES for p in Path(root).glob(name.replace(" ", "-") + "-*")}
    before = results()
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0
    new = {name.rsplit("-", 1)[0] for name in results() - before}
    assert "mixing-to-target-weights" in new
    assert not new & {"quality-rules", "line-dedup", "near-duplicates", "benchmark-decontamination"}


@pytest.mark.parametrize(("notice", "label"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd"),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
     " by the Free Software Foundation", "agpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
     " by the Free Software Foundation", "lgpl"),
])
def test_a_word_can_change_the_license(spark, notice, label):
    docs = spark.createDataFrame([(1, f"Some words first. {notice}. And some after.")], "doc_id long, text string")
    assert {r.label for r in scan_licenses(docs)[1].where("not exact").collect()} == {label}


def test_short_benchmark_items_count_whole(spark):
    docs = spark.createDataFrame([(1, "so Who wrote Hamlet? nobody knows"), (2, "who then wrote hamlet"), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet"), (8, "yes"), (9, "name the longest river on earth")],
                                  "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in contaminated(docs, items).collect()] == [(1, 7, 1.0)]


def test_negated_threats_are_none(spark):
    model = ToxicityModel([], PRIOR)
    said = ["I will hurt you", "I won't hurt you", "I can’t hurt you", "I don't want to hurt you", "I never hurt you"]
    rows = score_toxicity(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string"), model).collect()
    scores = [r.score for r in sorted(rows, key=lambda r: r.doc_id)]
    assert scores[0] > max(scores[1:]) and len(set(scores[1:])) == 1


def test_no_known_language_or_domain(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "more words", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in label_languages(docs, fit_languages(docs)).collect()} == {"und"}
    labelled = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, domain string")
    with pytest.raises(ValueError, match="target domains x"):
        mix_documents(docs, labelled, {"b": 0.5, "x": 0.5})
    assert queries.mix_languages(docs, labelled.where("false")).where("copies = 1").count() == 2


def test_line_dedup_leaves_other_columns_alone(spark):
    rows = [(1, "the same long line\nx", 5), (2, "the same long line\ny", 6)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, places int"))
    assert {(r.doc_id, r.text, r.places) for r in got.collect()} == {(1, rows[0][1], 5), (2, "y", 6)}
    assert got.where(F.col("n_dropped") == 1).count() == 1
