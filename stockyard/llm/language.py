"""Identify the languages of texts word by word, with spans of mixed text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.tokens import LETTERS, Words, chunks
from stockyard.session import ship_package

BUCKETS = 1 << 15

#: First code point and name of the ranges that tell scripts apart; the last one ends the table.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
           (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
           (0x0F00, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
           (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"), (0x2E80, "han"),
           (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
           (0xFB00, "other")]
_NAMES = sorted({name for _, name in SCRIPTS})


def _scripts(words: Words) -> np.ndarray:
    """A number for the script of each word, read from its last non-ASCII character or else Latin."""
    lead = np.flatnonzero(words.data >= 0xC2)
    last = np.searchsorted(lead, words.end) - 1
    out = np.full(len(words.start), _NAMES.index("latin"))
    has = np.flatnonzero((last >= 0) & (lead[np.maximum(last, 0)] >= words.start)) if len(lead) else []
    if len(has):
        at = lead[last[has]]
        byte = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
        b0, b1, b2 = byte[at], byte[at + 1] & 63, byte[at + 2] & 63
        point = np.where(b0 < 0xE0, (b0 & 31) << 6 | b1,
                         np.where(b0 < 0xF0, (b0 & 15) << 12 | b1 << 6 | b2, 0xFB00))
        table = np.array([_NAMES.index(name) for _, name in SCRIPTS])
        out[has] = table[np.searchsorted([p for p, _ in SCRIPTS], point, "right") - 1]
    return out


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the byte trigram around each byte of a word, and these bytes' positions."""
    inside = LETTERS[words.data]
    padded = np.full(len(words.data) + 2, 32, np.int64)
    padded[1:-1][inside] = words.data[inside]
    at = np.flatnonzero(inside)
    code = (padded[at] << 16 | padded[at + 1] << 8 | padded[at + 2]) * 0x9E3779B1
    return (code >> 13) & (BUCKETS - 1), at


@dataclass(frozen=True)
class LanguageModel:
    """``weight[bucket, language]`` are log probabilities; ``allowed[script, language]`` what was seen."""

    languages: list[str]
    weight: np.ndarray
    allowed: np.ndarray


def fit_languages(labelled: DataFrame, max_rows: int = 8000, seed: int = 11) -> LanguageModel:
    """Learn byte trigrams and scripts of each ``lang`` from about ``max_rows`` rows of ``labelled``."""
    labelled = labelled.where("lang is not null and text is not null")
    part = min(1.0, max_rows / max(labelled.count(), 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                words = Words(piece.column("text"), LETTERS)
                names = piece.column("lang").dictionary_encode()
                code = names.indices.to_numpy()
                bucket, at = _trigrams(words)
                doc = np.searchsorted(words.at, at, "right") - 1
                both = np.concatenate([code[doc] * 2 * BUCKETS + bucket,
                                       code[words.row] * 2 * BUCKETS + BUCKETS + _scripts(words)])
                key, n = np.unique(both, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(key // (2 * BUCKETS))),
                     pa.array(key % (2 * BUCKETS)), pa.array(n)], ["lang", "feature", "n"])

    rows = (labelled.sample(part, seed).select("lang", F.lower("text").alias("text"))
            .mapInArrow(count, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    table = np.zeros((2 * BUCKETS, len(languages)))
    table[rows["feature"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    grams = table[:BUCKETS] + 0.5
    scripts = table[BUCKETS: BUCKETS + len(_NAMES)]
    return LanguageModel(languages, np.log(grams / grams.sum(0, keepdims=True)).astype(np.float32),
                         scripts > 0.001 * scripts.sum(0, keepdims=True))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language; what its script rules out scores far lower."""
    bucket, at = _trigrams(words)
    edges = np.searchsorted(at, np.append(words.start, len(words.data)))
    out = np.empty((len(words.start), len(model.languages)), np.float32)
    for i in range(len(model.languages)):
        out[:, i] = np.add.reduceat(model.weight[bucket, i], edges[:-1]) if len(words.start) else 0
    allowed = model.allowed[_scripts(words)]
    out[~allowed & allowed.any(1, keepdims=True)] -= 1000
    return out


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word by Viterbi, for all texts in step; a change costs ``penalty``."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    back = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int16)
    value = np.zeros((len(size), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1])
    for t, n in enumerate(active):
        v, at = value[:n], begin[:n] + t
        if t:
            top = v.argmax(1)[:, None]
            switched = np.take_along_axis(v, top, 1) - penalty
            stay = v >= switched
            back[at] = np.where(stay, own, top)
            v = np.where(stay, v, switched)
            v = v - v.max(1, keepdims=True)
        value[:n] = v + scores[at]
    path = np.zeros(len(scores), np.int64)
    state = value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return path


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 8.0) -> DataFrame:
    """Predict the language of each text and the spans of each language in it.

    Adds ``lang_pred``, ``score`` (share of the letters in that language) and
    ``spans``, an array of (``lang``, ``first_word``, ``n_words``).  A text that
    is null or holds no letter gets ``und``, 0 and no spans, and so does every
    text if the model has learned no language.  Rows are judged
    one by one, so repeated rows get equal results.  Columns of ``docs`` with
    the added names are replaced.

    The scripts of a word leave only languages seen in that script; trigram
    scores and a switching ``penalty`` then give the best sequence.
    """
    ship_package(docs.sparkSession)
    names = np.array(model.languages, object)
    docs = docs.drop("lang_pred", "score", "spans")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "spans": F.array().cast(
            "array<struct<lang:string,first_word:int,n_words:int>>")})
    sent = docs.withColumn("_letters", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))
    span_type = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts, letters = [], [np.zeros(1, np.int64)], []
            for piece in chunks(batch, "_letters"):
                words = Words(piece.column("_letters"), LETTERS)
                scores.append(word_scores(words, model))
                counts.append(np.diff(words.first))
                letters.append(words.end - words.start)
            if not scores:
                continue
            first, scores, letters = np.cumsum(np.concatenate(counts)), np.concatenate(scores), np.concatenate(letters)
            path = best_path(scores, first, penalty)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            share = np.bincount(row * len(names) + path, letters, batch.num_rows * len(names)
                                ).reshape(batch.num_rows, len(names))
            total = share.sum(1)
            found = total > 0
            begins = np.ones(len(path), bool)
            begins[1:] = (path[1:] != path[:-1]) | (row[1:] != row[:-1])
            begins = np.flatnonzero(begins)
            spans = pa.StructArray.from_arrays(
                [pa.array(names[path[begins]], pa.string()),
                 pa.array((begins - first[row[begins]]).astype(np.int32)),
                 pa.array(np.diff(np.append(begins, len(path))).astype(np.int32))], fields=list(span_type))
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(begins, first).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [c for c, n in zip(batch.columns, batch.schema.names) if n != "_letters"]
                + [pa.array(np.where(found, names[share.argmax(1)], "und"), pa.string()),
                   pa.array(share.max(1) / np.maximum(total, 1)), lists],
                [n for n in batch.schema.names if n != "_letters"] + ["lang_pred", "score", "spans"])

    schema = docs.withColumns({
        "lang_pred": F.lit("").cast("string"), "score": F.lit(0.0),
        "spans": F.lit(None).cast("array<struct<lang:string,first_word:int,n_words:int>>")}).schema
    return sent.mapInArrow(label, schema)
