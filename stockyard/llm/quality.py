"""Quality rules as a short-circuit cascade, cheapest rejections first."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import WHITE_SPACE, bind, stored, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word runs that the text holds twice or more."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)
                    ).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: F.coalesce(
            (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]),
            F.get(ordered, i - 1)["h"] == x["h"], F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"),
                                   at.alias("last")))["n"]

    def count(h: Column) -> Column:
        # most texts repeat nothing: one hash set settles them
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
                 covered))

    return bind(hashes, count).cast("long")


def base_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return (docs.withColumn("_words", words_of(text))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars",
                        F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long"))
            .withColumn("n_symbols", _count_of(text, SYMBOLS))
            .withColumn("n_dup_lines", bind(
                lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", _repeated_words(F.col("_words"))))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a bad text.  It may read ``text``, ``_words`` and the base measures."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Signs of junk beyond the base measures.

    Every threshold is a share, so that long texts are judged like short ones.
    """
    words, text = F.col("_words"), F.col("text")
    same_as_before = F.size(F.filter(
        words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False))))
    capitals = _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    lines = F.size(F.filter(F.split(text, "\n", -1),
                            lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != ""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words") * 3),
        Rule("word_length", F.col("word_chars") < 2 * F.col("n_words")),
        Rule("capitals", capitals * 2 > F.col("word_chars")),
        Rule("shouting", _count_of(text, "!") * 4 > F.col("n_words")),
        Rule("stutter", same_as_before * 5 > F.col("n_words")),
        Rule("repeated_lines", (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 2 > lines)),
    ]


def order_rules(measured: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by rejected rows per second, measured on the given sample, best first.

    Each rule is timed three times and its fastest run counts.

    The order changes which work is skipped, never which texts are kept.
    """
    def seconds(rejects: Column) -> tuple[float, int]:
        count, took = measured.agg(F.count(F.when(rejects, 1)).alias("n")), []
        for _ in range(3):
            start = time.perf_counter()
            hits = count.first()["n"]
            took.append(time.perf_counter() - start)
        return min(took), hits

    seconds(F.col("n_words") < 0)
    idle = seconds(F.col("n_words") < 0)[0]
    worth = {}
    for rule in rules:
        took, hits = seconds(rule.rejects)
        worth[rule.name] = (hits + 0.5) / max(took - idle, 0.001)
    return sorted(rules, key=lambda r: -worth[r.name])


def quality_rules(docs: DataFrame, rules: list[Rule] | None = None,
                  sample_rows: int = 2000, seed: int = 7) -> DataFrame:
    """Measure each text and decide whether to keep it.

    Adds the base measures, ``base_failed`` (under 10 words, or over a fifth of
    the words in repeated five-word runs), ``kept`` and ``rejected_by``.  A text
    that passes the base test meets the rules one after another, and the first
    that rejects it ends the cascade.  About ``sample_rows`` random documents
    decide the order of the rules; ``rejected_by`` names the rule that came
    first in this run, ``kept`` does not depend on the order.

    A null or empty text has no words and fails.  Every row is judged on its
    own, repeated rows alike.  A column of ``docs`` with one of the added names
    is replaced.  One pass, no shuffle.  Filter on ``kept`` with ``rows_where`` or
    write the result first: the optimizer would copy the word lists into a plain
    filter and compute them anew for every word.
    """
    rules = default_rules() if rules is None else rules
    measured = base_measures(docs)
    if len(rules) > 1:
        total = docs.count()
        part = min(1.0, sample_rows / max(total, 1))
        sample = stored(base_measures(docs.select("text").sample(part, seed)).coalesce(8),
                        "quality-sample").where(~base_failed())  # what the rules will meet
        rules = order_rules(sample, rules)
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("rejected_by", verdict)
            .withColumn("kept", F.col("rejected_by").isNull())
            .drop("_words"))
