"""Score toxic clauses with a weighted finite-state grammar whose insults are learned."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import labelled_sample, stored
from stockyard.llm.tokens import LETTERS, Words, chunks
from stockyard.session import ship_package

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Function words of the grammar in English, German, French and Spanish.
WORD_CLASSES = {
    THREAT: "kill hurt murder strangle umbringen töten verletzen tuer frapper matar golpear",
    TARGET: "you your they them he she him her du dich dir ihr euch sie tu te toi vous ils elles eux"
            " usted ustedes ellos ellas",
    NEGATION: "not never cannot without nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called wrote quoted sagte schrieb nannte dit écrit appelé dijo llamó escribió",
}
FEATURES = ["insult", "insult_at_target", "negated_insult", "reported_insult", "threat"]
#: Weights before any label is seen; patterns that the labels lack keep them.
PRIOR = np.array([-3.0, 2.0, 3.0, 1.0, 1.0, 3.0])
PREFIX_SIZES = range(3, 11)


def _negation(state: int, symbol: int) -> int:
    """How many more words a negation covers."""
    return 3 if symbol == NEGATION else max(0, state - 1)


def _seen(wanted: int):
    return lambda state, symbol: int(state or symbol == wanted)


#: Transducers that read the same clause in step; together they are the composed grammar.
GRAMMAR = {"negated": _negation, "reported": _seen(REPORT), "target": _seen(TARGET)}


def clause_feature(symbols: list[int]) -> int | None:
    """Index in ``FEATURES`` of what a clause says, or None for a harmless one."""
    state = dict.fromkeys(GRAMMAR, 0)
    insults, negated, aimed, threat = 0, 0, False, False
    for symbol in symbols:
        before = state
        state = {name: step(state[name], symbol) for name, step in GRAMMAR.items()}
        if symbol == INSULT:
            insults += 1
            negated += before["negated"] > 0
        threat = threat or (symbol == TARGET and aimed)
        aimed = aimed or (symbol == THREAT and not before["negated"])
    if insults:
        if state["reported"]:
            return 3
        if negated == insults:
            return 2
        return 1 if state["target"] else 0
    return 4 if threat and not state["reported"] else None


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` are word beginnings, or whole words where they end in a space."""

    terms: list[str]
    weights: np.ndarray


def _classes(words: Words, terms: list[str]) -> np.ndarray:
    """The symbol of each word."""
    symbol = np.zeros(len(words.start), np.int8)
    single = {w: c for c, text in WORD_CLASSES.items() for w in text.split()}
    single |= {t[:-1]: INSULT for t in terms if t.endswith(" ")}
    for kind in sorted(set(single.values()), reverse=True):
        symbol[np.isin(words.code, _codes([w for w, c in single.items() if c == kind]))] = kind
    # the "t" of "won't" negates what follows, however its apostrophe is written
    ends = np.flatnonzero((words.end - words.start == 1) & (words.start >= 2))
    at = words.start[ends]
    symbol[ends[(words.data[at] == ord("t")) & (words.data[at - 1] == ord("'")) & (words.data[at - 2] == ord("n"))]] = NEGATION
    begins = [t for t in terms if not t.endswith(" ")]
    for size in sorted({len(t.encode()) for t in begins}):
        symbol[np.isin(words.prefix(size), _codes([t for t in begins if len(t.encode()) == size]))] = INSULT
    return symbol


def _codes(words: list[str]) -> np.ndarray:
    return Words(pa.array(words, pa.string()), LETTERS).code


def text_features(texts: pa.Array, terms: list[str]) -> np.ndarray:
    """Clauses of each kind in each text, as ``log1p`` counts."""
    words = Words(texts, LETTERS)
    symbol = _classes(words, terms)
    stop = np.isin(words.data, np.frombuffer(b".!?;:\n", np.uint8))
    clause = np.cumsum(stop)[words.start] if len(words.start) else np.zeros(0, np.int64)
    new = np.ones(len(clause), bool)
    new[1:] = (clause[1:] != clause[:-1]) | (words.row[1:] != words.row[:-1])
    number = np.cumsum(new) - 1
    starts = np.append(np.flatnonzero(new), len(clause))
    out = np.zeros((len(texts), len(FEATURES)))
    for c in np.unique(number[(symbol == INSULT) | (symbol == THREAT)]):
        kind = clause_feature(symbol[starts[c]: starts[c + 1]].tolist())
        if kind is not None:
            out[words.row[starts[c]], kind] += 1
    return np.log1p(out)


def _plain(text: str) -> Column:
    """Lower case, with one kind of apostrophe."""
    return F.translate(F.lower(text), "’", "'")


def word_beginnings(sample: DataFrame) -> DataFrame:
    """Each text's words, marked by a space, and beginnings of words."""
    word = F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+")))
    return (sample.select("id", "toxic", word.alias("word")).where(F.char_length("word") >= PREFIX_SIZES[0])
             .withColumn("term", F.explode(F.concat(
                 F.array(F.concat("word", F.lit(" "))),
                 F.transform(F.sequence(F.lit(PREFIX_SIZES[0]),
                                        F.least(F.char_length("word"), F.lit(PREFIX_SIZES[-1]))),
                             lambda n: F.substring("word", F.lit(1), n))))))


def confirmed(terms: list[str], sample: DataFrame, precision: float = 0.75) -> list[str]:
    """The terms that also mark toxic texts in ``sample``, which they were not learned from."""
    seen = (word_beginnings(sample).where(F.col("term").isin(terms)).groupBy("term")
            .agg(F.count_distinct(F.when(F.col("toxic") == 1, F.col("id"))).alias("bad"),
                 F.count_distinct("id").alias("all")).where(F.col("bad") >= F.col("all") * precision).collect())
    return sorted(r["term"] for r in seen)


def learn_terms(sample: DataFrame, min_texts: int = 3, precision: float = 0.9, cover: int = 3) -> list[str]:
    """Words and word beginnings that mark toxic texts, fewest that explain most.

    Candidates occur in ``min_texts`` toxic texts or more and almost only there.
    The one in most texts is taken, a longer one before a shorter, and texts
    that hold ``cover`` chosen ones no longer count, until the next would
    explain under ``min_texts`` texts or half a percent of the toxic ones.
    """
    terms = word_beginnings(sample)
    counted = (terms.groupBy("term").agg(F.count_distinct(F.when(F.col("toxic") == 1, F.col("id"))).alias("bad"),
                                         F.count_distinct("id").alias("all"))
               .where((F.col("bad") >= min_texts) & (F.col("bad") >= F.col("all") * precision)))
    held = (terms.where("toxic = 1").join(counted, "term").groupBy("term", "all")
            .agg(F.collect_set("id").alias("ids")).collect())
    left = {r["term"]: set(r["ids"]) for r in held}
    toxic = sample.where("toxic = 1").count()
    times: Counter[int] = Counter()
    chosen = []
    while left:
        best = max(left, key=lambda t: (len(left[t]), t.endswith(" "), len(t), t))
        gain, stem = left[best], best.rstrip()
        if len(gain) < max(min_texts, toxic / 200):
            break
        chosen.append(best)
        times.update(gain)
        full = {i for i in gain if times[i] >= cover}
        left = {t: ids - full for t, ids in left.items()
                if not (t.startswith(stem) or stem.startswith(t.rstrip()))}
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, seed: int = 5) -> ToxicityModel:
    """Learn insults and clause weights from about ``max_rows`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Equal and nearly equal texts count once, as far as the smallest hash of
    their longer words tells.  One half of the texts proposes insults, the other
    confirms them and sets the weights.  Without any toxic row the model knows no insults.
    """
    labelled = labelled_sample(docs.where("text is not null"), labels, "toxic", max_rows, seed)
    rare_word = F.coalesce(F.array_min(F.transform(
        F.filter(F.split("text", r"[^\p{L}]+"), lambda w: F.char_length(w) >= 6),
        lambda w: F.xxhash64(w))), F.xxhash64("text"))
    sample = stored(labelled.select(_plain("text").alias("text"), F.col("toxic").cast("int"))
                    .groupBy(rare_word.alias("like")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
                    .withColumn("id", F.monotonically_increasing_id()), "toxicity-sample")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    terms = confirmed(learn_terms(sample.where(half == 0)), sample.where(half == 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                x = text_features(piece.column("text"), terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[:, i]) for i in range(x.shape[1])] + [piece.column("toxic")],
                    FEATURES + ["toxic"])

    rows = sample.where(half == 1).mapInArrow(measure, ", ".join(f"{f} double" for f in FEATURES) + ", toxic int")
    grouped = rows.groupBy(*FEATURES, "toxic").count().toPandas()
    x = np.column_stack([np.ones(len(grouped)), grouped[FEATURES].to_numpy(float)])
    y, n = grouped["toxic"].to_numpy(float), grouped["count"].to_numpy(float)
    w = PRIOR.copy()
    for _ in range(25):  # Newton steps of a logistic regression drawn to the prior
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (n * (p - y)) + (w - PRIOR)
        w = w - np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), gradient)
    return ToxicityModel(terms, w)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    Clauses are read by transducers for insults, threats, targets, negation
    and reported speech that run in step.  An insult in a quotation or after a
    negation weighs what the labels say it weighs.  A null or empty text has no
    clauses and gets the lowest score.  Repeated rows get equal scores; a
    column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "_lower"):
                x = text_features(piece.column("_lower"), model.terms)
                z = model.weights[0] + x @ model.weights[1:]
                yield pa.RecordBatch.from_arrays(piece.columns[:-1] + [pa.array(1 / (1 + np.exp(-z)))],
                                                 piece.schema.names[:-1] + ["score"])

    ship_package(docs.sparkSession)
    return docs.withColumn("_lower", _plain("text")).mapInArrow(
        score, docs.withColumn("score", F.lit(0.0)).schema)
