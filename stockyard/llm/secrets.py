"""Find leaked credentials in texts and tell them from harmless look-alikes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import stored, words_of

MIN_LENGTH = 16
#: A name or a value; equals signs belong to it as padding, not between a name and its value.
RUN = r"""[A-Za-z0-9+/_.~!$%^*-]+(?:=++(?![A-Za-z0-9+/_.~"'-]))?"""
#: Where an address leads to; never a credential, though one may stand before it.
HOST = r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
#: Common words and letter pairs that a model learns from prose.
COMMON_WORDS, COMMON_PAIRS = 300, 200

#: Words beside a value that speak for a credential, and words that speak against one.
SECRET_WORDS = ["password", "passwd", "pwd", "token", "secret", "key", "apikey", "auth", "bearer", "credential"]
HARMLESS_WORDS = ["commit", "sha", "sha1", "sha256", "md5", "checksum", "hash", "uuid", "id", "version",
                  "revision", "digest", "build", "etag"]
#: How a word that gives a value its name ends: ``password:``, ``token =``.
ASSIGNS = "[:=]$"


def _any_word(text: Column, words: list[str]) -> Column:
    return text.rlike(r"(^|[^a-z0-9])(%s)([^a-z0-9]|$)" % "|".join(words))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word``, ``value``, ``after``, ``before`` for each value that may be a credential.

    A value holds a digit and a letter, or it is of letters only and is assigned
    to a credential's name (``password=...``, ``token: ...``).  A word may hold
    several values, as in links, settings and JSON.  ``before`` has the three
    words before it and the run just before the value, which is its name in
    ``name=value``.  Values of fewer than ``MIN_LENGTH`` characters count only
    where ``before`` speaks for a credential.
    """
    words = F.col("_words")
    mixed = lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]")
    before = lambda i: F.concat_ws(" ", F.get(words, i - 3), F.get(words, i - 2), F.get(words, i - 1))
    named = lambda text: text.rlike("(?i)" + "|".join(SECRET_WORDS))
    assigned = lambda w, i: w.rlike("[:=].") | F.coalesce(F.get(words, i - 1), F.lit("")).rlike(ASSIGNS)
    tokens = F.transform(words, lambda w, i: F.when(
        F.when(mixed(w), (F.char_length(w) >= MIN_LENGTH) | named(F.concat_ws(" ", before(i), w)))
        .otherwise(assigned(w, i) & named(F.concat_ws(" ", before(i), w))),
        F.struct(i.alias("word"), w.alias("token"), before(i).alias("before"),
                 F.coalesce(F.get(words, i + 1), F.lit("")).alias("after"))))
    runs = F.col("_runs")
    letters = lambda r, i: r.rlike("[A-Za-z]{4}") & F.when(i > 0, named(F.get(runs, i - 1))).otherwise(
        F.col("c.before").rlike(ASSIGNS) & named(F.element_at(F.split("c.before", r" (?=[^ ]*[A-Za-z])"), -1)))
    values = F.transform(runs, lambda r, i: F.when(
        mixed(r) | letters(r, i), F.struct(r.alias("value"), F.get(runs, i - 1).alias("name"))))
    return (docs.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("_words"))
            .select("doc_id", F.explode(F.filter(tokens, lambda x: x.isNotNull())).alias("c"))
            .select("doc_id", "c", F.regexp_extract_all(F.regexp_replace("c.token", HOST, "@"), F.lit(RUN), F.lit(0)).alias("_runs"))
            .select("doc_id", "c", F.explode(F.filter(values, lambda x: x.isNotNull())).alias("v"))
            .select("doc_id", "c.word", "v.value", "c.after", plain_context(F.concat_ws(" ", "c.before", "v.name")).alias("before"))
            .where((F.char_length("value") >= MIN_LENGTH) | _any_word(F.col("before"), SECRET_WORDS)))


def plain_context(before: Column) -> Column:
    """Text before a value in lower case, ``camelCase`` names split with underscores."""
    return F.btrim(F.lower(F.regexp_replace(before, "([a-z0-9])([A-Z])", "$1_$2")))


@dataclass(frozen=True)
class SecretModel:
    """A forest over the features of a finding, with the common words and letter pairs that some of them count."""

    forest: PipelineModel
    words: list[str]
    pairs: list[str]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add ``probability``, that ``value`` with the plain context ``before`` is a secret."""
        added = _features(self.words, self.pairs)
        scored = self.forest.transform(findings.withColumns(added))
        return scored.select(*findings.columns, vector_to_array("probability")[1].alias("probability"))


def _pairs(text: Column) -> Column:
    """All pairs of neighbouring letters in a lower-case text."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - 1, F.lit(1))), lambda i: F.substr(text, i, F.lit(2)))
    return F.filter(pairs, lambda p: p.rlike("^[a-z]{2}$"))


def _features(words: list[str], pairs: list[str]) -> dict[str, Column]:
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    size = F.greatest(F.char_length(value), F.lit(1))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    small = F.lower(value)
    unknown = F.regexp_replace(small, "|".join(words), "") if words else small
    near = F.regexp_extract_all(before, F.lit(r"(\p{L}+)"), F.lit(1))
    near = F.slice(F.reverse(near), 1, 5)
    parts = F.regexp_extract_all(small, F.lit(r"(?<![\p{L}0-9])(\p{L}{2,12})(?![\p{L}0-9])"), F.lit(1))
    return {
        "length": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"), "small": share("[a-z]"),
        "transitions": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "usual_pairs": F.size(F.filter(_pairs(small), lambda p: p.isin(pairs))) / size,
        "hex": value.rlike("^[0-9a-f]+$").cast("double"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": (size - F.char_length(unknown)) / size,
        "slashes": share("/"), "dots": share("[.]"), "dashes": share("[-_]"),
        "file_name": value.rlike(r"\.[a-z]{2,4}$").cast("double"),
        "secret_words": _any_word(before, SECRET_WORDS).cast("double"),
        "harmless_words": _any_word(before, HARMLESS_WORDS).cast("double"),
        "named_in_value": F.arrays_overlap(near, parts).cast("double"),
        "placeholder_marks": value.rlike(r"[<>{}\[\]]|^\$|^[*xX.]+$").cast("double"),
        # nearby words, each also with the one before it; the last one, mostly the name itself, is marked as such
        "near_words": F.concat(near, F.transform(near, lambda w, i: F.concat_ws(" ", F.get(near, i + 1), w)),
                               F.transform(F.slice(near, 1, 1), lambda w: F.concat(F.lit("last "), w))),
        "own_words": parts,
    }


def _common(texts: DataFrame, items: Column, k: int) -> list[str]:
    """The ``k`` most frequent items over all texts, ties by name."""
    counts = texts.select(F.explode(items).alias("item")).groupBy("item").count()
    return [r["item"] for r in counts.orderBy(F.desc("count"), "item").limit(k).collect()]


def fit_findings(labelled: DataFrame, max_rows: int = 20_000, seed: int = 17) -> SecretModel:
    """Train a random forest on about ``max_rows`` findings (``value``, ``before``, ``is_secret`` true or false).

    ``before`` is the text before the value, null if unknown.  Its words also
    teach which words and letter pairs are common, and a logistic regression
    which words near a value or in it speak for a secret; the forest weighs all.
    Both labels must occur.
    """
    part = min(1.0, max_rows / max(labelled.count(), 1))
    sample = stored(labelled.sample(part, seed).select(
        "value", plain_context(F.col("before")).alias("before"), F.col("is_secret").cast("double").alias("is_secret")), "findings")
    prose = F.regexp_extract_all(F.coalesce("before", F.lit("")), F.lit("([a-z]{4,})"), F.lit(1))
    words = _common(sample, prose, COMMON_WORDS)
    pairs = _common(sample, _pairs(F.coalesce("before", F.lit(""))), COMMON_PAIRS)
    features = _features(words, pairs)
    stages, texts = [], ["near_words", "own_words"]
    for name in texts:
        stages += [CountVectorizer(inputCol=name, outputCol=f"{name}_found", vocabSize=5_000, minDF=0.003, binary=True),
                   LogisticRegression(featuresCol=f"{name}_found", labelCol="is_secret", regParam=0.01, maxIter=50,
                                      predictionCol=f"{name}_guess", probabilityCol=f"{name}_evidence", rawPredictionCol=f"{name}_margin")]
    inputs = [name for name in features if name not in texts] + [f"{name}_evidence" for name in texts]
    rows = stored(sample.withColumns(features).withColumn("part", F.pmod(F.xxhash64("value", "before"), F.lit(2))), "finding-features")
    # The forest learns from other rows than the regressions; on their own rows it would trust them too much.
    evidence = Pipeline(stages=stages).fit(rows.where("part = 0"))
    judge = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        RandomForestClassifier(labelCol="is_secret", numTrees=60, maxDepth=9, minInstancesPerNode=3,
                               featureSubsetStrategy="0.5", seed=seed),
    ]).fit(evidence.transform(rows.where("part = 1")))
    forest = PipelineModel([evidence, judge])
    return SecretModel(forest, words, pairs)


def label_findings(findings: DataFrame, test_part: int = 10) -> tuple[DataFrame, float | None]:
    """``findings`` with ``is_secret`` completed and ``learned``, and the share of right labels on unseen ones.

    Reviewed findings keep their label.  The others get one from a model that
    learns from the reviewed ones by ``value`` and ``before`` alone.  One in
    ``test_part`` reviewed values is kept out of the learning to measure it,
    with all its repetitions.  If the reviews don't hold both labels, nothing
    can be learned: the others stay null and the share is null.
    """
    learned = findings.withColumn("learned", F.col("is_secret").isNull())
    reviewed = findings.where("is_secret is not null and value is not null")
    unseen = F.pmod(F.xxhash64("value"), F.lit(test_part)) == 0
    known = reviewed.where(~unseen)
    if known.select("is_secret").distinct().count() < 2:
        known = reviewed
    if known.select("is_secret").distinct().count() < 2:
        return learned, None
    model = fit_findings(known)
    columns = ["value", F.coalesce(plain_context(F.col("before")), F.lit("")).alias("before")]
    guess = F.col("probability") >= 0.5
    right = model.judge(reviewed.where(unseen).select(*columns, "is_secret")).agg(
        F.avg((guess == F.col("is_secret")).cast("double"))).first()[0]
    open_ones = learned.select(F.struct(*learned.columns).alias("finding"), F.coalesce("value", F.lit("")).alias("value"), columns[1])
    completed = model.judge(open_ones).select("finding.*", guess.alias("_guess"))
    return completed.withColumn("is_secret", F.coalesce("is_secret", "_guess")).drop("_guess"), right


def scan_secrets(docs: DataFrame, model: SecretModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``word``, ``masked`` value, ``length`` and ``probability`` of each likely credential.

    Candidates are all values with letters and digits that have 16 characters or
    more, or any length near a credential's name, and values of letters that are
    assigned to such a name; a word can hold several.  The forest judges their length, character changes, known words, path marks and
    neighbouring words, and those below ``threshold`` are left out as false
    positives.  A null or empty text has none; repeated rows give repeated
    findings; extra columns are ignored.  One pass, no shuffle.
    """
    shown = F.least(F.lit(4), F.floor(F.char_length("value") / 4).cast("int"))
    return (model.judge(candidates(docs)).where(F.col("probability") >= threshold)
            .select("doc_id", "word", F.concat(F.left("value", shown), F.lit("...")).alias("masked"),
                    F.char_length("value").alias("length"), "probability"))
