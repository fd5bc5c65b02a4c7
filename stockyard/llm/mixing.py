"""Choose how often to use each document so that domains reach target shares of the tokens."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import labelled_sample, lower_ascii, stored, words_of

FEATURES = 1 << 12


def domain_posteriors(docs: DataFrame, labelled: DataFrame, max_rows: int = 5000,
                      seed: int = 3) -> tuple[DataFrame, list[str]]:
    """Add ``tokens`` (words) and ``posterior``, the probability of each domain.

    A logistic regression on hashed words learns from about ``max_rows`` rows
    of ``labelled`` (``doc_id``, ``domain``) that ``docs`` holds.
    """
    def worded(df: DataFrame) -> DataFrame:
        return df.withColumn("_words", words_of(lower_ascii(F.coalesce("text", F.lit("")))))

    sample = stored(labelled_sample(docs, labelled, "domain", max_rows, seed), "domain-sample")
    if len(sample.select("domain").distinct().take(2)) < 2:
        raise ValueError("mixing needs labelled documents of two domains or more")
    model = Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="_label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction", maxIter=20, regParam=0.01),
    ]).fit(worded(sample))
    names, hashing, classifier = model.stages
    scored = classifier.transform(hashing.transform(worded(docs)))
    return (scored.withColumn("tokens", F.size("_words").cast("long"))
            .withColumn("posterior", vector_to_array("_probability"))
            .drop("_words", "_features", "_raw", "_probability", "_prediction"), list(names.labels))


def _dot(posterior: Column, vector: Column) -> Column:
    return F.aggregate(F.zip_with(posterior, vector, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps, from 1 on and never below 0."""
    if not steps:
        return F.lit(1.0)
    past = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(past, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - _dot(F.col("posterior"), g)))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                  max_steps: int = 40, tolerance: float = 0.002) -> DataFrame:
    """Add ``tokens``, ``posterior`` (by domain), ``rate`` and ``copies`` to ``docs``.

    ``targets`` gives each domain's wanted share of the tokens; a domain that it
    leaves out gets none, and one without labelled rows is an error, as are
    fewer than two labelled domains.  The rates are nonnegative and start at 1.  Projected
    gradient steps bring the expected tokens of each domain, summed over its
    soft members, towards its share of the present total.  A step needs one
    aggregation over token counts and posteriors; the rates follow from the few
    numbers of all steps, so no table is rewritten.  ``copies`` is the rate
    rounded up or down by a hash of the id and text, right on average.

    A null or empty text has no tokens and keeps a rate, which moves no total.
    Repeated rows count as often as they occur and get equal rates.  Columns of
    ``docs`` with the added names are replaced.  An empty table stays empty.
    """
    docs = docs.drop("tokens", "posterior", "rate", "copies")
    if docs.isEmpty():
        return docs.withColumns({"tokens": F.lit(0).cast("long"), "posterior": F.create_map().cast("map<string,double>"),
                                 "rate": F.lit(1.0), "copies": F.lit(1)})
    scored, domains = domain_posteriors(docs, labelled)
    if unknown := [d for d, share in targets.items() if share > 0 and d not in domains]:
        raise ValueError(f"no labelled documents of the target domains {', '.join(sorted(unknown))}")
    scored = stored(scored, "domain-posteriors")
    n = len(domains)
    p = [F.col("posterior")[i] for i in range(n)]
    sums = scored.agg(*[F.sum(F.col("tokens") * p[i]).alias(f"t{i}") for i in range(n)],
                      *[F.sum(F.col("tokens") * p[i] * p[j]).alias(f"m{i}_{j}")
                        for i in range(n) for j in range(n)]).first()
    now = np.array([sums[f"t{i}"] for i in range(n)])
    wanted = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
    wanted = wanted / max(wanted.sum(), 1e-12) * now.sum()
    mass = np.array([[sums[f"m{i}_{j}"] for j in range(n)] for i in range(n)])
    scale = 1 / np.maximum(np.diag(mass), 1e-9)
    root = np.sqrt(scale)
    size = 1 / max(np.linalg.eigvalsh(root[:, None] * mass * root).max(), 1e-9)
    steps: list[list[float]] = []
    while len(steps) < max_steps and np.abs(now - wanted).max() > tolerance * now.sum():
        steps.append(list(size * scale * (now - wanted)))
        got = (scored.withColumn("rate", _rate(steps))
               .agg(*[F.sum(F.col("tokens") * F.col("rate") * p[i]).alias(f"t{i}") for i in range(n)]).first())
        now = np.array([got[f"t{i}"] for i in range(n)])
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    return (scored.withColumn("rate", _rate(steps))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
            .withColumn("posterior", F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), "posterior")))
