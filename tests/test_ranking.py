import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockyard.functions.ranking import first_by, rank_within


def _rows(n_hot=3000, n_cold=200, seed=3):
    rnd = random.Random(seed)
    rows = [("hot", rnd.choice([None, rnd.randint(0, 50)]), i) for i in range(n_hot)]
    rows += [(f"k{i % 37}", rnd.choice([None, rnd.randint(0, 5)]), 10_000 + i) for i in range(n_cold)]
    rnd.shuffle(rows)
    return rows


def test_rank_equals_window(spark):
    rows = _rows() + [(None, 1, 20_001), (None, None, 20_000)]
    df = spark.createDataFrame(rows, "g string, v int, id long")
    order = [F.col("v").isNull(), F.col("v"), F.col("id")]
    expected = df.withColumn("r", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")))
    whole = sorted(map(tuple, expected.collect()), key=repr)
    assert sorted(map(tuple, rank_within(df, ["g"], order, "r").collect()), key=repr) == whole
    # without merging of small partitions the hot group spans several
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(tuple, rank_within(df, ["g"], order, "r").collect()), key=repr) == whole
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rank_within(df.limit(0), ["g"], order, "r").collect() == []


def test_first_by_picks_min_and_max(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 1, "w")],
                               "k string, o int, p string")
    low = {r.k: r.p for r in first_by(df, ["k"], [F.col("o"), F.col("p")], ["p"]).collect()}
    high = {r.k: r.p for r in first_by(df, ["k"], [F.col("o")], ["p"], largest=True).collect()}
    assert low == {"a": "w", "b": "z"} and high == {"a": "x", "b": "z"}
