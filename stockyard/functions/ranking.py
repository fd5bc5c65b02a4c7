"""Ordering helpers that stay balanced when one group holds much of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockyard.session import new_work_dir

# A row's monotonic id holds its partition above this bit and its place in the partition below.
_PARTITION_BIT = 33


def rank_within(df: DataFrame, keys: list[str], order: list[Column], out: str, kind: str = "int") -> DataFrame:
    """Add ``out`` = 1-based row number of type ``kind`` within each ``keys`` group.

    ``order`` lists ascending sort values (encode null placement with an
    ``isNull`` flag) and must end in a unique tie-break.  Rows are partitioned
    by range of (keys, order), so a large group spans several partitions, and
    written with their place; a row's number is its place less that of the
    group's first row there, plus the group's rows in earlier partitions.
    The written places also hold when executors are lost.
    """
    spark = df.sparkSession
    sort = [F.col(k) for k in keys] + list(order)
    placed = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_at", F.monotonically_increasing_id()))
    path = new_work_dir(spark, "ranked")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn(
        "_part", F.shiftright("_at", _PARTITION_BIT))
    runs = placed.groupBy("_part", *keys).agg(F.min("_at").alias("_start"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(
        F.col("_part").alias("_run_part"), *[F.col(k).alias(f"_run_{k}") for k in keys],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_start") + 1).alias("_shift"))
    same_run = F.col("_part") == F.col("_run_part")
    for k in keys:
        same_run &= F.col(k).eqNullSafe(F.col(f"_run_{k}"))
    return placed.join(shifts, same_run).select(
        *df.columns, (F.col("_at") + F.col("_shift")).cast(kind).alias(out))


def first_by(df: DataFrame, keys: list[str], order: list[Column], payload: list[str],
             largest: bool = False) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first by ``order``.

    Expressed as ``min``/``max`` over a struct, which Spark aggregates
    partially on the map side, so a hot key never gathers in one task.  Order
    values sort ascending as given (encode null placement with a flag).
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(p).alias(p) for p in payload])
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_best")).select(
        *keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
