"""Per-micro-batch outputs that are safe to replay.

``foreachBatch`` may run a batch again after a failure.  Each attempt writes
to a fresh folder ``<table>/batch=<id>-<token>``; a folder counts once its
``_SUCCESS`` marker exists, and readers take exactly one committed attempt per
batch id.  Because every batch is computed only from earlier batches'
committed outputs, a replayed attempt writes the same rows, and nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """batch id -> one committed attempt folder (optionally only ids < ``before``)."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    out: dict[int, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("batch="):
            continue
        batch = int(name[len("batch="):].split("-")[0])
        if before is not None and batch >= before:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        full = status.getPath().toString()
        if batch not in out or full < out[batch]:
            out[batch] = full
    return out


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(f"{table_dir}/batch={batch_id}-{uuid.uuid4().hex[:10]}")


def read_all(spark: SparkSession, table_dir: str, schema: T.StructType,
             before: int | None = None) -> DataFrame:
    """Every committed batch (one attempt each) in one scan, with its ``batch_id``.

    The attempt folders are read as one partitioned table and filtered to the
    committed attempts, so the plan stays one scan however many batches ran.
    """
    from pyspark.sql import functions as F
    parts = committed(spark, table_dir, before)
    out_schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not parts:
        return spark.createDataFrame([], out_schema)
    attempts = [path.rstrip("/").rsplit("/", 1)[1][len("batch="):] for path in parts.values()]
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    rows = (spark.read.schema(full).option("basePath", table_dir)
            .parquet(*parts.values())
            .filter(F.col("batch").isin(attempts)))
    return rows.withColumn("batch_id", F.split("batch", "-")[0].cast("long")).drop("batch")


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType,
                before: int | None = None) -> DataFrame | None:
    """The newest committed batch's full table (for tables rewritten per batch)."""
    parts = committed(spark, table_dir, before)
    if not parts:
        return None
    return spark.read.schema(schema).parquet(parts[max(parts)])
