"""Writers.  Every job writes to a folder it is given and never over its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Persist a table version as Parquet in a new folder."""
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_feed_patches(patches: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Cell edits (row_no, col, address, value) as JSON lines; an empty set writes no rows."""
    patches.select("row_no", "col", "address", "value").write.mode(mode).json(path)


def write_json_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One JSON document per line from a string column."""
    df.select(column).write.mode(mode).text(path)
