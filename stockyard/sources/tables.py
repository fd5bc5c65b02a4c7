"""Reading catalog tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet`` with the table's declared schema.

    Columns come out in schema order; extra columns in the files are ignored
    and missing ones read as null.  Filters and projections applied later are
    pushed into the Parquet scan by the optimizer.
    """
    schema = schemas.TABLES[table]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parquet")


def stream_table(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one table in ``root`` as a stream with its schema.

    Every Parquet file or folder whose name starts with the table name counts:
    ``<table>.parquet`` as one file or as a folder of part files, or
    ``<table>-0001.parquet``, ``<table>-0002.parquet``, ... as they arrive.
    An unknown table is an error.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{table}*.parquet")


class Shop:
    """Lazy accessor for the tables of one shop folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, table: str) -> DataFrame:
        if table not in schemas.TABLES:
            raise AttributeError(table)
        return scan_table(self.spark, self.root, table)


def empty(spark: SparkSession, table: str) -> DataFrame:
    """An empty DataFrame with a table's schema."""
    return spark.createDataFrame([], schemas.TABLES[table])


def as_keys(spark: SparkSession, values, column: str, kind: str = "string") -> DataFrame | None:
    """Turn an optional list of key values into a one-column DataFrame."""
    if values is None:
        return None
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).alias(column))
    return spark.createDataFrame([(v,) for v in values], f"{column} {kind}")
