"""Spreadsheet feeds: all-string rows that keep their sheet row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stockyard import schemas
from stockyard.session import stored

PRODUCT_COLUMNS = list("abcdefghijkl")
VARIANT_COLUMNS = list("abcdef")


def _starts_with_mark(spark: SparkSession, path: str) -> bool:
    """Whether a file starts with a byte order mark, which Spark's text reader would swallow."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(where)
    try:
        return [stream.read() for _ in range(3)] == [0xEF, 0xBB, 0xBF]
    finally:
        stream.close()


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``row_no`` and ``record`` text for every record of CSV files in UTF-8.

    A line starts a record if the quotes before it in the file are even in
    number.  Each piece of a file that a task reads counts its quotes and its
    record starts for both cases, whether it begins inside quotes or not; the
    few counts, put in order, then number the records of all pieces.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"), "value",
        (F.char_length("value") - F.char_length(F.translate("value", '"', ""))).alias("quotes"))
    # The places are written, so that every later step sees the same ones.
    lines = stored(lines, "sheet-lines")
    before = Window.partitionBy("file", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file", "piece")
              .agg(F.sum("quotes").alias("quotes"), F.sum("odd").alias("if_open"), F.sum(1 - F.col("odd")).alias("if_closed"))
              .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("open") == 1, F.col("if_open")).otherwise(F.col("if_closed")))
              .select("file", "piece", "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("earlier")))
    so_far = Window.partitionBy("file", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = lines.join(pieces, ["file", "piece"]).withColumn(
        "row_no", F.col("earlier") + F.sum((F.col("odd") == F.col("open")).cast("long")).over(so_far))
    parts = F.sort_array(F.collect_list(F.struct("piece", "at", "value")))
    return numbered.groupBy("file", "row_no").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))


def _cells(record: Column) -> Column:
    """The cells of one CSV record, their text kept exactly.

    Between quotes the text is literal; an empty gap between two quoted parts
    stands for a quote.  Literal commas are escaped until the cells are split.
    """
    parts = F.split(F.replace(record, F.lit("\\"), F.lit("\\b")), '"')
    last = F.size(parts) - 1
    plain = F.transform(parts, lambda part, i: F.when(i % 2 == 1, F.replace(part, F.lit(","), F.lit("\\c")))
                        .when((part == "") & (i > 0) & (i < last), F.lit('"'))
                        .when(i == last, F.regexp_replace(part, r"\r\z", "")).otherwise(part))
    return F.transform(F.split(F.array_join(plain, ""), ","), lambda cell: F.replace(
        F.replace(cell, F.lit("\\c"), F.lit(",")), F.lit("\\b"), F.lit("\\")))


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """``row_no`` (from 1, the header included) and ``cells`` of a sheet exported as one CSV file.

    Cells keep white space, line breaks, quotes and byte order marks; a record
    ends at a line break outside quotes (``\\n`` or ``\\r\\n``), so quoted ones
    shift no row number.  A blank line is a row with one empty cell.  Large
    files are read and numbered by many tasks.  A quote that is never closed
    makes the rest of the file one cell.
    """
    rows = _records(spark, path).select("row_no", _cells(F.col("record")).alias("cells"))
    if not _starts_with_mark(spark, path):
        return rows
    marked = F.transform("cells", lambda cell, i: F.when(i == 0, F.concat(F.lit("\ufeff"), cell)).otherwise(cell))
    return rows.withColumn("cells", F.when(F.col("row_no") == 1, marked).otherwise(F.col("cells")))


def import_sheet(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``row_no`` and exactly ``width`` ``cells`` of each row: short rows are filled with '', further cells left out."""
    filled = F.concat("cells", F.array_repeat(F.lit(""), width))
    return read_sheet(spark, path).select("row_no", F.slice(filled, 1, width).alias("cells"))


def _scan(spark: SparkSession, path: str, columns: list[str], fmt: str) -> DataFrame:
    if fmt == "parquet":
        schema = schemas.PRODUCT_FEED if len(columns) == 12 else schemas.VARIANT_FEED
        return spark.read.schema(schema).parquet(path)
    return read_sheet(spark, path).select("row_no", *[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def scan_product_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Product sheet rows as strings ``a``..``l`` plus ``row_no`` (row 1 = header).

    Short rows simply have null trailing cells.
    """
    return _scan(spark, path, PRODUCT_COLUMNS, fmt)


def scan_variant_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Variant sheet rows as strings ``a``..``f`` plus ``row_no``."""
    return _scan(spark, path, VARIANT_COLUMNS, fmt)


PATCH_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()), T.StructField("col", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("value", T.StringType())])
