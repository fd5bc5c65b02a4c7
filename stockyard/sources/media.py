"""Media drop folders: file listings without content until publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png", ".webp"]


def list_media_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` (recursively) as (path, modification_time, length, content).

    ``content`` is read lazily by the binaryFile source only when selected, so
    planning steps that do not select it never read file bytes.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def scan_media(files: DataFrame, root: str = "file:/srv/media/drop") -> DataFrame:
    """Image files under ``root`` with the SKU named by their parent directory.

    Keeps .jpg, .jpeg, .png and .webp in any case, non-empty files, and files
    not directly in ``root``.  Same-named directories at any depth give the same SKU.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    parts = F.split(rel, "/")
    file_name = F.element_at(parts, -1)
    ext = F.lower(F.regexp_extract(file_name, r"(\.[^.]*)$", 1))
    return (files.select("path", "length")
            .filter(F.col("path").startswith(prefix))
            .withColumn("_parts", parts)
            .filter((F.size("_parts") >= 2) & (F.col("length") > 0))
            .withColumn("file_name", F.element_at("_parts", -1))
            .filter(F.lower(F.regexp_extract("file_name", r"(\.[^.]*)$", 1)).isin(IMAGE_EXTENSIONS))
            .select("path", F.element_at("_parts", -2).alias("sku"), "file_name", "length"))
