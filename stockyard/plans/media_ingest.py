"""Media ingest job and its dry run.

One lazy plan decides which files go where; a real run then copies bytes on
the executors, appends image rows and writes the next image tables, while a
dry run returns the same plan and totals and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import media
from stockyard.sources.media import scan_media
from stockyard.sources.sinks import write_table


def list_published_media(spark: SparkSession, store: str, skus: DataFrame) -> DataFrame:
    """Stored objects under ``<store>/<sku>/`` for the given SKUs (names only, no bytes)."""
    try:
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(store).select("path", "length"))
    except Exception as exc:  # an empty or missing store lists nothing
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "path string, sku string, length long")
    with_sku = listing.withColumn("sku", F.element_at(F.split("path", "/"), -2))
    return with_sku.join(skus.select("sku").distinct(), "sku", "left_semi").select("path", "sku", "length")


def _resolved(files, products, variants, root):
    scanned = scan_media(files, root)
    return scanned, media.resolve_media_entities(media.classify_media_dirs(scanned), products, variants)


def dry_run(spark: SparkSession, files: DataFrame, products: DataFrame, variants: DataFrame,
            images: DataFrame, links: DataFrame, root: str = media.DEFAULT_ROOT,
            base_url: str = media.DEFAULT_BASE_URL, clean_first: bool = False,
            store: str | None = None) -> dict[str, DataFrame]:
    """The plan, its totals and, with ``clean_first``, what would be purged.  Writes nothing."""
    scanned, resolved = _resolved(files, products, variants, root)
    plan = media.media_plan(files, products, variants, images, links, root, base_url, clean_first)
    out = {"plan": plan, "summary": media.media_ingest_summary(scanned, resolved, plan)}
    if clean_first:
        out["purge_rows"] = media.purge_entity_images(resolved, images, links)
        if store:
            out["purge_objects"] = list_published_media(
                spark, store, resolved.filter(F.col("outcome") == "matched"))
    return out


def ingest(spark: SparkSession, files: DataFrame, products: DataFrame, variants: DataFrame,
           images: DataFrame, links: DataFrame, store: str, out_dir: str, as_of,
           root: str = media.DEFAULT_ROOT, base_url: str = media.DEFAULT_BASE_URL,
           clean_first: bool = False) -> dict[str, DataFrame]:
    """Publish matched files to ``store`` and write ``images.parquet`` and
    ``image_entities.parquet`` (next snapshots), ``plan``, ``publish_results``
    and ``summary`` under ``out_dir``.  A rerun registers nothing twice.

    The returned ``plan`` holds the files that were really published.  With
    ``clean_first`` the earlier image rows of the matched entities go, and
    ``stale_objects`` lists their stored objects that this run does not write
    again, for the store's owner to delete; the job itself deletes nothing."""
    scanned, resolved = _resolved(files, products, variants, root)
    if clean_first:
        removed = media.purge_entity_images(resolved, images, links)
        write_table(removed, f"{out_dir}/purged_rows")
        removed = spark.read.parquet(f"{out_dir}/purged_rows")
        images = images.join(removed.filter(F.col("table_name") == "images").select("id"), "id", "left_anti")
        links = links.join(removed.filter(F.col("table_name") == "image_entities").select("id"), "id",
                           "left_anti")
    plan = media.media_plan(files, products, variants, images, links, root, base_url, clean_first=False)
    write_table(plan, f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    if clean_first:
        stored = list_published_media(spark, store, resolved.filter(F.col("outcome") == "matched"))
        name = F.concat("sku", F.lit("/"), F.element_at(F.split("path", "/"), -1))
        write_table(stored.withColumn("object_name", name).join(
            plan.select("object_name"), "object_name", "left_anti"), f"{out_dir}/stale_objects")
    with_content = plan.join(files.select("path", "content"), "path")
    write_table(media.publish_files(with_content, store), f"{out_dir}/publish_results")
    results = spark.read.parquet(f"{out_dir}/publish_results").join(
        plan.select("path", "sku"), "path").join(files.select("path", "length"), "path")
    new_images, new_links = media.register_images(plan, results, images, links, as_of)
    write_table(images.select(*schemas.IMAGES.fieldNames()).unionByName(new_images),
                f"{out_dir}/images.parquet")
    write_table(links.select(*schemas.IMAGE_ENTITIES.fieldNames()).unionByName(new_links),
                f"{out_dir}/image_entities.parquet")
    published = plan.join(results.filter(F.col("status") == "published").select("path"), "path", "left_semi")
    write_table(media.media_ingest_summary(scanned, resolved, published), f"{out_dir}/summary")
    return {"plan": published, "results": results, "summary": spark.read.parquet(f"{out_dir}/summary"),
            "images": spark.read.schema(schemas.IMAGES).parquet(f"{out_dir}/images.parquet"),
            "image_entities": spark.read.schema(schemas.IMAGE_ENTITIES).parquet(
                f"{out_dir}/image_entities.parquet")}
