"""Media ingest: match a drop folder's directories to catalog entities, order,
name, publish and register the images.

Planning never touches file bytes (``content`` is joined back only when a
file is published).  Directory-level decisions are made on distinct SKUs and
joined back to files, so a directory with a huge number of files costs one
row in every lookup.
"""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import ids
from stockyard.functions.ranking import first_by, rank_within
from stockyard.sources.media import scan_media

DEFAULT_BASE_URL = "https://media.shop.example"
DEFAULT_ROOT = "file:/srv/media/drop"


def classify_media_dirs(scanned: DataFrame) -> DataFrame:
    """Per distinct SKU: a name with a '-' and a non-empty text before its last '-'
    is a variant candidate of that text; anything else is a product."""
    parent = F.regexp_extract(F.col("sku"), "^(.*)-[^-]*$", 1)
    variant = F.col("sku").contains("-") & (parent != "")
    return scanned.select("sku").distinct().select(
        "sku", F.when(variant, F.lit("product_variant")).otherwise(F.lit("product")).alias("candidate_type"),
        F.when(variant, parent).alias("parent_sku"))


def resolve_media_entities(dirs: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """(sku, outcome, entity_type, entity_id): a variant candidate found among
    variant SKUs is that variant; otherwise the SKU is looked up among products."""
    vids = first_by(variants, ["sku"], [F.col("id")], ["id"]).select("sku", F.col("id").alias("_vid"))
    pids = first_by(products, ["sku"], [F.col("id")], ["id"]).select("sku", F.col("id").alias("_pid"))
    j = dirs.join(vids, "sku", "left").join(pids, "sku", "left")
    as_variant = (F.col("candidate_type") == "product_variant") & F.col("_vid").isNotNull()
    etype = (F.when(as_variant, F.lit("product_variant"))
             .when(F.col("_pid").isNotNull(), F.lit("product")))
    eid = F.when(as_variant, F.col("_vid")).when(F.col("_pid").isNotNull(), F.col("_pid"))
    return j.select("sku", F.when(etype.isNull(), F.lit("unmatched")).otherwise(F.lit("matched")).alias("outcome"),
                    etype.alias("entity_type"), eid.alias("entity_id"))


def order_media(scanned: DataFrame) -> DataFrame:
    """0-based ``sort_order`` per SKU by path segments in binary order; 0 is the primary."""
    ranked = rank_within(scanned, ["sku"], [F.split(F.col("path"), "/"), F.col("path")], "_pos")
    return ranked.select("path", "sku", (F.col("_pos") - 1).alias("sort_order"),
                         (F.col("_pos") == 1).alias("is_primary"))


def name_media_objects(scanned: DataFrame, resolved: DataFrame,
                       base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Object name ``<sku>/<12 hex><ext>``, public URL and alt text of every matched file.

    The hex id derives from the path; collisions within a SKU are resolved
    exactly, so object names are distinct.
    """
    matched = scanned.join(resolved.filter(F.col("outcome") == "matched")
                           .select("sku", "entity_type", "entity_id"), "sku")
    ext = F.regexp_extract(F.col("file_name"), r"(\.[^.]*)$", 1)
    with_hex = ids.assign_unique(
        matched.select("path", "sku", "file_name", "entity_type"), ["path"], "_hex",
        lambda keys, attempt: ids.hex_id(keys, 12, attempt), scope_cols=["sku"])
    obj = F.concat(F.col("sku"), F.lit("/"), F.col("_hex"), ext)
    alt = F.when(F.col("entity_type") == "product_variant",
                 F.concat(F.lit("Product Variant image for "), F.col("sku"))).otherwise(
        F.concat(F.lit("Product image for "), F.col("sku")))
    return with_hex.select("path", obj.alias("object_name"),
                           F.concat(F.lit(base_url.rstrip("/") + "/products/"), obj).alias("url"),
                           alt.alias("alt_text"))


def media_plan(files: DataFrame, products: DataFrame, variants: DataFrame, images: DataFrame,
               links: DataFrame, root: str = DEFAULT_ROOT, base_url: str = DEFAULT_BASE_URL,
               clean_first: bool = False) -> DataFrame:
    """Files to publish, with entity, order, object name, URL and alt text.

    A file whose URL is already linked to the same entity is left out, unless
    ``clean_first`` purges those links first.
    """
    scanned = scan_media(files, root)
    resolved = resolve_media_entities(classify_media_dirs(scanned), products, variants)
    matched = resolved.filter(F.col("outcome") == "matched").select("sku", "entity_type", "entity_id")
    plan = (scanned.join(matched, "sku")
            .join(order_media(scanned).select("path", "sort_order", "is_primary"), "path")
            .join(name_media_objects(scanned, resolved, base_url), "path"))
    if not clean_first:
        linked = (links.select("entity_type", "entity_id", F.col("image_id").alias("_iid"))
                  .join(images.select(F.col("id").alias("_iid"), "url"), "_iid")
                  .select("entity_type", "entity_id", "url").distinct())
        plan = plan.join(linked, ["entity_type", "entity_id", "url"], "left_anti")
    return plan.select("path", "sku", "entity_type", "entity_id", "sort_order", "is_primary",
                       "object_name", "url", "alt_text")


def purge_entity_images(resolved: DataFrame, images: DataFrame, links: DataFrame) -> DataFrame:
    """(table_name, id) of links and images removed before re-ingesting matched entities.

    Removed links: all links of the matched entities plus any other link to an
    image one of those links held.  Removed images: the images of removed links.
    """
    entities = resolved.filter(F.col("outcome") == "matched").select("entity_type", "entity_id").distinct()
    own = links.join(entities, ["entity_type", "entity_id"], "left_semi")
    image_ids = own.select("image_id").distinct()
    removed_links = links.join(image_ids, "image_id", "left_semi").select("id", "image_id")
    removed_links = removed_links.unionByName(own.select("id", "image_id")).distinct()
    removed_images = images.select("id").join(
        removed_links.select(F.col("image_id").alias("id")).distinct(), "id", "left_semi")
    return (removed_links.select(F.lit("image_entities").alias("table_name"), "id")
            .unionByName(removed_images.select(F.lit("images").alias("table_name"), "id")))


def media_ingest_summary(scanned: DataFrame, resolved: DataFrame, plan: DataFrame) -> DataFrame:
    """Per resolved type (product, product_variant, unmatched): directories, images,
    skipped files and bytes published.  Every group has a row, zeros included."""
    groups = resolved.select("sku", F.coalesce("entity_type", F.lit("unmatched")).alias("group_name"))
    files = (scanned.select("path", "sku", "length").join(groups, "sku")
             .join(plan.select("path", F.lit(True).alias("_pub")), "path", "left"))
    pub = F.col("_pub").isNotNull()
    agg = files.groupBy("group_name").agg(
        F.count_distinct("sku").alias("directories"),
        F.count_if(pub).cast("long").alias("images"),
        F.count_if(~pub).cast("long").alias("skipped"),
        F.coalesce(F.sum(F.when(pub, F.col("length"))), F.lit(0)).cast("long").alias("bytes"))
    spark = scanned.sparkSession
    names = spark.createDataFrame([("product",), ("product_variant",), ("unmatched",)], "group_name string")
    return names.join(agg, "group_name", "left").select(
        "group_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("directories", "images", "skipped", "bytes")])


#: Arrow's names of file systems that have no folders.
OBJECT_STORES = ("s3", "gcs", "abfs")


def _store_uri(store: str) -> str:
    """``store`` as Arrow spells it: ``s3:`` for Hadoop's ``s3a:``, and a plain path for ``file:``."""
    return re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", store.rstrip("/")))


def publish_files(plan_with_content: DataFrame, store: str) -> DataFrame:
    """Copy each planned file's bytes to ``<store>/<object_name>`` on the executors.

    Returns (path, object_name, status, error) per file; a failed copy is
    reported and does not stop the others.  Object names are deterministic, so
    a retried task rewrites the same object.  ``store`` is a path or the URI of
    any file system that Arrow opens; with another scheme every copy fails.
    """
    def put(name, content):
        files, base = FileSystem.from_uri(_store_uri(store))
        target = f"{base}/{name}"
        if files.type_name in OBJECT_STORES:  # an object appears once it is complete
            part = target
        else:
            files.create_dir(target.rsplit("/", 1)[0], recursive=True)
            part = f"{target}.part-{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(bytes(content))
        if part != target:
            files.move(part, target)

    def copy(batches):
        import pandas as pd
        for pdf in batches:
            status, errors = [], []
            for name, content in zip(pdf["object_name"], pdf["content"]):
                try:
                    put(name, content)
                    status.append("published")
                    errors.append(None)
                except (OSError, ValueError, NotImplementedError) as exc:
                    status.append("failed")
                    errors.append(str(exc))
            yield pd.DataFrame({"path": pdf["path"], "object_name": pdf["object_name"],
                                "status": status, "error": errors})

    return plan_with_content.select("path", "object_name", "content").mapInPandas(
        copy, "path string, object_name string, status string, error string")


def register_images(plan: DataFrame, published: DataFrame, images: DataFrame, links: DataFrame,
                    as_of) -> tuple[DataFrame, DataFrame]:
    """(new images rows, new image_entities rows) for each published file, with unique ids."""
    from stockyard.operators.catalog import _ts
    ok = plan.join(published.filter(F.col("status") == "published").select("path"), "path", "left_semi")
    with_img = ids.assign_unique(ok, ["path"], "image_id",
                                 lambda k, a: ids.row_id([F.lit("images"), *k], a),
                                 taken=images.select("id"))
    with_link = ids.assign_unique(with_img, ["path"], "link_id",
                                  lambda k, a: ids.row_id([F.lit("image_entities"), *k], a),
                                  taken=links.select("id"))
    ts = _ts(as_of)
    new_images = with_link.select(F.col("image_id").alias("id"), "url", ts.alias("created_at"),
                                  ts.alias("updated_at"))
    new_links = with_link.select(
        F.col("link_id").alias("id"), "entity_id", "alt_text", "is_primary", "sort_order",
        ts.alias("created_at"), ts.alias("updated_at"), "image_id", "entity_type")
    return new_images, new_links


def replicate_media_links(plan: DataFrame, replica_products: DataFrame,
                          replica_variants: DataFrame) -> DataFrame:
    """Resolve published files' SKUs again in a second catalog.

    The plan's link columns with ``replica_entity_id`` and ``outcome``: 'registered'
    when the replica has the SKU for that entity type, else 'missing'.
    """
    keys = (first_by(replica_products, ["sku"], [F.col("id")], ["id"])
            .select(F.lit("product").alias("entity_type"), "sku", F.col("id").alias("replica_entity_id"))
            .unionByName(first_by(replica_variants, ["sku"], [F.col("id")], ["id"])
                         .select(F.lit("product_variant").alias("entity_type"), "sku",
                                 F.col("id").alias("replica_entity_id"))))
    j = plan.select("path", "sku", "entity_type", "url", "sort_order", "is_primary", "alt_text").join(
        keys, ["entity_type", "sku"], "left")
    return j.select("path", "sku", "entity_type", "url", "sort_order", "is_primary", "alt_text", "replica_entity_id",
                    F.when(F.col("replica_entity_id").isNull(), F.lit("missing"))
                    .otherwise(F.lit("registered")).alias("outcome"))
