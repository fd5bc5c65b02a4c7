import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import media
from stockyard.operators.sql import load
from stockyard.plans import media_ingest
from stockyard.sources.media import list_media_folder, scan_media
from stockyard.sources.tables import Shop
from tests.compare import assert_same, duck

ROOT = "file:/srv/media/drop"
AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module")
def shop(spark, sf_dir):
    return Shop(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_scan(shop, con):
    assert_same(scan_media(shop.media_files, ROOT), con, load("scan_media", root=ROOT))


def test_classify(shop, con):
    df = media.classify_media_dirs(scan_media(shop.media_files, ROOT))
    assert_same(df, con, load("classify_media_dirs", root=ROOT))


def test_resolve(shop, con):
    df = media.resolve_media_entities(media.classify_media_dirs(scan_media(shop.media_files, ROOT)),
                                      shop.products, shop.product_variants)
    assert_same(df, con, load("resolve_media_entities", root=ROOT))


def test_order(shop, con):
    assert_same(media.order_media(scan_media(shop.media_files, ROOT)), con, load("order_media", root=ROOT))


def test_classify_examples(spark):
    df = spark.createDataFrame([("toy-007-dog",), ("nope",), ("-x",)], "sku string")
    got = {r.sku: (r.candidate_type, r.parent_sku) for r in media.classify_media_dirs(df).collect()}
    assert got == {"toy-007-dog": ("product_variant", "toy-007"), "nope": ("product", None),
                   "-x": ("product", None)}


def _tree(root, files):
    for rel, data in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(data)


def test_ingest_end_to_end(spark, scratch_dir):
    drop = os.path.join(scratch_dir, "drop")
    _tree(drop, {"P1/2.jpg": b"aa", "P1/10.JPG": b"bbb", "P1/notes.txt": b"x", "P1/empty.png": b"",
                 "P1-A/1.webp": b"c", "archive-2025/P1/3.png": b"dd", "ZZZ/1.jpg": b"e", "root.jpg": b"f"})
    t0 = dt.datetime(2025, 1, 1)
    products = spark.createDataFrame([(1, "u1", "P1", "n", None, None, None, 1, None, True, None, 0, None, None, t0, t0)],
                                     schemas.PRODUCTS)
    variants = spark.createDataFrame([(7, 1, "a", 1, 0, "P1-A", None, None, t0, t0)], schemas.PRODUCT_VARIANTS)
    images = spark.createDataFrame([(100, "https://old/x.jpg", t0, t0)], schemas.IMAGES)
    links = spark.createDataFrame([(200, 1, None, True, 0, t0, t0, 100, "product"),
                                   (201, 7, None, True, 0, t0, t0, 100, "product_variant")],
                                  schemas.IMAGE_ENTITIES)
    files = list_media_folder(spark, drop)
    root = "file:" + drop
    store = os.path.join(scratch_dir, "store")
    dry = media_ingest.dry_run(spark, files, products, variants, images, links, root=root)
    plan = {r.path.split("/drop/")[1]: r for r in dry["plan"].collect()}
    assert set(plan) == {"P1/2.jpg", "P1/10.JPG", "P1-A/1.webp", "archive-2025/P1/3.png"}
    assert [plan[k].sort_order for k in ("P1/10.JPG", "P1/2.jpg", "archive-2025/P1/3.png")] == [0, 1, 2]
    assert plan["P1/10.JPG"].is_primary and plan["P1/10.JPG"].object_name.endswith(".JPG")
    assert plan["P1-A/1.webp"].entity_type == "product_variant"
    assert plan["P1-A/1.webp"].alt_text == "Product Variant image for P1-A"
    summary = {r.group_name: (r.directories, r.images, r.skipped, r.bytes) for r in dry["summary"].collect()}
    assert summary == {"product": (1, 3, 0, 7), "product_variant": (1, 1, 0, 1), "unmatched": (1, 0, 1, 0)}
    out = media_ingest.ingest(spark, files, products, variants, images, links, store,
                              f"{scratch_dir}/run", AS_OF, root=root)
    assert sorted(map(tuple, out["plan"].collect())) == sorted(map(tuple, dry["plan"].collect()))
    assert {r.status for r in out["results"].collect()} == {"published"}
    for r in out["plan"].collect():
        assert os.path.exists(os.path.join(store, r.object_name))
    assert out["images"].count() == 5 and out["image_entities"].count() == 6
    assert out["image_entities"].filter(F.col("is_primary")).count() == 4
    again = media_ingest.ingest(spark, files, products, variants, out["images"], out["image_entities"],
                                store, f"{scratch_dir}/run2", AS_OF, root=root)
    assert again["plan"].count() == 0
    cleaned = media_ingest.ingest(spark, files, products, variants, out["images"], out["image_entities"],
                                  store, f"{scratch_dir}/run3", AS_OF, root=root, clean_first=True)
    assert cleaned["plan"].count() == 4
    assert cleaned["images"].count() == 4 and cleaned["image_entities"].count() == 4
    assert spark.read.parquet(f"{scratch_dir}/run3/stale_objects").count() == 0
    # an object of an earlier ingest is listed as stale and stays; a blocked folder fails its copies only
    _tree(store, {"P1/old.jpg": b"old"})
    _tree(f"{scratch_dir}/blocked", {"P1": b"a file where the folder should be"})
    media_ingest.ingest(spark, files, products, variants, images, links, store,
                        f"{scratch_dir}/run4", AS_OF, root=root, clean_first=True)
    stale = spark.read.parquet(f"{scratch_dir}/run4/stale_objects").collect()
    assert [r.object_name for r in stale] == ["P1/old.jpg"] and os.path.exists(f"{store}/P1/old.jpg")
    partly = media_ingest.ingest(spark, files, products, variants, images, links,
                                 f"file:{scratch_dir}/blocked", f"{scratch_dir}/run5", AS_OF, root=root)
    assert [r.sku for r in partly["plan"].collect()] == ["P1-A"] and partly["images"].count() == 2


def test_unknown_store_fails_every_copy(spark):
    files = spark.createDataFrame([("a", "P1/x.jpg", bytearray(b"x"))], "path string, object_name string, content binary")
    row = media.publish_files(files, "nowhere://bucket").first()
    assert row.status == "failed" and row.error


def test_listing_of_a_plain_path(spark, scratch_dir):
    _tree(scratch_dir, {"P1/a.jpg": b"a", "P2/b.jpg": b"b"})
    skus = spark.createDataFrame([("P1",)], "sku string")
    for store in (scratch_dir, f"file:{scratch_dir}/"):
        assert [r.sku for r in media_ingest.list_published_media(spark, store, skus).collect()] == ["P1"]


def test_purge_rows(spark):
    t0 = dt.datetime(2025, 1, 1)
    resolved = spark.createDataFrame([("P1", "matched", "product", 1)],
                                     "sku string, outcome string, entity_type string, entity_id long")
    images = spark.createDataFrame([(100, "a", t0, t0), (101, "b", t0, t0), (102, "c", t0, t0)], schemas.IMAGES)
    links = spark.createDataFrame([(1, 1, None, True, 0, t0, t0, 100, "product"),
                                   (2, 1, None, True, 0, t0, t0, 100, "product_variant"),
                                   (3, 2, None, True, 0, t0, t0, 101, "product"),
                                   (4, 1, None, False, 1, t0, t0, 102, "product")], schemas.IMAGE_ENTITIES)
    got = {(r.table_name, r.id) for r in media.purge_entity_images(resolved, images, links).collect()}
    assert got == {("image_entities", 1), ("image_entities", 2), ("image_entities", 4),
                   ("images", 100), ("images", 102)}


def test_links_are_registered_in_the_replica_catalog(spark, sf_dir, scratch_dir):
    from stockyard.plans import jobs
    rows = jobs.replicate_media_links(spark, sf_dir, out_dir=f"{scratch_dir}/replica").collect()
    read = lambda table: spark.read.parquet(f"{sf_dir}/{table}.parquet").select("id", "sku").collect()
    known = {(kind, r.id, r.sku) for kind, table in [("product", "replica_products"), ("product_variant", "replica_variants")]
             for r in read(table)}
    skus = {(kind, sku) for kind, _, sku in known}
    found = [r for r in rows if r.outcome == "registered"]
    assert found and all((r.entity_type, r.replica_entity_id, r.sku) in known for r in found)
    missing = [r for r in rows if r.outcome == "missing"]
    assert missing and not any((r.entity_type, r.sku) in skus for r in missing)
    assert {r.n_missing for r in rows} == {len(missing)}
    links = spark.read.parquet(f"{scratch_dir}/replica/image_entities.parquet")
    images = spark.read.parquet(f"{scratch_dir}/replica/images.parquet").withColumnRenamed("id", "image_id")
    assert (sorted((r.entity_type, r.entity_id, r.url) for r in links.join(images, "image_id").collect())
            == sorted((r.entity_type, r.replica_entity_id, r.url) for r in found))
