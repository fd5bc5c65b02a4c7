import datetime as dt

import pytest
import json
from decimal import Decimal

from stockyard import schemas
from stockyard.operators import catalog
from stockyard.plans import jobs

T0 = dt.datetime(2025, 1, 1)


def test_specs_shapes(spark):
    texts = {
        1: None,
        2: '[]',
        3: '[{"spec_name": "材質", "spec_value": "竹"}, null, {"SPEC_NAME": "Size", "other": 5}]',
        4: '{"spec_name": "Color", "spec_value": "Red"}',
        5: '[{"spec_name": "Weight", "spec_value": 5}]',
        6: '[{"spec_name": "cut", "spec_value": "of',
        7: '[{"name": "x", "value": "y"}]',
        8: 'not json',
        9: '[1]',
        10: '[{"spec_name": null, "spec_value": "v"}]',
    }
    rows = [(i, f"u{i}", f"s{i}", "n", Decimal("1.00"), None, None, 1, t, True, None, 0, None, None, T0, T0)
            for i, t in texts.items()]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    got = {r.id: (r.valid, None if r.specs is None else [tuple(x) for x in r.specs])
           for r in catalog.parse_product_specs(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (True, [])
    assert got[3] == (True, [("材質", "竹"), ("", ""), ("Size", "")])
    assert got[4] == (False, None)
    assert got[5] == (False, None)
    assert got[6] == (False, None)
    assert got[7] == (True, [("", "")])
    assert got[8] == (False, None)
    assert got[9] == (False, None)
    assert got[10] == (True, [("", "v")])


def test_detail_and_export(spark, sf_dir, scratch_dir):
    docs = jobs.product_detail(spark, sf_dir, out_dir=f"{scratch_dir}/d").collect()
    assert docs
    specs = {r.id: r.valid for r in jobs.parse_product_specs(spark, sf_dir).collect()}
    sellable = {r.uuid for r in jobs.sellable_products(spark, sf_dir).collect()}
    assert {d.uuid for d in docs} <= sellable
    assert len(docs) == len({d.uuid for d in docs})
    for d in docs:
        assert d.images is not None and d.variants is not None and d.specs is not None
        assert d.slug is not None and d.short_desc is not None and d.full_desc is not None
    gallery = {}
    for g in jobs.product_gallery(spark, sf_dir).orderBy("product_id", "position").collect():
        gallery.setdefault(g.product_id, []).append((g.url, g.is_primary))
    ids = {r.uuid: r.id for r in jobs.sellable_products(spark, sf_dir).collect()}
    for d in docs:
        assert [tuple(i) for i in d.images] == gallery.get(ids[d.uuid], [])
        assert specs[ids[d.uuid]]
    exported = jobs.export_catalog_json(spark, sf_dir, out_dir=f"{scratch_dir}/e").collect()
    assert len(exported) == len(docs)
    by_uuid = {d.uuid: d for d in docs}
    keys = {"uuid", "sku", "name", "slug", "price", "original_price", "short_desc", "full_desc",
            "stock_count", "images", "specs", "variants"}
    for e in exported:
        doc = json.loads(e.doc)
        assert set(doc) == keys and doc["uuid"] == e.uuid
        src = by_uuid[e.uuid]
        assert Decimal(str(doc["price"])) == src.price
        assert (doc["original_price"] is None) == (src.original_price is None)
        assert [v["sku"] for v in doc["variants"]] == [v.sku for v in src.variants]
        for v in doc["variants"]:
            assert set(v) == {"name", "sku", "stock_count", "image_url", "price", "uuid"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_specs_match_sql(spark, folder):
    import os
    from stockyard.operators.sql import load
    from tests.compare import assert_same, duck
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.parse_product_specs(spark, root), duck(root), load("parse_product_specs"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_matches_sql(spark, folder, scratch_dir):
    import os
    from stockyard.operators.sql import load
    from tests.compare import assert_same, duck
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.product_detail(spark, root, out_dir=f"{scratch_dir}/d"), duck(root), load("product_detail"))
