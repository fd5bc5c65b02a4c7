import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockyard import schemas
from tests.test_feeds import product_feed, variant_feed

AS_OF = "2026-07-01 00:00:00"
T0 = dt.datetime(2025, 1, 1)


def products_df(spark, rows):
    # (id, sku, price, stock)
    full = [(i, f"uuid-{i:012d}", sku, f"name {sku}", Decimal(price), None, None, stock, "[]", True,
             None, 1, None, None, T0, T0) for i, sku, price, stock in rows]
    return spark.createDataFrame(full, schemas.PRODUCTS)


def variants_df(spark, rows):
    # (id, product_id, sku, price, stock)
    full = [(i, pid, f"v {sku}", stock, 2, sku, Decimal(price), f"vu-{i}", T0, T0)
            for i, pid, sku, price, stock in rows]
    return spark.createDataFrame(full, schemas.PRODUCT_VARIANTS)


def test_collisions_are_resolved_exactly(spark):
    from stockyard.functions import ids
    rows = spark.createDataFrame([(f"k{i}",) for i in range(50)], "k string")
    taken = spark.createDataFrame([(0,), (1,)], "v int")
    # A deliberately tiny id space (attempt-dependent mod 64) forces collisions.
    make = lambda keys, attempt: (F.abs(F.hash(keys[0], attempt)) % 64).cast("int")
    out = ids.assign_unique(rows, ["k"], "v", make, taken=taken).collect()
    vals = [r.v for r in out]
    assert len(vals) == 50 and len(set(vals)) == 50 and not {0, 1} & set(vals)
    again = {r.k: r.v for r in ids.assign_unique(rows, ["k"], "v", make, taken=taken).collect()}
    assert again == {r.k: r.v for r in out}
