import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import feeds, slugs
from stockyard.sources.tables import Shop


def product_feed(spark, rows):
    full = [(1, "SKU", "Name", "Ready", "Desc", None, None, "Adj", "Stock", None, None, None, "Price")]
    for r in rows:
        r = tuple(r) + (None,) * (13 - len(r))
        full.append(r)
    return spark.createDataFrame(full, schemas.PRODUCT_FEED)


def variant_feed(spark, rows):
    full = [(1, "Parent", "SKU", "Name", "Adj", "Stock", "Price")]
    for r in rows:
        full.append(tuple(r) + (None,) * (7 - len(r)))
    return spark.createDataFrame(full, schemas.VARIANT_FEED)


def by_row(df):
    return {r.row_no: r for r in df.collect()}


def test_number_parsing_vectors(spark):
    cells = ["12abc", "3.9", "1,200", "0x1A", "n/a", "", "-5", "1e3", ".5", "19.995",
             "NT$100", "99999999999", "１２", "+7"]
    rows = [(i + 2, f"S{i}", "n", "Y", "d", None, None, c, None, None, None, None, c)
            for i, c in enumerate(cells)]
    out = by_row(feeds.normalize_product_feed(product_feed(spark, rows)))
    got = {cells[r - 2]: (v.stock_adjust_count, v.price, v.reject_reason) for r, v in out.items()}
    assert got["12abc"] == (12, Decimal("12.00"), None)
    assert got["3.9"] == (3, Decimal("3.90"), None)
    assert got["1,200"] == (1, Decimal("1.00"), None)
    assert got["0x1A"] == (0, Decimal("0.00"), None)
    assert got["n/a"] == (0, Decimal("0.00"), None)
    assert got[""] == (0, Decimal("0.00"), None)
    assert got["-5"] == (-5, Decimal("-5.00"), None)
    assert got["1e3"] == (1, Decimal("1000.00"), None)
    assert got[".5"] == (0, Decimal("0.50"), None)
    assert got["19.995"] == (19, Decimal("20.00"), None)
    assert got["NT$100"] == (0, Decimal("0.00"), None)
    assert got["99999999999"] == (0, Decimal("0.00"), "number_overflow")
    assert got["１２"] == (0, Decimal("0.00"), None)
    assert got["+7"] == (7, Decimal("7.00"), None)


def test_trimming_and_flags(spark):
    # Made-up sheet rows with odd white space around cells.
    rows = [(2, "　SKU-1\t", " Name ", " Y ", "﻿desc "),
            (3, "  ", "blank sku"),
            (4, "SKU-2", "x", "y"),
            (5,)]
    out = by_row(feeds.normalize_product_feed(product_feed(spark, rows)))
    assert 1 not in out
    assert (out[2].sku, out[2].name, out[2].ready_for_sale, out[2].short_desc) == ("SKU-1", "Name", True, "desc")
    assert out[3].reject_reason == "blank_sku"
    assert out[4].ready_for_sale is False
    assert out[5].reject_reason == "blank_sku" and out[5].name == ""


def test_suppress_dedupe_and_duplicates(spark):
    pf = product_feed(spark, [(2, "P1", "first", "Y", "", None, None, "5", None, None, None, None, "10"),
                              (3, "P2", "two", "Y", "", None, None, "4"),
                              (4, "P1", "last", "N", "", None, None, "7", None, None, None, None, "12"),
                              (5, "P3", "three", "Y", "", None, None, "2")])
    vf = variant_feed(spark, [(2, " P3 ", "P3-A", "a", "-2"), (3, "", "X-1", "b", "1"),
                              (4, "P3", "P3-A", "a2", "3")])
    parents = feeds.variant_parent_skus(vf)
    assert sorted(r.parent_sku for r in parents.collect()) == ["P3"]
    sup = by_row(feeds.suppress_parent_adjustments(feeds.normalize_product_feed(pf), parents))
    assert sup[5].suppressed and sup[5].stock_adjust_count == 0
    assert not sup[2].suppressed and sup[2].stock_adjust_count == 5
    win = {r.sku: r for r in feeds.product_feed_winners(pf, vf).collect()}
    assert (win["P1"].row_no, win["P1"].first_row_no, win["P1"].name, win["P1"].stock_adjust_count,
            win["P1"].price) == (4, 2, "last", 7, Decimal("12.00"))
    dups = {(r.feed, r.sku): r for r in feeds.duplicate_skus(
        feeds.normalize_product_feed(pf), feeds.normalize_variant_feed(vf)).collect()}
    assert set(dups) == {("product", "P1"), ("variant", "P3-A")}
    assert (dups[("product", "P1")].n_rows, dups[("product", "P1")].surplus,
            dups[("product", "P1")].last_row_no) == (2, 1, 4)
    neg = feeds.negative_adjustments(feeds.normalize_variant_feed(vf)).collect()
    assert [(r.row_no, r.sku, r.stock_adjust_count) for r in neg] == [(2, "P3-A", -2)]


@pytest.mark.parametrize("name,slug", [
    ("Dog Food / 2kg", "Dog-Food-2kg"), ("50% <off> [new]", "50-off-new"), ("A?b#c&d", "A?b#c&d"),
    ("Cafe_Latte--X", "Cafe_Latte-X"), ("///", ""), ("烏龍茶 🍵", "烏龍茶-🍵"), ("　 a\tb  ", "a-b")])
def test_slugify(spark, name, slug):
    df = spark.createDataFrame([(1, name)], "id long, name string")
    assert feeds.slugify_catalog(df).first().slug == slug


@pytest.mark.parametrize("name,slug", [
    ("Dog Food / 2kg", "dog-food-2kg"), ("50% <off> [new]", "50-off-new"), ("A?b#c&d", "abcd"),
    ("Café_Latte--X", "caf_latte-x"), ("烏龍茶 🍵", ""), ("--A  B--", "a-b")])
def test_slugify_ascii(spark, name, slug):
    df = spark.createDataFrame([(1, name)], "id long, name string")
    assert feeds.slugify_catalog_ascii(df).first().slug == slug


def _slugs(spark, names):
    rows = [(f"S{i}", i + 2, i + 2, n, True, "", 0, Decimal("1.00")) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "sku string, row_no long, first_row_no long, name string, "
                                     "ready_for_sale boolean, short_desc string, "
                                     "stock_adjust_count int, price decimal(10,2)")
    out = {r.sku: r.slug for r in slugs.assign_unique_slugs(df).collect()}
    return [out[f"S{i}"] for i in range(len(names))]


def test_unique_slugs_sequential(spark):
    assert _slugs(spark, ["a", "a", "a-1"]) == ["a", "a-1", "a-1-1"]
    assert _slugs(spark, ["a", "a-1", "a"]) == ["a", "a-1", "a-2"]
    assert _slugs(spark, ["", "///", "", "b", "b"]) == ["", "-1", "-2", "b", "b-1"]


def test_unique_slugs_whole_feed(spark, sf_dir):
    shop = Shop(spark, sf_dir)
    winners = feeds.product_feed_winners(shop.product_feed, shop.variant_feed)
    out = slugs.assign_unique_slugs(winners)
    assert out.count() == winners.count()
    assert out.select("slug").distinct().count() == out.count()


@pytest.mark.parametrize("kind", ["nested counters", "one base beside its numbers"])
def test_unique_slugs_of_random_names(spark, kind):
    rng = random.Random(7)
    if kind == "nested counters":
        names = [rng.choice("ab") + "".join(f"-{rng.randint(0, 6)}" for _ in range(rng.choice([0, 0, 1, 1, 2, 3])))
                 for _ in range(1500)]
    else:
        names = [f"Item-{rng.randint(1, 3000)}" for _ in range(3000)] + ["Item"] * 800
        rng.shuffle(names)
    taken, expected = set(), []
    for name in names:
        n = 0
        while (slug := name if n == 0 else f"{name}-{n}") in taken:
            n += 1
        taken.add(slug)
        expected.append(slug)
    assert _slugs(spark, names) == expected


def test_public_ids(spark, sf_dir):
    shop = Shop(spark, sf_dir)
    args = (shop.products, shop.product_variants, shop.product_feed, shop.variant_feed)
    first = feeds.assign_public_ids(*args)
    rows = first.collect()
    assert rows and len({r.public_id for r in rows}) == len(rows)
    import re
    for r in rows:
        assert len(r.public_id) == (16 if r.entity == "product" else 12)
        assert re.fullmatch(r"[A-Za-z0-9_-]+", r.public_id)
    again = {(r.entity, r.sku): r.public_id for r in feeds.assign_public_ids(*args).collect()}
    assert again == {(r.entity, r.sku): r.public_id for r in rows}
    existing = {r.uuid for r in shop.products.select("uuid").collect()}
    assert not existing & {r.public_id for r in rows if r.entity == "product"}


@pytest.mark.parametrize("value,text", [("980.00", "980"), ("19.90", "19.9"), ("19.99", "19.99"), ("0.00", "0"),
                                        ("-5.50", "-5.5"), ("100.10", "100.1"), ("10.00", "10"), ("0.05", "0.05")])
def test_plain_decimal_text(spark, value, text):
    from stockyard.functions.text import plain_decimal_text
    df = spark.createDataFrame([(Decimal(value),)], "p decimal(10,2)")
    assert df.select(plain_decimal_text("p").alias("t")).first().t == text
