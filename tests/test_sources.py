import csv
import datetime as dt
import os
from random import Random

import pytest

from stockyard import schemas
from stockyard.operators import feeds
from stockyard.plans import media_ingest
from stockyard.sources.feeds import import_sheet, scan_product_feed


def test_csv_export_keeps_sheet_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sheet.csv")
    # Made-up sheet export: a header, a short row, a blank line, a quoted cell with a comma.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SKU,Name,Ready,Desc,E,F,Adj,Stock,I,J,K,Price\n")
        fh.write("A-1,Tea,Y\n")
        fh.write("\n")
        fh.write('B-2,"Cups, set of 2",N,d,,,5,,,,,19.90\n')
    rows = {r.row_no: r for r in scan_product_feed(spark, path, fmt="csv").collect()}
    assert rows[1].a == "SKU"
    assert (rows[2].a, rows[2].b, rows[2].c, rows[2].l) == ("A-1", "Tea", "Y", None)
    assert rows[4].b == "Cups, set of 2" and rows[4].g == "5" and rows[4].l == "19.90"
    clean = {r.row_no: r for r in feeds.normalize_product_feed(scan_product_feed(spark, path, fmt="csv")).collect()}
    assert clean[3].reject_reason == "blank_sku"
    assert clean[4].stock_adjust_count == 5 and str(clean[4].price) == "19.90"


@pytest.mark.parametrize("piece", ["128m", "400b"])
def test_csv_cells_are_kept_exactly(spark, scratch_dir, piece):
    # Made-up cells: every kind of line break, quotes, marks, commas and escapes, also in files read by many tasks.
    odd = ["", " ", "a,b", '"', '""', 'say "hi"', "two\nlines", "\n", "\r", "x\r\ny\n\n", "\ufeffmark", "\\c", "\\b,\\", "茶🍵", '",\n"']
    random = Random(5)
    rows = [["\ufefffirst", "b", ""]] + [[random.choice(odd) for _ in range(3)] for _ in range(300)] + [["", "", ""]] * 2
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        for end in ("\n", "\r\n"):
            path = os.path.join(scratch_dir, f"{len(end)}.csv")
            with open(path, "w", encoding="utf-8", newline="") as fh:
                csv.writer(fh, lineterminator=end).writerows(rows)
            got = import_sheet(spark, path, 3).orderBy("row_no").collect()
            assert [r.row_no for r in got] == list(range(1, len(rows) + 1))
            assert [r.cells for r in got] == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_dry_run_lists_objects_to_purge(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    for rel in ("P1/old.jpg", "P1/older.png", "P2/keep.jpg"):
        os.makedirs(os.path.dirname(os.path.join(store, rel)), exist_ok=True)
        with open(os.path.join(store, rel), "wb") as fh:
            fh.write(b"x")
    drop = os.path.join(scratch_dir, "drop", "P1")
    os.makedirs(drop)
    with open(os.path.join(drop, "1.jpg"), "wb") as fh:
        fh.write(b"new")
    t0 = dt.datetime(2025, 1, 1)
    products = spark.createDataFrame(
        [(1, "u1", "P1", "n", None, None, None, 1, None, True, None, 0, None, None, t0, t0),
         (2, "u2", "P2", "n", None, None, None, 1, None, True, None, 0, None, None, t0, t0)], schemas.PRODUCTS)
    variants = spark.createDataFrame([], schemas.PRODUCT_VARIANTS)
    images = spark.createDataFrame([], schemas.IMAGES)
    links = spark.createDataFrame([], schemas.IMAGE_ENTITIES)
    from stockyard.sources.media import list_media_folder
    out = media_ingest.dry_run(spark, list_media_folder(spark, os.path.join(scratch_dir, "drop")), products,
                               variants, images, links, root="file:" + os.path.join(scratch_dir, "drop"),
                               clean_first=True, store="file:" + store)
    listed = sorted(r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1] for r in out["purge_objects"].collect())
    assert listed == ["P1/old.jpg", "P1/older.png"]
    assert sorted(os.listdir(os.path.join(store, "P1"))) == ["old.jpg", "older.png"]
