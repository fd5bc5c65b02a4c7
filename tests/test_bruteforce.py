"""Sequential folds checked against plain Python over the collected table."""

import pandas as pd
import pytest

from stockyard.operators import drafts, feeds, slugs
from stockyard.sources.tables import Shop


@pytest.fixture()
def tiny_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_slugs_equal_a_plain_sequential_pass(spark, sf_dir, tiny_batches):
    shop = Shop(spark, sf_dir)
    winners = feeds.product_feed_winners(shop.product_feed, shop.variant_feed)
    got = {r.sku: r.slug for r in slugs.assign_unique_slugs(winners).collect()}
    bases = feeds.slugify_catalog(winners.withColumnRenamed("sku", "id")).collect()
    order = {r.sku: r.first_row_no for r in winners.collect()}
    taken, expected = set(), {}
    for sku, base in sorted(((r.id, r.slug) for r in bases), key=lambda x: order[x[0]]):
        j = 0
        while (base if j == 0 else f"{base}-{j}") in taken:
            j += 1
        cand = base if j == 0 else f"{base}-{j}"
        taken.add(cand)
        expected[sku] = cand
    assert got == expected


def test_draft_states_equal_a_plain_fold(spark, sf_dir, tiny_batches):
    pdf = pd.read_parquet(f"{sf_dir}/draft_events.parquet")
    pdf = pdf[pdf["session_type"] == "add_product"].copy()
    pdf["received_at"] = pdf["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    pdf = pdf.sort_values(["received_at", "event_id"]).drop_duplicates("event_id", keep="first")
    expected = {}
    for user, g in pdf.groupby("user_id"):
        d, changed = drafts.fold(None, list(g["event"]),
                                 [None if pd.isna(v) else v for v in g["input"]],
                                 [t.to_pydatetime() for t in g["received_at"]])
        if changed:
            row = drafts.draft_row(int(user), d)
            expected[int(user)] = (row["fsm_state"], row["sku"], row["name"], row["price"], row["stock"],
                                   list(row["specs"]), list(row["image_file_ids"]), row["updated_at"])
    got = {r.user_id: (r.fsm_state, r.sku, r.name, r.price, r.stock, list(r.specs), list(r.image_file_ids),
                       r.updated_at) for r in drafts.draft_states(Shop(spark, sf_dir).draft_events).collect()}
    assert got == expected
