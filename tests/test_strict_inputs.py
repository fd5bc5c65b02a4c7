"""Text after a JSON value, ended drafts, public id lists and tables stored as folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockyard.functions.json import specs_struct, with_json_value
from stockyard.operators import drafts, users
from stockyard.plans import jobs
from stockyard.sources.tables import Shop, stream_table

NOON = dt.datetime(2026, 1, 1, 12)


def test_text_after_a_json_value_is_refused(spark):
    # made-up cell texts
    good, bad = ["[]", " [] ", '[{"spec_name":"a","spec_value":"b"}]'], ["[] x", "[]]", "[], []", "[][]", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "id long, specs string")
    parsed = (with_json_value(rows, "specs", "v")
              .select("id", specs_struct("specs", "v")["valid"].alias("valid")))
    assert [r.valid for r in parsed.orderBy("id").collect()] == [True] * 3 + [False] * 5


def test_a_second_object_in_a_signup_is_undecodable(spark):
    body = '{"type":"user.created","data":{"id":"user_made_up"}}'
    rows = spark.createDataFrame([(1, body), (2, body + " trailing"), (3, body + body),
                                  (4, body + ',"#end#"] x'), (5, '{"type":"session.created",' + body[1:])], "delivery_id long, body string")
    got = users.validate_user_events(users.decode_user_events(rows)).orderBy("delivery_id").collect()
    assert [r.reject_reason for r in got] == [
        None, "undecodable", "undecodable", "undecodable", None]  # of a repeated key the last value counts


def test_each_body_is_parsed_once(spark, sf_dir):
    for job in (jobs.user_primary_emails, jobs.user_event_times, jobs.validate_user_events, jobs.parse_product_specs):
        plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1, job


@pytest.mark.parametrize("ended, by", [("completed", "confirm"), ("cancelled", "cancel")])
def test_an_ended_draft_can_be_paused_and_resumed(ended, by):
    draft = dict(drafts.fresh(), fsm_state="confirm", sku="A-1")
    for event, state in [(by, ended), ("pause", "paused"), ("pause", "paused"), ("resume", ended)]:
        draft = drafts.step(draft, event, None, NOON)
        assert (draft["fsm_state"], draft["sku"]) == (state, "A-1")
    assert drafts.step(draft, "next", "x", NOON) is None
    again = drafts.step(draft, "start", None, NOON)
    assert (again["fsm_state"], again["sku"]) == ("sku", None)


def test_public_ids_may_be_a_list(spark, sf_dir):
    ids = [r.uuid for r in jobs.sellable_products(spark, sf_dir).limit(3).collect()]
    assert sorted(r.uuid for r in jobs.sellable_products(spark, sf_dir, ids).collect()) == sorted(ids)


def test_streams_read_tables_stored_as_folders(spark, sf_dir, scratch_dir):
    shop = Shop(spark, sf_dir)
    shop.shop_orders.repartition(3).write.parquet(os.path.join(scratch_dir, "shop_orders.parquet"))
    shop.order_items.repartition(3).write.parquet(os.path.join(scratch_dir, "order_items.parquet"))
    want = {tuple(r) for r in jobs.units_sold(spark, sf_dir).collect()}
    assert want and {tuple(r) for r in jobs.units_sold_stream(spark, scratch_dir).collect()} == want
    with pytest.raises(KeyError):
        stream_table(spark, scratch_dir, "no_such_table")
    assert stream_table(spark, scratch_dir, "order_items").agg(F.count("*")).isStreaming
