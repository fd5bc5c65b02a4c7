import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockyard.operators import approx, catalog, drafts, sessions, users
from stockyard.sources.tables import Shop, stream_table
from stockyard.streaming import drafts as drafts_stream
from stockyard.streaming import hot_selling as hot_selling_stream
from stockyard.streaming import onboarding as onboarding_stream
from stockyard.streaming import sessions as sessions_stream
from stockyard.streaming import units_sold as units_stream
from tests.compare import rows_of_spark
from tests.conftest import data_dir

AS_OF = "2026-07-01 00:00:00"


def split(sf_dir, table, out_dir, parts, order=None):
    """Copy a table as ``parts`` files, in arrival order when ``order`` is given."""
    t = pq.read_table(os.path.join(sf_dir, f"{table}.parquet"))
    if order:
        t = t.sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"{table}-{i:04d}.parquet")
        pq.write_table(chunk, path)
        # The file source takes files oldest first: give each a distinct, increasing time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(sf_dir, scratch, table, parts, order=None):
    """Split into files under a hidden folder; return (stream folder, files) to move in over time."""
    hidden = os.path.join(scratch, "incoming")
    os.makedirs(hidden, exist_ok=True)
    live = os.path.join(scratch, "live")
    os.makedirs(live, exist_ok=True)
    return live, split(sf_dir, table, hidden, parts, order)


def release(files, live):
    for f in files:
        os.link(f, os.path.join(live, os.path.basename(f)))


def run(query):
    finished = query.awaitTermination(240)
    if not finished:
        query.stop()
    assert query.exception() is None and finished


def test_units_sold_stream_equals_batch(spark, sf_dir, scratch_dir):
    live, order_files = staged(sf_dir, scratch_dir, "shop_orders", 3)
    _, item_files = staged(sf_dir, scratch_dir, "order_items", 4)
    work = os.path.join(scratch_dir, "work")
    # Lines arrive before their orders for part of the data; then a restart.
    release(item_files[:2], live)
    release(order_files[:1], live)
    run(units_stream.start(spark, stream_table(spark, live, "shop_orders", 1),
                           stream_table(spark, live, "order_items", 1), AS_OF, work))
    release(item_files[2:], live)
    release(order_files[1:], live)
    run(units_stream.start(spark, stream_table(spark, live, "shop_orders", 1),
                           stream_table(spark, live, "order_items", 1), AS_OF, work))
    shop = Shop(spark, sf_dir)
    expected = catalog.units_sold(shop.order_items, shop.shop_orders, AS_OF)
    assert rows_of_spark(units_stream.current_totals(spark, work)) == rows_of_spark(expected)


def test_only_lines_of_unknown_orders_wait(spark, sf_dir, scratch_dir):
    live, order_files = staged(sf_dir, scratch_dir, "shop_orders", 2)
    _, item_files = staged(sf_dir, scratch_dir, "order_items", 1)
    work = os.path.join(scratch_dir, "work")
    release(item_files, live)
    release(order_files[:1], live)

    def waiting():
        run(units_stream.start(spark, stream_table(spark, live, "shop_orders", 1),
                               stream_table(spark, live, "order_items", 1), AS_OF, work))
        state = (spark.read.format("statestore").option("stateVarName", "waiting")
                 .load(os.path.join(work, "checkpoint")))
        return {r[0] for r in state.select("list_element.order_id").distinct().collect()}

    known = {r.id for r in spark.read.parquet(os.path.join(live, "shop_orders-0000.parquet")).collect()}
    ordered = {r.order_id for r in Shop(spark, sf_dir).order_items.select("order_id").distinct().collect()}
    assert waiting() == ordered - known
    release(order_files[1:], live)
    assert waiting() == ordered - {r.id for r in Shop(spark, sf_dir).shop_orders.select("id").collect()}


def test_orders_share_state_by_bucket(spark, sf_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(units_stream, "BUCKETS", 3)
    live, order_files = staged(sf_dir, scratch_dir, "shop_orders", 2)
    work = os.path.join(scratch_dir, "work")
    release(staged(sf_dir, scratch_dir, "order_items", 1)[1] + order_files, live)
    run(units_stream.start(spark, stream_table(spark, live, "shop_orders", 1),
                           stream_table(spark, live, "order_items", 1), AS_OF, work))
    state = spark.read.format("statestore").option("stateVarName", "orders").load(os.path.join(work, "checkpoint"))
    assert state.count() == 3
    shop = Shop(spark, sf_dir)
    assert rows_of_spark(units_stream.current_totals(spark, work)) == rows_of_spark(
        catalog.units_sold(shop.order_items, shop.shop_orders, AS_OF))


def test_approximate_best_sellers_over_batches_and_a_restart(spark, sf_dir, scratch_dir):
    live, files = staged(sf_dir, scratch_dir, "order_items", 5)
    shop, work, k = Shop(spark, sf_dir), os.path.join(scratch_dir, "work"), 6
    for part in (files[:2], files[2:]):
        release(part, live)
        run(hot_selling_stream.start(spark, stream_table(spark, live, "order_items", 1), shop.shop_orders,
                                     shop.products, AS_OF, work, k=k, capacity=150))
    lines = approx.sellable_lines(shop.order_items, shop.shop_orders, shop.products, AS_OF)
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.sum("quantity")).collect()}
    n = lines.agg(F.sum(F.abs("quantity"))).first()[0]
    rows = hot_selling_stream.current_ranking(spark, work).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, k + 1))
    assert all(abs(r.units_estimate - exact.get(r.id, 0)) <= n / 150 for r in rows)
    least = sorted(exact.values())[-k]
    assert {i for i, units in exact.items() if units > least + 2 * n / 150} <= {r.id for r in rows}
    assert len(os.listdir(os.path.join(work, "summary"))) == 5


def test_draft_states_stream_equals_batch(spark, sf_dir, scratch_dir):
    live, files = staged(sf_dir, scratch_dir, "draft_events", 5, ["received_at", "event_id"])
    work = os.path.join(scratch_dir, "work")
    release(files[:2], live)
    run(drafts_stream.start(spark, stream_table(spark, live, "draft_events", 1), work))
    release(files[2:], live)
    run(drafts_stream.start(spark, stream_table(spark, live, "draft_events", 1), work))
    expected = drafts.draft_states(Shop(spark, sf_dir).draft_events)
    assert rows_of_spark(drafts_stream.current_states(spark, work)) == rows_of_spark(expected)


def test_sessions_stream_equals_batch(spark, sf_dir, scratch_dir):
    live, files = staged(sf_dir, scratch_dir, "draft_events", 4, ["received_at", "event_id"])
    work = os.path.join(scratch_dir, "work")
    release(files[:1], live)
    run(sessions_stream.start(spark, stream_table(spark, live, "draft_events", 1), work))
    release(files[1:], live)
    run(sessions_stream.start(spark, stream_table(spark, live, "draft_events", 1), work))
    shop = Shop(spark, sf_dir)
    expected = sessions.upsert_sessions(None, sessions.session_writes(shop.draft_events))
    assert rows_of_spark(sessions_stream.current_sessions(spark, work)) == rows_of_spark(expected)


def test_chat_streams_take_late_and_repeated_events(spark, scratch_dir):
    # chat events made up for the test: three users, the oldest event in the last file, then a
    # copy of user 1's first event two weeks on
    schema = "event_id long, user_id long, chat_id long, session_type string, event string, input string, received_at string"
    files = [[(1, 1, 7, "add_product", "start", None, "2026-03-20 10:00:00"),
              (2, 1, 8, "add_product", "next", "SKU-1", "2026-03-20 10:05:00")],
             [(3, 2, 7, "add_product", "start", None, "2026-04-02 10:00:00")],
             [(1, 1, 7, "add_product", "start", None, "2026-04-03 10:00:00")],
             [(4, 3, 7, "add_product", "start", None, "2026-01-01 10:00:00"),
              (5, 3, 7, "add_product", "cancel", None, "2026-01-01 10:01:00")]]
    live = os.path.join(scratch_dir, "live", "draft_events.parquet")
    types = {f.name: f.dataType for f in stream_table(spark, data_dir(), "draft_events").schema}
    for rows in files:
        df = spark.createDataFrame(rows, schema)
        df.select([F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t).alias(c)
                   for c, t in types.items()]).coalesce(1).write.mode("append").parquet(live)
        events = stream_table(spark, os.path.dirname(live), "draft_events")
        run(drafts_stream.start(spark, events, os.path.join(scratch_dir, "drafts")))
        run(sessions_stream.start(spark, events, os.path.join(scratch_dir, "sessions")))
    stored = spark.read.parquet(live)
    states = drafts_stream.current_states(spark, os.path.join(scratch_dir, "drafts"))
    assert rows_of_spark(states) == rows_of_spark(drafts.draft_states(stored))
    assert {r.user_id: r.fsm_state for r in states.collect()} == {1: "name", 2: "sku", 3: "cancelled"}
    still_open = drafts_stream.open_drafts(spark, os.path.join(scratch_dir, "drafts"))
    assert {r.user_id for r in still_open.collect()} == {1, 2}
    got = sessions_stream.current_sessions(spark, os.path.join(scratch_dir, "sessions"))
    assert rows_of_spark(got) == rows_of_spark(sessions.upsert_sessions(None, sessions.session_writes(stored)))


def test_onboarding_stream_equals_batch(spark, sf_dir, scratch_dir):
    live, files = staged(sf_dir, scratch_dir, "signup_events", 4, ["received_at", "delivery_id"])
    work = os.path.join(scratch_dir, "work")
    shop = Shop(spark, sf_dir)
    release(files[:2], live)
    run(onboarding_stream.start(spark, stream_table(spark, live, "signup_events", 1), shop.users, work))
    release(files[2:], live)
    run(onboarding_stream.start(spark, stream_table(spark, live, "signup_events", 1), shop.users, work))
    expected = users.onboard_users(shop.signup_events, shop.users)
    got = onboarding_stream.decisions(spark, work)
    a, b = rows_of_spark(got), rows_of_spark(expected)
    assert [x for x in a if x not in b] == [x for x in b if x not in a]
    snap = onboarding_stream.users_snapshot(spark, shop.users, work)
    assert snap.count() == shop.users.count() + expected.filter("outcome = 'created'").count()
