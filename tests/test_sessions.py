import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import drafts, sessions
from stockyard.operators.sql import load
from stockyard.sources.tables import Shop

T0 = dt.datetime(2025, 4, 1, 12, 0)


def events(spark, rows, user=7, session_type="add_product"):
    # Made-up chat updates: (event, input, minutes after T0[, event_id]).
    out = []
    for i, r in enumerate(rows):
        ev, inp, minutes = r[:3]
        eid = r[3] if len(r) > 3 else 1000 + i
        ts = T0 + dt.timedelta(minutes=minutes)
        out.append((eid, user, user, session_type, ev, inp, ts, i, 500 + i, None, ts))
    return spark.createDataFrame(out, schemas.DRAFT_EVENTS)


def state(spark, rows):
    got = drafts.draft_states(events(spark, rows)).collect()
    return got[0] if got else None


def test_happy_path(spark):
    r = state(spark, [("start", None, 0), ("next", " SKU-1 ", 1), ("next", "Tea", 2), ("next", "Food", 3),
                      ("next", "abc", 4), ("next", "12.345", 5), ("next", "7", 6), ("skip", None, 7),
                      ("next", "Spec A", 8), ("done", None, 9), ("next", "f1", 10), ("next", "f2", 11),
                      ("done", None, 12), ("confirm", None, 13)])
    assert r.fsm_state == "completed"
    assert (r.sku, r.name, r.category, r.price, r.stock, r.description) == ("SKU-1", "Tea", "Food", Decimal("12.35"), 7, None)
    assert r.specs == ["Spec A"] and r.image_file_ids == ["f1", "f2"]
    assert r.updated_at == T0 + dt.timedelta(minutes=13)
    assert r.expires_at == r.updated_at + dt.timedelta(hours=24)


def test_invalid_inputs_and_pause(spark):
    r = state(spark, [("start", None, 0), ("next", "  ", 1), ("next", "S", 2), ("pause", None, 3),
                      ("next", "ignored", 4), ("resume", None, 5), ("next", "Name", 6),
                      ("bogus", None, 7)])
    assert (r.fsm_state, r.sku, r.name) == ("category", "S", "Name")
    assert r.updated_at == T0 + dt.timedelta(minutes=6)


def test_expiry_and_restart(spark):
    r = state(spark, [("start", None, 0), ("next", "S", 1), ("next", "late", 60 * 24 + 1)])
    assert (r.fsm_state, r.sku) == ("name", "S")
    r = state(spark, [("start", None, 0), ("next", "S", 1), ("start", None, 60 * 24 + 1)])
    assert (r.fsm_state, r.sku) == ("sku", None)
    r = state(spark, [("start", None, 0), ("next", "S", 1), ("restart", None, 2)])
    assert (r.fsm_state, r.sku) == ("sku", None)


def test_images_capped_and_redelivery_once(spark):
    rows = [("start", None, 0), ("next", "S", 1), ("next", "N", 2), ("next", "C", 3), ("next", "1", 4),
            ("next", "1", 5), ("skip", None, 6), ("skip", None, 7)]
    rows += [("next", f"img{i}", 8 + i) for i in range(7)]
    rows += [("next", "img-dup", 20, 555), ("next", "img-dup", 21, 555)]
    r = state(spark, rows)
    assert r.fsm_state == "images" and r.image_file_ids == [f"img{i}" for i in range(5)]
    r = state(spark, [("start", None, 0), ("next", "S", 1), ("next", "N", 2), ("next", "C", 3),
                      ("next", "1", 4), ("next", "1", 5), ("skip", None, 6), ("next", "a", 7, 9),
                      ("next", "a", 8, 9)])
    assert r.specs == ["a"]


def test_terminal_then_start_again(spark):
    r = state(spark, [("start", None, 0), ("cancel", None, 1), ("next", "x", 2)])
    assert r.fsm_state == "cancelled"
    r = state(spark, [("start", None, 0), ("cancel", None, 1), ("start", None, 2)])
    assert r.fsm_state == "sku"


def test_no_change_gives_no_row(spark):
    assert state(spark, [("next", "x", 0), ("confirm", None, 1)]) is None
    assert drafts.draft_states(events(spark, [("start", None, 0)], session_type="edit_product")).count() == 0


def test_materialize(spark):
    rows = [("start", None, 0), ("next", "S", 1), ("next", "Tea", 2), ("next", "C", 3), ("next", "5", 4),
            ("next", "2", 5), ("next", "desc", 6), ("next", "s1", 7), ("next", "s2", 8), ("done", None, 9),
            ("next", "f1", 10), ("next", "f2", 11), ("done", None, 12), ("confirm", None, 13)]
    m = sessions.materialize_drafts(drafts.draft_states(events(spark, rows))).first()
    assert (m.sku, m.stock_count, m.short_desc) == ("S", 2, "desc")
    assert [tuple(s) for s in m.specs] == [("s1", "s1", 0), ("s2", "s2", 1)]
    assert [tuple(i) for i in m.images] == [("chatfile://f1", "Tea image 1", True, 0),
                                            ("chatfile://f2", "Tea image 2", False, 1)]


def test_active_delete(spark, sf_dir):
    shop = Shop(spark, sf_dir)
    s = sessions.upsert_sessions(None, sessions.session_writes(shop.draft_events))
    top = s.agg(F.max("expires_at")).first()[0]
    assert sessions.active_sessions(s, top).count() == 0
    assert sessions.active_sessions(s, top - dt.timedelta(seconds=1)).count() >= 1
    ended = sessions.ended_session_keys(drafts.draft_states(shop.draft_events))
    left = sessions.delete_sessions(s, ended)
    assert left.count() == s.count() - ended.count()


def test_draft_states_on_shop_tables(spark, sf_dir):
    df = drafts.draft_states(Shop(spark, sf_dir).draft_events)
    rows = df.collect()
    assert rows and len({r.user_id for r in rows}) == len(rows)
    assert {r.fsm_state for r in rows} <= {"init", "sku", "name", "category", "price", "stock",
                                           "description", "specs", "images", "confirm", "completed",
                                           "cancelled", "paused"}
