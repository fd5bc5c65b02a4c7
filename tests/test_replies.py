import datetime as dt

from stockyard import schemas
from stockyard.operators import drafts, sessions
from stockyard.plans import jobs

T0 = dt.datetime(2025, 5, 1, 9, 0)


def chat(spark, rows):
    # Made-up chat updates: (event_id, user, minutes, event, reply_to_message_id, message_id).
    out = [(eid, user, user, "add_product", ev, None, T0 + dt.timedelta(minutes=m), eid, msg, reply,
            T0 + dt.timedelta(minutes=m)) for eid, user, m, ev, reply, msg in rows]
    return spark.createDataFrame(out, schemas.DRAFT_EVENTS)


def prompts(spark, rows):
    # Made-up bot prompts: (prompt_id, user, chat, minutes, message_id).
    out = [(pid, user, chat_id, "add_product", msg, T0 + dt.timedelta(minutes=m)) for pid, user, chat_id, m, msg in rows]
    return spark.createDataFrame(out, schemas.BOT_PROMPTS)


def test_expected_prompt_is_the_latest_shown(spark):
    ev = chat(spark, [(1, 7, 0, "start", None, 100), (2, 7, 1, "next", 101, 102), (3, 7, 2, "next", 103, 104),
                      (4, 8, 0, "start", None, 200)])
    s = sessions.upsert_sessions(None, sessions.session_writes(ev))
    sent = prompts(spark, [(1, 7, 7, 0, 101), (2, 7, 7, 1, 103)])
    as_of = T0 + dt.timedelta(minutes=5)
    got = {r.user_id: r.expected_reply_message_id
           for r in sessions.set_expected_replies(s, sent, as_of).collect()}
    assert got == {7: 103, 8: None}


def test_an_unanswered_prompt_is_expected(spark, scratch_dir):
    chat(spark, [(1, 7, 0, "start", None, 100), (2, 7, 1, "next", 101, 102)]).write.parquet(
        f"{scratch_dir}/draft_events.parquet")
    prompts(spark, [(1, 7, 7, 0, 101), (2, 7, 7, 3, 103), (3, 7, 7, 3, 105), (4, 7, -9, 4, 107)]).write.parquet(
        f"{scratch_dir}/bot_prompts.parquet")
    got = jobs.set_expected_replies(spark, scratch_dir).collect()
    assert [(r.user_id, r.expected_reply_message_id, r.updated_at, r.expires_at) for r in got] == [
        (7, 105, T0 + dt.timedelta(minutes=3), T0 + dt.timedelta(hours=24, minutes=1))]


def test_only_replies_to_the_expected_prompt_of_a_live_session_match(spark):
    ev = chat(spark, [(1, 7, 0, "start", None, 100), (2, 7, 1, "next", 101, 102), (3, 7, 2, "next", 103, 104),
                      (4, 7, 3, "next", 101, 106)])
    s = sessions.upsert_sessions(None, sessions.session_writes(ev))
    as_of = T0 + dt.timedelta(minutes=5)
    sent = prompts(spark, [(1, 7, 7, 0, 101), (2, 7, 7, 1, 103)])
    expected = sessions.set_expected_replies(s, sent, as_of)
    kept = {r.event_id for r in sessions.match_replies(drafts.first_arrivals(ev), expected, as_of).collect()}
    assert kept == {3}
    late = T0 + dt.timedelta(hours=30)
    assert sessions.match_replies(drafts.first_arrivals(ev), expected, late).count() == 0


def test_routes(spark):
    ev = chat(spark, [(1, 7, 0, "start", None, 100), (2, 7, 1, "next", 101, 102), (3, 7, 2, "help", None, 104),
                      (4, 7, 3, "", None, 106)])
    got = {r.event_id: r.route for r in sessions.route_messages(ev).collect()}
    assert got == {1: "command", 2: "reply", 3: "unknown_command", 4: "ignored"}
