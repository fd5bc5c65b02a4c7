import datetime as dt
import json

from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import users
from stockyard.plans.onboarding import onboard_users_job, sync_users_job
from stockyard.sources.tables import Shop

T0 = dt.datetime(2025, 3, 1)


def body(uid="user_1", type_="user.created", first="John", last="Doe", emails=None, ts=1735897738271):
    # Made-up webhook payloads shaped like the identity provider's sign-up event.
    return json.dumps({"data": {"id": uid, "first_name": first, "last_name": last,
                                "email_addresses": emails if emails is not None else [],
                                "created_at": 1, "updated_at": 2},
                       "object": "event", "type": type_, "timestamp": ts})


def events(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.SIGNUP_EVENTS)


def em(addr, status="verified"):
    return {"id": "idn", "email_address": addr, "verification": {"status": status, "strategy": "x"}}


def test_validation_labels(spark):
    bodies = [body(), body(type_="user.updated"), body(uid=""), '{"data": {"id": "u"', "[1]",
              body().replace('"timestamp": 1735897738271', '"timestamp": "soon"'),
              body().replace('"timestamp": 1735897738271', '"timestamp": 1.5'),
              json.dumps({"type": "user.created", "data": {"id": "u9"}, "extra": {"k": [1, 2]}}),
              json.dumps({"type": "user.created", "data": {"id": "u10", "first_name": 5}}),
              json.dumps({"type": "user.created", "data": None})]
    got = {r.delivery_id: r for r in users.validate_user_events(users.decode_user_events(events(spark, bodies))).collect()}
    assert [got[i].reject_reason for i in range(1, 11)] == [
        None, "wrong_type", "missing_id", "undecodable", "undecodable", "undecodable", "undecodable",
        None, "undecodable", "missing_id"]
    assert got[1].user_ref == "user_1" and got[1].event_type == "user.created"
    assert got[4].event_type is None and got[4].user_ref is None


def test_names_emails_times(spark):
    bodies = [body(first="John", last="Doe", emails=[em("a@x", "unverified"), em("b@x")]),
              body(first="", last="Doe", emails=[em("c@x", "unverified")]),
              body(first="John", last="", emails=None),
              body(first=None, last=None),
              json.dumps({"type": "user.created", "data": {"id": "q", "first_name": "Jane"}})]
    dec = users.decode_user_events(events(spark, bodies))
    names = {r.delivery_id: r.display_name for r in users.user_display_names(dec).collect()}
    assert names == {1: "John Doe", 2: "Doe", 3: "John ", 4: "User", 5: "Jane"}
    mails = {r.delivery_id: r.primary_email for r in users.user_primary_emails(dec).collect()}
    assert mails == {1: "b@x", 2: "c@x", 3: None, 4: None, 5: None}
    times = {r.delivery_id: r for r in users.user_event_times(dec).collect()}
    assert times[1].event_time == dt.datetime(2025, 1, 3, 9, 48, 58, 271000)
    assert times[5].event_time == dt.datetime(1970, 1, 1) and times[5].user_created_at == dt.datetime(1970, 1, 1)


def test_onboarding_rules(spark, scratch_dir):
    stored = spark.createDataFrame(
        [(1, "Old", "old@x", None, "idp", "user_old", T0, T0),
         (2, "Gone", "gone@x", T0, "idp", "user_gone", T0, T0)], schemas.USERS)
    bodies = [body(uid="user_new", emails=[em("n@x")]),
              body(uid="user_new", first="Later", emails=[em("other@x")]),
              body(uid="user_gone", emails=[em("z@x")]),
              body(uid="user_dup", emails=[em("old@x")]),
              body(uid="user_a", emails=[em("same@x")]),
              body(uid="user_b", emails=[em("same@x")]),
              body(uid="user_bad", type_="user.deleted")]
    out = onboard_users_job(spark, events(spark, bodies), stored, f"{scratch_dir}/o")
    got = {r.auth_provider_id: r for r in out["decisions"].collect()}
    assert (got["user_new"].outcome, got["user_new"].name, got["user_new"].email) == ("created", "John Doe", "n@x")
    assert got["user_gone"].outcome == "existing" and got["user_gone"].name is None
    assert got["user_dup"].outcome == "email_taken"
    assert got["user_a"].outcome == "created" and got["user_b"].outcome == "email_taken"
    assert "user_bad" not in got
    assert out["users"].count() == 4
    assert {r.reject_reason for r in out["quarantine"].collect()} == {"wrong_type"}
    again = onboard_users_job(spark, events(spark, bodies), out["users"], f"{scratch_dir}/o2")
    assert again["users"].count() == 4
    assert {r.outcome for r in again["decisions"].collect()} == {"existing", "email_taken"}


def test_onboarding_on_shop_tables(spark, sf_dir):
    shop = Shop(spark, sf_dir)
    df = users.onboard_users(shop.signup_events, shop.users)
    assert df.count() == df.select("auth_provider_id").distinct().count() > 0
    created = df.filter(F.col("outcome") == "created").filter(F.col("email").isNotNull())
    assert created.count() == created.select("email").distinct().count()


def test_sync_follows_late_and_repeated_deliveries(spark, scratch_dir):
    stored = spark.createDataFrame(
        [(1, "Old", "old@x", None, "idp", "user_old", T0, T0), (2, "Kept", "kept@x", None, None, None, T0, T0),
         (3, "Left", "left@x", None, "idp", "user_left", T0, T0)], schemas.USERS)
    bodies = [body(uid="user_new", type_="user.updated", first="Second", emails=[em("n@x")], ts=2000),
              body(uid="user_new", first="First", emails=[em("m@x")], ts=1000),
              body(uid="user_left", type_="user.deleted", ts=5000), body(uid="user_left", ts=9000),
              body(uid="user_never", type_="user.deleted"),
              body(uid="user_old", type_="user.updated", first="Renamed", emails=[em("kept@x")], ts=3000),
              body(uid="user_late", emails=[em("n@x")], ts=4000), body(uid="user_late", type_="session.created")]
    out = sync_users_job(spark, events(spark, bodies), stored, f"{scratch_dir}/o")
    got = {r.auth_provider_id: (r.outcome, r.name, r.email) for r in out["decisions"].collect()}
    assert got == {"user_new": ("created", "Second Doe", "n@x"), "user_left": ("deleted", "Left", "left@x"),
                   "user_old": ("updated", "Renamed Doe", None), "user_late": ("created", "John Doe", None)}
    assert {tuple(r) for r in out["withheld"].collect()} == {("user_old", "kept@x"), ("user_late", "n@x")}
    assert out["quarantine"].count() == 1
    again = sync_users_job(spark, events(spark, bodies), out["users"], f"{scratch_dir}/o2")
    assert out["users"].count() == 5
    assert again["users"].exceptAll(out["users"]).isEmpty() and out["users"].exceptAll(again["users"]).isEmpty()
