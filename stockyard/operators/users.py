"""Sign-up webhook deliveries: validation, derived user fields and onboarding.

Bodies are decoded once to VARIANT and type-checked natively (see
``functions.json.signup_envelope``); undecodable text is kept, labelled, and
quarantined rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.components import connected_components
from stockyard.functions.json import once, signup_envelope, with_json_value
from stockyard.functions.ranking import first_by
from stockyard.operators.integrity import EMAIL_PATTERN

USER_CREATED = "user.created"
USER_DELETED = "user.deleted"
#: Deliveries that a full sync of the users follows.
SYNCED_TYPES = (USER_CREATED, "user.updated", USER_DELETED)


def decode_user_events(events: DataFrame) -> DataFrame:
    """Add ``env`` (typed envelope, null when the body does not decode) to each delivery."""
    return once(with_json_value(events, "body", "_body_v"), "env", signup_envelope("_body_v")).drop("_body_v")


def reject_reason(types: tuple[str, ...] = (USER_CREATED,)) -> Column:
    """The first test that a decoded delivery fails; null if it is accepted."""
    env = F.col("env")
    return (F.when(env.isNull(), F.lit("undecodable"))
            .when(env["type"].isNull() | ~env["type"].isin(*types), F.lit("wrong_type"))
            .when(env["data"]["id"].isNull() | (env["data"]["id"] == ""), F.lit("missing_id")))


def quarantined(decoded: DataFrame, types: tuple[str, ...] = (USER_CREATED,)) -> DataFrame:
    """Rejected deliveries with their reason and body."""
    return decoded.withColumn("reject_reason", reject_reason(types)).where(F.col("reject_reason").isNotNull()).select(
        "delivery_id", "received_at", "reject_reason", "body")


def validate_user_events(decoded: DataFrame) -> DataFrame:
    """(delivery_id, event_type, user_ref, reject_reason) by the first failing test."""
    env = F.col("env")
    return decoded.select("delivery_id", env["type"].alias("event_type"),
                          env["data"]["id"].alias("user_ref"), reject_reason().alias("reject_reason"))


def primary_email_expr():
    emails = F.col("env.data.email_addresses")
    verified = F.filter(emails, lambda e: e["verification"]["status"] == "verified")
    return F.coalesce(F.get(verified, 0)["email_address"],
                      F.when(F.get(verified, 0).isNull(), F.get(emails, 0)["email_address"]))


def display_name_expr():
    first = F.coalesce(F.col("env.data.first_name"), F.lit(""))
    last = F.col("env.data.last_name")
    sep = F.when((first != "") & last.isNotNull(), F.lit(" ")).otherwise(F.lit(""))
    name = F.concat(first, sep, F.coalesce(last, F.lit("")))
    return F.when(name == "", F.lit("User")).otherwise(name)


def _millis(col):
    return F.timestamp_millis(F.coalesce(col, F.lit(0).cast("long")))


def user_primary_emails(decoded: DataFrame) -> DataFrame:
    """First verified address, else the first address, else null (as stored)."""
    return decoded.filter(F.col("env").isNotNull()).select(
        "delivery_id", primary_email_expr().alias("primary_email"))


def user_display_names(decoded: DataFrame) -> DataFrame:
    """First name, a space only if first is non-empty and last non-null, then last; else 'User'."""
    return decoded.filter(F.col("env").isNotNull()).select(
        "delivery_id", display_name_expr().alias("display_name"))


def user_event_times(decoded: DataFrame) -> DataFrame:
    """Epoch-millisecond fields as timestamps (absent or null counts as 0)."""
    return decoded.filter(F.col("env").isNotNull()).select(
        "delivery_id", _millis(F.col("env.timestamp")).alias("event_time"),
        _millis(F.col("env.data.created_at")).alias("user_created_at"),
        _millis(F.col("env.data.updated_at")).alias("user_updated_at"))


def deciding_events(decoded: DataFrame) -> DataFrame:
    """The first accepted delivery per identity in arrival order (received_at, delivery_id).

    Expressed as a min over a struct, so an identity redelivered a million
    times is reduced on the map side.
    """
    cand = decoded.where(reject_reason().isNull()).select(
        F.col("env.data.id").alias("auth_provider_id"), "received_at", "delivery_id",
        display_name_expr().alias("name"), primary_email_expr().alias("email"),
        _millis(F.col("env.timestamp")).alias("event_time"))
    return first_by(cand, ["auth_provider_id"], [F.col("received_at"), F.col("delivery_id")],
                    ["received_at", "delivery_id", "name", "email", "event_time"])


def onboard_decisions(deciding: DataFrame, users: DataFrame, provider: str = "idp") -> DataFrame:
    """Outcome per identity: 'existing', 'email_taken' or 'created'.

    An identity already linked to a user (soft-deleted included) is
    'existing'.  Among the rest, an email held by a stored user, or by a user
    created from an earlier-arriving deciding event, is taken: per email only
    the earliest remaining identity creates a user.
    """
    linked = (users.filter(F.col("auth_provider") == provider)
              .select("auth_provider_id").filter(F.col("auth_provider_id").isNotNull()).distinct())
    marks = linked.withColumn("_existing", F.lit(True))
    d = deciding.join(marks, "auth_provider_id", "left")
    existing = F.col("_existing").isNotNull()
    stored_emails = (users.select("email").filter(F.col("email").isNotNull()).distinct()
                     .withColumn("_stored", F.lit(True)))
    # rows without an email never clash; they stay out of the joins on it
    nameless = d.filter(~existing & F.col("email").isNull())
    fresh = d.filter(~existing & F.col("email").isNotNull()).join(stored_emails, "email", "left")
    firsts = (fresh.filter(F.col("_stored").isNull())
              .groupBy("email").agg(F.min(F.struct("received_at", "delivery_id")).alias("_first")))
    fresh = fresh.join(firsts, "email", "left")
    is_first = (F.col("_first.received_at") == F.col("received_at")) & (
        F.col("_first.delivery_id") == F.col("delivery_id"))
    outcome = (F.when(F.col("_stored").isNotNull(), F.lit("email_taken"))
               .when(is_first, F.lit("created")).otherwise(F.lit("email_taken")))
    created_or_taken = fresh.select(
        "auth_provider_id", outcome.alias("outcome"), "name", "email", "event_time",
        "received_at", "delivery_id")
    existing_rows = d.filter(existing).select(
        "auth_provider_id", F.lit("existing").alias("outcome"), "name", "email", "event_time",
        "received_at", "delivery_id")
    both = created_or_taken.unionByName(existing_rows).unionByName(nameless.select(
        "auth_provider_id", F.lit("created").alias("outcome"), "name", "email", "event_time",
        "received_at", "delivery_id"))
    created = F.col("outcome") == "created"
    return both.select(
        "auth_provider_id", "outcome",
        F.when(created, F.col("name")).alias("name"), F.when(created, F.col("email")).alias("email"),
        "event_time", "received_at", "delivery_id")


def onboard_users(events: DataFrame, users: DataFrame, provider: str = "idp") -> DataFrame:
    """(auth_provider_id, outcome, name, email, event_time) per identity with an accepted delivery."""
    decided = onboard_decisions(deciding_events(decode_user_events(events)), users, provider)
    return decided.select("auth_provider_id", "outcome", "name", "email", "event_time")


def _stored_identities(users: DataFrame, provider: str) -> DataFrame:
    """The user row of each identity of ``provider``; of several, the one with the smallest id."""
    linked = users.where((F.col("auth_provider") == provider) & F.col("auth_provider_id").isNotNull())
    return linked.groupBy("auth_provider_id").agg(
        F.min(F.struct("id", "name", "email", "deleted_at")).alias("stored"))


def sync_decisions(decoded: DataFrame, users: DataFrame, provider: str = "idp") -> DataFrame:
    """What all deliveries so far make of each identity, in whatever order they came.

    Returns ``auth_provider_id``, ``outcome`` (created, updated or deleted),
    ``name``, ``email``, ``deleted_at``, the stored row's ``id`` (null for new
    users), ``event_time`` of the deciding delivery, and ``withheld``, an email
    that the identity asked for but another user has.

    A deletion is final.  Otherwise the delivery with the latest event time
    decides.  An email belongs to a user that this sync leaves as it is, else
    to the identity whose deciding delivery is the earliest.  Each identity is
    reduced by map-side aggregates, so frequent redeliveries cost nothing.
    """
    order = ["event_time", "received_at", "delivery_id"]
    accepted = decoded.where(reject_reason(SYNCED_TYPES).isNull()).select(
        F.col("env.data.id").alias("auth_provider_id"), F.col("env.type").alias("type"),
        _millis(F.col("env.timestamp")).alias("event_time"), "received_at", "delivery_id",
        display_name_expr().alias("name"), primary_email_expr().alias("email"))
    latest = accepted.groupBy("auth_provider_id").agg(
        F.min(F.when(F.col("type") == USER_DELETED, F.col("event_time"))).alias("removed_at"),
        F.max(F.struct(*order, "name", "email")).alias("last"))
    known = latest.join(_stored_identities(users, provider), "auth_provider_id", "left")
    deleted_at = F.coalesce("stored.deleted_at", "removed_at")
    decided = known.where(deleted_at.isNull() | F.col("stored").isNotNull()).select(
        "auth_provider_id", F.col("stored.id").alias("id"), deleted_at.alias("deleted_at"), "last", "stored",
        F.when(deleted_at.isNotNull(), F.lit("deleted"))
        .when(F.col("stored").isNotNull(), F.lit("updated")).otherwise(F.lit("created")).alias("outcome"))

    gone = F.col("outcome") == "deleted"
    updated = decided.where("outcome = 'updated'").select("id")
    held = (users.where("email is not null").join(updated, "id", "left_anti")
            .select("email").distinct().withColumn("_held", F.lit(True)))
    place = F.struct(*[F.col(f"last.{c}") for c in order])
    asking = decided.where(~gone & F.col("last.email").isNotNull()).select("*", F.col("last.email").alias("email"))
    first = asking.groupBy("email").agg(F.min(place).alias("_first"))
    asking = asking.join(held, "email", "left").join(first, "email")
    wins = F.col("_held").isNull() & (F.col("_first") == place)
    columns = ["auth_provider_id", "outcome", "name", "email", "deleted_at", "id", "event_time", "withheld"]
    with_email = asking.withColumns({
        "withheld": F.when(~wins, F.col("email")), "email": F.when(wins, F.col("email"))})
    others = decided.where(gone | F.col("last.email").isNull()).withColumns({
        "withheld": F.lit(None).cast("string"), "email": F.when(gone, F.col("stored.email"))})
    return with_email.select(decided.columns + ["email", "withheld"]).unionByName(others).withColumns({
        "name": F.when(gone, F.col("stored.name")).otherwise(F.col("last.name")),
        "event_time": F.col("last.event_time")}).select(columns)


def verified_addresses(decoded: DataFrame) -> DataFrame:
    """``auth_provider_id`` and ``email`` for every verified email of an accepted delivery."""
    return (decoded.where(reject_reason().isNull())
            .select(F.col("env.data.id").alias("auth_provider_id"), F.explode("env.data.email_addresses").alias("e"))
            .where("e.verification.status = 'verified'").select("auth_provider_id", F.col("e.email_address").alias("email")))


def address(email: Column) -> Column:
    """The address an email stands for: no spaces at its ends, lower case; null if it is malformed."""
    plain = F.lower(F.trim(email))
    return F.when(plain.rlike(EMAIL_PATTERN), plain)


def link_customers(decoded: DataFrame, users: DataFrame, orders: DataFrame, provider: str = "idp") -> DataFrame:
    """``address``, ``customer`` and its number of ``orders`` for every known email address.

    Addresses that one sign-up identity has used belong to the same customer,
    also through a chain of identities; the customer is named by the smallest
    of them.  Unverified emails of sign-ups link nothing.
    """
    signed_up = verified_addresses(decoded).select("auth_provider_id", address(F.col("email")).alias("address"))
    accounts = users.select("auth_provider", "auth_provider_id", address(F.col("email")).alias("address"))
    ordered = (orders.select(address(F.col("email")).alias("address")).groupBy("address")
               .agg(F.count("*").alias("orders")))
    owned = signed_up.unionByName(accounts.where(
        (F.col("auth_provider") == provider) & F.col("auth_provider_id").isNotNull()).drop("auth_provider"))
    owned = owned.where("address is not null").distinct()
    centre = owned.groupBy("auth_provider_id").agg(F.min("address").alias("b"))
    edges = owned.join(centre, "auth_provider_id").select(F.col("address").alias("a"), "b").where("a <> b")
    groups = connected_components(edges).select(F.col("node").alias("address"), F.col("component").alias("customer"))
    known = (signed_up.select("address", F.lit(0).cast("long").alias("orders"))
             .unionByName(accounts.select("address", F.lit(0).cast("long").alias("orders")))
             .unionByName(ordered).where("address is not null").groupBy("address").agg(F.sum("orders").alias("orders")))
    return known.join(groups, "address", "left").select(
        "address", F.coalesce("customer", "address").alias("customer"), "orders")
