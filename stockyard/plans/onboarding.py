"""Onboarding job: sign-up deliveries become user rows, once per identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions import ids
from stockyard.operators import users as users_ops
from stockyard.sources.sinks import write_table


def new_user_rows(decisions: DataFrame, users: DataFrame, provider: str = "idp") -> DataFrame:
    """Users table rows for 'created' decisions, with ids unique against stored ids."""
    created = decisions.filter(F.col("outcome") == "created")
    with_id = ids.assign_unique(
        created.select("auth_provider_id", "name", "email", "event_time"), ["auth_provider_id"], "id",
        lambda keys, attempt: ids.row_id([F.lit("users"), *keys], attempt), taken=users.select("id"))
    return with_id.select(
        "id", "name", "email", F.lit(None).cast("timestamp").alias("deleted_at"),
        F.lit(provider).alias("auth_provider"), "auth_provider_id",
        F.col("event_time").alias("created_at"), F.col("event_time").alias("updated_at"))


def onboard_users_job(spark: SparkSession, events: DataFrame, users: DataFrame, out_dir: str,
                      provider: str = "idp") -> dict[str, DataFrame]:
    """Write ``users.parquet`` (stored plus created users), ``signup_quarantine``
    (rejected deliveries with their reason and body) and ``onboard_decisions``.

    Running again on the same deliveries and the written users table adds no
    user: every identity is then 'existing'.
    """
    decoded = users_ops.decode_user_events(events)
    write_table(users_ops.quarantined(decoded), f"{out_dir}/signup_quarantine")
    decisions = users_ops.onboard_decisions(users_ops.deciding_events(decoded), users, provider)
    write_table(decisions, f"{out_dir}/onboard_decisions")
    decisions = spark.read.parquet(f"{out_dir}/onboard_decisions")
    nxt = users.select(*schemas.USERS.fieldNames()).unionByName(new_user_rows(decisions, users, provider))
    write_table(nxt, f"{out_dir}/users.parquet")
    return {"decisions": decisions.select("auth_provider_id", "outcome", "name", "email", "event_time"),
            "users": spark.read.schema(schemas.USERS).parquet(f"{out_dir}/users.parquet"),
            "quarantine": spark.read.parquet(f"{out_dir}/signup_quarantine")}


def sync_users_job(spark: SparkSession, events: DataFrame, users: DataFrame, out_dir: str,
                   provider: str = "idp") -> dict[str, DataFrame]:
    """Write the next ``users.parquet``, ``signup_quarantine``, ``sync_decisions`` and ``withheld_emails``.

    Running again on the same deliveries and the written users changes nothing:
    every value is derived from the deliveries, never from the time of the run.
    """
    decoded = users_ops.decode_user_events(events)
    write_table(users_ops.quarantined(decoded, users_ops.SYNCED_TYPES), f"{out_dir}/signup_quarantine")
    write_table(users_ops.sync_decisions(decoded, users, provider), f"{out_dir}/sync_decisions")
    decisions = spark.read.parquet(f"{out_dir}/sync_decisions")
    write_table(decisions.where("withheld is not null").select("auth_provider_id", F.col("withheld").alias("email")),
                f"{out_dir}/withheld_emails")
    changes = decisions.where("id is not null").select(
        "id", "outcome", *[F.col(c).alias(f"_{c}") for c in ("name", "email", "deleted_at", "event_time")])
    updated = F.coalesce(F.col("outcome") == "updated", F.lit(False))
    removed = F.coalesce(F.col("outcome") == "deleted", F.lit(False)) & F.col("deleted_at").isNull()
    known = users.join(changes, "id", "left").withColumns({
        "name": F.when(updated, F.col("_name")).otherwise(F.col("name")),
        "email": F.when(updated, F.col("_email")).otherwise(F.col("email")),
        "updated_at": F.when(updated, F.greatest("updated_at", "_event_time"))
        .when(removed, F.greatest("updated_at", "_deleted_at")).otherwise(F.col("updated_at")),
        "deleted_at": F.coalesce("deleted_at", "_deleted_at")}).select(*schemas.USERS.fieldNames())
    write_table(known.unionByName(new_user_rows(decisions, users, provider)), f"{out_dir}/users.parquet")
    return {"decisions": decisions.select("auth_provider_id", "outcome", "name", "email", "deleted_at"),
            "users": spark.read.schema(schemas.USERS).parquet(f"{out_dir}/users.parquet"),
            "quarantine": spark.read.parquet(f"{out_dir}/signup_quarantine"),
            "withheld": spark.read.parquet(f"{out_dir}/withheld_emails")}


def link_customers_job(spark: SparkSession, events: DataFrame, users: DataFrame, orders: DataFrame, out_dir: str,
                       provider: str = "idp") -> DataFrame:
    """Link addresses to customers, and write the customer of each order and user.

    ``customers`` has every address, ``order_customers`` and ``user_customers``
    have one row per order and user; theirs is null where the email is missing or malformed.
    """
    linked = users_ops.link_customers(users_ops.decode_user_events(events), users, orders, provider)
    write_table(linked, f"{out_dir}/customers")
    linked = spark.read.schema(linked.schema).parquet(f"{out_dir}/customers")
    for name, table in (("order_customers", orders), ("user_customers", users)):
        rows = table.select("id", users_ops.address(F.col("email")).alias("address"))
        found = rows.where("address is not null").join(linked.drop("orders"), "address", "left").select("id", "customer")
        missing = rows.where("address is null").select("id", F.lit(None).cast("string").alias("customer"))
        write_table(found.unionByName(missing), f"{out_dir}/{name}")
    return linked
