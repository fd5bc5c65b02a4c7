"""Onboarding on arriving webhook deliveries.

Per micro-batch: decode and label the deliveries, quarantine rejects, keep
each identity's first accepted delivery, skip identities already decided by
earlier batches, decide the rest against the users known so far (stored plus
created), and append decisions and new users.  Every output is keyed by
batch id, so a replayed batch writes the same rows and a user is never
created twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard import schemas
from stockyard.operators import users as users_ops
from stockyard.plans.onboarding import new_user_rows
from stockyard.streaming import batches

DECISIONS = T.StructType([
    T.StructField("auth_provider_id", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_id", T.LongType())])


def start(spark: SparkSession, events: DataFrame, users: DataFrame, work_dir: str,
          provider: str = "idp", available_now: bool = True) -> StreamingQuery:
    dec_dir, users_dir, quarantine_dir = (f"{work_dir}/decisions", f"{work_dir}/new_users",
                                          f"{work_dir}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = users_ops.decode_user_events(batch)
        batches.write_batch(users_ops.quarantined(decoded), quarantine_dir, batch_id)
        decided = batches.read_all(spark, dec_dir, DECISIONS, before=batch_id)
        created = batches.read_all(spark, users_dir, schemas.USERS, before=batch_id).drop("batch_id")
        known = users.select(*schemas.USERS.fieldNames()).unionByName(created)
        deciding = users_ops.deciding_events(decoded).join(
            decided.select("auth_provider_id"), "auth_provider_id", "left_anti")
        decisions = users_ops.onboard_decisions(deciding, known, provider)
        batches.write_batch(decisions, dec_dir, batch_id)
        fresh = batches.committed(spark, dec_dir)
        written = spark.read.schema(DECISIONS).parquet(fresh[batch_id])
        batches.write_batch(new_user_rows(written, known, provider), users_dir, batch_id)

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def decisions(spark: SparkSession, work_dir: str) -> DataFrame:
    return batches.read_all(spark, f"{work_dir}/decisions", DECISIONS).select(
        "auth_provider_id", "outcome", "name", "email", "event_time")


def users_snapshot(spark: SparkSession, users: DataFrame, work_dir: str) -> DataFrame:
    created = batches.read_all(spark, f"{work_dir}/new_users", schemas.USERS).drop("batch_id")
    return users.select(*schemas.USERS.fieldNames()).unionByName(created)
