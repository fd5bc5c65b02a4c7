"""Session table maintained from arriving chat events.

The state store holds each session and one entry per applied event id, so a
redelivered event counts once however late it comes, and no event is dropped
for being old.  Each micro-batch appends the sessions it changed to a change
log; the highest version of a session is its row in the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from stockyard.functions.ranking import first_by
from stockyard.operators import sessions
from stockyard.streaming.keyed import start_change_log

CHANGE_SCHEMA = ("user_id long, session_type string, chat_id long, created_at timestamp, "
                 "updated_at timestamp, version long")


class SessionWrites(StatefulProcessor):
    """Upserts one session with the events of a micro-batch that are new."""

    def init(self, handle) -> None:
        # times in nanoseconds, as pandas counts them
        self.session = handle.getValueState(
            "session", "chat_id long, created long, updated long, event_id long, version long")
        self.applied = handle.getMapState("applied", "event_id long", "received long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows), ignore_index=True).sort_values(["received_at", "event_id"])
        new = []
        for event_id, chat_id, at in zip(events["event_id"].tolist(), events["chat_id"].tolist(),
                                         events["received_at"]):
            if not self.applied.containsKey((event_id,)):
                self.applied.updateValue((event_id,), (at.value,))
                new.append((at.value, event_id, chat_id))
        if not new:
            return
        (updated, event_id, chat_id), created, version = new[-1], new[0][0], 1
        if self.session.exists():
            old_chat, old_created, old_updated, old_event, old_version = self.session.get()
            created, version = min(created, old_created), old_version + 1
            if (old_updated, old_event) > (updated, event_id):
                updated, event_id, chat_id = old_updated, old_event, old_chat
        self.session.update((chat_id, created, updated, event_id, version))
        yield pd.DataFrame([{"user_id": key[0], "session_type": key[1], "chat_id": chat_id,
                             "created_at": pd.Timestamp(created), "updated_at": pd.Timestamp(updated),
                             "version": version}])

    def close(self) -> None:
        pass


def start(spark: SparkSession, events: DataFrame, work_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Upsert sessions from a stream of chat events; changes go under ``work_dir``."""
    changes = (events.select("event_id", "user_id", "session_type", "chat_id", "received_at")
               .groupBy("user_id", "session_type")
               .transformWithStateInPandas(SessionWrites(), CHANGE_SCHEMA, "Append", "None"))
    return start_change_log(changes, work_dir, available_now)


def current_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{work_dir}/changes")
    latest = first_by(changes, ["user_id", "session_type"], [F.col("version")],
                      ["chat_id", "created_at", "updated_at"], largest=True)
    return latest.withColumn("expires_at", F.col("updated_at") + F.make_dt_interval(
        hours=F.lit(sessions.LIFETIME_HOURS))).select(sessions.SESSION_COLUMNS)
