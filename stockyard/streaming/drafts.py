"""The draft workflow on arriving chat events, with per-user state.

The state store holds each user's draft and one entry per applied event id, so
a redelivered update counts once however late it comes.  Events apply when they
arrive; none is dropped for being old.  Every valid transition is appended to a
change log with a per-user version, and a user's highest version is the current
state.  A draft's 24 hours are measured between its events, as in the batch job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from stockyard.functions.ranking import first_by
from stockyard.operators import drafts
from stockyard.streaming.keyed import start_change_log

CHANGE_SCHEMA = drafts.OUTPUT_SCHEMA + ", version long"


def _pack(draft: dict) -> str:
    return json.dumps(draft, default=lambda v: v.isoformat() if isinstance(v, dt.datetime) else str(v))


def _unpack(text: str) -> dict:
    draft = json.loads(text)
    if draft["price"] is not None:
        draft["price"] = Decimal(draft["price"])
    if draft["updated_at"] is not None:
        draft["updated_at"] = dt.datetime.fromisoformat(draft["updated_at"])
    return draft


class DraftWorkflow(StatefulProcessor):
    """Steps one user's draft through the events of a micro-batch that are new."""

    def init(self, handle) -> None:
        self.draft = handle.getValueState("draft", "draft string, version long")
        self.applied = handle.getMapState("applied", "event_id long", "version long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.draft.get() if self.draft.exists() else None
        draft, version = (_unpack(stored[0]), stored[1]) if stored else (drafts.fresh(), 0)
        saved = []
        for event_id, *event in zip(*drafts.ordered_columns(pd.concat(list(rows), ignore_index=True))):
            if self.applied.containsKey((event_id,)):
                continue
            changed = drafts.step(draft, *event)
            if changed is not None:
                draft, version = changed, version + 1
                saved.append(drafts.draft_row(int(key[0]), draft) | {"version": version})
            self.applied.updateValue((event_id,), (version,))
        if saved:
            self.draft.update((_pack(draft), version))
            yield pd.DataFrame(saved)

    def close(self) -> None:
        pass


def start(spark: SparkSession, events: DataFrame, work_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Run the workflow on a stream of draft events; changes go under ``work_dir``."""
    changes = (events.filter(F.col("session_type") == drafts.SESSION_TYPE)
               .select("event_id", "user_id", "event", "input", "received_at")
               .groupBy("user_id").transformWithStateInPandas(DraftWorkflow(), CHANGE_SCHEMA, "Append", "None"))
    return start_change_log(changes, work_dir, available_now)


def current_states(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each user's latest saved state, ended drafts included."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{work_dir}/changes")
    payload = [c for c in changes.columns if c not in ("user_id", "version")]
    return first_by(changes, ["user_id"], [F.col("version")], payload, largest=True).select(drafts.OUTPUT_COLUMNS)


def open_drafts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The drafts still in work: a completed or cancelled one has ended its session."""
    return current_states(spark, work_dir).where(~F.col("fsm_state").isin(*drafts.TERMINAL))
