"""Chat sessions: per-(user, session type) rows with a 24-hour lifetime.

Every chat event is a session write.  Keeping the last write per key is a
``max`` over a (received_at, event_id, ...) struct, which Spark aggregates on
the map side, so one very chatty user never gathers in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.catalog import _ts
from stockyard.operators.drafts import SESSION_TYPE, first_arrivals

LIFETIME_HOURS = 24
SESSION_COLUMNS = ["user_id", "session_type", "chat_id", "created_at", "updated_at", "expires_at"]

# Workflow events a chat update can carry as a command.
KNOWN_COMMANDS = ["start", "next", "skip", "done", "confirm", "reject", "cancel", "restart",
                  "pause", "resume"]


def session_writes(events: DataFrame) -> DataFrame:
    """Aggregate writes per (user_id, session_type): last chat_id, first and last write time."""
    writes = first_arrivals(events.select("event_id", "user_id", "session_type", "chat_id", "received_at"))
    last = F.max(F.struct("received_at", "event_id", "chat_id"))
    return writes.groupBy("user_id", "session_type").agg(
        last["chat_id"].alias("chat_id"), F.min("received_at").alias("created_at"),
        F.max("received_at").alias("updated_at"))


def upsert_sessions(sessions: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Next session table: a written key takes the write's chat_id and times and a
    fresh 24-hour expiry; an existing key keeps its created_at."""
    w = writes.select("user_id", "session_type", F.col("chat_id").alias("_w_chat"),
                      F.col("created_at").alias("_w_created"), F.col("updated_at").alias("_w_updated"))
    if sessions is None:
        out = w.select("user_id", "session_type", F.col("_w_chat").alias("chat_id"),
                       F.col("_w_created").alias("created_at"), F.col("_w_updated").alias("updated_at"))
    else:
        j = sessions.join(w, ["user_id", "session_type"], "full_outer")
        hit = F.col("_w_updated").isNotNull() & (
            F.col("updated_at").isNull() | (F.col("_w_updated") >= F.col("updated_at")))
        out = j.select(
            "user_id", "session_type",
            F.when(hit, F.col("_w_chat")).otherwise(F.col("chat_id")).alias("chat_id"),
            F.coalesce(F.col("created_at"), F.col("_w_created")).alias("created_at"),
            F.when(hit, F.col("_w_updated")).otherwise(F.col("updated_at")).alias("updated_at"))
    return out.withColumn("expires_at", F.col("updated_at") + F.make_dt_interval(hours=F.lit(LIFETIME_HOURS))).select(*SESSION_COLUMNS)


def active_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions whose expiry is strictly after ``as_of``; expired rows are hidden, not removed."""
    return sessions.filter(F.col("expires_at") > _ts(as_of))


def delete_sessions(sessions: DataFrame, keys: DataFrame) -> DataFrame:
    """Sessions without the given (user_id, session_type) keys; unknown keys are no-ops."""
    return sessions.join(keys.select("user_id", "session_type").distinct(),
                         ["user_id", "session_type"], "left_anti")


def ended_session_keys(drafts: DataFrame) -> DataFrame:
    return drafts.filter(F.col("fsm_state").isin("completed", "cancelled")).select("user_id", "session_type")


def materialize_drafts(drafts: DataFrame, file_url_prefix: str = "chatfile://") -> DataFrame:
    """Completed drafts as new catalog products with ordered spec and image rows."""
    done = drafts.filter(F.col("fsm_state") == "completed")
    specs = F.transform("specs", lambda s, i: F.struct(
        s.alias("spec_name"), s.alias("spec_value"), i.alias("sort_order")))
    imgs = F.transform("image_file_ids", lambda f, i: F.struct(
        F.concat(F.lit(file_url_prefix), f).alias("url"),
        F.concat(F.col("name"), F.lit(" image "), (i + 1).cast("string")).alias("alt_text"),
        (i == 0).alias("is_primary"), i.alias("sort_order")))
    return done.select("user_id", "sku", "name", "category", "price", F.col("stock").alias("stock_count"),
                       F.col("description").alias("short_desc"),
                       F.coalesce(specs, F.array()).alias("specs"), F.coalesce(imgs, F.array()).alias("images"))


def route_messages(events: DataFrame, known_commands: list[str] | None = None) -> DataFrame:
    """Label each chat update: a reply to a bot prompt is 'reply'; otherwise a known
    workflow command is 'command', another command 'unknown_command', and an
    update with neither is 'ignored'.  Redelivered updates are labelled once."""
    known = known_commands or KNOWN_COMMANDS
    first = first_arrivals(events)
    kind = (F.when(F.col("reply_to_message_id").isNotNull(), F.lit("reply"))
            .when(F.col("event").isin(known), F.lit("command"))
            .when(F.col("event").isNotNull() & (F.col("event") != ""), F.lit("unknown_command"))
            .otherwise(F.lit("ignored")))
    return first.select("event_id", "user_id", "chat_id", "session_type", "message_id", "event",
                        "received_at", kind.alias("route"))


def set_expected_replies(sessions: DataFrame, prompts: DataFrame, as_of) -> DataFrame:
    """Per live session, the latest bot prompt sent to that user in that chat and
    session type: the message the next reply must answer, null if none was sent.

    Setting it counts as an update of the session but does not extend its lifetime.
    """
    latest = prompts.groupBy("user_id", "chat_id", "session_type").agg(
        F.max(F.struct("sent_at", "prompt_id", "message_id")).alias("_prompt"))
    return active_sessions(sessions, as_of).join(latest, ["user_id", "chat_id", "session_type"], "left").select(
        "user_id", "session_type", "chat_id", F.col("_prompt.message_id").alias("expected_reply_message_id"),
        F.greatest("updated_at", "_prompt.sent_at").alias("updated_at"), "expires_at")


def match_replies(replies: DataFrame, expected: DataFrame, as_of) -> DataFrame:
    """Replies that answer the expected prompt of the sender's live session."""
    live = active_sessions(expected, as_of).filter(F.col("expected_reply_message_id").isNotNull())
    keys = live.select("user_id", "chat_id", F.col("expected_reply_message_id").alias("reply_to_message_id"))
    return (replies.filter(F.col("reply_to_message_id").isNotNull())
            .join(keys, ["user_id", "chat_id", "reply_to_message_id"], "left_semi"))


def open_drafts(users: DataFrame, drafts: DataFrame, as_of) -> DataFrame:
    """The draft each of ``users`` (user_id) works on at ``as_of``: the live one, or a new empty one.

    A draft is live until it is completed or cancelled or its lifetime ends.
    Opening it changes nothing; a new draft lives for 24 hours.
    """
    t = _ts(as_of)
    live = drafts.where((F.col("expires_at") > t) & ~F.col("fsm_state").isin("completed", "cancelled"))
    kept = [f.name for f in live.schema.fields if f.name not in ("user_id", "session_type", "updated_at")]
    fresh = {"fsm_state": F.lit("init"), "specs": F.array().cast("array<string>"),
             "image_file_ids": F.array().cast("array<string>"),
             "expires_at": t + F.make_dt_interval(hours=F.lit(LIFETIME_HOURS))}
    is_new = F.col("session_type").isNull()
    return users.select("user_id").distinct().join(live, "user_id", "left").select(
        "user_id", is_new.alias("is_new"),
        *[F.when(is_new, fresh.get(c, F.lit(None))).otherwise(F.col(c)).alias(c) for c in kept])


def new_draft_writes(opened: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Session writes for the new drafts, in the chat where the user was last seen."""
    chats = sessions.where(F.col("session_type") == SESSION_TYPE).select("user_id", "session_type", "chat_id")
    return opened.where("is_new").select("user_id").join(chats, "user_id").withColumns(
        {"created_at": _ts(as_of), "updated_at": _ts(as_of)})
