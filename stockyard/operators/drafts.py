"""The add-product draft workflow: a per-user fold of chat events into a draft.

The transition rules are small pure-Python functions shared by the batch job
(a sorted per-user fold, see ``functions.ordered``) and the stream
(``applyInPandasWithState``).  Spark does the partitioning, ordering and state
handling; Python only steps through one user's events.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.ordered import fold_batches, sorted_by_key
from stockyard.functions.ranking import first_by

SESSION_TYPE = "add_product"
LIFETIME = dt.timedelta(hours=24)
MAX_IMAGES = 5

# Workflow transitions.
NEXT = {"sku": "name", "name": "category", "category": "price", "price": "stock",
        "stock": "description", "description": "specs"}
SKIP = {"description": "specs", "specs": "images", "images": "confirm"}
DONE = {"specs": "images", "images": "confirm"}
TERMINAL = {"completed", "cancelled"}

# Same white-space set as the feed cleaner.
WS_CHARS = ("\t\n\x0b\x0c\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
            "\u2028\u2029\u202f\u205f\u3000\ufeff")
PRICE_RE = re.compile(r"[0-9]+(\.[0-9]+)?")
STOCK_RE = re.compile(r"[0-9]+")
MAX_PRICE = Decimal("99999999.99")
INT_MAX = 2147483647

DRAFT_FIELDS = ["fsm_state", "prev_state", "sku", "name", "category", "price", "stock",
                "description", "specs", "image_file_ids", "updated_at"]

OUTPUT_SCHEMA = ("user_id long, session_type string, fsm_state string, sku string, name string, "
                 "category string, price decimal(10,2), stock int, description string, "
                 "specs array<string>, image_file_ids array<string>, updated_at timestamp, "
                 "expires_at timestamp")


def fresh() -> dict:
    return {"fsm_state": "init", "prev_state": None, "sku": None, "name": None, "category": None,
            "price": None, "stock": None, "description": None, "specs": [], "image_file_ids": [],
            "updated_at": None}


def _price(text: str):
    if not PRICE_RE.fullmatch(text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if value <= MAX_PRICE else None


def _stock(text: str):
    if not STOCK_RE.fullmatch(text):
        return None
    value = int(text)
    return value if value <= INT_MAX else None


def step(draft: dict, event: str, raw_input, received_at) -> dict | None:
    """The draft after one event, or None when the event changes nothing.

    An event 24 hours or more after the last change meets a fresh ``init``
    draft, and so does ``start`` after a completed or cancelled one.  Other
    events leave an ended draft's contents: it can be paused and resumed.
    """
    cur = draft
    last = draft.get("updated_at")
    ended = event == "start" and draft["fsm_state"] in TERMINAL
    if ended or (last is not None and received_at - last >= LIFETIME):
        cur = fresh()
    state = cur["fsm_state"]
    new = dict(cur, specs=list(cur["specs"]), image_file_ids=list(cur["image_file_ids"]))
    text = None if raw_input is None else str(raw_input).strip(WS_CHARS)
    if event == "start":
        if state != "init":
            return None
        new["fsm_state"] = "sku"
    elif event == "next":
        if text is None:
            return None
        if state in ("sku", "name", "category"):
            if text == "":
                return None
            new[state] = text
        elif state == "price":
            value = _price(text)
            if value is None:
                return None
            new["price"] = value
        elif state == "stock":
            value = _stock(text)
            if value is None:
                return None
            new["stock"] = value
        elif state == "description":
            new["description"] = text
        elif state == "specs":
            new["specs"].append(text)
        elif state == "images":
            if len(new["image_file_ids"]) >= MAX_IMAGES:
                return None
            new["image_file_ids"].append(text)
        else:
            return None
        new["fsm_state"] = NEXT.get(state, state)
    elif event == "skip":
        if state not in SKIP:
            return None
        new["fsm_state"] = SKIP[state]
    elif event == "done":
        if state not in DONE:
            return None
        new["fsm_state"] = DONE[state]
    elif event in ("confirm", "reject"):
        if state != "confirm":
            return None
        new["fsm_state"] = "completed" if event == "confirm" else "cancelled"
    elif event == "cancel":
        new["fsm_state"] = "cancelled"
    elif event == "restart":
        new = fresh()
        new["fsm_state"] = "sku"
    elif event == "pause":
        if state != "paused":
            new["prev_state"] = state
        new["fsm_state"] = "paused"
    elif event == "resume":
        if state != "paused" or cur["prev_state"] is None:
            return None
        new["fsm_state"] = cur["prev_state"]
        new["prev_state"] = None
    else:
        return None
    new["updated_at"] = received_at
    return new


def fold(draft: dict | None, events: list, inputs: list, times: list) -> tuple[dict | None, bool]:
    """Apply events (already in arrival order) to a draft; returns (draft, changed)."""
    cur = draft or fresh()
    changed = False
    for ev, inp, ts in zip(events, inputs, times):
        nxt = step(cur, ev, inp, ts)
        if nxt is not None:
            cur, changed = nxt, True
    return cur, changed


def ordered_columns(pdf: pd.DataFrame) -> tuple[list, list, list, list]:
    """(event ids, events, inputs, times) of a group in (received_at, event_id) order."""
    import numpy as np
    ts = pdf["received_at"].to_numpy(dtype="datetime64[us]")
    eid = pdf["event_id"].to_numpy()
    order = np.lexsort((eid, ts))
    inputs = [None if v is None or (isinstance(v, float) and v != v) else v
              for v in pdf["input"].to_numpy(dtype=object)[order]]
    return (eid[order].tolist(), pdf["event"].to_numpy(dtype=object)[order].tolist(), inputs,
            ts[order].astype(object).tolist())


def draft_row(user_id: int, d: dict) -> dict:
    return {"user_id": user_id, "session_type": SESSION_TYPE, "fsm_state": d["fsm_state"],
            "sku": d["sku"], "name": d["name"], "category": d["category"], "price": d["price"],
            "stock": d["stock"], "description": d["description"], "specs": list(d["specs"]),
            "image_file_ids": list(d["image_file_ids"]), "updated_at": d["updated_at"],
            "expires_at": d["updated_at"] + LIFETIME}


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: its first arrival (received_at, then the row's own fields)."""
    cols = [c for c in events.columns if c != "event_id"]
    return first_by(events, ["event_id"], [F.col("received_at")], cols)


OUTPUT_COLUMNS = [c.split(" ")[0] for c in OUTPUT_SCHEMA.split(", ")]


def _fold_sorted(batches):
    """Fold key-sorted (user_id, received_at, event_id) batches into one row per changed user."""
    def fold_rows(user, state, pdf, a, b):
        draft, changed = state if state is not None else (fresh(), False)
        part = pdf.iloc[a:b]
        _, events, inputs, times = ordered_columns(part)
        draft, now_changed = fold(draft, events, inputs, times)
        return (draft, changed or now_changed), []

    def finish(user, state):
        draft, changed = state
        return [draft_row(int(user), draft)] if changed else []

    yield from fold_batches(batches, "user_id", fold_rows, finish, OUTPUT_COLUMNS)


def draft_states(events: DataFrame) -> DataFrame:
    """Current workflow state and draft per user with at least one applied change.

    'add_product' events only; a repeated event_id counts once (its first
    arrival); events apply in (received_at, event_id) order.
    """
    rows = first_arrivals(events.filter(F.col("session_type") == SESSION_TYPE)).select(
        "event_id", "user_id", "event", "input", "received_at")
    ordered = sorted_by_key(rows, ["user_id"], ["received_at", "event_id"])
    return ordered.mapInPandas(_fold_sorted, OUTPUT_SCHEMA)
