"""Units sold kept current from two arriving streams: orders and order lines.

The state holds, per order, whether it counts and the lines that came before
it.  When the order arrives, its waiting lines are counted or dropped at once;
later lines are settled as they come.  So only lines of unknown orders wait.
Orders are dealt into buckets with one state each, so that a task settles all
lines of a bucket at once, not order by order.
Each micro-batch appends what it adds per product, under its batch id: a batch
that runs again after a failure counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from stockyard.operators.catalog import sold_since
from stockyard.streaming import batches
from stockyard.streaming.keyed import start_with_map_state

TOTALS = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("units", T.LongType())])
#: Buckets of orders; fixed, as running jobs keep their state by bucket.
BUCKETS = 4096
_LINE = ["order_id", "product_id", "units"]


class LinesOfOrders(StatefulProcessor):
    """Passes on the lines of a bucket of orders once their order is known to count."""

    def init(self, handle) -> None:
        # the ids of all known orders as 64-bit integers, and a byte each that tells whether it counts
        self.orders = handle.getValueState("orders", "ids binary, counts binary")
        self.waiting = handle.getListState("waiting", "order_id long, product_id long, units long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        is_order = batch["is_order"].to_numpy(bool)
        lines = batch.loc[~is_order, _LINE].astype("int64")
        ids, counts = self.orders.get() or (b"", b"")
        ids, counts = np.frombuffer(ids, np.int64), np.frombuffer(counts, bool)
        if is_order.any():
            ids = np.concatenate([batch.loc[is_order, "order_id"].to_numpy(np.int64), ids])
            counts = np.concatenate([batch.loc[is_order, "counts"].to_numpy(bool), counts])
            ids, first = np.unique(ids, return_index=True)  # sorted; the latest word on an order holds
            counts = counts[first]
            self.orders.update((ids.tobytes(), counts.tobytes()))
            if self.waiting.exists():
                lines = pd.concat([pd.DataFrame(list(self.waiting.get()), columns=_LINE), lines])
                self.waiting.clear()
        place = np.searchsorted(ids, lines["order_id"])
        known = np.append(ids, 0)[place] == lines["order_id"]
        known &= place < len(ids)
        if not known.all():
            self.waiting.appendList(list(lines[~known].itertuples(index=False, name=None)))
        settled = lines[known & np.append(counts, False)[place]]
        if len(settled):
            yield settled.groupby("product_id", as_index=False)["units"].sum()

    def close(self) -> None:
        pass


def start(spark: SparkSession, orders: DataFrame, items: DataFrame, as_of, work_dir: str,
          days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Start the job on streaming ``orders`` and ``items``; changes go under ``work_dir``."""
    none = F.lit(0).cast("long")
    known = orders.where("id is not null").select(
        F.lit(True).alias("is_order"), F.col("id").alias("order_id"),
        F.coalesce(sold_since(as_of, days), F.lit(False)).alias("counts"),
        none.alias("product_id"), none.alias("units"))
    lines = items.where("order_id is not null").select(
        F.lit(False).alias("is_order"), "order_id", F.lit(False).alias("counts"), "product_id",
        F.col("quantity").cast("long").alias("units"))
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).alias("bucket")
    settled = known.unionByName(lines).select(bucket, "*").groupBy("bucket").transformWithStateInPandas(
        LinesOfOrders(), TOTALS, "Append", "None")

    def add(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch.groupBy("product_id").agg(F.sum("units").alias("units")),
                            f"{work_dir}/changes", batch_id)

    return start_with_map_state(settled.writeStream.foreachBatch(add), spark, work_dir, available_now)


def current_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Units per product over all committed batches."""
    return (batches.read_all(spark, f"{work_dir}/changes", TOTALS)
            .groupBy("product_id").agg(F.sum("units").alias("units")))
