"""Approximate best sellers kept current from arriving order lines.

The state is one bounded summary of units per product.  Each micro-batch adds
its lines to the summary of the batch before and writes the result and the new
ranking under its batch id, so a batch that runs again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators import approx
from stockyard.streaming import batches

SUMMARY = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("returned", T.BooleanType()),
                        T.StructField("units", T.LongType())])
RANKING = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("id", T.LongType()),
                        T.StructField("units_estimate", T.DoubleType())])


def start(spark: SparkSession, items: DataFrame, orders: DataFrame, products: DataFrame, as_of, work_dir: str,
          days: int = 30, k: int = 6, capacity: int = approx.DEFAULT_CAPACITY,
          available_now: bool = True) -> StreamingQuery:
    """Start the job on streaming ``items``; ``orders`` and ``products`` are tables."""
    summary_dir, ranking_dir = f"{work_dir}/summary", f"{work_dir}/ranking"

    def update(batch: DataFrame, batch_id: int) -> None:
        added = approx.summarise_units(approx.sellable_lines(batch, orders, products, as_of, days), capacity)
        before = batches.read_latest(spark, summary_dir, SUMMARY, before=batch_id)
        batches.write_batch(approx.merge_summaries(added if before is None else added.unionByName(before), capacity),
                            summary_dir, batch_id)
        summary = batches.read_latest(spark, summary_dir, SUMMARY, before=batch_id + 1)
        batches.write_batch(approx.top_estimates(approx.estimates(summary), products, k), ranking_dir, batch_id)

    writer = items.writeStream.foreachBatch(update).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_ranking(spark: SparkSession, work_dir: str) -> DataFrame:
    latest = batches.read_latest(spark, f"{work_dir}/ranking", RANKING)
    return latest if latest is not None else spark.createDataFrame([], RANKING)
