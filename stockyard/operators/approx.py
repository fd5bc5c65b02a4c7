"""Approximate sales reports for very large order tables.

``hot_selling_approx`` keeps a weighted Misra-Gries summary per partition
(bounded to ``capacity`` counters however many products a partition sees),
so each task ships at most ``capacity`` rows instead of one partial sum per
distinct product.  Merged summaries underestimate each product's units by at
most N / (capacity + 1), N being the total units.  Negative quantities have a
summary of their own, filled in the same pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockyard.operators.catalog import qualifying_lines, sellable_products

DEFAULT_CAPACITY = 4000


#: ``returned`` marks the summary of negative quantities, kept as positive numbers.
SUMMARY = "product_id long, returned boolean, units long"


def _summaries(capacity: int):
    """Per task, the largest counters of sold and of returned units, at most ``capacity`` each."""
    def summarise(batches):
        import pandas as pd
        counts = {False: pd.Series(dtype="int64"), True: pd.Series(dtype="int64")}
        for pdf in batches:
            for returned in counts:
                part = pdf[(pdf["quantity"] < 0) == returned]
                total = counts[returned].add(part.groupby("product_id")["quantity"].sum().abs(), fill_value=0)
                if len(total) > capacity:
                    cut = total.nlargest(capacity + 1).iloc[-1]
                    total = total[total > cut] - cut
                counts[returned] = total
        for returned, total in counts.items():
            yield pd.DataFrame({"product_id": total.index.astype("int64"), "returned": returned,
                                "units": total.values.astype("int64")})
    return summarise


def summarise_units(lines: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Bounded counters of (product_id, quantity) lines, one set per task."""
    return lines.select("product_id", F.col("quantity").cast("long").alias("quantity")).mapInPandas(
        _summaries(capacity), SUMMARY)


def merge_summaries(summaries: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """One summary with at most ``capacity`` counters of each sign.

    Counters add up; then all lose the largest value that no longer fits.  The
    error stays below the summarised units divided by ``capacity``, however
    often summaries are merged.
    """
    added = summaries.groupBy("product_id", "returned").agg(F.sum("units").alias("units"))
    by_size = Window.partitionBy("returned").orderBy(F.desc("units"), "product_id")
    top = added.withColumn("_rank", F.row_number().over(by_size)).where(F.col("_rank") <= capacity + 1)
    cut = F.max(F.when(F.col("_rank") == capacity + 1, F.col("units"))).over(Window.partitionBy("returned"))
    return (top.withColumn("units", F.col("units") - F.coalesce(cut, F.lit(0))).where("units > 0")
            .select("product_id", "returned", "units"))


def estimates(summaries: DataFrame) -> DataFrame:
    """(product_id, units_estimate): sold less returned units."""
    signed = F.when(F.col("returned"), -F.col("units")).otherwise(F.col("units"))
    return summaries.groupBy("product_id").agg(F.sum(signed).cast("double").alias("units_estimate"))


def sellable_lines(items: DataFrame, orders: DataFrame, products: DataFrame, as_of, days: int = 30) -> DataFrame:
    """(product_id, quantity) of the qualifying lines whose product is for sale; ``items`` may be a stream."""
    sellable = sellable_products(products).select(F.col("id").alias("product_id"))
    return (qualifying_lines(items.select("order_id", "product_id", "quantity"), orders, as_of, days)
            .join(sellable, "product_id", "left_semi").select("product_id", "quantity"))


def units_estimates(items: DataFrame, orders: DataFrame, products: DataFrame, as_of, days: int = 30,
                    capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """(product_id, units_estimate) for sellable products with qualifying sales."""
    return estimates(summarise_units(sellable_lines(items, orders, products, as_of, days), capacity))


def top_estimates(estimated: DataFrame, products: DataFrame, k: int = 6) -> DataFrame:
    """(position, id, units_estimate) of the ``k`` sellable products with the most units; unsold ones fill up."""
    ranked = (sellable_products(products).select("id")
              .join(estimated.withColumnRenamed("product_id", "id"), "id", "left")
              .select("id", F.coalesce("units_estimate", F.lit(0.0)).alias("units_estimate")))
    order = [F.desc("units_estimate"), F.asc("id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "id", "units_estimate")


def hot_selling_approx(items: DataFrame, orders: DataFrame, products: DataFrame, as_of,
                       days: int = 30, k: int = 6, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Top ``k`` sellable products by estimated units; unsold sellable products fill the rest."""
    return top_estimates(units_estimates(items, orders, products, as_of, days, capacity), products, k)


def distinct_buyers_approx(items: DataFrame, orders: DataFrame, as_of, days: int = 30,
                           rsd: float = 0.01) -> DataFrame:
    """(product_id, buyers_estimate): HyperLogLog count of distinct order emails per product.

    ``rsd`` is the largest standard error.  A sketch grows with its buyers up to
    a fixed size, so the many products with few buyers take few bytes.
    """
    log_registers = math.ceil(2 * math.log2(1.04 / rsd))
    lines = qualifying_lines(items.select("order_id", "product_id"), orders, as_of, days, ["email"])
    buyer = F.when(F.col("email").isNotNull(), F.xxhash64("email"))
    return lines.select("product_id", buyer.alias("buyer")).groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer", log_registers)).cast("double").alias("buyers_estimate"))
