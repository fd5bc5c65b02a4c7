"""Comparing the shop's catalog with a second one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.ranking import first_by

#: Columns that are each catalog's own.
OWN_COLUMNS = ("id", "uuid", "created_at", "updated_at")


def _by_sku(table: DataFrame) -> DataFrame:
    """One row per sku, the one with the smallest id, its compared values in a struct."""
    compared = sorted(c for c in table.columns if c not in (*OWN_COLUMNS, "sku"))
    return (first_by(table, ["sku"], [F.col("id")], compared)
            .select("sku", F.struct(*compared).alias("values")))


def _differences(ours: DataFrame, theirs: DataFrame, entity_type: str) -> DataFrame:
    """(entity_type, sku, outcome, changed_columns) for every sku that isn't equal in both tables."""
    left, right = _by_sku(ours), _by_sku(theirs)
    names = left.schema["values"].dataType.fieldNames()
    both = left.select("sku", F.col("values").alias("_ours")).join(
        right.select("sku", F.col("values").alias("_theirs")), "sku", "full_outer")
    matched = F.col("_ours").isNotNull() & F.col("_theirs").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(matched & ~F.col(f"_ours.{c}").eqNullSafe(F.col(f"_theirs.{c}")), F.lit(c)) for c in names]))
    outcome = (F.when(F.col("_theirs").isNull(), F.lit("missing")).when(F.col("_ours").isNull(), F.lit("extra"))
               .otherwise(F.lit("changed")))
    return (both.select(F.lit(entity_type).alias("entity_type"), "sku", outcome.alias("outcome"),
                        changed.alias("changed_columns"))
            .where((F.col("outcome") != "changed") | (F.size("changed_columns") > 0)))


def _with_parent_sku(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variants whose ``product_id`` is replaced by the parent's sku, null if there is no such product."""
    parents = products.select(F.col("id").alias("product_id"), F.col("sku").alias("_parent"))
    return (variants.join(parents, "product_id", "left").drop("product_id")
            .withColumnRenamed("_parent", "product_id"))


def compare_catalogs(products: DataFrame, variants: DataFrame, other_products: DataFrame,
                     other_variants: DataFrame) -> DataFrame:
    """Products and variants that are missing from the other catalog, only there, or changed there.

    Rows match by sku; of a repeated sku the row with the smallest id counts.
    ``changed_columns`` names the columns that differ, in alphabetical order;
    null equals null only.  Ids are each catalog's own, so a variant's
    ``product_id`` differs if the skus of the two parents do.
    """
    return _differences(products, other_products, "product").unionByName(_differences(
        _with_parent_sku(variants, products), _with_parent_sku(other_variants, other_products), "product_variant"))
