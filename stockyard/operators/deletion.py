"""Deleting rows along the references between tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """``child.column`` names a row of ``parent``; deleting that row deletes the child too, or is refused."""

    child: str
    column: str
    parent: str
    cascades: bool


REFERENCES = (
    Reference("image_entities", "image_id", "images", cascades=True),
    Reference("order_items", "order_id", "shop_orders", cascades=True),
    Reference("product_variants", "product_id", "products", cascades=True),
    Reference("order_items", "product_id", "products", cascades=False),
    Reference("order_items", "variant_id", "product_variants", cascades=False),
)


def _reached(tables: dict[str, DataFrame], table: str, rows: DataFrame, references: tuple[Reference, ...],
             above: tuple[str, ...] = ()) -> list[tuple[str, DataFrame]]:
    """``rows`` (root, id) of ``table`` and all rows that would go with them, by table."""
    if table in above:
        raise ValueError(f"cascading references form a cycle at {table}")
    out = [(table, rows)]
    for ref in references:
        if ref.parent == table and ref.cascades:
            children = tables[ref.child].select("id", F.col(ref.column).alias("_up")).join(
                rows.select("root", F.col("id").alias("_up")), "_up").select("root", "id")
            out += _reached(tables, ref.child, children, references, (*above, table))
    return out


def tables_reached(table: str, references: tuple[Reference, ...] = REFERENCES) -> list[str]:
    """``table`` and every table that a deletion there can take rows from."""
    below = [tables_reached(ref.child, references) for ref in references if ref.parent == table and ref.cascades]
    return list(dict.fromkeys([table, *sum(below, [])]))


def delete_rows(tables: dict[str, DataFrame], table: str, requested: DataFrame,
                references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """(table_name, id, outcome) of deleting the ``requested`` ids from ``table``.

    A requested row is ``blocked``, and stays with all that depends on it, if a
    reference that doesn't cascade names it or a row that would go with it.
    Otherwise it is ``deleted`` with every row below it.  Ids that are null,
    repeated or unknown change nothing.

    Children join their parents' ids only, and blocking columns are reduced to
    distinct values first, so a product in a tenth of all lines counts once.
    """
    wanted = requested.select(F.col(requested.columns[0]).alias("id")).distinct()
    roots = tables[table].select("id").join(wanted, "id", "left_semi").select(F.col("id").alias("root"), "id")
    reached = _reached(tables, table, roots, references)
    held = [rows.join(tables[ref.child].select(F.col(ref.column).alias("id")).distinct(), "id").select("root")
            for name, rows in reached for ref in references if ref.parent == name and not ref.cascades]
    if held:
        blocked = reduce(DataFrame.unionByName, held).distinct()
        reached = [(name, rows.join(blocked, "root", "left_anti")) for name, rows in reached]
    parts = [rows.select(F.lit(name).alias("table_name"), "id", F.lit("deleted").alias("outcome"))
             for name, rows in reached]
    if held:
        parts.append(blocked.select(F.lit(table).alias("table_name"), F.col("root").alias("id"),
                                    F.lit("blocked").alias("outcome")))
    return reduce(DataFrame.unionByName, parts).distinct()


def without_rows(table: DataFrame, name: str, removed: DataFrame) -> DataFrame:
    """``table`` without the ids that ``removed`` (table_name, id) lists for it."""
    return table.join(removed.where(F.col("table_name") == name).select("id"), "id", "left_anti")


def unused_images(images: DataFrame, links: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Ids of images that no existing product or variant uses; the link's type says which table its id is from."""
    entities = (products.select(F.lit("product").alias("entity_type"), F.col("id").alias("entity_id"))
                .unionByName(variants.select(F.lit("product_variant").alias("entity_type"),
                                             F.col("id").alias("entity_id"))))
    used = links.join(entities, ["entity_type", "entity_id"], "left_semi").select(F.col("image_id").alias("id"))
    return images.select("id").join(used, "id", "left_anti")


def stale_files(images: DataFrame, removed: DataFrame) -> DataFrame:
    """URLs of removed images that no remaining image has."""
    gone = images.join(removed.where(F.col("table_name") == "images").select("id"), "id", "left_semi")
    return gone.select("url").distinct().join(without_rows(images, "images", removed), "url", "left_anti")
