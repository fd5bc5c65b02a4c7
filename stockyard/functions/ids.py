"""Deterministic identifiers for new rows.

New ids are derived from SHA-256 of a salt, the table and the natural key, so
a retried task or a rerun of the job produces the same ids.  Hash collisions
are resolved exactly: colliding keys move to the next attempt number until
every id is unique among the new rows and against the ids already stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_SALT = "stockyard-ids-v1"

# URL-safe alphabet of public ids: A-Z, a-z, 0-9, '-' and '_' (base64url).


def _digest(parts: list[Column], attempt: Column, salt: str) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(salt), *[p.cast("string") for p in parts],
                              attempt.cast("string")), 256)


def public_id(parts: list[Column], length: int, attempt: Column | None = None,
              salt: str = DEFAULT_SALT) -> Column:
    """A ``length``-character base64url id (at most 43 characters)."""
    attempt = F.lit(0) if attempt is None else attempt
    b64 = F.base64(F.unhex(_digest(parts, attempt, salt)))
    return F.substring(F.translate(b64, "+/", "-_"), 1, length)


def hex_id(parts: list[Column], length: int = 12, attempt: Column | None = None,
           salt: str = DEFAULT_SALT) -> Column:
    """A ``length``-character lower-case hex id."""
    attempt = F.lit(0) if attempt is None else attempt
    return F.substring(_digest(parts, attempt, salt), 1, length)


def row_id(parts: list[Column], attempt: Column | None = None,
           salt: str = DEFAULT_SALT) -> Column:
    """A positive 60-bit bigint id."""
    attempt = F.lit(0) if attempt is None else attempt
    return F.conv(F.substring(_digest(parts, attempt, salt), 1, 15), 16, 10).cast("long")


def assign_unique(rows: DataFrame, key_cols: list[str], out_col: str,
                  make: Callable[[list[Column], Column], Column],
                  taken: DataFrame | None = None, scope_cols: list[str] | None = None,
                  max_rounds: int = 16) -> DataFrame:
    """Add ``out_col`` = ``make(keys, attempt)``, unique within ``scope_cols``.

    ``rows`` must hold each key once.  ``taken`` is a DataFrame of values
    already in use (the scope columns, then the value column last).  A
    collision is resolved by keeping the value for the smallest key and moving
    the others to the next attempt, so the outcome depends only on the inputs.
    """
    return assign_unique_many(rows, key_cols, [(out_col, make, taken)], scope_cols, max_rounds)


def assign_unique_many(rows: DataFrame, key_cols: list[str],
                       outputs: list[tuple[str, Callable[[list[Column], Column], Column],
                                           DataFrame | None]],
                       scope_cols: list[str] | None = None, max_rounds: int = 16) -> DataFrame:
    """Like :func:`assign_unique` for several id columns sharing one attempt counter.

    Each round is one small job: duplicates among the new values (a window per
    value, which no real key can skew) and clashes with stored values (an
    inner join whose small side, the new rows, Spark may broadcast, so the
    stored table is scanned but not shuffled).
    """
    scope = scope_cols or []
    keys = [F.col(k) for k in key_cols]

    def with_values(df: DataFrame) -> DataFrame:
        for out_col, make, _ in outputs:
            df = df.withColumn(out_col, make(keys, F.col("_attempt")))
        return df

    cur = with_values(rows.withColumn("_attempt", F.lit(0)))
    order = [F.col(k).asc() for k in key_cols]
    for _ in range(max_rounds):
        bad_parts = []
        for out_col, _, taken in outputs:
            ranked = cur.select(*key_cols, *scope, out_col).withColumn(
                "_dup_rank", F.row_number().over(Window.partitionBy(*scope, out_col).orderBy(*order)))
            bad_parts.append(ranked.filter(F.col("_dup_rank") > 1).select(*key_cols))
            if taken is not None:
                stored = taken.select(*scope, F.col(taken.columns[-1]).alias(out_col))
                bad_parts.append(stored.join(cur.select(*key_cols, *scope, out_col),
                                             [*scope, out_col], "inner").select(*key_cols))
        bad = bad_parts[0]
        for part in bad_parts[1:]:
            bad = bad.unionByName(part)
        bad = bad.distinct().cache()
        if bad.isEmpty():
            bad.unpersist()
            return cur.drop("_attempt")
        flagged = cur.join(bad.withColumn("_bump", F.lit(True)), key_cols, "left")
        bumped = flagged.withColumn(
            "_attempt", F.when(F.col("_bump"), F.col("_attempt") + 1).otherwise(F.col("_attempt")))
        cur = with_values(bumped.drop("_bump", *[o for o, _, _ in outputs])).checkpoint(eager=True)
        bad.unpersist()
    raise RuntimeError(f"could not make {[o for o, _, _ in outputs]} unique in {max_rounds} rounds")
