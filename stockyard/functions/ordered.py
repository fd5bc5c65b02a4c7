"""Sequential per-key folds over sorted rows, with bounded memory.

Some rules are inherently sequential within a key (a workflow per user, slug
counters per family).  Rows are hash-partitioned on the key and sorted within
each partition by (key, order); a ``mapInPandas`` step then walks Arrow
batches in order and carries one key's running state across batch
boundaries.  Unlike ``applyInPandas`` no group is ever loaded whole, so a key
holding a third of all rows costs sorted spill, not memory, and per-key
overhead is one Python call per row rather than one DataFrame per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame


def sorted_by_key(df: DataFrame, keys: list[str], order: list[Column | str],
                  partitions: int | None = None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order)


def fold_batches(batches: Iterator[pd.DataFrame], key: str,
                 fold_rows: Callable[[object, object, pd.DataFrame, int, int], tuple[object, list[dict]]],
                 finish: Callable[[object, object], list[dict]], columns: list[str]
                 ) -> Iterator[pd.DataFrame]:
    """Drive a fold over key-sorted batches.

    ``fold_rows(key_value, state, batch, start, stop)`` folds rows
    ``start:stop`` of one key (state is None for a new key) and returns
    (state, emitted rows); ``finish(key_value, state)`` emits a key's final
    rows.  Batches are yielded as rows are emitted.
    """
    cur_key, state = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        out: list[dict] = []
        keys = pdf[key].to_numpy()
        bounds = [0] + [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            k = keys[a]
            if cur_key is not None and k != cur_key:
                out.extend(finish(cur_key, state))
                state = None
            cur_key = k
            state, emitted = fold_rows(k, state, pdf, a, b)
            out.extend(emitted)
        if out:
            yield pd.DataFrame(out, columns=columns)
    if cur_key is not None:
        last = finish(cur_key, state)
        if last:
            yield pd.DataFrame(last, columns=columns)
