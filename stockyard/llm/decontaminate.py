"""Find benchmark texts inside documents by greedy string tiling."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import stored
from stockyard.llm.grams import word_grams

#: Broadcast the benchmark's seeds up to this many rows (about 24 bytes each).
BROADCAST_ROWS = 1_000_000


def tile(item_at: np.ndarray, doc_at: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common word runs, longest first: (start in item, start in document, words).

    The arguments are the places of equal ``k``-word hashes.  Neighbouring
    places with the same distance make one longer match.  The longest match
    that is still free is marked, and what it cuts from others goes back on the
    heap, until no free match of ``k`` words is left.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    a, d = item_at[order], doc_at[order]
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a) != 1) | (np.diff(d) != 1)
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(a))) + k - 1
    heap = [(-int(n), int(a[s]), int(d[s])) for s, n in zip(start, length)]
    heapq.heapify(heap)
    used_a, used_d = np.zeros(int(a.max()) + k, bool), np.zeros(int(d.max() - d.min()) + k, bool)
    low, tiles = int(d.min()), []
    while heap:
        n, i, j = heapq.heappop(heap)
        n = -n
        free = ~(used_a[i: i + n] | used_d[j - low: j - low + n])
        if free.all():
            used_a[i: i + n] = used_d[j - low: j - low + n] = True
            tiles.append((i, j, n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free.view(np.int8), [0]])))
        for s, e in zip(edges[::2], edges[1::2]):
            if e - s >= k:
                heapq.heappush(heap, (int(s - e), i + int(s), j + int(s)))
    return tiles


def _whole_items(docs: DataFrame, benchmark: DataFrame, sizes: range, tiled: DataFrame) -> DataFrame:
    """``tiled`` and the documents that hold an item of one of these few ``sizes`` word for word."""
    counted = stored(word_grams(benchmark.where("item_id is not null"), 1, "item_id").groupBy("row", "item_id")
                     .agg(F.count("*").alias("n")).where(F.col("n").isin(*sizes)), "short-items")
    for n in sorted(r["n"] for r in counted.select("n").distinct().collect()):
        whole = (word_grams(benchmark.where("item_id is not null"), n, "item_id")
                 .join(counted.where(F.col("n") == n), ["row", "item_id"]).select("gram", "item_id").distinct())
        same = [F.lit(value).cast("int").alias(name) for name, value in
                (("item_words", n), ("tiled_words", n), ("n_tiles", 1), ("longest", n))]
        tiled = tiled.unionByName(word_grams(docs.where("doc_id is not null"), n).select("doc_id", "gram")
                                  .join(whole, "gram").select("doc_id", "item_id", *same).distinct())
    return tiled


def contaminated(docs: DataFrame, benchmark: DataFrame, seed_words: int = 3,
                 coverage: float = 0.5, min_words: int = 8, least_words: int = 3) -> DataFrame:
    """Documents that hold a benchmark text, whole or in reordered pieces.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``tiled_words``,
    ``coverage`` (share of the item's words in tiles), ``n_tiles`` and
    ``longest`` (words), one row for each pair at or above ``coverage``.  Words
    are compared without case and punctuation.  An item of fewer than
    ``min_words`` words counts only where all its words stand together, since
    parts of it occur by chance; one of fewer than ``least_words`` cannot be
    told from prose and is left out, as are rows without text or id.  Repeated document rows give one result, the best.
    Extra columns of the inputs are ignored.

    The documents' rolling hashes meet the benchmark's in a join, which
    broadcasts the benchmark while it has at most ``BROADCAST_ROWS`` hashes.
    Only pairs whose shared hashes could reach ``coverage`` are tiled.
    """
    k = seed_words
    items = stored(word_grams(benchmark.where("item_id is not null"), k, "item_id")
                   .select("item_id", F.col("row").alias("item_row"), F.col("at").alias("item_at"), "gram"),
                   "benchmark-seeds")
    sizes = items.groupBy("item_row").agg((F.max("item_at") + k).alias("item_words")
                                          ).where(F.col("item_words") >= min_words)
    items = stored(items.join(sizes, "item_row"), "benchmark-items")
    if items.count() <= BROADCAST_ROWS:
        items = F.broadcast(items)
    pairs = (word_grams(docs.where("doc_id is not null"), k).join(items, "gram")
             .groupBy("row", "doc_id", "item_row", "item_id", "item_words")
             .agg(F.collect_list(F.struct("item_at", F.col("at").alias("doc_at"))).alias("seeds"))
             .where(F.size(F.array_distinct("seeds.item_at")) * k >= F.col("item_words") * coverage)
             .select("doc_id", "item_id", "item_words", "seeds"))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiled, count, longest = [], [], []
            for seeds in batch.column("seeds"):
                places = seeds.values
                found = tile(places.field("item_at").to_numpy().astype(np.int64),
                             places.field("doc_at").to_numpy().astype(np.int64), k)
                tiled.append(sum(n for _, _, n in found))
                count.append(len(found))
                longest.append(max(n for _, _, n in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), batch.column("item_words"),
                 pa.array(tiled, pa.int32()), pa.array(count, pa.int32()), pa.array(longest, pa.int32())],
                ["doc_id", "item_id", "item_words", "tiled_words", "n_tiles", "longest"])

    tiled = pairs.mapInArrow(tiles, "doc_id long, item_id long, item_words int, tiled_words int,"
                                    " n_tiles int, longest int")
    tiled = _whole_items(docs, benchmark, range(least_words, min_words), tiled)
    best = F.max(F.struct((F.col("tiled_words") / F.col("item_words")).alias("coverage"),
                          "item_words", "tiled_words", "n_tiles", "longest"))
    return (tiled.where(F.col("tiled_words") >= F.col("item_words") * coverage)
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.item_words", "best.tiled_words", "best.coverage",
                    "best.n_tiles", "best.longest"))
