"""Remove long byte strings that earlier documents already hold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.common import stored
from stockyard.llm.tokens import _BASE, _BYTE_CODE, chunks, mix, powers, utf8
from stockyard.session import ship_package

#: Bytes of the string that is hashed to find an anchor in every window.  Shorter ones give fewer regions,
#: but in a large corpus most of them stand in unlike surroundings too, and these cost a closer look.
ANCHOR = 24
#: Passes over the texts.  Each deals with its share of the anchors, so the disk holds only that share at once.
PASSES = 3
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_known_powers: dict[np.uint64, np.ndarray] = {}


def _powers(n: int, base: np.uint64) -> np.ndarray:
    """``powers``, kept for the next texts."""
    if base not in _known_powers or len(_known_powers[base]) < n:
        _known_powers[base] = powers(n, base)
    return _known_powers[base][:n]


class _Hashes:
    """Hashes of any substring of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64),
                                    np.cumsum(_BYTE_CODE[data] * _powers(len(data), _BASE), dtype=np.uint64)])
        self.undo = _powers(len(data) + 1, _INVERSE)

    def of(self, start: np.ndarray, size) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.undo[start])


def regions(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the ``length``-byte windows of each text into runs that share an anchor.

    The anchor of a window is the place of its smallest ``ANCHOR``-byte hash (of
    the whole window, if that is shorter), so
    equal windows have equal anchors at equal distances.  Returns for each run
    its text, first window, number of windows, anchor hash and the hash of all
    bytes that its windows cover.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    hashes = _Hashes(data)
    size = min(ANCHOR, length)
    n = len(data) - size + 1
    low = hashes.of(np.arange(n), size) >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    width, wanted = 1, length - size + 1
    while width * 2 <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < wanted:
        low = np.minimum(low[: width - wanted], low[wanted - width:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + length <= at[text + 1])
    if not len(start):
        return none, none, none, none, none
    new = np.ones(len(start), bool)
    new[1:] = (anchor[start[1:]] != anchor[start[:-1]]) | (text[start[1:]] != text[start[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    place = anchor[begin]
    whole = mix(hashes.of(begin, count + length - 1) + (place - begin).astype(np.uint64) * _BASE)
    return text[begin], begin, count, hashes.of(place, size).view(np.int64), whole.view(np.int64)


def _windows(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The region and the place in it of every window of regions that begin and end at ``at``."""
    count = np.diff(at) - length + 1
    region = np.repeat(np.arange(len(count)), count)
    return region, np.arange(len(region)) - np.repeat(np.cumsum(count) - count, count)


def _marked_windows(table: pa.Table, length: int) -> pa.Table:
    """Of windows given as regions' bytes, those that a smaller ``doc_id`` holds too, as runs."""
    data, at = utf8(pa.concat_arrays(table["bytes"].chunks))
    region, start = _windows(at, length)
    code = _Hashes(data).of(at[region] + start, length)
    doc = table["doc_id"].to_numpy()[region]
    order = np.lexsort((doc, code))
    code, doc, region, start = code[order], doc[order], region[order], start[order]
    group = np.ones(len(code), bool)
    group[1:] = code[1:] != code[:-1]
    owner = doc[np.flatnonzero(group)][np.cumsum(group) - 1]
    again = np.flatnonzero(doc > owner)
    row, doc = table["row"].to_numpy()[region[again]], doc[again]
    place = table["at"].to_numpy()[region[again]] + start[again]
    order = np.lexsort((place, row))
    row, doc, place = row[order], doc[order], place[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    return pa.table({"row": row[first], "doc_id": doc[first], "at": place[first].astype(np.int32),
                     "windows": np.diff(np.append(first, len(row))).astype(np.int32)})


def remove_repeated_bytes(docs: DataFrame, length: int = 50, group_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every row.

    Texts are UTF-8 bytes.  A byte goes if a string of ``length`` bytes that
    covers it also starts in a document with a smaller ``doc_id``.  Strings
    overlap freely, never cross texts, and are judged on the input.  A null or
    empty text has no bytes.  Rows that share a ``doc_id`` do not clean one
    another; a row without one stays whole and cleans nothing.  ``docs`` must
    give the same rows each time, as stored tables do.

    Windows that share an anchor travel as one region, a share of all anchors
    at a time.  A region that an earlier document holds whole is settled by its
    hash.  Only the first copy of a region whose anchor also has other
    surroundings is cut out of its text and looked at byte by byte, beside the
    regions of the same anchor.  Where more than ``group_rows``
    regions share an anchor, each of their windows finds its first holder by a
    128-bit hash instead, so that no task has to hold them together.
    """
    ship_package(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.xxhash64(doc_id, "text").alias("row"), doc_id.alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                data, at = utf8(piece.column("text"))
                found = regions(data, at, length)
                use = np.flatnonzero(found[3] % PASSES == turn)
                text, begin, count, anchor, whole = (x[use] for x in found)
                take = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row").take(take), piece.column("doc_id").take(take),
                     pa.array((begin - at[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(anchor), pa.array(whole)], ["row", "doc_id", "at", "windows", "anchor", "whole"])

    known = texts.where("doc_id is not null")
    same, near = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")

    def shared(turn: int) -> DataFrame:
        """Regions that an earlier document holds whole, and with their anchor those that need a closer look."""
        return (known.mapInArrow(lambda batches: cut(batches, turn),
                                 "row long, doc_id long, at int, windows int, anchor long, whole long")
                .withColumn("owner", F.min("doc_id").over(same))
                .withColumn("mixed", F.min("whole").over(near) < F.max("whole").over(near))
                .withColumn("firsts", F.count_if(F.col("doc_id") == F.col("owner")).over(near))
                .where((F.col("doc_id") > F.col("owner")) | F.col("mixed"))
                .select("row", "doc_id", "at", "windows",
                        F.when(F.col("doc_id") == F.col("owner"), F.col("anchor")).alias("anchor"),
                        (F.col("firsts") > group_rows).alias("crowded")))

    found = reduce(DataFrame.unionByName, [stored(shared(turn), "repeated-regions") for turn in range(PASSES)])
    spots = (found.where("anchor is not null").groupBy("row", "doc_id")
             .agg(F.collect_set(F.struct("at", "windows", "anchor", "crowded")).alias("spots")))

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                data, at = utf8(piece.column("text"))
                lists = piece.column("spots")
                text = np.repeat(np.arange(piece.num_rows), np.diff(lists.offsets.to_numpy()))
                spot = lists.flatten()
                begin = at[text] + spot.field("at").to_numpy()
                size = spot.field("windows").to_numpy().astype(np.int64) + length - 1
                ends = np.concatenate([[0], np.cumsum(size)])
                copied = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
                taken = pa.Array.from_buffers(pa.binary(), len(text), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(copied)])
                take = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row").take(take), piece.column("doc_id").take(take), spot.field("at"),
                     spot.field("anchor"), spot.field("crowded"), taken],
                    ["row", "doc_id", "at", "anchor", "crowded", "bytes"])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "bytes"):
                data, at = utf8(piece.column("bytes"))
                region, start = _windows(at, length)
                take = pa.array(region)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row").take(take), piece.column("doc_id").take(take),
                     pa.array(piece.column("at").to_numpy()[region] + start.astype(np.int32)),
                     *(pa.array(_Hashes(x).of(at[region] + start, length).view(np.int64)) for x in (data, ~data))],
                    ["row", "doc_id", "at", "code", "code2"])

    open_ = stored(known.join(spots, ["row", "doc_id"]).select("row", "doc_id", "text", "spots").mapInArrow(
        copy, "row long, doc_id long, at int, anchor long, crowded boolean, bytes binary"), "open-regions")
    crowded = open_.where("crowded")
    groups = max(1, open_.count() // group_rows)
    closer = (open_.where("not crowded").drop("crowded").groupBy(F.pmod("anchor", F.lit(groups)).alias("part"))
              .applyInArrow(lambda table: _marked_windows(table.drop(["anchor"]), length),
                            "row long, doc_id long, at int, windows int"))
    if not crowded.isEmpty():
        windows = stored(crowded.select("row", "doc_id", "at", "bytes").mapInArrow(
            hash_windows, "row long, doc_id long, at int, code long, code2 long"), "crowded-windows")
        owners = (windows.groupBy("code", "code2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                  .where("owner < last").drop("last"))
        closer = closer.unionByName(windows.join(owners, ["code", "code2"]).where("doc_id > owner")
                                    .select("row", "doc_id", "at", F.lit(1).alias("windows")))
    marks = stored(found.where("anchor is null").select("row", "doc_id", "at", "windows").unionByName(closer)
                   .groupBy("row", "doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("marks")), "marks")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                data, at = utf8(piece.column("text"))
                lists = piece.column("marks")
                size = np.diff(lists.offsets.to_numpy())
                flat = lists.flatten()
                begin = at[np.repeat(np.arange(len(size)), np.where(lists.is_valid().to_numpy(False), size, 0))]
                begin = begin + flat.field("at").to_numpy()
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + flat.field("windows").to_numpy() + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = at[1:-1][at[1:-1] < len(data)]
                opens[inner] = gone[inner]
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
                removed = total(gone)
                left = np.concatenate([[0], np.cumsum(np.diff(at) - removed)]).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), piece.num_rows, [
                    None, pa.py_buffer(left), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(at)), pa.array(removed), pa.array(total(opens)), kept],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(marks, ["row", "doc_id"], "left").select("doc_id", "text", "marks").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
