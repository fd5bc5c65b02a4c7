"""Group near-duplicate texts by a blocked sparse product of documents and word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.components import connected_components
from stockyard.llm.common import stored
from stockyard.llm.tokens import Words, chunks, mix
from stockyard.session import ship_package

#: Counters of shingles; their logarithms, a byte each, go to every task.  With more than some hundred
#: shingles to a counter, common ones pass for rare and tie unlike texts together.
SKETCH_BITS = 24
_PARTS = 64
#: A pair becomes a candidate by this many shared rare shingles.
SHARED = 4
#: Size of the bitmap that tells which texts take part in the product.
FILTER_BITS = 23
#: Rows of one block of the product.
BLOCK = 100
#: Keys up to this number go to every task (under 100 bytes each), so that the long shingle lists stay where they are.
BROADCAST_ROWS = 2_000_000


def _keys(df: DataFrame) -> DataFrame:
    """A written table of short rows, marked for broadcast while it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def shingles(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``k``-word shingles of each text, as (row, hash) in order; a shorter text is one shingle."""
    words = Words(texts)
    gram, word = words.grams(k)
    rows, grams = [words.row[word]], [gram]
    size = np.diff(words.first)
    for n in range(1, k):
        gram, word = words.grams(n)
        short = size[words.row[word]] == n
        rows.append(words.row[word][short])
        grams.append(mix(gram[short] + np.uint64(n)))
    row, gram = np.concatenate(rows), np.concatenate(grams)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return row[new], gram[new]


def _bucket(gram: np.ndarray) -> np.ndarray:
    return (gram >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_commonness(docs: DataFrame, k: int) -> np.ndarray:
    """How common the shingles of each hash bucket are in all documents, on a log scale, a byte each."""
    size = (1 << SKETCH_BITS) // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PARTS * size, np.uint16)
        for batch in batches:
            for piece in chunks(batch, "text"):
                bucket, times = np.unique(_bucket(shingles(piece.column("text"), k)[1]), return_counts=True)
                total[bucket] = np.minimum(total[bucket] + times, 65535)
        for part, counts in enumerate(np.split(total, _PARTS)):
            if counts.any():
                # few counters of a task pass 255; apart, both bytes of a counter compress well
                packed = pa.compress(counts.view(np.uint8).reshape(-1, 2).T.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts")):
                low, high = np.frombuffer(pa.decompress(packed.as_buffer(), 2 * size, "zstd"), np.uint8).reshape(2, -1)
                counts = total.setdefault(part, np.zeros(size, np.int64))
                counts += low
                counts += high.astype(np.int64) << 8
        for part, counts in total.items():
            level = np.minimum(255, np.round(12 * np.log2(counts + 1))).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()])], ["part", "counts"])

    schema = "part int, counts binary"
    common = np.zeros((_PARTS, size), np.uint8)
    for row in (docs.select("text").mapInArrow(count, schema).repartition(_PARTS, "part")
                .mapInArrow(add, schema).collect()):
        common[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return common.ravel()


def _signatures(docs: DataFrame, common: np.ndarray, k: int, percent: int) -> DataFrame:
    """Size, fingerprint and rarest shingles of each text's shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                row, gram = shingles(piece.column("text"), k)
                size = np.bincount(row, minlength=piece.num_rows)
                first = np.concatenate([[0], np.cumsum(size)])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram ^ np.uint64(salt)), dtype=np.uint64)])
                        for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
                prints = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
                order = np.lexsort((gram, common[_bucket(gram)], row))
                # two sets this similar share SHARED shingles among these rarest ones
                rare = np.minimum(size, size - (percent * size + 99) // 100 + SHARED)
                keep = np.arange(len(row)) - first[row] < rare[row]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)),
                    pa.array(gram[order][keep].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(size), pa.array(prints[0]), pa.array(prints[1]), lists],
                    ["doc_id", "n_shingles", "print1", "print2", "rare"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print1 long, print2 long, rare array<long>")


def _candidates(reps: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Edges that connect every two sets which may be similar.

    Sets that share a rare shingle with at most ``crowd`` others are paired, and
    pairs with too few shared ones are dropped.  More holders of one shingle
    are joined to the smallest of them, without pairs.
    """
    holders = Window.partitionBy("gram")
    # one row per shingle with few holders, one per holder of the others; all where the window left them
    postings = stored(reps.select("doc_id", "n_shingles", F.explode("rare").alias("gram"))
                      .withColumn("holders", F.count("*").over(holders))
                      .withColumn("first", F.min("doc_id").over(holders)).where("holders > 1")
                      .groupBy("gram", F.when(F.col("holders") > crowd, F.col("doc_id")).alias("member"))
                      .agg(F.min("first").alias("first"), F.collect_list(
                          F.when(F.col("holders") <= crowd, F.struct("doc_id", "n_shingles"))).alias("few"))
                      .drop("gram"), "postings")
    least = F.least("x.n_shingles", "y.n_shingles")
    most = F.greatest("x.n_shingles", "y.n_shingles")
    pairs = (postings.where("member is null").select("few", F.explode("few").alias("x"))
             .select("x", F.explode("few").alias("y"))
             .where((F.col("x.doc_id") < F.col("y.doc_id")) & (least * 100 >= most * percent))
             .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), most.alias("most"))
             .agg(F.count("*").alias("shared"))
             .where(F.col("shared") >= F.least(F.lit(SHARED), F.ceil(F.col("most") * percent / 100)))
             .select("a", "b"))
    crowded = postings.where("member > first").select(
        F.col("first").alias("a"), F.col("member").alias("b")).distinct()
    return pairs.unionByName(crowded)


def similar(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of a sparse incidence matrix are similar: overlaps are summed by blocks of columns."""
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    row, column = row[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(size), len(size)), np.float64)
    for low in range(0, int(shared.sum()), 4096):
        s, e = np.searchsorted(column, [low, low + 4096])
        width = int(column[e - 1]) - low + 1
        part = np.zeros((len(size), width), np.float32)
        part[row[s:e], column[s:e] - low] = 1
        overlap += part @ part.T
    union = size[:, None] + size[None, :] - overlap
    out = overlap * 100 >= union * percent
    np.fill_diagonal(out, False)
    return out


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))


def _bitmap(members: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for every member, to skip most other texts early."""
    place = _place("doc_id") + 1
    size = 1 << 15
    rows = (members.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(((1 << FILTER_BITS) // size, size // 8), np.uint8)
    for row in rows:
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _sets(members: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """The shingle set of each member, written once for all comparisons."""
    bits = _bitmap(members)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7)) & 1 > 0))
            for piece in chunks(batch, "text"):
                row, gram = shingles(piece.column("text"), k)
                at = np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(at), pa.array(gram.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), sets], ["doc_id", "grams"])

    return stored(docs.where("doc_id is not null").select("doc_id", "text", _place("doc_id").alias("place"))
                  .mapInArrow(expand, "doc_id long, grams array<long>").join(_keys(members), "doc_id"), "sets")


def _linked(sets: DataFrame, percent: int, *group: str) -> DataFrame:
    """For each set of a group its ``head``, the best-linked of all sets reachable by links inside the group.

    A head's own row keeps its shingles, for comparisons between heads.
    """
    def product(table: pa.Table) -> pa.Table:
        grams = pa.concat_arrays(table["grams"].chunks)
        total = np.add.reduceat(grams.flatten().to_numpy(), grams.offsets.to_numpy()[:-1] - grams.offsets[0].as_py())
        # repeated rows of a document are one row of the product
        once = np.unique(np.column_stack([table["doc_id"].to_numpy(), total]), axis=0, return_index=True)[1]
        doc, grams = table["doc_id"].to_numpy()[once], grams.take(pa.array(once))
        start = grams.offsets.to_numpy()
        link = similar(grams.values.to_numpy()[start[0]: start[-1]], start - start[0], percent)
        order = np.argsort(-link.sum(1), kind="stable")  # best-linked first
        doc, link, grams = doc[order], link[order][:, order], grams.take(pa.array(order))
        label = np.arange(len(doc))
        while True:
            reach = np.minimum(label, np.where(link, label[None, :], len(doc)).min(1))
            if (reach == label).all():
                break
            label = reach
        own = pa.array(np.where(label == np.arange(len(doc)), label, -1))
        return pa.table({"cluster": pa.array(np.full(len(doc), table["cluster"][0].as_py())), "doc_id": doc,
                         "head": doc[label], "grams": grams.take(pc.if_else(pc.less(own, 0), None, own))})

    return sets.select("doc_id", "grams", *group).groupBy(*group).applyInArrow(
        product, "cluster long, doc_id long, head long, grams array<long>")


def _in_blocks(heads: DataFrame, salt: int) -> DataFrame:
    """Deal the sets of each cluster into blocks at random; ``blocks`` is their number."""
    sizes = heads.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return heads.join(stored(sizes, "sizes"), "cluster").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col("blocks")))


def _groups(members: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for every member: any set of its group of linked sets, the same for all of them.

    Clusters of one block are settled by its product.  In larger ones the
    blocks come first, then the best-linked sets of what they found, which
    unites most of a crowd of near copies.  What is still apart is compared in
    full, but no two blocks of the cluster's largest group are: these are
    linked already.  So a crowd costs a few copies of each set, not one per block.
    """
    by_id = ["doc_id", "cluster"]
    sets = _sets(stored(_in_blocks(members, 0), "blocks"), docs, k)
    node, group = F.col("doc_id").alias("node"), F.col("head").alias("component")
    settled = _linked(sets.where("blocks = 1"), percent, "cluster", "block").select(node, group)
    sets = sets.where("blocks > 1")
    if sets.isEmpty():
        return settled
    level = stored(_linked(sets, percent, "cluster", "block"), "linked")
    named = level.select(*by_id, "head")
    for salt in (1, 2):
        heads = _in_blocks(level.where("doc_id = head").drop("head"), salt)
        level = stored(_linked(heads, percent, "cluster", "block"), "linked")
        named = stored(named.join(level.select(F.col("doc_id").alias("head"), F.col("head").alias("_up")), "head")
                       .select(*by_id, F.col("_up").alias("head")), "named")
    # the rest of each cluster against all of it
    counts = stored(named.groupBy("cluster", "head").agg(F.count("*").alias("n")), "group-sizes")
    open_ = stored(counts.groupBy("cluster").agg(
        F.max(F.struct("n", "head")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups"))
        .where("groups > 1").select(
            "cluster", F.col("largest.head").alias("largest"),
            F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).cast("int").alias("rest"),
            F.ceil(F.col("largest.n") / BLOCK).cast("int").alias("main")), "open-clusters")
    inside = F.col("head") == F.col("largest")
    draw = F.xxhash64("doc_id", F.lit(3))
    last = F.when(inside, F.col("rest")).otherwise(F.col("rest") + F.col("main")) - 1
    met = (named.join(open_, "cluster")
           .withColumn("block", F.when(inside, F.col("rest") + F.pmod(draw, F.col("main")))
                       .otherwise(F.pmod(draw, F.col("rest"))))
           .withColumn("partner", F.explode(F.sequence(F.lit(0), last)))
           .select(*by_id, F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
    late = (_linked(sets.select(*by_id, "grams").join(_keys(stored(met, "meetings")), by_id), percent, "cluster", "low", "high")
            .where("doc_id <> head").select("doc_id", "head").distinct())
    head_of = named.select(F.col("doc_id").alias("head"), F.col("head").alias("b"))
    edges = stored(late.join(head_of, "head").drop("head").join(named.select("doc_id", F.col("head").alias("a")), "doc_id")
                   .where("a <> b").select("a", "b").distinct(), "late-links")
    named = named.select(F.col("doc_id").alias("node"), F.col("head").alias("component"))
    if not edges.isEmpty():
        united = connected_components(edges).select(F.col("node").alias("component"), F.col("component").alias("_up"))
        named = named.join(united, "component", "left").select("node", F.coalesce("_up", "component").alias("component"))
    return settled.unionByName(named)


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 75, crowd: int = 32) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A text's set holds its distinct ``k``-word shingles, A-Z lower-cased; a
    shorter text is one shingle.  Texts are linked when their sets overlap in
    ``percent`` of the union or more.  ``component_id`` is the smallest
    ``doc_id`` reachable by links.  A null,
    empty or blank text is linked with nothing.  Rows that share a ``doc_id``
    should hold equal texts, or else one of them decides their group; a row without one takes part in no link, and
    its component is that of equal texts, or null.  Extra columns are ignored.

    Equal sets become one row of the product.  Sets meet only if they share
    enough of their rarest shingles, which the size bound on the overlap
    implies; groups that meet are multiplied block by block.  Crowds of near
    copies are thus compared inside tasks and leave a row per set and block,
    not a row per pair.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signatures(docs, shingle_commonness(docs, k), k, percent), "signatures")
    key = ["n_shingles", "print1", "print2"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*key)
                     .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "classes")
    # only classes with copies are looked up: a small table, so the shingle lists seldom move
    copied = stored(classes.where("copies > 1").select(*key, "rep"), "copied-classes")
    reps = (signed.where("n_shingles > 0 and doc_id is not null").join(_keys(copied), key, "left")
            .where("rep is null or rep = doc_id"))
    members = stored(connected_components(_candidates(reps, percent, crowd))
                     .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")
    found = stored(_groups(members, docs, k, percent).groupBy("node").agg(F.min("component").alias("component")), "groups")
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    named = stored(classes.join(found.join(least, "component").select(F.col("node").alias("rep"), "least"), "rep", "left")
                   .select(*key, F.coalesce("least", "rep").alias("component")), "named-classes")
    return (signed.drop("rare").join(named, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
