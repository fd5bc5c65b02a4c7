"""The dataset manifest against a tree built row by row."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from stockyard.llm import queries
from stockyard.llm.manifest import fold, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, per leaf, the digests left and right of it on each level."""
    paths: list[list] = [[] for _ in hashes]
    below = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), 16)
        for a in runs:
            for j, node in enumerate(below[a: a + 16]):
                for leaf in node:
                    paths[leaf].append(("".join(hashes[a: a + j]), "".join(hashes[a + j + 1: a + 16])))
        below = [sum(below[a: a + 16], []) for a in runs]
        hashes = [sha("".join(hashes[a: a + 16])) for a in runs]
    return hashes[0], paths


def leaf_of(row, text) -> str:
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha("".join(map(part, [row.doc_id, row.source, row.lang, row.n_chars, text])))


def expected(rows) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups: dict = {}
    for row in rows:
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)))
    trees = [tree([leaf_of(r, r.text) for r in groups[name]]) for name in names]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), above in zip(names, trees, upper):
        for row, path in zip(groups[name], paths):
            leaf = folded = leaf_of(row, row.text)
            if row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0:
                folded = leaf_of(row, row.text and row.text.translate(lower))
            for left, right in path + above:
                folded = sha(left + folded + right)
            proof = sha("".join(a + b for a, b in path + above))
            out.append((row.doc_id, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def rows_of(n: int, sources: list) -> list[tuple]:
    return [(i * 3, f"Text {i} Ü", None if i % 7 == 0 else "en", sources[i % len(sources)], i, "p") for i in range(n)]


@pytest.mark.parametrize("rows", [
    rows_of(600, ["big", "big", "big", None, "é", "", "solo"]) + [(7, None, None, "alone", None, "x")],
    rows_of(17, ["one"]),
    [(None, None, None, None, None, None), (5, "", "x", None, 1, "y"), (5, "", "x", None, 1, "y")],
    [(1, "Only", None, "s", 4, "p")],
])
def test_matches_a_tree_built_row_by_row(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    docs = spark.read.parquet(str(tmp_path / "documents.parquet")).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs)


def test_three_hundred_groups_and_no_rows(spark):
    leaves = spark.range(900).select("id", (F.col("id") % 300).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest = merkle_manifest(leaves, "g", [F.col("id")])
    assert manifest.count() == 900
    assert manifest.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert merkle_manifest(leaves.where("id < 0"), "g", [F.col("id")]).count() == 0
