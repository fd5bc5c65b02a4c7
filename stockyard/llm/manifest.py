"""A Merkle manifest of a dataset: one root digest, and a proof for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.ranking import rank_within
from stockyard.llm.common import stored

FAN_OUT = 16
_ROOT_TREE = "root"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated strings."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as ``-`` if null, else its UTF-8 byte count, ``:`` and its text."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*[part(f) for f in fields])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path of sibling segments lead to."""
    return F.aggregate(path, leaf, lambda h, step: digest(step["left"], h, step["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, from the leaf's level up, left to right, as one string."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws(":", F.lit(str(level)), place.cast("string"), tree)


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """Parents of all nodes that aren't alone in their tree: one row per run of ``FAN_OUT`` neighbours.

    Keeps the run's nodes in order in ``members``, so a group is never larger than the fan-out.
    """
    member = [c for c in nodes.columns if c not in ("tree", "size")]
    return (nodes.where("size > 1")
            .groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("run"), "size")
            .agg(F.sort_array(F.collect_list(F.struct("place", *[c for c in member if c != "place"])))
                 .alias("members"))
            .select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
                    _node(F.col("tree"), level, F.col("run")).alias("node"),
                    F.sha2(F.array_join(F.col("members.hash"), ""), 256).alias("hash"), "members"))


def _step(members: Column, place: Column) -> Column:
    """The digests beside the member at ``place`` (from 0) of a run."""
    hashes = members["hash"]
    return F.struct(F.array_join(F.slice(hashes, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(hashes, place + 2, F.lit(FAN_OUT)), "").alias("right"))


def _links(runs: DataFrame) -> DataFrame:
    """``node``, ``up`` (its parent) and ``path`` (the segment between them) for the members of runs."""
    return runs.select(F.col("node").alias("up"), "members", F.posexplode("members").alias("at", "member")).select(
        F.col("member.node").alias("node"), "up", F.array(_step(F.col("members"), F.col("at"))).alias("path"))


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees at once, level by level: the links between their nodes, and the top node of each."""
    links, tops = [], [nodes.where("size = 1").select("tree", "node", "hash")]
    while True:
        runs = stored(_runs(nodes, level), "runs")
        if runs.isEmpty():
            break
        links.append(_links(runs))
        nodes = runs.drop("members")
        tops.append(nodes.where("size = 1").select("tree", "node", "hash"))
        level += 1
    top = tops[0]
    for other in tops[1:]:
        top = top.unionByName(other)
    return links, top


def merkle_manifest(leaves: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` (the sibling segments up to the root) to every row of ``leaves``.

    ``leaves`` has a digest ``leaf`` per row.  In each ``group``, rows stand in
    the given order, which must end in a tie-break, rows with equal values
    being equal.  Every 16 neighbours become one digest, and so on up to one
    subroot per group; a lone leaf is its own subroot.  The subroots, by group
    with null first, become the root in the same way.  ``path`` lists
    ``left`` and ``right`` digests of each level from the leaf up, so
    ``fold(leaf, path)`` equals ``root``.  No rows give no rows.

    Paths come from pointer jumping: each node holds the segments towards an
    ancestor, and joining the table with itself doubles the distance.  The
    sixteen leaves of a run share all but their first segment, so the joins
    hold one row per run; no leaf carries its path through a shuffle.
    """
    extra = leaves.columns
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    ranked = rank_within(leaves.withColumn("_tree", tree), ["_tree"], order, "_rank", "long")
    sizes = ranked.groupBy("_tree").agg(F.count("*").alias("size")).withColumnRenamed("_tree", "tree")
    base = ranked.select(F.col("_tree").alias("tree"), (F.col("_rank") - 1).alias("place"),
                         F.col("leaf").alias("hash"), F.struct(*extra).alias("row")).join(sizes, "tree")
    runs = stored(_runs(base.withColumn("node", _node(F.col("tree"), 0, F.col("place"))), 1), "leaf-runs")
    alone = stored(base.where("size = 1").withColumn("node", _node(F.col("tree"), 0, F.col("place"))), "lone-leaves")
    tops = alone.select("tree", "place", "size", "node", "hash")
    links, subroots = _climb(runs.drop("members").unionByName(tops), 2)
    subroots = stored(subroots, "subroots")
    placed = rank_within(subroots.withColumn("_all", F.lit(_ROOT_TREE)), ["_all"],
                         [F.col("tree") != "-", F.col("tree")], "_rank", "long")
    above, root = _climb(
        placed.select(F.lit(_ROOT_TREE).alias("tree"), (F.col("_rank") - 1).alias("place"),
                      F.lit(subroots.count()).alias("size"), "node", "hash"), 1)
    root = root.select("node", "hash").head()
    if root is None:
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"),
                             F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))).alias("path"))
    paths = _paths(links + above, root["node"], leaves)
    # each run of leaves meets the path of its parent once and hands it to its members
    whole = (runs.select("tree", "node", "members")
             .unionByName(alone.select("tree", "node", F.array(F.struct("place", "hash", "row", "node"))
                                       .alias("members")))
             .join(paths, "node", "left")
             .join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
             .withColumn("path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)))
             .select("*", F.posexplode("members").alias("at", "member")))
    own = F.when(F.size("members") > 0, F.array(_step(F.col("members"), F.col("at"))))
    return whole.select("member.row.*", "subroot", F.lit(root["hash"]).alias("root"),
                        F.when(F.col("node") == F.col("member.node"), F.col("path"))
                        .otherwise(F.concat(own, F.col("path"))).alias("path"))


def _paths(links: list[DataFrame], root: str, leaves: DataFrame) -> DataFrame:
    """``node`` and ``path`` up to the root, for every node below it."""
    spark = leaves.sparkSession
    if not links:
        return spark.createDataFrame([], "node string, path array<struct<left: string, right: string>>")
    nodes = links[0]
    for other in links[1:]:
        nodes = nodes.unionByName(other)
    nodes = stored(nodes, "segments")
    while not nodes.where(F.col("up") != root).isEmpty():
        further = nodes.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        nodes = stored(nodes.where(F.col("up") == root).unionByName(
            nodes.where(F.col("up") != root).join(further, "up")
            .select("node", F.col("_up").alias("up"), F.concat("path", "_path").alias("path"))), "segments")
    return nodes.select("node", "path")
