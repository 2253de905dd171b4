"""A Merkle manifest of a table: digests that prove a row belongs to it unchanged.

Every group of rows has a tree of its own, and the trees' roots have one above
them.  Trees grow in rounds.  In each round builders take aligned blocks of
nodes, so that no run of siblings is cut, and append the nodes above them to a
log in the order in which they are complete: children before parents.  The
place of a node in that log follows from the sizes of the subtrees before it,
so proofs read siblings straight from the log.  The nodes on top of the blocks
are what the next round starts from.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import with_global_position
from marquee.session import ensure_checkpoint_dir, stored

FAN = 8
# Levels that one builder adds: blocks of 8^4 nodes, a log of 0.3 MB.
BLOCK_LEVELS = 4
HEX = 64
PATH = "array<struct<place: int, siblings: string>>"


def digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field's length in bytes and value, or a dash for null."""
    def spelled(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, fields)), 256)


def levels(nodes: int) -> int:
    """Levels above so many nodes of a tree."""
    return 0 if nodes < 2 else 1 + levels(-(-nodes // FAN))


def log_place(level: int, node: int, leaves: int, height: int) -> int:
    """Place in the log of a node, counted from 0 within its level.

    It is complete with the leaf that ends its subtree.  Before it come all
    nodes up to that leaf on its own and lower levels, and those higher ones
    that ended at an earlier leaf.
    """
    end = min((node + 1) * FAN**level, leaves)
    return (sum(-(-end // FAN**low) for low in range(level + 1))
            + sum((end - 1) // FAN**high for high in range(level + 1, height + 1)) - 1)


def build_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block in the order in which they are complete; the last one is its top."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == FAN and level < height:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def paths(log: str, leaves: int, height: int) -> list[list[dict]]:
    """For each leaf of a block its place among its siblings and their digests, level by level."""
    found: list[list[dict]] = [[] for _ in range(leaves)]
    count = leaves
    for level in range(height):
        for start in range(0, count, FAN):
            at = [HEX * log_place(level, node, leaves, height) for node in range(start, min(start + FAN, count))]
            run = [log[i:i + HEX] for i in at]
            for place in range(len(run)):
                step = {"place": place, "siblings": "".join(run[:place] + run[place + 1:])}
                for leaf in range((start + place) * FAN**level, min((start + place + 1) * FAN**level, leaves)):
                    found[leaf].append(step)
        count = -(-count // FAN)
    return found


def build_round(nodes: DataFrame) -> DataFrame:
    """(tree, block, height, log, top, blocks) of each block of the nodes (tree, place, node, nodes)."""
    size = FAN**BLOCK_LEVELS

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["nodes"][0].as_py()
        height = min(levels(total), BLOCK_LEVELS)
        log = build_log(rows["node"].to_pylist(), height)
        return pa.table({"tree": rows["tree"][:1], "block": [rows["place"][0].as_py() // size], "height": pa.array([height], pa.int32()),
                         "log": ["".join(log)], "top": [log[-1]], "blocks": [-(-total // size)]})

    return (nodes.withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "block")
            .applyInArrow(build, "tree long, block long, height int, log string, top string, blocks long"))


def add_paths(nodes: DataFrame, logs: DataFrame) -> DataFrame:
    """Nodes with the column path: siblings up to their block's top, then the block's own path."""
    names = [*nodes.columns, "path"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)

    def extract(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("place"), blocks.to_pylist()[0]
        found = paths(block["log"], rows.num_rows, block["height"])
        kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
        return rows.drop_columns("block").append_column("path", pa.array([own + block["path"] for own in found], kind)).select(names)

    blocked = nodes.withColumn("block", F.floor(F.col("place") / FAN**BLOCK_LEVELS)).groupBy("tree", "block")
    return blocked.cogroup(logs.groupBy("tree", "block")).applyInArrow(extract, f"{kinds}, path {PATH}")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The logs of each round, until every tree has one top."""
    rounds = []
    while True:
        rounds.append(stored(build_round(nodes), "manifest"))
        if rounds[-1].agg(F.max("blocks")).first()[0] in (None, 1):
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("node"), F.col("blocks").alias("nodes"))


def proved(nodes: DataFrame, rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes with their whole path, from the paths (tree, path) of their trees' tops."""
    blocks = rounds[-1].join(above, "tree")
    for lower in reversed(rounds[:-1]):
        tops = add_paths(lower.select("tree", F.col("block").alias("place")), blocks)
        blocks = lower.join(tops.withColumnRenamed("place", "block"), ["tree", "block"])
    return add_paths(nodes, blocks)


def root_of(node: Column, path: Column) -> Column:
    """The root that a digest leads to, hashed with the siblings of its path level by level."""
    def parent(own: Column, step: Column) -> Column:
        cut = step["place"] * HEX
        return F.sha2(F.concat(F.substr(step["siblings"], F.lit(1), cut), own, F.substr(step["siblings"], cut + 1)), 256)

    return F.aggregate(path, node, parent)


def manifest(documents: DataFrame, fields: Sequence[str], group: str = "lang", key: str = "doc_id",
             **others: Column) -> DataFrame:
    """Each row's digest with the proof that it belongs to the table.

    Rows of a group are ordered by key, groups by name, null first in both.
    While a tree has several nodes, each run of eight consecutive ones, or fewer
    at the end, becomes the digest of their digests.  Returns key, leaf, subroot
    (its group's), root, path (see ``root_of``) and the columns ``others``,
    computed from the row.

    Rows with equal keys are ordered by digest, so copies have leaves of their
    own.  A null in a field differs from an empty text.  An empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Numbering reads the digests twice.
    leaves = documents.select(F.col(group).alias("name"), F.col(key).alias("key"), digest([*map(F.col, fields)]).alias("node"),
                              *(column.alias(f"own_{name}") for name, column in others.items())).checkpoint()
    own = [f"own_{name}" for name in others]
    leaves = with_global_position(leaves, [F.col("name"), F.col("key"), F.col("node")], partitions)
    sizes = leaves.groupBy("name").agg(F.min("_pos").alias("first"), F.count("*").alias("nodes"))
    # A row for each group.
    trees = stored(with_global_position(sizes, [F.col("name")], partitions).withColumnRenamed("_pos", "tree"), "manifest")
    leaves = (leaves.join(trees.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
              .select("tree", (F.col("_pos") - F.col("first")).alias("place"), "node", "nodes", "key", *own))
    rounds = grow(leaves.select("tree", "place", "node", "nodes"))

    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("node"),
                                 F.lit(trees.count()).cast("long").alias("nodes"))
    upper = grow(subroots)
    root = upper[-1].select(F.lit(0).cast("long").alias("tree"), F.array().cast(PATH).alias("path"))
    above = stored(proved(subroots, upper, root).select(F.col("place").alias("tree"), F.col("node").alias("subroot"), "path"), "manifest")
    found = proved(leaves.select("tree", "place", "node", "key", *own), rounds, above.select("tree", "path"))
    tops = above.select("tree", "subroot", root_of(F.col("subroot"), F.col("path")).alias("root"))
    return (found.join(tops, "tree")
            .select(F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "path",
                    *(F.col(f"own_{name}").alias(name) for name in others)))
