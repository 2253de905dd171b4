"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its word shingles, and similar means a Jaccard similarity
of at least a given percentage.  In each of several trees documents that agree
on a chosen minwise token share a node, and the documents of small nodes are
compared exhaustively.  Documents of large nodes go on to further trees, whose
nodes agree on a path of two tokens, then three and four.  A similar pair agrees
on a token as often as it is similar.  Longer paths keep it together less often,
so there are more trees of them, and some tree of each length does.

Minwise tokens only propose clusters.  Links are then confirmed on the full
sets of the cluster's texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import bound_batches
from marquee.llm.words import WORD_BASE, run_hashes, words_in_parts
from marquee.operators.components import connected_components
from marquee.session import ensure_checkpoint_dir

TOKENS = 64
MULTIPLIERS = np.random.default_rng(3).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Chance that all trees of one length, or the comparison of tokens, miss a pair at the threshold.
MISSED = 1e-7
DEPTH = 4
# Paths that would need more trees than this aren't followed; their documents are passed on whole.
MOST_TREES = 100
# Documents of a node that are compared exhaustively.
NODE_ROWS = 2000
# Rows and shingles that one task gets at a time.
TASK_ROWS = 20_000
TASK_SHINGLES = 2_000_000
# Shingles that are looked up at a time, which takes some tens of bytes of memory for each.
LOOKED_UP = 250_000
SKETCH = "struct<n: long, print_a: long, print_b: long, tokens: array<int>>"


def shingle_sets(texts: pa.ChunkedArray | pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and where each set ends.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    distinct = [np.zeros(0, np.uint64)]
    for words in words_in_parts(texts, lower=True):
        sets = []
        for start, end in zip(words.ends[:-1], words.ends[1:], strict=True):
            starts = np.arange(start, max(start + 1, end - shingle + 1)) if end > start else np.zeros(0, np.int64)
            sets.append((starts, np.minimum(starts + shingle, end)))
        starts, ends = (np.concatenate(part) for part in zip(*sets, strict=True))
        hashes = run_hashes(words.hashes, starts, ends, WORD_BASE)
        distinct += map(np.unique, np.split(hashes, np.cumsum([len(own) for own, _ in sets])[:-1]))
    return np.concatenate(distinct), np.cumsum([*map(len, distinct)])


def sketches(text: Column, shingle: int) -> Column:
    """Size, fingerprint and minwise tokens of each text's set; all but the size are null for no words."""
    kind = pa.struct([("n", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()), ("tokens", pa.list_(pa.int32()))])

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        hashes, ends = shingle_sets(texts, shingle)
        sizes = np.diff(ends)
        full = np.flatnonzero(sizes)
        out = [{"n": 0}] * len(sizes)
        if len(full):
            starts = ends[:-1][full]
            prints = [np.add.reduceat(x, starts).view(np.int64) for x in (hashes, hashes * (hashes >> np.uint64(7)))]
            tokens = np.stack([np.minimum.reduceat(hashes * m, starts) >> np.uint64(32) for m in MULTIPLIERS], 1)
            tokens = tokens.astype(np.uint32).view(np.int32)
            for row, i in enumerate(full):
                out[i] = {"n": sizes[i], "print_a": prints[0][row], "print_b": prints[1][row], "tokens": tokens[row]}
        return pa.array(out, kind)

    return sketch(text)


def linked(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n items the first one it is linked to, directly or through others.

    ``similar(i, others)`` tells which of the others are similar to item i.
    Every item is compared with those that nothing has reached yet.
    """
    root, left = np.arange(n), np.arange(1, n)
    for first in range(n):
        if root[first] != first:
            continue
        left = left[left != first]
        queue = [first]
        while queue and len(left):
            near = similar(queue.pop(), left)
            root[left[near]] = first
            queue += left[near].tolist()
            left = left[~near]
    return root


def runs(keys: np.ndarray) -> list[np.ndarray]:
    """Rows of each key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    return [rows for rows in np.split(order, cuts) if len(rows) > 1]


def pairs_table(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2
    return pa.table({"a": ids[a], "b": ids[b]})


def agreeing(share: float) -> np.ndarray:
    """Chance of each number of equal tokens, from none to all, for a pair that is similar to this share."""
    return np.array([comb(TOKENS, n) * share**n * (1 - share)**(TOKENS - n) for n in range(TOKENS + 1)])


def chosen_paths(share: float) -> list[np.ndarray]:
    """For each length the paths of its trees, as places of tokens.

    There are as many as keep a pair at the threshold together in one of them, but for a chance of MISSED.
    """
    draw, chosen = np.random.default_rng(5), []
    for length in range(1, DEPTH + 1):
        # Trees share tokens, so their chances are only independent for a given number of equal ones.
        apart = 1 - np.array([comb(n, length) for n in range(TOKENS + 1)]) / comb(TOKENS, length)
        trees = next((n for n in range(1, MOST_TREES) if agreeing(share) @ apart**n <= MISSED), MOST_TREES)
        if trees == MOST_TREES and chosen:
            break
        # Every token is used once before one is used again.
        a_round = TOKENS // length
        rounds = [draw.permutation(TOKENS)[:a_round * length].reshape(a_round, length) for _ in range(-(-trees // a_round))]
        chosen.append(np.concatenate(rounds)[:trees])
    return chosen


def proposed_links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links whose clusters hold every pair of documents that may be similar."""
    share = percent / 100
    least = int(np.searchsorted(np.cumsum(agreeing(share)), MISSED))
    going, small, placed = sets.select("id", "tokens"), [], 0
    for chosen in chosen_paths(share):
        nodes = F.array(*(F.xxhash64(F.lit(tree), *(F.col("tokens")[int(i)] for i in path)) for tree, path in enumerate(chosen)))
        paths = going.select("id", F.explode(nodes).alias("node"))
        placed += going.count() * len(chosen)
        shared = paths.groupBy("node").count().where(F.col("count").between(2, NODE_ROWS)).select("node")
        small.append(paths.join(shared, "node").select("id", "node"))
        large = paths.groupBy("node").agg(F.count("*").alias("rows"), F.min("id").alias("first")).where(F.col("rows") > NODE_ROWS).checkpoint()
        if not large.count():
            break
        # Both documents of a pair that meets in a large node are in it, so both go on.
        going = going.join(paths.join(large, "node").select("id").distinct(), "id").checkpoint()
    # Nodes that stay large are passed on whole, uncompared.
    uncompared = paths.join(large, "node").select(F.col("id").alias("a"), F.col("first").alias("b"))
    small = reduce(DataFrame.unionByName, small).join(sets.select("id", "tokens"), "id")
    tasks = placed // TASK_ROWS + 1

    def compare(rows: pa.Table) -> pa.Table:
        ids, found = rows["id"].to_numpy(), []
        tokens = rows["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        for own in runs(rows["node"].to_numpy()):
            these = tokens[own]
            root = linked(len(own), lambda i, others: (these[others] == these[i]).sum(1) >= least)
            found.append((own, own[root]))
        return pairs_table(ids, found)

    compared = (small.withColumn("task", F.pmod("node", F.lit(tasks))).groupBy("task")
                .applyInArrow(compare, "a long, b long"))
    return compared.unionByName(uncompared).where(F.col("a") != F.col("b"))


def confirmed_links(texts: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b) links that connect exactly the documents of each cluster that similar pairs connect.

    ``clusters`` names the text of each set by its key and hash.  A cluster with
    more shingles than a task takes is cut into parts, and every two parts meet
    in a task of their own, so no pair is left out.
    """
    sizes = clusters.groupBy("component").agg(F.sum("n").alias("shingles"))
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    tasks = int(total // TASK_SHINGLES) + 1
    part, parts = F.pmod(F.xxhash64("id"), "parts"), F.ceil(F.col("shingles") / TASK_SHINGLES)
    dealt = (clusters.join(sizes, "component").withColumn("parts", parts).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("meeting", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")))
             .select("id", "key", "copy", "meeting", F.pmod("meeting", F.lit(tasks)).alias("task")))

    def confirm(rows: pa.Table) -> pa.Table:
        ids, found = rows["id"].to_numpy(), []
        hashes, ends = shingle_sets(rows["text"], shingle)
        sizes = np.diff(ends)
        for own in runs(rows["meeting"].to_numpy()):
            known = np.unique(np.concatenate([hashes[ends[i]:ends[i + 1]] for i in own]))
            tokens = np.concatenate([np.searchsorted(known, hashes[ends[i]:ends[i + 1]]).astype(np.int32) for i in own])
            n = sizes[own]
            starts = np.cumsum(n) - n
            held = np.zeros(len(known), bool)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                held[:] = False
                held[tokens[starts[i]:starts[i] + n[i]]] = True
                near = []
                for some in np.split(others, np.flatnonzero(np.diff(np.cumsum(n[others]) // LOOKED_UP)) + 1):
                    at = np.cumsum(n[some]) - n[some]
                    there = np.repeat(starts[some] - at, n[some]) + np.arange(n[some].sum())
                    common = np.add.reduceat(held[tokens[there]].astype(np.int64), at)
                    near.append(100 * common >= percent * (n[i] + n[some] - common))
                return np.concatenate(near)

            found.append((own, own[linked(len(own), similar)]))
        return pairs_table(ids, found)

    wanted = F.col("key").eqNullSafe(F.col("text_key")) & (F.col("copy") == F.col("text_copy"))
    # Repeated rows hold the same text under the same key; one of them is enough.
    once = (dealt.join(texts, wanted).groupBy("text_key", "text_copy", "id", "meeting", "task").agg(F.first("text").alias("text"))
            .select("id", "meeting", "task", "text"))
    return once.groupBy("task").applyInArrow(confirm, "a long, b long").where(F.col("a") != F.col("b"))


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                percent: int = 80) -> DataFrame:
    """The class of near copies that each document belongs to.

    Texts are lower-cased (A-Z) and cut into words at white space; a pair is
    linked if the sets of ``shingle``-word sequences have a Jaccard similarity of
    ``percent`` or more.  Returns key, n_shingles, component_id (the smallest
    key reachable over links) and kept (whether that is the row's own key).

    Null and wordless texts have an empty set and are linked with nothing.  Rows
    that share a key keep the classes of their own texts, and a null key is larger
    than any other.  An empty table gives an empty result.
    Equal sets are compared once, so exact copies cost nothing more.  For a
    ``percent`` of 50 or more, a pair at the threshold is missed with a chance of
    about 2 in 10^7, and 5 in 10^7 if thousands of documents share what it has in
    common, whatever the size of the table.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    rows = texts.select("key", "copy", sketches(F.col("text"), shingle).alias("set")).select("key", "copy", "set.*").checkpoint()
    same = ["n", "print_a", "print_b"]
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "copy")).alias("first")
    sets = (rows.where(F.col("n") > 0).groupBy(*same, "tokens").agg(first)
            .select(F.monotonically_increasing_id().alias("id"), *same, "tokens", "first.key", "first.copy").checkpoint())
    clusters = connected_components(proposed_links(sets, percent), "a", "b")
    clusters = clusters.join(sets, clusters["node"] == sets["id"]).select("id", "component", "n", "key", "copy")
    texts = texts.select(F.col("key").alias("text_key"), F.col("copy").alias("text_copy"), "text")
    classes = connected_components(confirmed_links(texts, clusters, shingle, percent), "a", "b")
    classed = sets.join(classes, sets["id"] == classes["node"], "left").withColumn("component", F.coalesce("component", "id"))
    named = classed.groupBy("component").agg(F.min("key").alias("component_id"))
    named = classed.join(named, "component").select(*same, "component_id")
    return (rows.select("key", *same).join(named, same, "left")
            .withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")))
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))
