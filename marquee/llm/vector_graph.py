"""Approximate nearest neighbours by beam search in robust-pruned directed graphs.

Vectors are dealt to shards of bounded size and every shard gets its own graph.
A vector's neighbours are proposed by a greedy search for it in the graph built
so far.  Pruning keeps the nearest one and drops those that are much nearer to
a kept neighbour than to the vector, which leaves edges in diverse directions.
A query walks each shard's graph with a beam, and the best of all shards win.

Pruning would cut copies of a vector off from the graph, as they are at no
distance from each other, so a graph holds one point for each direction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import matrix, same_width, search_blocks, spread, usable_vectors
from marquee.session import ensure_checkpoint_dir

DEGREE = 32
BUILD_BEAM = 64
# A candidate is dropped if it is this much nearer to a kept neighbour than to the vector itself.
RELAXED = 1.2
STEP = 4  # vectors of the beam whose edges are followed at a time
BATCH = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cosines of the ``beam`` nearest points that greedy walks find, nearest first.

    ``edges`` has each point's neighbours, filled up with -1, as is the result.
    """
    n = len(queries)
    each = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column is for -1
    seen[:, -1] = True
    new = np.broadcast_to(starts, (n, len(starts)))
    near = np.full((n, beam), -1)
    cosines = np.full((n, beam), -np.inf, np.float32)
    done = np.ones((n, beam), bool)
    while True:
        fresh = ~seen[each, new]
        seen[each, new] = True
        scores = np.where(fresh, np.matmul(points[new], queries[:, :, None])[:, :, 0], -np.inf)
        near, cosines = np.hstack([near, np.where(fresh, new, -1)]), np.hstack([cosines, scores])
        done = np.hstack([done, ~fresh])
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :beam]
        near, cosines, done = near[each, order], cosines[each, order], done[each, order]
        if done.all():
            return near, cosines
        follow = np.argsort(done, axis=1, kind="stable")[:, :STEP]
        ended = done[each, follow]
        done[each, follow] = True
        new = np.where(ended[:, :, None], -1, edges[near[each, follow]]).reshape(n, -1)
        # A point that two followed vectors share counts once.
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1


def robust_prune(points: np.ndarray, rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each row among its candidates, filled up with -1."""
    cosines = np.where((found >= 0) & (found != rows[:, None]),
                       np.matmul(points[found], points[rows][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-cosines, axis=1, kind="stable")
    found, cosines = np.take_along_axis(found, order, 1), np.take_along_axis(cosines, order, 1)
    far = 1 - cosines  # half the squared distance of unit vectors
    between = 1 - np.matmul(points[found], points[found].transpose(0, 2, 1))
    alive, each = np.isfinite(cosines), np.arange(len(rows))
    kept = np.full((len(rows), DEGREE), -1)
    for k in range(DEGREE):
        best = alive.argmax(1)
        some = alive[each, best]
        if not some.any():
            break
        kept[some, k] = found[each, best][some]
        alive &= RELAXED**2 * between[each, best] > far
        alive[each, best] = False
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(edges, starts) of a graph over unit vectors; batches are searched for, pruned and linked both ways."""
    n = len(points)
    order = np.random.default_rng(0).permutation(n)
    starts = order[:min(n, 16)]
    edges = np.full((n, DEGREE), -1)
    edges[starts, :min(n, 16) - 1] = [np.delete(starts, i) for i in range(len(starts))]
    lo = len(starts)
    while lo < n:
        rows = order[lo:lo + min(BATCH, lo)]
        lo += len(rows)
        found, _ = beam_search(points, edges, starts, points[rows], BUILD_BEAM)
        edges[rows] = robust_prune(points, rows, found)
        to, back = edges[rows].ravel(), np.repeat(rows, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        by = np.argsort(to, kind="stable")
        to, back = to[by], back[by]
        linked, first, counts = np.unique(to, return_index=True, return_counts=True)
        own = np.full((len(linked), DEGREE + int(counts.max(initial=0))), -1)
        own[:, :DEGREE] = edges[linked]
        own[np.repeat(np.arange(len(linked)), counts), DEGREE + np.arange(len(to)) - np.repeat(first, counts)] = back
        for k in range(0, len(linked), BATCH):
            part = own[k:k + BATCH]
            part = part[:, (part >= 0).any(0)]
            edges[linked[k:k + BATCH]] = robust_prune(points, linked[k:k + BATCH], part)
    return edges, starts


def distinct_directions(vectors: DataFrame, most: int) -> DataFrame:
    """(id, vector, ids) with one row for each direction: its ``most`` smallest ids and the vector of the first.

    Directions are equal if no component, as a share of the largest one, differs by more than about 1e-9.
    """
    largest = F.array_repeat(F.array_max(F.transform("vector", F.abs)), F.size("vector"))
    direction = F.zip_with("vector", largest, lambda x, top: F.rint(x / top * 2**30).cast("int"))
    first = Window.partitionBy("direction").orderBy("id")
    copies = vectors.withColumn("direction", direction).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= most)
    return copies.groupBy("direction").agg(
        F.min("id").alias("id"), F.min_by("vector", "id").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")).drop("direction")


def nearest_neighbours(table: DataFrame, key: str = "vec_id", vector: str = "embedding", every: int = 50, k: int = 5,
                       beam: int = 128, shard_rows: int = 8192, block_rows: int = 2048) -> DataFrame:
    """The k nearest rows by cosine for every row whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision, ties to the smaller vec_id; fewer rows where there are fewer
    candidates.  Every row is indexed.  A wider ``beam`` finds more of the true
    neighbours and takes longer; shards of up to ``beam`` rows are searched whole.
    Vectors of one direction are found together, however many there are.
    Zero vectors have no direction and take no part; see ``usable_vectors`` for
    nulls and repeated ids.
    """
    ensure_checkpoint_dir(table.sparkSession)
    whole = usable_vectors(table, key, vector).where(F.exists("vector", lambda x: x != 0))
    asked = whole.where(F.col("id") % every == 0)
    # A query may be one of the copies itself.
    points = distinct_directions(whole, k + 1).checkpoint()
    n_shards, n_blocks = (max(1, -(-rows.count() // size)) for rows, size in ((points, shard_rows), (asked, block_rows)))

    def index(shard: pa.Table) -> pa.Table:
        edges, starts = build_graph(unit(matrix(shard["vector"])))
        first = np.isin(np.arange(len(edges)), starts)
        return pa.table({"shard": shard["shard"], "ids": shard["ids"].cast(pa.list_(pa.int64())), "vector": shard["vector"],
                         "edges": pa.array(edges.astype(np.int32).tolist(), pa.list_(pa.int32())),
                         "place": pa.array(np.arange(len(edges), dtype=np.int32)), "start": first})

    shards = (points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")).groupBy("shard")
              .applyInArrow(index, "shard int, ids array<long>, vector array<double>, edges array<int>, place int, start boolean")
              .checkpoint())

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, parts = block["id"].to_numpy(), []
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("place")
            vectors, queries = same_width(matrix(shard["vector"]), matrix(block["vector"]))
            points, copies = unit(vectors), shard["ids"].combine_chunks()
            there = np.arange(k + 1) < copies.value_lengths().to_numpy()[:, None]
            ids = np.zeros(there.shape, np.int64)
            ids[there] = copies.flatten().to_numpy()
            edges = np.array(shard["edges"].to_pylist())
            starts = np.flatnonzero(shard["start"].to_numpy())
            for lo in range(0, len(queries), BATCH):
                asked_now, own = queries[lo:lo + BATCH], query_ids[lo:lo + BATCH]
                if len(points) <= beam:
                    near = np.broadcast_to(np.arange(len(points)), (len(own), len(points)))
                else:
                    near = beam_search(points, edges, starts, unit(asked_now), beam)[0][:, :4 * k + 1]
                exact = (np.matmul(vectors[near], asked_now[:, :, None])[:, :, 0]
                         / (np.linalg.norm(vectors[near], axis=2) * np.linalg.norm(asked_now, axis=1)[:, None]))
                real = (near >= 0)[:, :, None] & there[near] & (ids[near] != own[:, None, None])
                exact = np.where(real, exact[:, :, None], -np.inf).reshape(len(own), -1)
                found = ids[near].reshape(len(own), -1)
                best = np.lexsort((found, -exact), axis=1)[:, :k]
                parts.append((np.repeat(own, best.shape[1]), np.take_along_axis(found, best, 1).ravel(),
                              np.take_along_axis(exact, best, 1).ravel()))
        query, found, score = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0),) * 3
        real = np.isfinite(score)
        return pa.table({"query_id": query[real].astype(np.int64), "vec_id": found[real].astype(np.int64),
                         "score": score[real].astype(np.float64)})

    index_rows = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return search_blocks(index_rows, spread(asked, "block", n_blocks, "shard", n_shards), search, k, "double")
