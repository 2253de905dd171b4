"""Exact top-k inner-product search without random access.

For every component a shard keeps its candidates in a sorted list.  A query
reads the lists in step, each from the end that its weight prefers, and adds up
what it meets.  The value each list has come to bounds what a candidate can
still gain in the lists where it hasn't been met.  Once few candidates can reach
the k-th lower bound, reading stops and only those are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import matrix, same_width, search_blocks, spread, usable_vectors

# Parts of each list after which bounds are compared.  Reading on costs less than comparing often.
DEPTHS = (0.1, 0.3, 0.6, 1.0)
# Queries that read the lists together.
TOGETHER = 256


def read_lists(values: np.ndarray, weights: np.ndarray, k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each query (row of weights) the rows that can be among its k highest products, and the share of the lists read.

    Queries read a list from its top if their weight is positive and from its
    bottom if it's negative.  Every step adds only the entries it reads.
    """
    n = len(values)
    found, read = [np.arange(n)] * len(weights), np.zeros(len(weights))
    if n <= k:
        return found, read
    # The place of each row in each list, from the top and from the bottom.
    bottom = np.empty(values.shape, np.int64)
    np.put_along_axis(bottom, np.argsort(values, axis=0, kind="stable"), np.arange(n)[:, None], 0)
    ordered = np.sort(values, axis=0)
    sides = [(n - 1 - bottom, ordered[::-1], np.maximum(weights, 0)), (bottom, ordered, np.minimum(weights, 0))]
    total, waiting, done = np.zeros((len(weights), n)), np.arange(len(weights)), 0
    for depth in DEPTHS:
        end = max(done + 1, round(depth * n))
        for place, _, signed in sides:
            total += signed[waiting] @ np.where((place >= done) & (place < end), values, 0).T
        lower, upper = total.copy(), total.copy()
        if end < n:
            # What isn't read lies between the last entry read and the list's end.
            for place, entries, signed in sides:
                unread = (place >= end).astype(float).T
                upper += signed[waiting] * entries[end - 1] @ unread
                lower += signed[waiting] * entries[-1] @ unread
        alive = upper >= np.partition(lower, n - k, axis=1)[:, n - k, None]
        settled = (alive.sum(1) <= 4 * k) | (end >= n)
        for i in np.flatnonzero(settled):
            found[waiting[i]] = np.flatnonzero(alive[i])
        read[waiting] = end / n
        total, waiting, done = total[~settled], waiting[~settled], end
        if not len(waiting):
            break
    return found, read


def top_scores(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, weights: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of each query's k highest scores; a query isn't its own candidate."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for lo in range(0, len(weights), TOGETHER):
        some = slice(lo, lo + TOGETHER)
        rows, _ = read_lists(values, weights[some], k + 1)  # one more, as the query itself may be among them
        for query, own_weights, own in zip(query_ids[some], weights[some], rows, strict=True):
            own = own[ids[own] != query]
            scores = values[own] @ own_weights
            best = np.lexsort((ids[own], -scores))[:k]
            found.append((np.full(len(best), query), ids[own[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_inner_products(table: DataFrame, key: str = "vec_id", vector: str = "embedding", every: int = 20, k: int = 20,
                       scale: float = 64.0, shard_rows: int = 8192, block_rows: int = 2048) -> DataFrame:
    """The k rows with the highest inner product for every row whose id is divisible by ``every``.

    Components count as floor(scale * x), so scores are whole numbers, exact up
    to 2^53.  Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller vec_id; fewer rows where there are fewer candidates.  See
    ``usable_vectors`` for nulls and repeated ids.  Vectors of different length
    are compared as if the shorter one ended in zeros.

    Candidates are dealt to shards and queries to blocks of bounded size; each
    pair of them is one task's work.
    """
    whole = usable_vectors(table, key, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    asked = whole.where(F.col("id") % every == 0)
    n_shards, n_blocks = (max(1, -(-rows.count() // size)) for rows, size in ((whole, shard_rows), (asked, block_rows)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        values, weights = same_width(matrix(shard["vector"]), matrix(block["vector"]))
        query, found, score = top_scores(shard["id"].to_numpy(), values, block["id"].to_numpy(), weights, k)
        return pa.table({"query_id": query, "vec_id": found, "score": score.astype(np.int64)})

    return search_blocks(spread(whole, "shard", n_shards, "block", n_blocks),
                         spread(asked, "block", n_blocks, "shard", n_shards), search, k, "long")
