"""Vector tables as Spark rows and as numpy matrices, and searches in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that take part in searches, one for each id.

    Rows with a null id, a null vector or a null or non-finite component are
    left out.  Of rows that share an id, the smallest vector counts.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros, which change no product."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def spread(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """Deal rows to ``n_own`` groups by their id, and repeat them for each of the other side's groups."""
    return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))


def search_blocks(shards: DataFrame, queries: DataFrame, search: Callable, k: int, score_type: str) -> DataFrame:
    """Search every (shard, block) pair and keep each query's k best over all shards.

    ``search(shard, block)`` gets two Arrow tables and returns a table of
    query_id, vec_id and score.  Rank 1 is the highest score; ties go to the
    smaller vec_id.
    """
    found = (shards.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(search, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
