"""Ordered operators that stay distributed.

A window with no partition key runs on a single task; a window keyed by a
column with few values runs on a few.  The operators here keep the same
answers while spreading the work:

* ``top_k`` and ``top_k_per_group`` let Spark cut early (a per-partition
  top-k, or a partial per-group limit before the shuffle).
* ``cumulative_by_key`` computes running totals over the distinct values of
  a sort key with a bucketed prefix sum: buckets from approximate quantiles,
  one small table of bucket totals, and windows partitioned by bucket.
* ``with_global_position`` numbers rows 0..n-1 in a total order like
  ``zipWithIndex``: range partitioning sorts the data across tasks and a
  table with one row per partition turns local numbers into global ones.
* ``forward_window_max`` evaluates a sliding window of following rows over
  that global order by cutting it into blocks and copying each block's
  first rows into the block before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir, stored

PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a global aggregate (exactly one row) to every row.

    ``one_row`` must come from an ungrouped ``agg``, so it has one row by
    construction; it is broadcast and the join adds columns without
    multiplying rows.
    """
    return df.crossJoin(F.broadcast(one_row))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; every row when ``k`` is None.

    Planned as TakeOrderedAndProject: each task keeps its own top ``k`` and
    only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "_rn") -> DataFrame:
    """The first ``k`` rows of each group.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before
    the shuffle, so a hot group sends at most ``k`` rows per input task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .drop(rank_col))


def cumulative_by_key(per_key: DataFrame, key: str, sums: Sequence[str],
                      descending: bool = True, buckets: int = 64) -> DataFrame:
    """Running sums over the distinct, non-NULL values of ``key``.

    ``per_key`` holds one row per key value with additive measures ``sums``.
    Each output row adds ``cum_<m>`` = the total of ``m`` over every key
    ordered at or before it (descending or ascending).  Rows with a NULL key
    are returned with NULL running sums; callers give them their own rule.

    Work is split into ``buckets`` ranges of the key taken from approximate
    quantiles, so no task sees more than about 1/buckets of the keys; only a
    table with one row per bucket is combined in one place.
    """
    keyed = per_key.where(F.col(key).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = keyed.agg(F.percentile_approx(key, probs, 10000).alias("_bounds"))
    if descending:
        bucket_expr = F.size(F.filter("_bounds", lambda b: b > F.col(key)))
    else:
        bucket_expr = F.size(F.filter("_bounds", lambda b: b < F.col(key)))
    # one-row table of bounds: its size is fixed by ``buckets``
    bucketed = (with_scalars(keyed, bounds)
                     .withColumn("_bucket", bucket_expr)
                     .drop("_bounds"))
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(m).alias(f"_bt_{m}") for m in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # one row per bucket, at most ``buckets`` rows
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{m}").over(before), F.lit(0)).alias(f"_off_{m}")
          for m in sums])
    key_order = F.col(key).desc() if descending else F.col(key).asc()
    within = (Window.partitionBy("_bucket").orderBy(key_order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = (bucketed.join(F.broadcast(offsets), "_bucket")
               .select(*per_key.columns,
                       *[(F.sum(m).over(within) + F.col(f"_off_{m}")).alias(f"cum_{m}")
                         for m in sums]))
    nulls = per_key.where(F.col(key).isNull()).select(
        *per_key.columns, *[F.lit(None).cast(per_key.schema[m].dataType).alias(f"cum_{m}")
                            for m in sums])
    return running.unionByName(nulls)


def with_global_position(df: DataFrame, order: Sequence[Column], partitions: int,
                         pos_col: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row in a total ``order``.

    ``order`` must be total (unique); ties would be numbered arbitrarily.
    The range partitioner samples the order to split rows evenly over
    ``partitions`` tasks, even when one value of the leading column is
    common, because later columns split it.  Its limits come from a random
    sample and may differ each time it runs, so the numbered rows are
    checkpointed and both the partition sizes and the rows are read from there.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), PARTITION_BITS))
                .checkpoint())
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: bounded by ``partitions``
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(pos_col, F.col("_off") + F.col("_local"))
                  .drop("_pid", "_local", "_off"))


def forward_window_max(positioned: DataFrame, value: str, following: int,
                       out_col: str, block_rows: int = 100_000,
                       pos_col: str = "_pos") -> DataFrame:
    """max(``value``) over each row and the ``following`` rows after it.

    Positions are cut into blocks of ``block_rows``; each block also receives
    copies of the first ``following`` rows of the next block, so a window
    partitioned by block sees every row it needs.  Only those few copies are
    duplicated.
    """
    size = max(block_rows, following)
    base = positioned.withColumn("_block", F.floor(F.col(pos_col) / size)).withColumn("_copy", F.lit(False))
    halo = (base.where(F.col(pos_col) % size < following)
                .withColumn("_block", F.col("_block") - 1)
                .withColumn("_copy", F.lit(True)))
    w = Window.partitionBy("_block").orderBy(pos_col).rowsBetween(0, following)
    return (base.unionByName(halo)
                .withColumn(out_col, F.max(value).over(w))
                .where(~F.col("_copy"))
                .drop("_block", "_copy"))


def attach_group_aggregates(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row without a window over the rows.

    The group table is aggregated with map-side combining and joined back
    null-safely (a NULL key is a group, as in a window).  A window keyed by a
    column with few values would send each whole group to one task; here the
    group table is stored first, so that Spark knows its size: a small one is
    broadcast and the rows are never shuffled.
    """
    grouped = stored(df.groupBy(*keys).agg(*aggs), "groups")
    renamed = grouped.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                             *[c for c in grouped.columns if c not in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_g_{k}" for k in keys])


def running_max_before(per_key: DataFrame, key: str, value: str, out_col: str,
                       buckets: int | None = None) -> DataFrame:
    """For each distinct ``key`` (ascending), max(``value``) over strictly smaller keys.

    ``per_key`` has one row per non-NULL key.  As in ``cumulative_by_key``,
    keys are split into ranges from approximate quantiles; each range is
    scanned by its own task and a table with one row per range carries the
    maxima of the ranges before it.  The smallest key gets NULL.  Without
    ``buckets`` there are as many ranges as shuffle partitions.
    """
    buckets = buckets or max(2, int(per_key.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = per_key.where(F.col(key).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = keyed.agg(F.percentile_approx(key, probs, 10000).alias("_bounds"))
    # one-row table of bounds: its size is fixed by ``buckets``
    bucketed = (with_scalars(keyed, bounds)
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(key))))
                .drop("_bounds"))
    tops = bucketed.groupBy("_bucket").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("_bucket", F.max("_top").over(before).alias("_prior"))
    within = (Window.partitionBy("_bucket").orderBy(key)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .select(*per_key.columns,
                    F.greatest(F.col("_prior"), F.max(value).over(within)).alias(out_col)))
