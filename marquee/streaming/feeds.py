"""Streaming jobs: the feed is read as it arrives and results survive restarts.

Progress lives in a checkpoint folder.  Sinks are either Spark's file sink
(exactly-once through its own commit log) or ``foreachBatch`` writes keyed by
the micro-batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.  Re-deliveries share their original's
``loaded_at``, so a micro-batch is compared with the rows that earlier ones
wrote for the same days.  No state grows with the feed, and rows count however
late and in whatever order they arrive.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.snapshots import (FEED_COLUMNS, MERGED_COLUMNS, combine_daily_partials,
                                     daily_partials, finish_daily, vote_surges)
from marquee.sources.catalogue import SCHEMAS


def read_table_stream(spark: SparkSession, folder: str, table: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` under ``folder`` in arrival order.

    Accepts a folder holding ``<table>.parquet`` (one file or a folder of
    files); new files dropped there are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _new_rows(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The distinct rows of a micro-batch that no earlier one brought.

    They are written to ``out_dir/rows`` by batch and day of ``loaded_at`` and
    read back, so a replayed batch finds what it found the first time.  A batch
    reads only the days it holds.  Its rows are dealt by day before they are
    written, a large day to several tasks, so there are about as many files as days.
    """
    spark, rows = batch.sparkSession, f"{out_dir}/rows"
    fresh = batch.select(*FEED_COLUMNS).distinct().withColumn("loaded_day", F.to_date("loaded_at"))
    if _is_dir(spark, rows):
        # One date for each day of the batch.
        days = [r["loaded_day"] for r in batch.select(F.to_date("loaded_at").alias("loaded_day")).distinct().collect()]
        earlier = (spark.read.schema(SCHEMAS["rating_snapshots"]).parquet(rows)
                   .where((F.col("batch_id") < batch_id) & F.col("loaded_day").isin(days))
                   .select(*[F.col(c).alias(f"_{c}") for c in FEED_COLUMNS]))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FEED_COLUMNS))
        fresh = fresh.join(earlier, same, "left_anti")
    fresh.hint("rebalance", F.col("loaded_day")).write.mode("overwrite").partitionBy("loaded_day").parquet(f"{rows}/batch_id={batch_id}")
    return spark.read.schema(SCHEMAS["rating_snapshots"]).parquet(f"{rows}/batch_id={batch_id}").select(*FEED_COLUMNS)


def _run(writer, checkpoint: str, trigger_every: str | None = None):
    """Start a stream.  Without ``trigger_every`` it processes what has
    arrived and stops (a catch-up run); with it, it keeps running, one
    micro-batch per interval, and the running query is returned."""
    q = writer.option("checkpointLocation", checkpoint)
    if trigger_every is None:
        query = q.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = q.trigger(processingTime=trigger_every).start()
    return query


def stream_dedup(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str,
                 trigger_every: str | None = None):
    """Append each distinct feed row once to the clean table at ``out_dir``.

    Returns the clean table after a catch-up run, or the running query when
    ``trigger_every`` is given (read the table with ``read_clean_feed``).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _new_rows(batch, out_dir, batch_id)
    query = _run(feed.writeStream.foreachBatch(write), checkpoint, trigger_every)
    return query if trigger_every else read_clean_feed(spark, out_dir)


def read_clean_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated feed written so far."""
    rows = f"{out_dir}/rows"
    if not _is_dir(spark, rows):
        return spark.createDataFrame([], SCHEMAS["rating_snapshots"])
    return spark.read.schema(SCHEMAS["rating_snapshots"]).parquet(rows).drop("batch_id", "loaded_day")


def stream_hourly_counts(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str,
                         trigger_every: str | None = None):
    """Distinct observations and titles per hour of observation time.

    Each micro-batch adds its (hour, title) row counts as its own delta, so a
    late row updates its own hour however late it comes; the hourly view
    (``read_hourly_counts``) combines the deltas.  Returns that view after a
    catch-up run, or the running query when ``trigger_every`` is given.
    """
    deltas = f"{out_dir}/deltas"

    def write(batch: DataFrame, batch_id: int) -> None:
        (_new_rows(batch, out_dir, batch_id).groupBy(F.window("observed_at", "1 hour").start.alias("window_start"), "tconst")
         .agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{deltas}/batch_id={batch_id}"))
    query = _run(feed.writeStream.foreachBatch(write), checkpoint, trigger_every)
    return query if trigger_every else read_hourly_counts(spark, out_dir)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly counts from the deltas written so far."""
    deltas = f"{out_dir}/deltas"
    if not _is_dir(spark, deltas):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, updates bigint, "
                                         "titles bigint")
    return hourly_view(spark.read.parquet(deltas))


def hourly_view(deltas: DataFrame) -> DataFrame:
    per_title = deltas.groupBy("window_start", "tconst").agg(F.sum("rows").alias("rows"))
    return (per_title.groupBy("window_start")
            .agg(F.sum("rows").cast("long").alias("updates"), F.count(F.lit(1)).alias("titles"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "updates", "titles"))


def stream_vote_gains(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str,
                      trigger_every: str | None = None):
    """Daily vote gains kept up to date from the feed; each batch adds mergeable partials.

    Returns the gains after a catch-up run, or the running query when
    ``trigger_every`` is given (read the gains with ``read_vote_gains``).
    """
    deltas = f"{out_dir}/deltas"

    def write(batch: DataFrame, batch_id: int) -> None:
        daily_partials(_new_rows(batch, out_dir, batch_id).where(F.col("num_votes").isNotNull())) \
            .write.mode("overwrite").parquet(f"{deltas}/batch_id={batch_id}")
    query = _run(feed.writeStream.foreachBatch(write), checkpoint, trigger_every)
    return query if trigger_every else read_vote_gains(spark, out_dir)


def read_vote_gains(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily vote gains from the partials written so far."""
    deltas = f"{out_dir}/deltas"
    if not _is_dir(spark, deltas):
        return spark.createDataFrame([], "tconst string, day date, first_votes int, last_votes int, "
                                         "vote_gain bigint, observations bigint")
    return finish_daily(combine_daily_partials(spark.read.parquet(deltas).drop("batch_id")))


def stream_vote_surges(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str,
                       trigger_every: str | None = None):
    """Watch the feed for sudden jumps of votes.

    A row may arrive days late and begin, end or undo a surge, so the surges are
    worked out from the clean feed (``stream_dedup``) whenever they are read.
    Returns them after a catch-up run, or the running query when
    ``trigger_every`` is given (read them with ``read_vote_surges``).
    """
    found = stream_dedup(spark, feed, out_dir, checkpoint, trigger_every)
    return found if trigger_every else read_vote_surges(spark, out_dir)


def read_vote_surges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The surges in what has arrived so far, each once."""
    return vote_surges(read_clean_feed(spark, out_dir))


def stream_category_counts(spark: SparkSession, credits: DataFrame, out_dir: str,
                           checkpoint: str, trigger_every: str | None = None):
    """Running credit rows per category; totals live in the streaming state.

    Returns the totals after a catch-up run, or the running query when
    ``trigger_every`` is given (read them with ``read_category_counts``).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    counts = credits.groupBy("category").agg(F.count(F.lit(1)).alias("credit_rows"))
    query = _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger_every)
    return query if trigger_every else read_category_counts(spark, out_dir)


def read_category_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals of the newest completed micro-batch."""
    if not _is_dir(spark, out_dir):
        return spark.createDataFrame([], "category string, credit_rows bigint")
    return spark.read.parquet(_latest_batch(spark, out_dir))


def _latest_batch(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return f"{root}/batch_id={max(ids)}"


def stream_ratings_upsert(spark: SparkSession, base: DataFrame, feed: DataFrame, table_dir: str,
                          checkpoint: str, trigger_every: str | None = None):
    """Keep the current ratings table up to date by upserting each micro-batch.

    Versions of the table are written to ``table_dir/batch_id=<id>``; version
    ``-1`` is the base table.  A micro-batch reads the newest complete
    version before it, lets each title's latest observation win (a late row
    with an older observation never replaces a newer one), and writes the
    next version.  A replayed batch rewrites its own version.  Returns the
    current table after a catch-up run, or the running query when
    ``trigger_every`` is given (read the table with ``read_current_ratings``).
    """
    if not _is_dir(spark, f"{table_dir}/batch_id=-1"):
        (base.select("tconst", "average_rating", "num_votes",
                     F.lit(None).cast("timestamp").alias("observed_at"),
                     F.lit(None).cast("timestamp").alias("loaded_at"), F.lit("base").alias("source"))
         .write.mode("overwrite").parquet(f"{table_dir}/batch_id=-1"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = _latest_batch_before(spark, table_dir, batch_id)
        current = spark.read.parquet(previous)
        incoming = (batch.groupBy("tconst")
                    .agg(F.max_by(F.struct("average_rating", "num_votes", "observed_at", "loaded_at"),
                                  F.struct("observed_at", "loaded_at")).alias("_w"))
                    .select("tconst", "_w.*", F.lit("snapshot").alias("source")))
        both = current.unionByName(incoming)
        rank = F.struct(F.col("source") == "snapshot", F.col("observed_at"), F.col("loaded_at"))
        merged = (both.groupBy("tconst").agg(F.max_by(F.struct(*[c for c in both.columns if c != "tconst"]),
                                                      rank).alias("_w"))
                  .select("tconst", "_w.*"))
        merged.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    query = _run(feed.writeStream.foreachBatch(upsert), checkpoint, trigger_every)
    return query if trigger_every else read_current_ratings(spark, table_dir)


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of the ratings table."""
    return spark.read.parquet(_latest_batch(spark, table_dir)).select(*MERGED_COLUMNS)


def _latest_batch_before(spark: SparkSession, root: str, batch_id: int) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id="):
            i = int(name.split("=", 1)[1])
            if i < batch_id and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(i)
    return f"{root}/batch_id={max(ids)}"



SNAPSHOT_STREAM_DEDUP_SQL = """
SELECT DISTINCT tconst, average_rating, num_votes, observed_at, loaded_at FROM rating_snapshots
"""

SNAPSHOT_HOURLY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM rating_snapshots)
SELECT to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(observed_at) / 3600) * 3600 + 3600) AS window_end,
       count(*)::BIGINT AS updates, count(DISTINCT tconst)::BIGINT AS titles
FROM d GROUP BY 1, 2
"""

CREDITS_CATEGORY_RUNNING_COUNTS_SQL = """
SELECT category, count(*)::BIGINT AS credit_rows FROM title_principals GROUP BY category
"""
