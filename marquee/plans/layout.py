"""File layouts that let a lookup read only a small part of a table."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored


def write_clustered_feed(feed: DataFrame, folder: str, files: int = 64) -> None:
    """Write the observation feed to ``folder`` so that each file holds few titles and few days.

    The feed is cut by title into strips of about equal size, and each strip by
    time into files of about equal size.  A lookup by title then reads one strip,
    and one by day the same part of every strip.  A title with much of the feed
    takes up several strips, so files stay even.  Lookups by either read about
    the same share if ``files`` is a square or has a divisor near its root.
    """
    strips = next(n for n in range(isqrt(files), 0, -1) if files % n == 0)
    per_strip = files // strips
    by_title = feed.repartitionByRange(files, "tconst", "observed_at")
    # Range limits come from a sample, so rows keep the strip of one run.
    cut = stored(by_title.withColumn("_strip", F.floor(F.spark_partition_id() / per_strip).cast("int")), "strips")
    ends = [i / per_strip for i in range(1, per_strip + 1)]
    # One row for each strip and one value for each file.
    limits = cut.groupBy("_strip").agg(F.percentile_approx(F.unix_micros("observed_at"), ends, 10_000).alias("_ends"))
    part = F.size(F.filter("_ends", lambda end: end < F.unix_micros("observed_at")))
    placed = cut.join(F.broadcast(limits), "_strip").withColumn("_file", F.col("_strip") * per_strip + part)
    (placed.repartitionById(files, "_file").sortWithinPartitions("tconst", "observed_at")
     .select(*feed.columns).write.mode("overwrite").parquet(folder))


def feed_file_ranges(written: DataFrame) -> DataFrame:
    """What each file of a written feed holds: its rows and its ranges of titles and times."""
    return (written.groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count("*").alias("row_count"), F.min("tconst").alias("min_tconst"), F.max("tconst").alias("max_tconst"),
                 F.min("observed_at").alias("min_observed_at"), F.max("observed_at").alias("max_observed_at")))
