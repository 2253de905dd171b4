"""The rating observation feed: merging, daily gains, regressions, late rows.

Feed rows carry ``observed_at`` (when the value held) and ``loaded_at``
(when it arrived).  A title's observations are ordered by ``observed_at``
then ``loaded_at``; rows equal in every column are re-deliveries and count
once.  One blockbuster title may hold a large share of the feed, so per-title
work is either a mergeable aggregate (combined map-side) or split by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import running_max_before, top_k_per_group

FEED_COLUMNS = ["tconst", "average_rating", "num_votes", "observed_at", "loaded_at"]
MERGED_COLUMNS = ["tconst", "average_rating", "num_votes", "observed_at", "source"]


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def epoch_hour(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / 3600)


def observation_order() -> Column:
    return F.struct("observed_at", "loaded_at")


def latest_per_title(feed: DataFrame) -> DataFrame:
    """Each title's latest observation (latest observed_at, then loaded_at).

    ``max_by`` is a mergeable aggregate, so a title holding much of the feed
    is reduced on every task before the shuffle.
    """
    return (feed.groupBy("tconst")
            .agg(F.max_by(F.struct("average_rating", "num_votes", "observed_at"),
                          observation_order()).alias("_w"))
            .select("tconst", "_w.average_rating", "_w.num_votes", "_w.observed_at"))


def merge_latest(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Titles with observations take their latest values; the others keep the base row."""
    snap = latest.select("tconst", "average_rating", "num_votes", "observed_at",
                         F.lit("snapshot").alias("source"))
    kept = (base.join(latest.select("tconst"), "tconst", "left_anti")
            .select("tconst", "average_rating", "num_votes",
                    F.lit(None).cast("timestamp").alias("observed_at"), F.lit("base").alias("source")))
    return snap.unionByName(kept)


def ratings_snapshot_upsert(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """The ratings table with every observed title carrying its latest observation."""
    return merge_latest(ratings.select("tconst", "average_rating", "num_votes"), latest_per_title(feed))


RATINGS_SNAPSHOT_UPSERT_SQL = """
WITH latest AS (
  SELECT tconst, arg_max(struct_pack(a := average_rating, v := num_votes, o := observed_at),
                         struct_pack(o := observed_at, l := loaded_at)) AS w
  FROM rating_snapshots GROUP BY tconst)
SELECT tconst, w.a AS average_rating, w.v AS num_votes, w.o AS observed_at, 'snapshot' AS source FROM latest
UNION ALL
SELECT tconst, average_rating, num_votes, NULL::TIMESTAMPTZ, 'base' FROM title_ratings
WHERE tconst NOT IN (SELECT tconst FROM latest)
"""


def distinct_vote_rows(feed: DataFrame) -> DataFrame:
    """Observations with a vote count, re-deliveries removed."""
    return feed.where(F.col("num_votes").isNotNull()).select(*FEED_COLUMNS).distinct()


def daily_partials(rows: DataFrame) -> DataFrame:
    """Per (title, day): first and last observation and their count; mergeable."""
    return (rows.withColumn("day", utc_day("observed_at"))
            .groupBy("tconst", "day")
            .agg(F.min(observation_order()).alias("first_key"),
                 F.min_by("num_votes", observation_order()).alias("first_votes"),
                 F.max(observation_order()).alias("last_key"),
                 F.max_by("num_votes", observation_order()).alias("last_votes"),
                 F.count(F.lit(1)).alias("observations")))


def combine_daily_partials(parts: DataFrame) -> DataFrame:
    """Merge partial (title, day) summaries, e.g. one per micro-batch."""
    return (parts.groupBy("tconst", "day")
            .agg(F.min_by("first_votes", "first_key").alias("first_votes"),
                 F.max_by("last_votes", "last_key").alias("last_votes"),
                 F.sum("observations").cast("long").alias("observations")))


def finish_daily(parts: DataFrame) -> DataFrame:
    return parts.select("tconst", "day", F.col("first_votes").cast("int").alias("first_votes"),
                        F.col("last_votes").cast("int").alias("last_votes"),
                        (F.col("last_votes").cast("long") - F.col("first_votes")).alias("vote_gain"),
                        F.col("observations").cast("long").alias("observations"))


def vote_gains_daily(feed: DataFrame) -> DataFrame:
    """Votes gained per title and UTC day between its first and last observation."""
    return finish_daily(combine_daily_partials(daily_partials(distinct_vote_rows(feed))))


VOTE_GAINS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM rating_snapshots WHERE num_votes IS NOT NULL)
SELECT tconst, (observed_at AT TIME ZONE 'UTC')::DATE AS day,
       arg_min(num_votes, struct_pack(o := observed_at, l := loaded_at)) AS first_votes,
       arg_max(num_votes, struct_pack(o := observed_at, l := loaded_at)) AS last_votes,
       (arg_max(num_votes, struct_pack(o := observed_at, l := loaded_at))::BIGINT
        - arg_min(num_votes, struct_pack(o := observed_at, l := loaded_at))) AS vote_gain,
       count(*)::BIGINT AS observations
FROM d GROUP BY tconst, day
"""


def trending_titles_daily(gains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the largest vote gain each day."""
    top = top_k_per_group(gains.select("day", "tconst", "vote_gain"), ["day"],
                          [F.col("vote_gain").desc(), F.col("tconst")], k)
    return top.select("day", "tconst", "vote_gain")


def vote_count_regressions(feed: DataFrame) -> DataFrame:
    """Observations whose vote count is below the title's previous observation.

    The previous observation is found within (title, hour of observation)
    windows, and for the first row of an hour from the last row of the
    title's latest earlier hour with data.  A title's history is therefore
    split into hours instead of sorted on one task.
    """
    rows = (distinct_vote_rows(feed).select("tconst", "observed_at", "loaded_at", "num_votes")
            .withColumn("_hour", epoch_hour("observed_at")))
    hours = (rows.groupBy("tconst", "_hour")
             .agg(F.max_by("num_votes", observation_order()).alias("_hour_last")))
    prior_hour = hours.select(
        "tconst", "_hour",
        F.lag("_hour_last").over(Window.partitionBy("tconst").orderBy("_hour")).alias("_prior_last"))
    w = Window.partitionBy("tconst", "_hour").orderBy("observed_at", "loaded_at")
    with_prev = (rows.withColumn("_lag", F.lag("num_votes").over(w))
                 .withColumn("_first", F.row_number().over(w) == 1)
                 .join(prior_hour, ["tconst", "_hour"]))
    prev = F.when(F.col("_first"), F.col("_prior_last")).otherwise(F.col("_lag"))
    return (with_prev.withColumn("previous_votes", prev)
            .where(F.col("num_votes") < F.col("previous_votes"))
            .select("tconst", "observed_at", "loaded_at", "num_votes",
                    F.col("previous_votes").cast("int").alias("previous_votes")))


VOTE_COUNT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT tconst, observed_at, loaded_at, num_votes FROM rating_snapshots
           WHERE num_votes IS NOT NULL),
l AS (SELECT *, lag(num_votes) OVER (PARTITION BY tconst ORDER BY observed_at, loaded_at) AS previous_votes
      FROM d)
SELECT tconst, observed_at, loaded_at, num_votes, previous_votes FROM l WHERE num_votes < previous_votes
"""


def mark_late_rows(feed: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Flag rows observed more than ``allowance_seconds`` before the newest
    observation among rows that arrived strictly earlier (by ``loaded_at``).

    The newest-so-far observation is a running maximum over the distinct
    arrival times, computed in ranges (see ``running_max_before``) and joined
    back by arrival time.
    """
    per_arrival = feed.groupBy("loaded_at").agg(F.max("observed_at").alias("_newest"))
    frontier = running_max_before(per_arrival, "loaded_at", "_newest", "_frontier").drop("_newest")
    lag_seconds = F.floor((F.unix_micros("loaded_at") - F.unix_micros("observed_at")) / 1_000_000)
    late = F.coalesce(F.unix_micros("observed_at")
                      < F.unix_micros("_frontier") - F.lit(allowance_seconds * 1_000_000), F.lit(False))
    return (feed.join(frontier, "loaded_at")
            .select(*FEED_COLUMNS, lag_seconds.cast("long").alias("lag_seconds"), late.alias("_late")))


def late_snapshot_rows(feed: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    return (mark_late_rows(feed, allowance_seconds).where("_late").drop("_late"))


LATE_SNAPSHOT_QUARANTINE_SQL = """
WITH a AS (SELECT loaded_at, max(observed_at) AS newest FROM rating_snapshots GROUP BY loaded_at),
f AS (SELECT loaded_at, max(newest) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS frontier FROM a)
SELECT s.tconst, s.average_rating, s.num_votes, s.observed_at, s.loaded_at,
       floor((epoch_us(s.loaded_at) - epoch_us(s.observed_at)) / 1000000)::BIGINT AS lag_seconds
FROM rating_snapshots s JOIN f USING (loaded_at)
WHERE s.observed_at < f.frontier - INTERVAL 1 HOUR
"""


def split_late_rows(feed: DataFrame, out_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Write late rows to ``<out>/late=true`` (the quarantine) and on-time rows to
    ``<out>/late=false`` (passed downstream) in one pass; return the late rows."""
    marked = mark_late_rows(feed, allowance_seconds).withColumnRenamed("_late", "late")
    marked.write.mode("overwrite").partitionBy("late").parquet(out_dir)
    spark = feed.sparkSession
    return spark.read.parquet(out_dir).where(F.col("late").cast("string") == "true").drop("late")


def title_rating_history(feed: DataFrame) -> DataFrame:
    """For each title, the periods during which its observed rating stayed the same.

    A later row about the same moment corrects the earlier one.  Observations
    are first merged within each hour, so that a title with very many of them
    isn't sorted in one task; the hours' periods are then merged in turn.
    """
    seen = (feed.groupBy("tconst", "observed_at")
            .agg(F.max_by(F.struct("average_rating"), "loaded_at").alias("_r"))
            .select("tconst", "_r.average_rating", F.col("observed_at").alias("valid_from"), F.lit(1).alias("observations"))
            .where(F.col("average_rating").isNotNull()))
    hourly = _merge_periods(seen.withColumn("_hour", epoch_hour("valid_from")), ["tconst", "_hour"])
    following = F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("valid_from"))
    return _merge_periods(hourly, ["tconst"]).select(
        "tconst", "average_rating", "valid_from", following.alias("valid_to"), "observations")


def _merge_periods(periods: DataFrame, group: list[str]) -> DataFrame:
    """Join successive periods of a group that have the same rating."""
    in_order = Window.partitionBy(*group).orderBy("valid_from")
    changed = ~F.col("average_rating").eqNullSafe(F.lag("average_rating").over(in_order))
    return (periods.withColumn("_changed", changed.cast("long"))
            .withColumn("_period", F.sum("_changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*group, "_period", "average_rating")
            .agg(F.min("valid_from").alias("valid_from"), F.sum("observations").alias("observations")))


TITLE_RATING_HISTORY_SQL = """
WITH seen AS (
  SELECT tconst, observed_at, average_rating FROM rating_snapshots
  QUALIFY row_number() OVER (PARTITION BY tconst, observed_at ORDER BY loaded_at DESC) = 1),
marked AS (
  SELECT *, average_rating IS DISTINCT FROM lag(average_rating) OVER (PARTITION BY tconst ORDER BY observed_at) AS changed
  FROM seen WHERE average_rating IS NOT NULL),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY tconst ORDER BY observed_at) AS period FROM marked),
periods AS (
  SELECT tconst, any_value(average_rating) AS average_rating, min(observed_at) AS valid_from, count(*)::BIGINT AS observations
  FROM numbered GROUP BY tconst, period)
SELECT tconst, average_rating, valid_from,
       lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from) AS valid_to, observations
FROM periods
"""


DAY_MICROS = 86_400_000_000


def vote_surges(feed: DataFrame, jump: float = 1.5) -> DataFrame:
    """Each time a title's votes rose to more than ``jump`` times their lowest count of the last 24 hours.

    Observations above that limit that follow one another are one surge.  A
    title's observations are split by day, so that a title with much of the feed
    isn't sorted on one task.  A day also gets the day before, moved on by 24
    hours: what counts of it for an observation is then what comes at or after
    it, so the lowest count is a running one from either end of the day.
    A surge that lasts for days has the same number of ordinary observations
    before all of its own, which is how its parts find each other.
    """
    # The latest row counts even if it has no votes, which leaves the observation out.
    winner = F.max_by(F.coalesce("num_votes", F.lit(-1)), "loaded_at").alias("num_votes")
    seen = (feed.groupBy("tconst", "observed_at").agg(winner).where(F.col("num_votes") >= 0)
            .withColumn("at", F.unix_micros("observed_at")).withColumn("day", F.floor(F.col("at") / DAY_MICROS)))
    both_days = (seen.withColumn("moved", F.explode(F.array(F.lit(0), F.lit(1))))
                 .withColumn("at", F.col("at") + F.col("moved") * DAY_MICROS).withColumn("day", F.col("day") + F.col("moved")))
    backwards = (Window.partitionBy("tconst", "day").orderBy(F.col("at").desc(), F.col("moved").desc())
                 .rowsBetween(Window.unboundedPreceding, 0))
    within = Window.partitionBy("tconst", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    judged = (both_days.withColumn("day_before", F.min(F.when(F.col("moved") == 1, F.col("num_votes"))).over(backwards))
              .withColumn("same_day", F.min(F.when(F.col("moved") == 0, F.col("num_votes"))).over(within))
              .where("moved = 0").withColumn("base", F.least("day_before", "same_day"))
              .withColumn("high", F.col("num_votes") > jump * F.col("base")))
    ordinary = F.when(F.col("high"), 0).otherwise(1)
    days = judged.groupBy("tconst", "day").agg(F.sum(ordinary).alias("of_day"))
    earlier = Window.partitionBy("tconst").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("tconst", "day", F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("earlier"))
    high = judged.withColumn("so_far", F.sum(ordinary).over(within)).where("high").join(days, ["tconst", "day"])
    return (high.groupBy("tconst", (F.col("earlier") + F.col("so_far")).alias("surge"))
            .agg(F.min("observed_at").alias("started_at"), F.max("observed_at").alias("ended_at"),
                 F.min_by("base", "at").alias("base_votes"), F.max("num_votes").alias("top_votes")).drop("surge"))


VOTE_SURGES_SQL = """
WITH seen AS (SELECT tconst, observed_at, arg_max(coalesce(num_votes, -1), loaded_at) AS v FROM rating_snapshots GROUP BY ALL),
based AS (SELECT *, min(v) OVER (PARTITION BY tconst ORDER BY observed_at
                                 RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS base FROM seen WHERE v >= 0),
runs AS (SELECT *, v > 1.5 * base AS high,
                sum((v <= 1.5 * base)::INT) OVER (PARTITION BY tconst ORDER BY observed_at) AS run FROM based)
SELECT tconst, min(observed_at) AS started_at, max(observed_at) AS ended_at, arg_min(base, observed_at) AS base_votes,
       max(v) AS top_votes
FROM runs WHERE high GROUP BY tconst, run
"""
