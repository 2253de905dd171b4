"""Episode reports: seasons, early episodes, latest seasons and episode ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import top_k

EPISODE_COLUMNS = ["tconst", "parent_tconst", "season_number", "episode_number"]


def episodes_in_season(episodes: DataFrame, season: int = 6) -> DataFrame:
    """Episodes whose season number equals ``season``; NULL seasons never match."""
    return episodes.where(F.col("season_number") == season).select(*EPISODE_COLUMNS)


EPISODES_IN_SEASON_SQL = """
SELECT tconst, parent_tconst, season_number, episode_number
FROM title_episode WHERE season_number = 6
"""


def episodes_early_in_season(episodes: DataFrame, season: int = 1, episode_bound: int = 10,
                             limit: int | None = 5) -> DataFrame:
    """Up to ``limit`` episodes of a season's opening (season = value, episode < bound).

    Any qualifying rows answer the question; ordering by id makes the answer
    repeatable and lets each task keep only its first ``limit`` rows.
    """
    q = episodes.where((F.col("season_number") == season)
                       & (F.col("episode_number") < episode_bound))
    return top_k(q.select(*EPISODE_COLUMNS), [F.col("tconst")], limit)


def series_latest_season(episodes: DataFrame, limit: int | None = 10) -> DataFrame:
    """Highest season per series for up to ``limit`` series (latest seasons first)."""
    agg = (episodes.where(F.col("parent_tconst").isNotNull() & F.col("season_number").isNotNull())
           .groupBy("parent_tconst")
           .agg(F.max("season_number").alias("max_season_number")))
    return top_k(agg, [F.col("max_season_number").desc(), F.col("parent_tconst")], limit)


def episode_rank_in_season(episodes: DataFrame, limit: int | None = 50) -> DataFrame:
    """Rank episodes by episode number within each (series, season), with gaps after ties.

    Ranks are defined over all rows with a season and an episode number (a
    NULL series is one group).  When only ``limit`` rows are wanted, those
    rows are chosen first and their ranks counted from the rows of their own
    groups, so no window has to sort a long-running show on one task.
    """
    valid = (episodes.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
             .select(*EPISODE_COLUMNS))
    order = [F.col("parent_tconst"), F.col("season_number"), F.col("episode_number"), F.col("tconst")]
    if limit is None:
        w = Window.partitionBy("parent_tconst", "season_number").orderBy("episode_number")
        return valid.withColumn("episode_rank", F.rank().over(w))
    chosen = top_k(valid, order, limit)
    c = chosen.select(*[F.col(x).alias(f"c_{x}") for x in EPISODE_COLUMNS])
    v = valid.select(F.col("parent_tconst").alias("v_parent"), F.col("season_number").alias("v_season"),
                     F.col("episode_number").alias("v_episode"))
    # ``chosen`` holds at most ``limit`` rows
    smaller = (v.join(F.broadcast(c),
                      v.v_parent.eqNullSafe(c.c_parent_tconst)
                      & (v.v_season == c.c_season_number)
                      & (v.v_episode < c.c_episode_number))
               .groupBy("c_tconst").agg(F.count(F.lit(1)).alias("_smaller")))
    return (chosen.join(smaller, chosen.tconst == smaller.c_tconst, "left")
            .select(*[chosen[x] for x in EPISODE_COLUMNS],
                    (F.coalesce(F.col("_smaller"), F.lit(0)) + 1).cast("int").alias("episode_rank"))
            .orderBy(*order))


def season_episode_gaps(episodes: DataFrame, largest: int = 9_999_999) -> DataFrame:
    """Ranges of episode numbers that a series' season lacks below its greatest one.

    Numbers above ``largest`` are dates, not positions.
    """
    known = (episodes.where(F.col("parent_tconst").isNotNull() & F.col("season_number").isNotNull()
                            & F.col("episode_number").between(1, largest))
             .select("parent_tconst", "season_number", "episode_number").distinct())
    season = Window.partitionBy("parent_tconst", "season_number").orderBy("episode_number")
    before = F.coalesce(F.lag("episode_number").over(season), F.lit(0))
    return (known.withColumn("first_missing", before + 1).where(F.col("first_missing") < F.col("episode_number"))
            .select("parent_tconst", "season_number", "first_missing", (F.col("episode_number") - 1).alias("last_missing")))


SEASON_EPISODE_GAPS_SQL = """
WITH known AS (SELECT DISTINCT parent_tconst, season_number, episode_number FROM title_episode
               WHERE parent_tconst IS NOT NULL AND season_number IS NOT NULL AND episode_number BETWEEN 1 AND 9999999),
runs AS (SELECT *, coalesce(lag(episode_number) OVER (PARTITION BY parent_tconst, season_number ORDER BY episode_number), 0) AS before
         FROM known)
SELECT parent_tconst, season_number, (before + 1)::INT AS first_missing, (episode_number - 1)::INT AS last_missing
FROM runs WHERE episode_number > before + 1
"""
