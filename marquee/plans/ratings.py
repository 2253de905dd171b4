"""Rating reports: counts, bands, running totals, forward maxima, director means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import has_entry
from marquee.operators.ordering import (cumulative_by_key, forward_window_max, with_global_position,
                                        with_scalars)
from marquee.plans.common import mean_or_null


def ratings_high_count(ratings: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Rated titles with average rating strictly above ``threshold``."""
    return (ratings.where(F.col("average_rating") > threshold)
            .agg(F.count(F.lit(1)).alias("title_count")))


RATINGS_HIGH_COUNT_SQL = """
SELECT count(*)::BIGINT AS title_count FROM title_ratings WHERE average_rating > 8.0
"""


def ratings_few_votes_count(ratings: DataFrame, threshold: int = 100) -> DataFrame:
    """Rated titles with strictly fewer than ``threshold`` votes."""
    return (ratings.where(F.col("num_votes") < threshold)
            .agg(F.count(F.lit(1)).alias("title_count")))


RATINGS_FEW_VOTES_COUNT_SQL = """
SELECT count(*)::BIGINT AS title_count FROM title_ratings WHERE num_votes < 100
"""


def ratings_votes_by_band(ratings: DataFrame) -> DataFrame:
    """Mean votes per whole-number rating band (10.0 and NULL are bands of their own)."""
    band = (F.col("average_rating") - (F.col("average_rating") % 1)).alias("rating_interval")
    return (ratings.groupBy(band)
            .agg(F.avg("num_votes").alias("avg_num_votes"))
            .orderBy(F.col("rating_interval").asc_nulls_first()))


RATINGS_VOTES_BY_BAND_SQL = """
SELECT average_rating - (average_rating % 1) AS rating_interval,
       avg(num_votes)::DOUBLE AS avg_num_votes
FROM title_ratings GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def ratings_running_totals(ratings: DataFrame, buckets: int = 64) -> DataFrame:
    """Votes and mean rating over all titles rated at least as high as each title.

    Equal ratings share one value, and NULL ratings (ordered last, tied with
    each other) see the whole table.  Titles are first reduced to one row per
    distinct rating; running sums run over that small table in buckets and
    are joined back, so no task ever holds the whole ratings table.
    """
    per_rating = ratings.groupBy("average_rating").agg(
        F.coalesce(F.sum("num_votes").cast("long"), F.lit(0).cast("long")).alias("votes"),
        F.sum(F.col("average_rating").cast("decimal(12,4)")).alias("rating_sum"),
        F.count("average_rating").alias("rated"))
    running = cumulative_by_key(per_rating, "average_rating", ["votes", "rating_sum", "rated"],
                                descending=True, buckets=buckets)
    totals = per_rating.agg(F.sum("votes").alias("t_votes"), F.sum("rating_sum").alias("t_rsum"),
                            F.sum("rated").alias("t_rated"))
    # one-row table of grand totals, for the NULL-rated rows whose frame is everything
    is_null = F.col("average_rating").isNull()
    frame = (with_scalars(running, totals)
             .select(F.col("average_rating").alias("_r"),
                     F.coalesce(F.when(is_null, F.col("t_votes")).otherwise(F.col("cum_votes")),
                                F.lit(0)).cast("long").alias("running_total_votes"),
                     F.when(is_null, F.col("t_rsum")).otherwise(F.col("cum_rating_sum")).alias("_rsum"),
                     F.when(is_null, F.col("t_rated")).otherwise(F.col("cum_rated")).alias("_rated"))
             .select("_r", "running_total_votes",
                     F.when(F.col("_rated") > 0, F.col("_rsum").cast("double") / F.col("_rated"))
                      .cast("double").alias("running_avg_rating")))
    return (ratings.join(frame, ratings.average_rating.eqNullSafe(frame._r))
            .select("tconst", "average_rating", "num_votes", "running_total_votes",
                    "running_avg_rating"))


RATINGS_RUNNING_TOTALS_SQL = """
SELECT tconst, average_rating, num_votes,
       coalesce(sum(num_votes) OVER w, 0)::BIGINT AS running_total_votes,
       (sum(average_rating::DECIMAL(12,4)) OVER w)::DOUBLE
         / count(average_rating) OVER w AS running_avg_rating
FROM title_ratings
WINDOW w AS (ORDER BY average_rating DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def ratings_forward_max(ratings: DataFrame, following: int = 4, partitions: int | None = None,
                        block_rows: int = 100_000) -> DataFrame:
    """Best rating among each title and the next ``following`` titles by votes.

    Rows are ordered by votes (most first, NULL votes last) with the id
    breaking ties, numbered across the cluster, and the sliding window is
    evaluated per block of positions.
    """
    spark = ratings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("num_votes").desc_nulls_last(), F.col("tconst").asc_nulls_last()]
    positioned = with_global_position(ratings.select("tconst", "average_rating", "num_votes"),
                                      order, n)
    return (forward_window_max(positioned, "average_rating", following, "highest_rating_group",
                               block_rows=block_rows)
            .drop("_pos"))


RATINGS_FORWARD_MAX_SQL = """
SELECT tconst, average_rating, num_votes,
       max(average_rating) OVER (ORDER BY num_votes DESC NULLS LAST, tconst
                                 ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS highest_rating_group
FROM title_ratings
"""


def director_mean_rating(crew: DataFrame, ratings: DataFrame,
                         director_id: str = "nm0005690") -> DataFrame:
    """Mean rating of the titles whose director list holds ``director_id`` as a whole entry."""
    titles = crew.where(has_entry("directors", director_id)).select("tconst")
    joined = titles.join(ratings.select("tconst", "average_rating"), "tconst")
    return joined.agg(mean_or_null("average_rating").alias("avg_rating"))


def director_mean_rating_sql(director_id: str) -> str:
    return f"""
SELECT CASE WHEN count(r.average_rating) > 0 THEN
         sum(r.average_rating::DECIMAL(12,4))::DOUBLE / count(r.average_rating) END AS avg_rating
FROM title_crew c JOIN title_ratings r USING (tconst)
WHERE list_contains(string_split(c.directors, ','), '{director_id}')
"""



# Mean rating of the default director's titles.
DIRECTOR_MEAN_RATING_SQL = director_mean_rating_sql("nm0005690")


def movie_chart_weighted(basics: DataFrame, ratings: DataFrame, k: int = 250) -> DataFrame:
    """The best movies by a rating that few votes pull towards the mean of all movies."""
    movies = (basics.where(F.col("title_type") == "movie").select("tconst", "primary_title")
              .join(ratings.where(F.col("average_rating").isNotNull() & (F.col("num_votes") >= 1)), "tconst"))
    # one row, whatever the number of movies
    means = movies.agg(F.avg("average_rating").alias("_c"), F.avg("num_votes").alias("_m"))
    weighted = ((F.col("num_votes") * F.col("average_rating") + F.col("_m") * F.col("_c"))
                / (F.col("num_votes") + F.col("_m")))
    return (with_scalars(movies, means)
            .select("tconst", "primary_title", "average_rating", "num_votes", weighted.alias("weighted_rating"))
            .orderBy(F.desc("weighted_rating"), "tconst").limit(k))


MOVIE_CHART_WEIGHTED_SQL = """
WITH movies AS (SELECT tconst, primary_title, average_rating, num_votes FROM title_basics JOIN title_ratings USING (tconst)
                WHERE title_type = 'movie' AND average_rating IS NOT NULL AND num_votes >= 1),
means AS (SELECT avg(average_rating) AS c, avg(num_votes) AS m FROM movies)
SELECT movies.*, (num_votes * average_rating + m * c) / (num_votes + m) AS weighted_rating
FROM movies, means ORDER BY weighted_rating DESC, tconst LIMIT 250
"""
