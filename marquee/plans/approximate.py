"""Approximate answers with bounded error: sketches instead of exact state.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``.  Both keep a small
fixed-size state per group that merges across tasks, so memory does not grow
with the data.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import top_k, with_scalars


def approx_people_per_category(principals: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct people per credit category (relative error about ``rsd``)."""
    return principals.groupBy("category").agg(
        F.approx_count_distinct("nconst", rsd).cast("long").alias("people"))


def approx_titles_per_region(akas: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct titles localized for each region (NULL region a group)."""
    return akas.groupBy("region").agg(
        F.approx_count_distinct("title_id", rsd).cast("long").alias("titles"))


def approx_rating_quantiles_by_type(basics: DataFrame, ratings: DataFrame,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile rating per title type; exact counts."""
    rated = (ratings.where(F.col("average_rating").isNotNull()).select("tconst", "average_rating")
             .join(basics.select("tconst", "title_type"), "tconst"))
    return (rated.groupBy("title_type")
            .agg(F.count(F.lit(1)).alias("rated"),
                 F.percentile_approx("average_rating", [0.5, 0.9], accuracy).alias("_q"))
            .select("title_type", "rated", F.col("_q")[0].cast("double").alias("median_rating"),
                    F.col("_q")[1].cast("double").alias("p90_rating")))


def approx_top_credited_people(principals: DataFrame, k: int = 20, share: float = 0.01) -> DataFrame:
    """The ``k`` people holding the most credit rows, and all others with over ``share`` of the rows.

    Counting per person combines map-side before the shuffle, so even a
    person holding a large share of the rows costs one row per task; the
    counts are then exact, well inside any error bound.  No more than
    ``1 / share`` people can hold over ``share`` of the rows, so that many are
    cut per task before the final merge.
    """
    counts = principals.groupBy("nconst").agg(F.count(F.lit(1)).alias("est_rows"))
    order = [F.col("est_rows").desc(), F.col("nconst")]
    most = top_k(counts, order, max(k, ceil(1 / share)))
    ranked = most.withColumn("_place", F.row_number().over(Window.orderBy(*order)))
    total = principals.agg(F.count(F.lit(1)).alias("_total"))
    return (with_scalars(ranked, total).where((F.col("_place") <= k) | (F.col("est_rows") > share * F.col("_total")))
            .select("nconst", "est_rows"))
