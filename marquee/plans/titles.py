"""Title reports: adult flag, types, writers per title text, runtimes, year bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import entry_count
from marquee.operators.ordering import attach_group_aggregates, top_k, with_scalars


def titles_non_adult_count(basics: DataFrame) -> DataFrame:
    """Titles whose adult flag is 0; NULL and any other value are left out."""
    return basics.where(F.col("is_adult") == 0).agg(F.count(F.lit(1)).alias("title_count"))


TITLES_NON_ADULT_COUNT_SQL = """
SELECT count(*)::BIGINT AS title_count FROM title_basics WHERE is_adult = 0
"""


def title_type_counts(basics: DataFrame) -> DataFrame:
    """Titles per title type, most first."""
    return (basics.groupBy("title_type").agg(F.count(F.lit(1)).alias("count_title_types"))
            .orderBy(F.col("count_title_types").desc(), F.col("title_type")))


TITLE_TYPE_COUNTS_SQL = """
SELECT title_type, count(*)::BIGINT AS count_title_types FROM title_basics
GROUP BY title_type ORDER BY count_title_types DESC, title_type
"""


def title_most_writers(basics: DataFrame, crew: DataFrame, k: int | None = 1,
                       per_title: bool = False) -> DataFrame:
    """The display title text with the most writer-list entries.

    Titles sharing one text pool their counts by design;
    ``per_title=True`` keeps titles apart.
    """
    counts = (crew.where(F.col("writers").isNotNull())
              .select("tconst", entry_count("writers").alias("_w")))
    joined = counts.join(basics.select("tconst", "primary_title"), "tconst")
    keys = ["primary_title", "tconst"] if per_title else ["primary_title"]
    pooled = joined.groupBy(*keys).agg(F.sum("_w").cast("long").alias("writers_number"))
    return top_k(pooled, [F.col("writers_number").desc(), F.col("primary_title")], k)


def titles_with_max_runtime(basics: DataFrame, limit: int | None = 50) -> DataFrame:
    """Titles with a runtime, each next to the longest runtime in the table.

    The maximum is a one-row aggregate broadcast to every task; the rows
    shown are the first ``limit`` by id (any rows answer the question).
    """
    top = basics.agg(F.max("runtime_minutes").alias("runtime_minutes_max"))
    rows = (basics.where(F.col("runtime_minutes").isNotNull())
            .select("tconst", "title_type", "primary_title", "original_title", "runtime_minutes"))
    return top_k(with_scalars(rows, top), [F.col("tconst")], limit)


def title_type_year_bounds(basics: DataFrame) -> DataFrame:
    """Every title with the earliest and latest start and end years of its type.

    The bounds are aggregated per type and joined back, rather than computed
    with a window keyed by type, which would send each type (a handful of
    values, one holding most titles) to a single task.
    """
    rows = basics.select("tconst", "title_type", "primary_title", "original_title",
                         "start_year", "end_year")
    return attach_group_aggregates(rows, ["title_type"], [
        F.min("start_year").alias("min_start_year"), F.max("start_year").alias("max_start_year"),
        F.min("end_year").alias("min_end_year"), F.max("end_year").alias("max_end_year")])


TITLE_TYPE_YEAR_BOUNDS_SQL = """
SELECT tconst, title_type, primary_title, original_title, start_year, end_year,
       min(start_year) OVER t AS min_start_year, max(start_year) OVER t AS max_start_year,
       min(end_year) OVER t AS min_end_year, max(end_year) OVER t AS max_end_year
FROM title_basics WINDOW t AS (PARTITION BY title_type)
"""
