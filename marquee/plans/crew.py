"""Crew reports over the director and writer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists import entries
from marquee.operators.ordering import top_k


def titles_without_writers(crew: DataFrame) -> DataFrame:
    """Crew rows with no writers list."""
    return crew.where(F.col("writers").isNull()).select("tconst", "directors", "writers")


TITLES_WITHOUT_WRITERS_SQL = """
SELECT tconst, directors, writers FROM title_crew WHERE writers IS NULL
"""


def titles_largest_crew(crew: DataFrame, k: int | None = 10, drop_empty: bool = False) -> DataFrame:
    """Titles with the most distinct people across their director and writer lists.

    Per row, both lists are joined (NULLs skipped) and split; with both
    lists NULL that leaves one empty member, counted as one.  Members are
    sorted so ``whole_crew`` is repeatable.  ``drop_empty=True`` drops empty
    members, so a title with no crew counts 0.
    """
    members = F.array_sort(F.array_distinct(entries(F.concat_ws(",", "directors", "writers"))))
    if drop_empty:
        members = F.filter(members, lambda x: x != F.lit(""))
    per_title = crew.select("tconst", members.alias("_m")).select(
        "tconst", F.array_join("_m", ",").alias("whole_crew"),
        F.size("_m").cast("int").alias("total_count"))
    return top_k(per_title, [F.col("total_count").desc(), F.col("tconst")], k)


def titles_solo_creator(crew: DataFrame) -> DataFrame:
    """Titles whose single director also is the single writer (exact text)."""
    return (crew.where(F.col("directors").isNotNull()
                       & (F.col("writers") == F.col("directors"))
                       & ~F.col("directors").contains(","))
            .select("tconst", F.col("directors").alias("person")))


TITLES_SOLO_CREATOR_SQL = """
SELECT tconst, directors AS person FROM title_crew
WHERE directors IS NOT NULL AND writers = directors AND NOT contains(directors, ',')
"""


def directors_in_cast(crew: DataFrame, principals: DataFrame, exact: bool = False) -> DataFrame:
    """Credits with a character whose person id occurs in the title's directors text.

    The test is a plain substring test, so an id that is a prefix of a longer
    id matches; ``exact=True`` requires a whole list entry instead.  Rows are
    numbered per title by person id.
    """
    d = crew.where(F.col("directors").isNotNull()).select("tconst", "directors")
    p = (principals.where(F.col("characters").isNotNull())
         .select("tconst", "nconst", "characters", "ordering"))
    listed = (F.array_contains(entries("directors"), F.col("nconst")) if exact
              else F.col("directors").contains(F.col("nconst")))
    kept = d.join(p, "tconst").where(listed)
    w = Window.partitionBy("tconst").orderBy("nconst", "ordering", "characters")
    return kept.select("tconst", F.col("nconst").alias("director"), "characters",
                       F.row_number().over(w).cast("int").alias("idx"))


def writer_title_rank(crew: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each writer's rated titles, dense-ranked by rating (best first, NULL last).

    A dense rank depends only on the distinct ratings a writer has, so the
    ranking runs over distinct (writer, rating) pairs, at most one row per
    rating value for even the most prolific writer, and is joined back.
    """
    writers = (crew.where(F.col("writers").isNotNull())
               .select("tconst", F.explode(entries("writers")).alias("writer")))
    joined = writers.join(ratings.select("tconst", "average_rating"), "tconst")
    levels = joined.select("writer", "average_rating").distinct()
    w = Window.partitionBy("writer").orderBy(F.col("average_rating").desc_nulls_last())
    ranks = levels.select(F.col("writer").alias("_w"), F.col("average_rating").alias("_r"),
                          F.dense_rank().over(w).cast("int").alias("rank"))
    return (joined.join(ranks, (joined.writer == ranks._w) & joined.average_rating.eqNullSafe(ranks._r))
            .select("tconst", "writer", "average_rating", "rank"))


WRITER_TITLE_RANK_SQL = """
SELECT c.tconst, w.writer, r.average_rating,
       dense_rank() OVER (PARTITION BY w.writer ORDER BY r.average_rating DESC NULLS LAST)::INT AS rank
FROM title_crew c, unnest(string_split(c.writers, ',')) AS w(writer)
JOIN title_ratings r ON r.tconst = c.tconst
WHERE c.writers IS NOT NULL
"""


def director_title_counts(crew: DataFrame) -> DataFrame:
    """Director-list entries per director, most first; a repeated entry counts twice."""
    return (crew.where(F.col("directors").isNotNull())
            .select(F.explode(entries("directors")).alias("director"))
            .groupBy("director").agg(F.count(F.lit(1)).alias("title_count"))
            .orderBy(F.col("title_count").desc(), F.col("director")))


DIRECTOR_TITLE_COUNTS_SQL = """
SELECT d.director, count(*)::BIGINT AS title_count
FROM title_crew c, unnest(string_split(c.directors, ',')) AS d(director)
WHERE c.directors IS NOT NULL
GROUP BY d.director ORDER BY title_count DESC, director
"""
