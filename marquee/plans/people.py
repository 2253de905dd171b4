"""People reports over the name table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists import entries, entry_count, has_entry
from marquee.operators.ordering import top_k
from marquee.plans.common import mean_or_null
from marquee.session import stored

PEOPLE_COLUMNS = ["nconst", "primary_name", "birth_year", "death_year", "primary_profession",
                  "known_for_titles"]


def people_living_producers(names: DataFrame, n: int | None = 10,
                            profession: str = "producer", exact: bool = False) -> DataFrame:
    """Up to ``n`` living people whose professions text contains ``profession``.

    A plain substring test, so ``co_producer`` counts; ``exact=True``
    requires a whole profession entry.
    """
    has = (has_entry("primary_profession", profession) if exact
           else F.col("primary_profession").contains(profession))
    q = names.where(F.col("death_year").isNull() & has)
    return top_k(q.select(*PEOPLE_COLUMNS), [F.col("nconst")], n)


def profession_combo_counts(names: DataFrame, entries_wanted: int = 2,
                            k: int | None = 10) -> DataFrame:
    """People per raw profession text among people with exactly ``entries_wanted`` professions."""
    counts = (names.where(F.col("primary_profession").isNotNull()
                          & (entry_count("primary_profession") == entries_wanted))
              .groupBy("primary_profession").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, [F.col("count").desc(), F.col("primary_profession")], k)


def birth_year_counts(names: DataFrame, threshold: int = 3, k: int | None = 10) -> DataFrame:
    """People per birth year among people known for at least ``threshold`` titles; latest years."""
    counts = (names.where(F.col("birth_year").isNotNull()
                          & (entry_count("known_for_titles") >= threshold))
              .groupBy("birth_year").agg(F.count(F.lit(1)).alias("person_count")))
    return top_k(counts, [F.col("birth_year").desc()], k)


BIRTH_YEAR_COUNTS_SQL = """
SELECT birth_year, count(*)::BIGINT AS person_count FROM name_basics
WHERE birth_year IS NOT NULL AND len(string_split(known_for_titles, ',')) >= 3
GROUP BY birth_year ORDER BY birth_year DESC LIMIT 10
"""


def actors_top_rated(names: DataFrame, ratings: DataFrame, k: int | None = 15,
                     exact: bool = False, all_known_titles: bool = False) -> DataFrame:
    """Actors and actresses ranked by the rating of the one title they are known for.

    By design the *name* is split on commas (``Kora Len, Jr.`` gives two
    actors) and only a ``known_for_titles`` text equal to one rated title id
    matches, so only people known for a single title take part.
    ``exact=True`` requires a whole ``actor`` or ``actress`` profession entry
    instead of a substring; ``all_known_titles=True`` keeps names whole and
    averages each person's rating over all their known-for titles.
    """
    prof = F.col("primary_profession")
    if exact:
        is_actor = has_entry("primary_profession", "actor") | has_entry("primary_profession", "actress")
    else:
        is_actor = prof.contains("actor") | prof.contains("actress")
    people = names.where(F.col("primary_name").isNotNull() & is_actor)
    r = ratings.select("tconst", "average_rating")
    if all_known_titles:
        titles = people.select("nconst", F.col("primary_name").alias("actor"), "known_for_titles",
                               F.explode(F.array_distinct(entries("known_for_titles"))).alias("tconst"))
        means = (titles.join(r, "tconst")
                 .groupBy("nconst", "actor", "known_for_titles")
                 .agg(mean_or_null("average_rating").alias("avg_rating"))
                 .drop("nconst"))
    else:
        actors = people.select(F.explode(entries("primary_name")).alias("actor"), "known_for_titles")
        joined = actors.join(r, actors.known_for_titles == r.tconst)
        means = (joined.groupBy("actor", "known_for_titles")
                 .agg(mean_or_null("average_rating").alias("avg_rating")))
    order = [F.col("avg_rating").desc_nulls_last(), F.col("actor"), F.col("known_for_titles")]
    return top_k(means, order, k)


def profession_youngest_rank(names: DataFrame, limit: int | None = 10) -> DataFrame:
    """Dense rank of people by birth year, youngest first, within each profession.

    With a ``limit``, the rows to show are picked first and only their ranks
    are computed, from the birth years of their own professions.
    """
    rows = (names.where(F.col("birth_year").isNotNull() & F.col("primary_name").isNotNull()
                        & F.col("primary_profession").isNotNull())
            .select(F.explode(entries("primary_profession")).alias("profession"),
                    "primary_name", "birth_year"))
    if limit is None:
        pairs = rows.select("profession", "birth_year").distinct()
        w = Window.partitionBy("profession").orderBy(F.col("birth_year").desc())
        ranks = stored(pairs.withColumn("rank", F.dense_rank().over(w).cast("int")), "ranks")
        return rows.join(ranks, ["profession", "birth_year"]).select(
            "profession", "primary_name", "birth_year", "rank")
    chosen = top_k(rows, [F.col("profession"), F.col("birth_year").desc(), F.col("primary_name")], limit)
    # ``shown`` holds at most ``limit`` rows
    shown = F.broadcast(chosen.select(F.col("profession").alias("of"), F.col("birth_year").alias("year")).distinct())
    younger = (rows.join(shown, (F.col("profession") == F.col("of")) & (F.col("birth_year") > F.col("year")))
               .groupBy("of", "year").agg(F.count_distinct("birth_year").alias("younger")))
    return (chosen.join(F.broadcast(younger), (F.col("profession") == F.col("of")) & (F.col("birth_year") == F.col("year")), "left")
            .select("profession", "primary_name", "birth_year",
                    (F.coalesce("younger", F.lit(0)) + 1).cast("int").alias("rank"))
            .orderBy("profession", "rank", "primary_name"))


def title_oldest_rank(names: DataFrame, limit: int | None = 10) -> DataFrame:
    """Dense rank of the people known for each title, oldest first.

    With a ``limit``, the rows to show are picked first and only their ranks
    are computed, from the birth years of their own titles.
    """
    rows = (names.where(F.col("birth_year").isNotNull() & F.col("primary_name").isNotNull()
                        & F.col("known_for_titles").isNotNull())
            .select(F.explode(entries("known_for_titles")).alias("title"),
                    "primary_name", "birth_year"))
    if limit is None:
        pairs = rows.select("title", "birth_year").distinct()
        w = Window.partitionBy("title").orderBy("birth_year")
        ranks = pairs.withColumn("rank", F.dense_rank().over(w).cast("int"))
        return rows.join(ranks, ["title", "birth_year"]).select(
            "title", "primary_name", "birth_year", "rank")
    chosen = top_k(rows, [F.col("title"), F.col("birth_year"), F.col("primary_name")], limit)
    c = chosen.select(F.col("title").alias("c_title"), F.col("birth_year").alias("c_year")).distinct()
    # ``c`` holds at most ``limit`` rows; only the chosen titles' birth years are de-duplicated
    years = (rows.join(F.broadcast(c.select(F.col("c_title").alias("title")).distinct()), "title", "left_semi")
             .select("title", "birth_year").distinct())
    older = (years.join(F.broadcast(c), (years.title == c.c_title) & (years.birth_year < c.c_year))
             .groupBy("c_title", "c_year").agg(F.count(F.lit(1)).alias("_older")))
    out = chosen.join(older, (chosen.title == older.c_title) & (chosen.birth_year == older.c_year), "left")
    return (out.select("title", "primary_name", "birth_year",
                       (F.coalesce(F.col("_older"), F.lit(0)) + 1).cast("int").alias("rank"))
            .orderBy("title", "rank", "primary_name"))
