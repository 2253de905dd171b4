"""Cross-table reports: series summaries, filmographies, profiles, wide records.

Aggregations run before joins wherever the grain allows, so the joins meet
one row per key on at least one side, and no join key repeats enough to
pile up on a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists import entries, entry_count, nonempty_entries
from marquee.functions.text import normalized
from marquee.operators.ordering import top_k_per_group
from marquee.plans.common import mean_or_null


def series_episode_summary(episodes: DataFrame, ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """Per series: episodes, seasons, and the ratings its episodes received."""
    eps = (episodes.where(F.col("parent_tconst").isNotNull())
           .select("tconst", "parent_tconst", "season_number")
           .join(ratings.select("tconst", "average_rating", "num_votes",
                                F.lit(1).alias("_rated")), "tconst", "left"))
    per_series = eps.groupBy("parent_tconst").agg(
        F.count(F.lit(1)).alias("episode_count"),
        F.count_distinct("season_number").alias("season_count"),
        F.max("season_number").alias("max_season"),
        F.count("_rated").alias("rated_episodes"),
        mean_or_null("average_rating").alias("mean_episode_rating"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_episode_votes"))
    names = basics.select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("series_title"))
    return per_series.join(names, "parent_tconst", "left").select(
        "parent_tconst", "series_title", "episode_count", "season_count", "max_season",
        "rated_episodes", "mean_episode_rating", "total_episode_votes")


SERIES_EPISODE_SUMMARY_SQL = """
SELECT e.parent_tconst, b.primary_title AS series_title, count(*)::BIGINT AS episode_count,
       count(DISTINCT e.season_number)::BIGINT AS season_count, max(e.season_number) AS max_season,
       count(r.tconst)::BIGINT AS rated_episodes,
       CASE WHEN count(r.average_rating) > 0 THEN
         sum(r.average_rating::DECIMAL(12,4))::DOUBLE / count(r.average_rating) END AS mean_episode_rating,
       coalesce(sum(r.num_votes), 0)::BIGINT AS total_episode_votes
FROM title_episode e LEFT JOIN title_ratings r ON r.tconst = e.tconst
LEFT JOIN title_basics b ON b.tconst = e.parent_tconst
WHERE e.parent_tconst IS NOT NULL
GROUP BY e.parent_tconst, b.primary_title
"""


def person_filmography(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Each distinct credit with the person's name and the title's name, type and year."""
    credits = principals.select("nconst", "tconst", "category").distinct()
    return (credits.join(names.select("nconst", "primary_name"), "nconst")
            .join(basics.select("tconst", "primary_title", "title_type", "start_year"), "tconst")
            .select("nconst", "primary_name", "tconst", "primary_title", "title_type", "start_year",
                    "category"))


PERSON_FILMOGRAPHY_SQL = """
SELECT c.nconst, n.primary_name, c.tconst, b.primary_title, b.title_type, b.start_year, c.category
FROM (SELECT DISTINCT nconst, tconst, category FROM title_principals) c
JOIN name_basics n ON n.nconst = c.nconst JOIN title_basics b ON b.tconst = c.tconst
"""


def person_rating_profile(principals: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per credited person: titles, rated titles, mean rating and total votes."""
    pairs = principals.select("nconst", "tconst").distinct()
    rated = pairs.join(ratings.select("tconst", "average_rating", "num_votes",
                                      F.lit(1).alias("_rated")), "tconst", "left")
    return rated.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.count("_rated").alias("rated_title_count"),
        mean_or_null("average_rating").alias("mean_rating"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"))


PERSON_RATING_PROFILE_SQL = """
SELECT p.nconst, count(*)::BIGINT AS title_count, count(r.tconst)::BIGINT AS rated_title_count,
       CASE WHEN count(r.average_rating) > 0 THEN
         sum(r.average_rating::DECIMAL(12,4))::DOUBLE / count(r.average_rating) END AS mean_rating,
       coalesce(sum(r.num_votes), 0)::BIGINT AS total_votes
FROM (SELECT DISTINCT nconst, tconst FROM title_principals) p
LEFT JOIN title_ratings r ON r.tconst = p.tconst GROUP BY p.nconst
"""


def genre_year_stats(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and start year: titles, mean runtime, rated titles and mean rating."""
    rows = (basics.where(F.col("genres").isNotNull() & F.col("start_year").isNotNull())
            .select("tconst", "start_year", "runtime_minutes",
                    F.explode(F.array_distinct(entries("genres"))).alias("genre"))
            .join(ratings.select("tconst", "average_rating", F.lit(1).alias("_rated")), "tconst", "left"))
    return rows.groupBy("genre", "start_year").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.avg("runtime_minutes").cast("double").alias("mean_runtime"),
        F.count("_rated").alias("rated_titles"),
        mean_or_null("average_rating").alias("mean_rating"))


GENRE_YEAR_STATS_SQL = """
SELECT g.genre, b.start_year, count(*)::BIGINT AS title_count,
       avg(b.runtime_minutes)::DOUBLE AS mean_runtime, count(r.tconst)::BIGINT AS rated_titles,
       CASE WHEN count(r.average_rating) > 0 THEN
         sum(r.average_rating::DECIMAL(12,4))::DOUBLE / count(r.average_rating) END AS mean_rating
FROM title_basics b, unnest(list_distinct(string_split(b.genres, ','))) AS g(genre)
LEFT JOIN title_ratings r ON r.tconst = b.tconst
WHERE b.genres IS NOT NULL AND b.start_year IS NOT NULL
GROUP BY g.genre, b.start_year
"""


def title_wide_record(basics: DataFrame, ratings: DataFrame, crew: DataFrame, episodes: DataFrame,
                      principals: DataFrame, akas: DataFrame) -> DataFrame:
    """One row per title with its rating, crew sizes, episode placement and counts.

    Credits and localized titles are reduced to one count per title before
    joining, so every join meets at most one row per title on its right.
    """
    def n_entries(c: str):
        return F.when(F.col(c).isNull(), F.lit(0)).otherwise(entry_count(c)).cast("int")

    crew_sizes = crew.select("tconst", n_entries("directors").alias("director_count"),
                             n_entries("writers").alias("writer_count"))
    credit_counts = (principals.select("tconst", "ordering").distinct()
                     .groupBy("tconst").agg(F.count(F.lit(1)).alias("credit_count")))
    alias_counts = (akas.select(F.col("title_id").alias("tconst"), "ordering").distinct()
                    .groupBy("tconst").agg(F.count(F.lit(1)).alias("alias_count")))
    out = (basics.select("tconst", "title_type", "primary_title", "start_year")
           .join(ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left")
           .join(crew_sizes, "tconst", "left")
           .join(episodes.select("tconst", "parent_tconst", "season_number", "episode_number"),
                 "tconst", "left")
           .join(credit_counts, "tconst", "left")
           .join(alias_counts, "tconst", "left"))
    return out.select(
        "tconst", "title_type", "primary_title", "start_year", "average_rating", "num_votes",
        F.coalesce("director_count", F.lit(0)).cast("int").alias("director_count"),
        F.coalesce("writer_count", F.lit(0)).cast("int").alias("writer_count"),
        "parent_tconst", "season_number", "episode_number",
        F.coalesce("credit_count", F.lit(0)).cast("long").alias("credit_count"),
        F.coalesce("alias_count", F.lit(0)).cast("long").alias("alias_count"))


TITLE_WIDE_RECORD_SQL = """
SELECT b.tconst, b.title_type, b.primary_title, b.start_year, r.average_rating, r.num_votes,
       coalesce(len(string_split(c.directors, ',')), 0)::INT AS director_count,
       coalesce(len(string_split(c.writers, ',')), 0)::INT AS writer_count,
       e.parent_tconst, e.season_number, e.episode_number,
       coalesce(p.n, 0)::BIGINT AS credit_count, coalesce(a.n, 0)::BIGINT AS alias_count
FROM title_basics b
LEFT JOIN title_ratings r ON r.tconst = b.tconst
LEFT JOIN title_crew c ON c.tconst = b.tconst
LEFT JOIN title_episode e ON e.tconst = b.tconst
LEFT JOIN (SELECT tconst, count(*) n FROM (SELECT DISTINCT tconst, ordering FROM title_principals)
           GROUP BY tconst) p ON p.tconst = b.tconst
LEFT JOIN (SELECT title_id, count(*) n FROM (SELECT DISTINCT title_id, ordering FROM title_akas)
           GROUP BY title_id) a ON a.title_id = b.tconst
"""


CAST_CATEGORIES = ["actor", "actress", "self"]


def cast_size_distribution(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """How many titles of each type have casts of each size (distinct cast members)."""
    cast_member = F.when(F.col("category").isin(*CAST_CATEGORIES), F.col("nconst"))
    per_title = (principals.select("tconst", cast_member.alias("_member")).distinct()
                 .groupBy("tconst").agg(F.count("_member").cast("int").alias("cast_size")))
    typed = per_title.join(basics.select("tconst", "title_type"), "tconst", "left")
    return typed.groupBy("title_type", "cast_size").agg(F.count(F.lit(1)).alias("titles"))


CAST_SIZE_DISTRIBUTION_SQL = """
SELECT b.title_type, c.cast_size, count(*)::BIGINT AS titles
FROM (SELECT tconst, count(DISTINCT CASE WHEN category IN ('actor', 'actress', 'self')
                                         THEN nconst END)::INT AS cast_size
      FROM title_principals GROUP BY tconst) c
LEFT JOIN title_basics b ON b.tconst = c.tconst
GROUP BY b.title_type, c.cast_size
"""


def known_for_credit_mismatch(names: DataFrame, principals: DataFrame) -> DataFrame:
    """Per person: distinct known-for titles, and how many of them credit the person."""
    known = (names.where(F.col("known_for_titles").isNotNull())
             .select("nconst", F.explode_outer(F.array_distinct(nonempty_entries("known_for_titles")))
                     .alias("tconst")))
    credited = principals.select("tconst", "nconst").distinct().withColumn("_credited", F.lit(1))
    joined = known.join(credited, ["tconst", "nconst"], "left")
    return joined.groupBy("nconst").agg(F.count("tconst").alias("known_count"),
                                        F.count("_credited").alias("credited_known_count"))


KNOWN_FOR_CREDIT_MISMATCH_SQL = """
WITH k AS (
  SELECT n.nconst, t.tconst
  FROM name_basics n LEFT JOIN LATERAL (
    SELECT DISTINCT x AS tconst FROM unnest(string_split(n.known_for_titles, ',')) AS u(x) WHERE x <> ''
  ) t ON true
  WHERE n.known_for_titles IS NOT NULL),
c AS (SELECT DISTINCT tconst, nconst FROM title_principals)
SELECT k.nconst, count(k.tconst)::BIGINT AS known_count, count(c.tconst)::BIGINT AS credited_known_count
FROM k LEFT JOIN c ON c.tconst = k.tconst AND c.nconst = k.nconst
GROUP BY k.nconst
"""


def region_language_counts(akas: DataFrame) -> DataFrame:
    """Rows and distinct titles per (region, language); NULL is a group in either column."""
    per_title = (akas.groupBy("region", "language", "title_id")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    return per_title.groupBy("region", "language").agg(
        F.sum("_rows").cast("long").alias("alias_rows"), F.count(F.lit(1)).alias("titles"))


REGION_LANGUAGE_COUNTS_SQL = """
SELECT region, language, count(*)::BIGINT AS alias_rows, count(DISTINCT title_id)::BIGINT AS titles
FROM title_akas GROUP BY region, language
"""


def title_type_decade_rollup(basics: DataFrame) -> DataFrame:
    """Titles by type and start decade with per-type subtotals and a grand total."""
    decade = (F.col("start_year") - (F.col("start_year") % 10)).cast("int").alias("decade")
    rolled = (basics.select("title_type", decade).rollup("title_type", "decade")
              .agg(F.count(F.lit(1)).alias("title_count"), F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "title_type", "decade", "title_count")


TITLE_TYPE_DECADE_ROLLUP_SQL = """
SELECT (CASE grouping(title_type, decade) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INT AS level,
       title_type, decade, count(*)::BIGINT AS title_count
FROM (SELECT title_type, (start_year - start_year % 10)::INT AS decade FROM title_basics)
GROUP BY ROLLUP (title_type, decade)
"""


def runtime_quantiles_by_type(basics: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of runtime per title type.

    ``percentile_disc`` keeps a count per distinct runtime, merged across
    tasks, so its state grows with distinct runtimes, not with rows.
    """
    return basics.groupBy("title_type").agg(
        F.count("runtime_minutes").alias("titles_with_runtime"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY runtime_minutes)").cast("int")
        .alias("median_runtime"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY runtime_minutes)").cast("int")
        .alias("p90_runtime"))


RUNTIME_QUANTILES_BY_TYPE_SQL = """
SELECT title_type, count(runtime_minutes)::BIGINT AS titles_with_runtime,
       quantile_disc(runtime_minutes, 0.5)::INT AS median_runtime,
       quantile_disc(runtime_minutes, 0.9)::INT AS p90_runtime
FROM title_basics GROUP BY title_type
"""


def top_titles_per_genre(basics: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-voted titles in each genre."""
    rows = (basics.where(F.col("genres").isNotNull())
            .select("tconst", "primary_title", F.explode(F.array_distinct(entries("genres"))).alias("genre"))
            .join(ratings.where(F.col("num_votes").isNotNull())
                  .select("tconst", "num_votes", "average_rating"), "tconst"))
    top = top_k_per_group(rows, ["genre"], [F.col("num_votes").desc(), F.col("tconst")], k)
    return top.select("genre", "tconst", "primary_title", "num_votes", "average_rating")


def director_writer_pairs(crew: DataFrame) -> DataFrame:
    """How many titles each (director, writer) pair of different people shares."""
    pairs = F.flatten(F.transform(
        F.array_distinct(entries("directors")),
        lambda d: F.transform(F.array_distinct(entries("writers")),
                              lambda w: F.struct(d.alias("director"), w.alias("writer")))))
    rows = (crew.where(F.col("directors").isNotNull() & F.col("writers").isNotNull())
            .select("tconst", F.explode(pairs).alias("p"))
            .select("tconst", "p.director", "p.writer")
            .where(F.col("director") != F.col("writer")))
    # lists are de-duplicated per row and a title has one crew row, so each
    # (director, writer, title) occurs once and a row count is a title count
    return rows.groupBy("director", "writer").agg(F.count(F.lit(1)).alias("title_count"))


DIRECTOR_WRITER_PAIRS_SQL = """
SELECT d.director, w.writer, count(DISTINCT c.tconst)::BIGINT AS title_count
FROM title_crew c, unnest(string_split(c.directors, ',')) AS d(director),
     unnest(string_split(c.writers, ',')) AS w(writer)
WHERE c.directors IS NOT NULL AND c.writers IS NOT NULL AND d.director <> w.writer
GROUP BY d.director, w.writer
"""


def duplicate_title_text_groups(basics: DataFrame) -> DataFrame:
    """Display titles shared by several titles once case and spacing are ignored."""
    norm = basics.select("tconst", normalized("primary_title").alias("normalized_title"))
    return (norm.groupBy("normalized_title")
            .agg(F.count_distinct("tconst").alias("title_count"), F.min("tconst").alias("first_tconst"))
            .where(F.col("title_count") >= 2))


def person_duplicate_candidates(names: DataFrame) -> DataFrame:
    """People sharing a normalized name and a birth year."""
    norm = (names.where(F.col("primary_name").isNotNull() & F.col("birth_year").isNotNull())
            .select("nconst", "birth_year", normalized("primary_name").alias("normalized_name")))
    return (norm.groupBy("normalized_name", "birth_year")
            .agg(F.count_distinct("nconst").alias("people"),
                 F.array_sort(F.collect_set("nconst")).alias("nconsts"))
            .where(F.col("people") >= 2))


def title_sample_by_type(basics: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """``fraction`` of the titles of each type, rounded, and at least one.

    Each title draws a number from a hash of its id, and the lowest draws of
    its type are taken.  Counting the draws in narrow ranges shows in which
    range a type's sample ends; only that range's titles are put in order.
    """
    draw = F.xxhash64(F.lit(seed), F.col("tconst"))
    drawn = basics.withColumn("_draw", draw).withColumn("_range", F.shiftright("_draw", 48))
    per_range = drawn.groupBy("title_type", "_range").agg(F.count("*").alias("_n"))
    of_type = Window.partitionBy("title_type")
    before = F.sum("_n").over(of_type.orderBy("_range")) - F.col("_n")
    wanted = F.greatest(F.round(F.sum("_n").over(of_type) * fraction), F.lit(1))
    last = (per_range.withColumn("_left", wanted - before).where((F.col("_left") > 0) & (F.col("_left") <= F.col("_n")))
            .select(F.col("title_type").alias("_type"), F.col("_range").alias("_last"), "_left"))
    near = drawn.join(last, F.col("title_type").eqNullSafe(F.col("_type")) & (F.col("_range") <= F.col("_last")))
    inside = near.where(F.col("_range") < F.col("_last")).select(*basics.columns)
    place = F.row_number().over(of_type.orderBy("_draw", "tconst"))
    return inside.unionByName(near.where(F.col("_range") == F.col("_last")).withColumn("_place", place)
                              .where(F.col("_place") <= F.col("_left")).select(*basics.columns))


def series_rating_trend(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series and season: rated episodes, their mean rating, and the change
    from the series' previous season that had rated episodes.

    Episodes are reduced to one row per (series, season) first; the window
    then orders a series' seasons, a few dozen rows even for a daily show.
    """
    rated = (episodes.where(F.col("parent_tconst").isNotNull() & F.col("season_number").isNotNull())
             .select("tconst", "parent_tconst", "season_number")
             .join(ratings.where(F.col("average_rating").isNotNull())
                   .select("tconst", "average_rating"), "tconst"))
    seasons = rated.groupBy("parent_tconst", "season_number").agg(
        F.count(F.lit(1)).alias("rated_episodes"),
        mean_or_null("average_rating").alias("mean_rating"))
    w = Window.partitionBy("parent_tconst").orderBy("season_number")
    return seasons.select("parent_tconst", "season_number", "rated_episodes", "mean_rating",
                          (F.col("mean_rating") - F.lag("mean_rating").over(w)).alias("change"))


SERIES_RATING_TREND_SQL = """
WITH s AS (
  SELECT e.parent_tconst, e.season_number, count(*)::BIGINT AS rated_episodes,
         sum(r.average_rating::DECIMAL(12,4))::DOUBLE / count(*) AS mean_rating
  FROM title_episode e JOIN title_ratings r ON r.tconst = e.tconst
  WHERE e.parent_tconst IS NOT NULL AND e.season_number IS NOT NULL AND r.average_rating IS NOT NULL
  GROUP BY 1, 2)
SELECT parent_tconst, season_number, rated_episodes, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY parent_tconst ORDER BY season_number) AS change
FROM s
"""


def person_career_span(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per credited person: first and last start year of their titles, the span,
    the number of distinct years with a title, and distinct titles credited."""
    titles = principals.select("nconst", "tconst").distinct()
    dated = titles.join(basics.select("tconst", "start_year"), "tconst", "left")
    years = (dated.where(F.col("start_year").isNotNull()).select("nconst", "start_year").distinct()
             .groupBy("nconst").agg(F.min("start_year").alias("first_year"),
                                    F.max("start_year").alias("last_year"),
                                    F.count(F.lit(1)).alias("active_years")))
    counts = dated.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))
    return (counts.join(years, "nconst", "left")
            .select("nconst", "first_year", "last_year",
                    (F.col("last_year") - F.col("first_year") + 1).alias("span_years"),
                    F.coalesce("active_years", F.lit(0)).cast("long").alias("active_years"), "titles"))


PERSON_CAREER_SPAN_SQL = """
WITH d AS (SELECT DISTINCT p.nconst, p.tconst, b.start_year
           FROM (SELECT DISTINCT nconst, tconst FROM title_principals) p
           LEFT JOIN title_basics b ON b.tconst = p.tconst)
SELECT nconst, min(start_year) AS first_year, max(start_year) AS last_year,
       max(start_year) - min(start_year) + 1 AS span_years,
       count(DISTINCT start_year)::BIGINT AS active_years, count(*)::BIGINT AS titles
FROM d GROUP BY nconst
"""


def genre_pair_counts(basics: DataFrame) -> DataFrame:
    """How many titles list each pair of genres together, per start decade.

    Pairs are formed within one title's genre list (a handful of entries),
    with the genres in text order; titles without a start year form a NULL
    decade.
    """
    genres = F.array_sort(F.array_distinct(entries("genres")))
    pairs = F.flatten(F.transform(genres, lambda a: F.transform(
        F.filter(genres, lambda b: b > a), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    decade = (F.col("start_year") - (F.col("start_year") % 10)).cast("int").alias("decade")
    return (basics.where(F.col("genres").isNotNull())
            .select(decade, F.explode(pairs).alias("p"))
            .groupBy("decade", "p.genre_a", "p.genre_b")
            .agg(F.count(F.lit(1)).alias("titles")))


GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT b.tconst, (b.start_year - b.start_year % 10)::INT AS decade, u.genre
           FROM title_basics b, unnest(string_split(b.genres, ',')) AS u(genre)
           WHERE b.genres IS NOT NULL)
SELECT x.decade, x.genre AS genre_a, y.genre AS genre_b, count(*)::BIGINT AS titles
FROM g x JOIN g y ON x.tconst = y.tconst AND x.genre < y.genre
GROUP BY 1, 2, 3
"""
