"""Credit reports over the principal credits table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalized
from marquee.operators.ordering import top_k, top_k_per_group


def credits_per_title(principals: DataFrame) -> DataFrame:
    """Credit rows per title; repeated rows and repeated people each count."""
    return principals.groupBy("tconst").agg(F.count(F.lit(1)).alias("count"))


CREDITS_PER_TITLE_SQL = """
SELECT tconst, count(*)::BIGINT AS count FROM title_principals GROUP BY tconst
"""


def people_top_in_category(principals: DataFrame, category: str = "director",
                           k: int | None = 5) -> DataFrame:
    """The ``k`` people with the most credit rows in ``category``."""
    counts = (principals.where(F.col("category") == category)
              .groupBy("nconst").agg(F.count(F.lit(1)).alias("_n")))
    return top_k(counts, [F.col("_n").desc(), F.col("nconst")], k).select("nconst")


def people_most_categories(principals: DataFrame, k: int | None = 1) -> DataFrame:
    """The person credited in the most distinct (non-NULL) categories."""
    counts = (principals.select("nconst", "category").distinct()
              .groupBy("nconst").agg(F.count("category").alias("_n")))
    return top_k(counts, [F.col("_n").desc(), F.col("nconst")], k).select("nconst")


def directors_of_top_rated(principals: DataFrame, ratings: DataFrame,
                           k: int | None = 10) -> DataFrame:
    """Director credits on the highest-rated titles; a person may repeat."""
    joined = (principals.where(F.col("category") == "director").select("tconst", "nconst")
              .join(ratings.select("tconst", "average_rating"), "tconst"))
    order = [F.col("average_rating").desc_nulls_last(), F.col("tconst"), F.col("nconst")]
    return top_k(joined, order, k).select("nconst")


def people_multi_category(principals: DataFrame, threshold: int = 2) -> DataFrame:
    """People whose credits hold at least ``threshold`` distinct categories (NULL is one)."""
    return (principals.select("nconst", "category").distinct()
            .groupBy("nconst").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold).select("nconst"))


PEOPLE_MULTI_CATEGORY_SQL = """
SELECT nconst FROM (SELECT DISTINCT nconst, category FROM title_principals)
GROUP BY nconst HAVING count(*) >= 2
"""


def people_first_titles(principals: DataFrame, n: int = 3) -> DataFrame:
    """Each person's ``n`` smallest distinct title ids in text order."""
    pairs = principals.select("nconst", "tconst").distinct()
    return top_k_per_group(pairs, ["nconst"], [F.col("tconst")], n)


PEOPLE_FIRST_TITLES_SQL = """
SELECT nconst, tconst FROM (
  SELECT nconst, tconst, row_number() OVER (PARTITION BY nconst ORDER BY tconst) AS rn
  FROM (SELECT DISTINCT nconst, tconst FROM title_principals))
WHERE rn <= 3
"""


# A whole text that is a JSON list of strings; possessive, so that long texts don't backtrack.
JSON_STRINGS = r'''^\s*+\[\s*+(?:"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"\s*+(?:,\s*+(?=")|(?=\])))*+\]\s*+$'''


def character_portrayals(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """How many people have played each character, in how many titles and over which years.

    Names that differ only in case and spacing are one character.  Texts that
    aren't a JSON list of strings name nobody.  Credits are reduced to distinct
    (character, person, title) before they are counted, so a character that
    very many play is counted in parts.
    """
    named = (principals.where(F.col("category").isin("actor", "actress") & F.col("characters").rlike(JSON_STRINGS))
             .select("nconst", "tconst", F.explode(F.from_json("characters", "array<string>")).alias("name")))
    played = named.select(normalized("name").alias("character"), "nconst", "tconst").where("character != ''").distinct()
    return (played.join(basics.select("tconst", "start_year"), "tconst", "left").groupBy("character")
            .agg(F.count_distinct("nconst").alias("people"), F.count_distinct("tconst").alias("titles"),
                 F.min("start_year").alias("first_year"), F.max("start_year").alias("last_year")))
