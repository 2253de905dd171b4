"""The catalogue's tables: declared schemas and loaders.

Seven tables come from the catalogue's own dumps (titles, episodes, ratings,
principal credits, crews, people, localized titles); the eighth is a feed of
rating observations, the ninth the release dates of localized titles.  Three
tables of an earlier dump end in ``_earlier``.  Lists such as ``genres`` or ``directors`` stay
comma-joined text at rest and are split inside the operators that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "title_basics": _schema(
        ("tconst", S), ("title_type", S), ("primary_title", S), ("original_title", S),
        ("is_adult", I), ("start_year", I), ("end_year", I), ("runtime_minutes", I),
        ("genres", S)),
    "title_episode": _schema(
        ("tconst", S), ("parent_tconst", S), ("season_number", I), ("episode_number", I)),
    "title_ratings": _schema(("tconst", S), ("average_rating", D), ("num_votes", I)),
    "title_principals": _schema(
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S),
        ("characters", S)),
    "title_crew": _schema(("tconst", S), ("directors", S), ("writers", S)),
    "name_basics": _schema(
        ("nconst", S), ("primary_name", S), ("birth_year", I), ("death_year", I),
        ("primary_profession", S), ("known_for_titles", S)),
    "title_akas": _schema(
        ("title_id", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
        ("types", S), ("attributes", S), ("is_original_title", I)),
    "rating_snapshots": _schema(
        ("tconst", S), ("average_rating", D), ("num_votes", I), ("observed_at", TS),
        ("loaded_at", TS)),
    "title_releases": _schema(("title_id", S), ("ordering", I), ("release_date", T.DateType())),
}
SCHEMAS |= {f"{t}_earlier": SCHEMAS[t] for t in ("title_basics", "title_principals", "title_ratings")}

# The seven tables of the catalogue dump, in the order the batch job loads them.
CATALOGUE_TABLES = ["title_episode", "title_ratings", "title_principals", "title_crew",
                    "title_basics", "name_basics", "title_akas"]
ALL_TABLES = ["title_basics", "title_episode", "title_ratings", "title_principals",
              "title_crew", "name_basics", "title_akas", "rating_snapshots"]

# Columns the catalogue declares NOT NULL.  File readers do not enforce the
# declaration, so the quality checks count and quarantine violations.
DECLARED_NOT_NULL: dict[str, list[str]] = {
    "title_episode": ["tconst", "parent_tconst"],
    "title_ratings": ["tconst"],
    "title_principals": ["tconst", "ordering", "nconst", "category"],
    "title_crew": ["tconst", "directors"],
    "title_basics": ["tconst", "title_type", "primary_title", "original_title", "is_adult"],
    "name_basics": ["nconst", "primary_name", "primary_profession", "known_for_titles"],
    "title_akas": ["title_id", "ordering", "title", "is_original_title"],
}

# File names of the tab-separated catalogue dump.
TSV_FILES = {
    "title_episode": "title.episode.tsv",
    "title_ratings": "title.ratings.tsv",
    "title_principals": "title.principals.tsv",
    "title_crew": "title.crew.tsv",
    "title_basics": "title.basics.tsv",
    "name_basics": "name.basics.tsv",
    "title_akas": "title.akas.tsv",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under ``root``.

    The declared schema is applied so a query never depends on inference;
    Parquet pushes filters and prunes columns at the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Catalogue:
    """Lazy access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)
