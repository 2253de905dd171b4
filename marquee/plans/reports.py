"""The catalogue's batch job: load the seven tables, compute the 39 reports, write them.

Each report is written to ``<out>/<report>/``: single values and the short
lists in ``TEXT_REPORTS`` as one text file, all others as a header-first CSV
result set.  A rerun (also after a stop partway) replaces what was written, so
no report mixes two runs.  The job returns a manifest with one row per report
and the rows it wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.plans import aliases, credits, crew, episodes, people, ratings, titles
from marquee.session import fresh_folder
from marquee.sources.sinks import write_csv_report, write_text_report
from marquee.sources.tsv import load_catalogue_tsv

Tables = Mapping[str, DataFrame]

# Report names in the order the job writes them, with the query behind each.
REPORTS: list[tuple[str, Callable[[Tables], DataFrame]]] = [
    ("title_episode_bq_1", lambda t: episodes.episodes_in_season(t["title_episode"])),
    ("title_episode_bq_2", lambda t: episodes.episodes_early_in_season(t["title_episode"])),
    ("title_episode_bq_3", lambda t: episodes.series_latest_season(t["title_episode"])),
    ("title_episode_bq_4", lambda t: episodes.episode_rank_in_season(t["title_episode"])),
    ("title_ratings_bq_1", lambda t: ratings.ratings_high_count(t["title_ratings"])),
    ("title_ratings_bq_2", lambda t: ratings.ratings_few_votes_count(t["title_ratings"])),
    ("title_ratings_bq_3", lambda t: ratings.ratings_votes_by_band(t["title_ratings"])),
    ("title_ratings_bq_4", lambda t: ratings.ratings_running_totals(t["title_ratings"])),
    ("title_ratings_bq_5", lambda t: ratings.ratings_forward_max(t["title_ratings"])),
    ("title_ratings_bq_6", lambda t: ratings.director_mean_rating(t["title_crew"], t["title_ratings"])),
    ("title_principals_bq_1", lambda t: credits.credits_per_title(t["title_principals"])),
    ("title_principals_bq_2", lambda t: credits.people_top_in_category(t["title_principals"])),
    ("title_principals_bq_3", lambda t: credits.people_most_categories(t["title_principals"])),
    ("title_principals_bq_4", lambda t: credits.directors_of_top_rated(t["title_principals"],
                                                                       t["title_ratings"])),
    ("title_principals_bq_5", lambda t: credits.people_multi_category(t["title_principals"])),
    ("title_principals_bq_6", lambda t: credits.people_first_titles(t["title_principals"])),
    ("title_crew_bq_1", lambda t: crew.titles_without_writers(t["title_crew"])),
    ("title_crew_bq_2", lambda t: crew.titles_largest_crew(t["title_crew"])),
    ("title_crew_bq_3", lambda t: crew.titles_solo_creator(t["title_crew"])),
    ("title_crew_bq_4", lambda t: crew.directors_in_cast(t["title_crew"], t["title_principals"])),
    ("title_crew_bq_5", lambda t: crew.writer_title_rank(t["title_crew"], t["title_ratings"])),
    ("title_crew_bq_6", lambda t: crew.director_title_counts(t["title_crew"])),
    ("title_basics_bq_1", lambda t: titles.titles_non_adult_count(t["title_basics"])),
    ("title_basics_bq_2", lambda t: titles.title_type_counts(t["title_basics"])),
    ("title_basics_bq_3", lambda t: titles.title_most_writers(t["title_basics"], t["title_crew"])),
    ("title_basics_bq_4", lambda t: titles.titles_with_max_runtime(t["title_basics"])),
    ("title_basics_bq_5", lambda t: titles.title_type_year_bounds(t["title_basics"])),
    ("name_basics_bq_1", lambda t: people.people_living_producers(t["name_basics"])),
    ("name_basics_bq_2", lambda t: people.profession_combo_counts(t["name_basics"])),
    ("name_basics_bq_3", lambda t: people.birth_year_counts(t["name_basics"])),
    ("name_basics_bq_4", lambda t: people.actors_top_rated(t["name_basics"], t["title_ratings"])),
    ("name_basics_bq_5", lambda t: people.profession_youngest_rank(t["name_basics"])),
    ("name_basics_bq_6", lambda t: people.title_oldest_rank(t["name_basics"])),
    ("title_akas_bq_1", lambda t: aliases.aliases_region_count(t["title_akas"])),
    ("title_akas_bq_2", lambda t: aliases.alias_languages(t["title_akas"])),
    ("title_akas_bq_3", lambda t: aliases.alias_type_counts(t["title_akas"])),
    ("title_akas_bq_4", lambda t: aliases.aliases_censored_pairs(t["title_akas"])),
    ("title_akas_bq_5", lambda t: aliases.title_localization_rank(t["title_akas"])),
    ("title_akas_bq_6", lambda t: aliases.region_dvd_rank(t["title_akas"])),
]


# Reports of a single value or a short list, written as plain text.
TEXT_REPORTS = {"title_ratings_bq_1", "title_ratings_bq_2", "title_ratings_bq_6", "title_basics_bq_1",
                "title_basics_bq_3", "title_akas_bq_1", "title_akas_bq_2"}


def _write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write a table and count its rows during the same pass."""
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def _write_one(name: str, df: DataFrame, out_dir: str) -> tuple[str, int]:
    """Write one report; returns its name and its number of rows."""
    if name in TEXT_REPORTS:
        return name, write_text_report(df, out_dir, name)
    return name, _write_counted(df, lambda counted: write_csv_report(counted, f"{out_dir.rstrip('/')}/{name}"))


def run_report_batch(spark: SparkSession, tables: Tables, out_dir: str,
                     only: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Compute and write every report; return the manifest (report, row_count).

    Reports are independent Spark jobs, so up to ``parallel`` of them are
    submitted at once and share the cluster.  Each row count is observed
    while the report is written, without a second pass.
    """
    wanted = [(name, build) for name, build in REPORTS if only is None or name in only]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_write_one, name, build(tables), out_dir) for name, build in wanted]
        counts = dict(f.result() for f in futures)
    manifest = [(name, counts[name]) for name, _ in wanted]
    return spark.createDataFrame(manifest, "report string, row_count bigint")


def run_text_dump(spark: SparkSession, dump_dir: str, out_dir: str) -> DataFrame:
    """The whole job on the catalogue's text files: load, preview, report.

    The text is parsed once, into typed tables in the session's shared storage
    that all reports read.  Prints the first 10 rows of each table.  Returns the
    rows loaded per table (stage ``load``) and written per report (``report``).
    """
    loaded, rows, folder = {}, [], fresh_folder(spark, "text_dump")
    for name, table in load_catalogue_tsv(spark, dump_dir).items():
        path = f"{folder}/{name}"
        rows.append(("load", name, _write_counted(table, lambda counted, path=path: counted.write.parquet(path))))
        loaded[name] = spark.read.schema(table.schema).parquet(path)
        loaded[name].show(10, truncate=False)
    return (spark.createDataFrame(rows, "stage string, name string, row_count bigint")
            .union(run_report_batch(spark, loaded, out_dir).select(F.lit("report"), "report", "row_count")))
