"""Runnable jobs: each reads the tables under a folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``title_basics.parquet`` and so on), and returns a
lazy DataFrame with the report's default parameters.  Jobs that must write
files (quarantines, merged tables, streams) return what they wrote and take a
third argument ``out``, the folder to write to.  A stream called again with the
same ``out`` goes on where it stopped; other jobs replace what is there.
Without ``out`` they write to a new folder below the session's output root
(see ``marquee.session.output_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (aliases, approximate, catalogue, changes, credits, crew, episodes, layout, learning,
                           network, people, profiles, profiling, quality, ratings, reports, search, snapshots,
                           titles)
from marquee.session import fresh_folder
from marquee.sources.catalogue import ALL_TABLES, CATALOGUE_TABLES, load_table
from marquee.sources.sinks import read_text_file, report_csv_round_trip, write_scalar_report
from marquee.streaming import feeds


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


# episodes
def episodes_in_season(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episodes_in_season(_t(spark, root, "title_episode"))


def episodes_early_in_season(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episodes_early_in_season(_t(spark, root, "title_episode"))


def series_latest_season(spark: SparkSession, root: str) -> DataFrame:
    return episodes.series_latest_season(_t(spark, root, "title_episode"))


def episode_rank_in_season(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episode_rank_in_season(_t(spark, root, "title_episode"))


# ratings
def ratings_high_count(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_high_count(_t(spark, root, "title_ratings"))


def ratings_few_votes_count(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_few_votes_count(_t(spark, root, "title_ratings"))


def ratings_votes_by_band(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_votes_by_band(_t(spark, root, "title_ratings"))


def ratings_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_running_totals(_t(spark, root, "title_ratings"))


def ratings_forward_max(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_forward_max(_t(spark, root, "title_ratings"))


def director_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return ratings.director_mean_rating(_t(spark, root, "title_crew"), _t(spark, root, "title_ratings"))


# credits
def credits_per_title(spark: SparkSession, root: str) -> DataFrame:
    return credits.credits_per_title(_t(spark, root, "title_principals"))


def people_top_in_category(spark: SparkSession, root: str) -> DataFrame:
    return credits.people_top_in_category(_t(spark, root, "title_principals"))


def people_most_categories(spark: SparkSession, root: str) -> DataFrame:
    return credits.people_most_categories(_t(spark, root, "title_principals"))


def directors_of_top_rated(spark: SparkSession, root: str) -> DataFrame:
    return credits.directors_of_top_rated(_t(spark, root, "title_principals"),
                                          _t(spark, root, "title_ratings"))


def people_multi_category(spark: SparkSession, root: str) -> DataFrame:
    return credits.people_multi_category(_t(spark, root, "title_principals"))


def people_first_titles(spark: SparkSession, root: str) -> DataFrame:
    return credits.people_first_titles(_t(spark, root, "title_principals"))


# crew
def titles_without_writers(spark: SparkSession, root: str) -> DataFrame:
    return crew.titles_without_writers(_t(spark, root, "title_crew"))


def titles_largest_crew(spark: SparkSession, root: str) -> DataFrame:
    return crew.titles_largest_crew(_t(spark, root, "title_crew"))


def titles_solo_creator(spark: SparkSession, root: str) -> DataFrame:
    return crew.titles_solo_creator(_t(spark, root, "title_crew"))


def directors_in_cast(spark: SparkSession, root: str) -> DataFrame:
    return crew.directors_in_cast(_t(spark, root, "title_crew"), _t(spark, root, "title_principals"))


def writer_title_rank(spark: SparkSession, root: str) -> DataFrame:
    return crew.writer_title_rank(_t(spark, root, "title_crew"), _t(spark, root, "title_ratings"))


def director_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return crew.director_title_counts(_t(spark, root, "title_crew"))


# titles
def titles_non_adult_count(spark: SparkSession, root: str) -> DataFrame:
    return titles.titles_non_adult_count(_t(spark, root, "title_basics"))


def title_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_type_counts(_t(spark, root, "title_basics"))


def title_most_writers(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_most_writers(_t(spark, root, "title_basics"), _t(spark, root, "title_crew"))


def titles_with_max_runtime(spark: SparkSession, root: str) -> DataFrame:
    return titles.titles_with_max_runtime(_t(spark, root, "title_basics"))


def title_type_year_bounds(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_type_year_bounds(_t(spark, root, "title_basics"))


# people
def people_living_producers(spark: SparkSession, root: str) -> DataFrame:
    return people.people_living_producers(_t(spark, root, "name_basics"))


def profession_combo_counts(spark: SparkSession, root: str) -> DataFrame:
    return people.profession_combo_counts(_t(spark, root, "name_basics"))


def birth_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return people.birth_year_counts(_t(spark, root, "name_basics"))


def actors_top_rated(spark: SparkSession, root: str) -> DataFrame:
    return people.actors_top_rated(_t(spark, root, "name_basics"), _t(spark, root, "title_ratings"))


def profession_youngest_rank(spark: SparkSession, root: str) -> DataFrame:
    return people.profession_youngest_rank(_t(spark, root, "name_basics"))


def title_oldest_rank(spark: SparkSession, root: str) -> DataFrame:
    return people.title_oldest_rank(_t(spark, root, "name_basics"))


# localized titles
def aliases_region_count(spark: SparkSession, root: str) -> DataFrame:
    return aliases.aliases_region_count(_t(spark, root, "title_akas"))


def alias_languages(spark: SparkSession, root: str) -> DataFrame:
    return aliases.alias_languages(_t(spark, root, "title_akas"))


def alias_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return aliases.alias_type_counts(_t(spark, root, "title_akas"))


def aliases_censored_pairs(spark: SparkSession, root: str) -> DataFrame:
    return aliases.aliases_censored_pairs(_t(spark, root, "title_akas"))


def title_localization_rank(spark: SparkSession, root: str) -> DataFrame:
    return aliases.title_localization_rank(_t(spark, root, "title_akas"))


def region_dvd_rank(spark: SparkSession, root: str) -> DataFrame:
    return aliases.region_dvd_rank(_t(spark, root, "title_akas"))


def alias_cross_script_matching(spark: SparkSession, root: str) -> DataFrame:
    return aliases.alias_cross_script_matching(_t(spark, root, "title_akas"), _t(spark, root, "title_basics"))


# profiling
def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_preview(_t(spark, root, "title_basics"))


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_row_count({n: _t(spark, root, n) for n in ALL_TABLES})


def table_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_column_profile({n: _t(spark, root, n) for n in ALL_TABLES})


def table_describe(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_describe(_t(spark, root, "title_basics"))


def table_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_numeric_summary(_t(spark, root, "title_basics"))


# quality
def source_not_null_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = {n: _t(spark, root, n) for n in CATALOGUE_TABLES}
    quality.quarantine_not_null(tables, out or fresh_folder(spark, "source_not_null_check"))
    return quality.source_not_null_check(tables)


def reference_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.reference_integrity_check({n: _t(spark, root, n) for n in ALL_TABLES})


def duplicate_row_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "duplicate_row_quarantine")
    tables = {n: _t(spark, root, n) for n in quality.DUPLICATE_TABLES}
    parts = []
    for name, df in tables.items():
        quality.write_deduplicated(df, f"{out}/{name}")
        parts.append(quality.written_duplicate_counts(spark, f"{out}/{name}", name))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# writing reports
def report_csv_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return report_csv_round_trip(_t(spark, root, "name_basics"), out or fresh_folder(spark, "report_csv_write"))


def report_scalar_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "report_scalar_write")
    name = "title_ratings_bq_1"
    path = write_scalar_report(ratings.ratings_high_count(_t(spark, root, "title_ratings")), out, name)
    return spark.createDataFrame([(name, read_text_file(spark, path))], "report string, content string")


def catalogue_report_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = {n: _t(spark, root, n) for n in CATALOGUE_TABLES}
    return reports.run_report_batch(spark, tables, out or fresh_folder(spark, "catalogue_report_batch"))


# cross-table reports
def series_episode_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.series_episode_summary(_t(spark, root, "title_episode"), _t(spark, root, "title_ratings"),
                                            _t(spark, root, "title_basics"))


def person_filmography(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "person_filmography")
    catalogue.person_filmography(_t(spark, root, "title_principals"), _t(spark, root, "name_basics"),
                                 _t(spark, root, "title_basics")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def person_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.person_rating_profile(_t(spark, root, "title_principals"), _t(spark, root, "title_ratings"))


def genre_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.genre_year_stats(_t(spark, root, "title_basics"), _t(spark, root, "title_ratings"))


def title_wide_record(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "title_wide_record")
    catalogue.title_wide_record(
        _t(spark, root, "title_basics"), _t(spark, root, "title_ratings"), _t(spark, root, "title_crew"),
        _t(spark, root, "title_episode"), _t(spark, root, "title_principals"),
        _t(spark, root, "title_akas")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cast_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.cast_size_distribution(_t(spark, root, "title_principals"), _t(spark, root, "title_basics"))


def known_for_credit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.known_for_credit_mismatch(_t(spark, root, "name_basics"), _t(spark, root, "title_principals"))


def region_language_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.region_language_counts(_t(spark, root, "title_akas"))


def title_type_decade_rollup(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.title_type_decade_rollup(_t(spark, root, "title_basics"))


def runtime_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.runtime_quantiles_by_type(_t(spark, root, "title_basics"))


def top_titles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.top_titles_per_genre(_t(spark, root, "title_basics"), _t(spark, root, "title_ratings"))


def director_writer_pairs(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.director_writer_pairs(_t(spark, root, "title_crew"))


def duplicate_title_text_groups(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.duplicate_title_text_groups(_t(spark, root, "title_basics"))


def person_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.person_duplicate_candidates(_t(spark, root, "name_basics"))


def series_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.series_rating_trend(_t(spark, root, "title_episode"), _t(spark, root, "title_ratings"))


def person_career_span(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.person_career_span(_t(spark, root, "title_principals"), _t(spark, root, "title_basics"))


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.genre_pair_counts(_t(spark, root, "title_basics"))


def title_sample_by_type(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.title_sample_by_type(_t(spark, root, "title_basics"))


# approximate answers
def approx_people_per_category(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_people_per_category(_t(spark, root, "title_principals"))


def approx_titles_per_region(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_titles_per_region(_t(spark, root, "title_akas"))


def approx_rating_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_rating_quantiles_by_type(_t(spark, root, "title_basics"),
                                                       _t(spark, root, "title_ratings"))


def approx_top_credited_people(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_top_credited_people(_t(spark, root, "title_principals"))


# the observation feed
def ratings_snapshot_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "ratings_snapshot_upsert")
    snapshots.ratings_snapshot_upsert(_t(spark, root, "title_ratings"), _t(spark, root, "rating_snapshots")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def vote_gains_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "vote_gains_daily")
    feed = feeds.read_table_stream(spark, root, "rating_snapshots")
    return feeds.stream_vote_gains(spark, feed, f"{run}/out", f"{run}/checkpoint")


def trending_titles_daily(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.trending_titles_daily(snapshots.vote_gains_daily(_t(spark, root, "rating_snapshots")))


def vote_count_regressions(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.vote_count_regressions(_t(spark, root, "rating_snapshots"))


def late_snapshot_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "late_snapshot_quarantine")
    return snapshots.split_late_rows(_t(spark, root, "rating_snapshots"), run)


def vote_growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learning.vote_growth_forecast(_t(spark, root, "rating_snapshots"))


# streams
def snapshot_stream_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "snapshot_stream_dedup")
    feed = feeds.read_table_stream(spark, root, "rating_snapshots")
    return feeds.stream_dedup(spark, feed, f"{run}/clean", f"{run}/checkpoint")


def snapshot_hourly_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "snapshot_hourly_counts")
    feed = feeds.read_table_stream(spark, root, "rating_snapshots")
    return feeds.stream_hourly_counts(spark, feed, f"{run}/out", f"{run}/checkpoint")


def vote_surge_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "vote_surge_alerts")
    feed = feeds.read_table_stream(spark, root, "rating_snapshots")
    return feeds.stream_vote_surges(spark, feed, f"{run}/out", f"{run}/checkpoint")


def ratings_upsert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "ratings_upsert_stream")
    feed = feeds.read_table_stream(spark, root, "rating_snapshots")
    return feeds.stream_ratings_upsert(spark, _t(spark, root, "title_ratings"), feed, f"{run}/table",
                                       f"{run}/checkpoint")


def credits_category_running_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "credits_category_running_counts")
    stream = feeds.read_table_stream(spark, root, "title_principals")
    return feeds.stream_category_counts(spark, stream, f"{run}/out", f"{run}/checkpoint")


# collaboration network
def collaboration_pairs(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_pairs(_t(spark, root, "title_principals"))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_components(_t(spark, root, "title_principals"))


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    return network.degrees_of_separation(_t(spark, root, "title_principals"))


def person_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return network.person_pagerank(_t(spark, root, "title_principals"))


def title_cast_similarity(spark: SparkSession, root: str) -> DataFrame:
    return network.title_cast_similarity(_t(spark, root, "title_principals"))


def collaboration_triangles(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_triangles(_t(spark, root, "title_principals"))


def collaboration_cores(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_cores(_t(spark, root, "title_principals"))


# models
def rating_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = out or fresh_folder(spark, "rating_regression")
    return learning.rating_regression(_t(spark, root, "title_basics"), _t(spark, root, "title_ratings"),
                                      model_dir=f"{run}/model")


def person_profession_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.person_profession_clusters(_t(spark, root, "name_basics"),
                                               _t(spark, root, "title_principals"),
                                               _t(spark, root, "title_basics"))


# added views
def movie_chart_weighted(spark: SparkSession, root: str) -> DataFrame:
    return ratings.movie_chart_weighted(_t(spark, root, "title_basics"), _t(spark, root, "title_ratings"))


def season_episode_gaps(spark: SparkSession, root: str) -> DataFrame:
    return episodes.season_episode_gaps(_t(spark, root, "title_episode"))


def region_release_lag(spark: SparkSession, root: str) -> DataFrame:
    return aliases.region_release_lag(_t(spark, root, "title_akas"), _t(spark, root, "title_releases"),
                                      _t(spark, root, "title_basics"))


def catalogue_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return changes.catalogue_snapshot_diff({t: _t(spark, root, f"{t}_earlier") for t in changes.DIFF_KEYS},
                                           {t: _t(spark, root, t) for t in changes.DIFF_KEYS})


def title_name_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "title_name_index")
    aliases.title_name_index(_t(spark, root, "title_basics"), _t(spark, root, "title_akas")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def title_rating_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_folder(spark, "title_rating_history")
    snapshots.title_rating_history(_t(spark, root, "rating_snapshots")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feed_clustered_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the feed for lookups by title or by day; return what each file holds."""
    out = out or fresh_folder(spark, "feed_clustered_layout")
    layout.write_clustered_feed(_t(spark, root, "rating_snapshots"), out)
    return layout.feed_file_ranges(spark.read.parquet(out))


def person_profile_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the earlier dump's profiles, bring them up to date and return what changed.

    The folders ``earlier``, ``changes`` and ``profiles`` below ``out`` hold the
    profiles before, the changes and the profiles after.
    """
    out = out or fresh_folder(spark, "person_profile_refresh")
    catalogue.person_rating_profile(_t(spark, root, "title_principals_earlier"), _t(spark, root, "title_ratings_earlier")) \
        .write.mode("overwrite").parquet(f"{out}/earlier")
    earlier = spark.read.parquet(f"{out}/earlier")
    profiles.profile_changes(earlier, person_rating_profile(spark, root)).write.mode("overwrite").parquet(f"{out}/changes")
    changed = spark.read.parquet(f"{out}/changes")
    profiles.with_profile_changes(earlier, changed).write.mode("overwrite").parquet(f"{out}/profiles")
    return changed


def character_portrayals(spark: SparkSession, root: str) -> DataFrame:
    return credits.character_portrayals(_t(spark, root, "title_principals"), _t(spark, root, "title_basics"))


# search
def title_search_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Best matches for the titles whose ids have vanished since the earlier dump."""
    basics = _t(spark, root, "title_basics")
    index = search.search_blocks(aliases.title_name_index(basics, _t(spark, root, "title_akas")))
    return search.title_search_ranked(index, search.vanished_titles(basics, _t(spark, root, "title_basics_earlier")))


def title_typo_matches(spark: SparkSession, root: str) -> DataFrame:
    return search.title_typo_matches(aliases.title_name_index(_t(spark, root, "title_basics"), _t(spark, root, "title_akas")))


def title_prefix_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return search.title_prefix_suggestions(_t(spark, root, "title_basics"), _t(spark, root, "title_ratings"))
