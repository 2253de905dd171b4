"""Report files, quarantines and profiles."""

import math
import os

import pytest

from marquee import jobs
from marquee.plans import profiling, quality, reports, snapshots
from marquee.sources import sinks
from marquee.sources.catalogue import CATALOGUE_TABLES, DECLARED_NOT_NULL, load_table
from tests.oracle import assert_same_rows, canonical, duckdb_rows


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # made-up rows for the test: commas, quotes, outer spaces, accents, NULLs
    rows = [("nm1", ' Ana "Bo", Jr. ', 1970, None, "actor,writer", "tt1,tt2"),
            ("nm2", "Zoë\tÅsa", None, 2001, None, None),
            ("nm3", "line\nbreak", 1, 2, "a", "b")]
    df = spark.createDataFrame(rows, "nconst string, primary_name string, birth_year int, death_year int, "
                                     "primary_profession string, known_for_titles string")
    folder = os.path.join(scratch_dir, "out")
    sinks.report_csv_round_trip(df, folder)
    back = sinks.report_csv_round_trip(df, folder)
    assert canonical(back.collect()) == canonical(rows)


def test_csv_round_trip_of_people(spark, sf001):
    assert_same_rows(jobs.report_csv_write(spark, sf001), sf001, sinks.NAME_TABLE_ROUND_TRIP_SQL)


def test_scalar_report_creates_folders_and_replaces(spark, sf001, scratch_dir):
    value = jobs.ratings_high_count(spark, sf001)
    out = os.path.join(scratch_dir, "not", "yet")
    path = sinks.write_scalar_report(value, out, "title_ratings_bq_1")
    path = sinks.write_scalar_report(value, out, "title_ratings_bq_1")
    assert path.endswith("title_ratings_bq_1/title_ratings_bq_1.txt")
    _, expected = duckdb_rows(sf001, "SELECT count(*) FROM title_ratings WHERE average_rating > 8.0")
    assert sinks.read_text_file(spark, path) == str(expected[0][0])
    assert jobs.report_scalar_write(spark, sf001).collect()[0].content == str(expected[0][0])


def test_report_batch_manifest_and_rerun(spark, sf001, scratch_dir):
    tables = {n: load_table(spark, sf001, n) for n in CATALOGUE_TABLES}
    out = os.path.join(scratch_dir, "reports")
    first = {r.report: r.row_count for r in reports.run_report_batch(spark, tables, out).collect()}
    assert [name for name, _ in reports.REPORTS] == sorted(first, key=[n for n, _ in reports.REPORTS].index)
    assert len(first) == 39
    for name, build in reports.REPORTS:
        assert first[name] == build(tables).count(), name
        assert os.path.isfile(os.path.join(out, name, f"{name}.txt")) == (name in reports.TEXT_REPORTS)
        assert os.path.isfile(os.path.join(out, name, "_SUCCESS")) != (name in reports.TEXT_REPORTS)
    again = {r.report: r.row_count for r in reports.run_report_batch(spark, tables, out).collect()}
    assert again == first
    back = spark.read.option("header", True).csv(os.path.join(out, "title_basics_bq_2"))
    assert back.count() == first["title_basics_bq_2"]
    assert back.columns == ["title_type", "count_title_types"]


def test_not_null_quarantine_split(spark, data_root, scratch_dir):
    odd = f"{data_root}/odd"
    tables = {n: load_table(spark, odd, n) for n in CATALOGUE_TABLES}
    written = quality.quarantine_not_null(tables, scratch_dir)
    counts = {(r.table_name, r.column_name): r.null_rows for r in quality.source_not_null_check(tables).collect()}
    for name, folder in written.items():
        bad = spark.read.parquet(folder)
        declared = DECLARED_NOT_NULL[name]
        assert bad.columns == tables[name].columns
        assert bad.dropna(subset=declared).isEmpty()
        assert bad.count() + tables[name].dropna(subset=declared).count() == tables[name].count()
        assert bad.count() >= max(v for (t, _), v in counts.items() if t == name)


def test_duplicate_quarantine_outputs(spark, data_root, scratch_dir):
    odd = f"{data_root}/odd"
    df = load_table(spark, odd, "title_principals")
    quality.write_deduplicated(df, scratch_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "kind=clean")).drop("copy_number")
    copies = spark.read.parquet(os.path.join(scratch_dir, "kind=quarantine"))
    assert clean.count() == df.distinct().count()
    assert clean.count() + copies.count() == df.count()


def test_late_rows_split(spark, sf001, scratch_dir):
    feed = load_table(spark, sf001, "rating_snapshots")
    late = snapshots.split_late_rows(feed, scratch_dir)
    assert_same_rows(late, sf001, snapshots.LATE_SNAPSHOT_QUARANTINE_SQL)
    on_time = spark.read.parquet(os.path.join(scratch_dir, "late=false"))
    assert on_time.count() + late.count() == feed.count()


def test_late_rule_on_made_up_rows(spark):
    rows = [("a", 1.0, 1, "2026-01-01 10:00:00", "2026-01-01 10:00:00"),
            ("b", 1.0, 1, "2026-01-01 08:59:59", "2026-01-01 10:05:00"),
            ("c", 1.0, 1, "2026-01-01 09:00:00", "2026-01-01 10:06:00"),
            ("d", 1.0, 1, "2026-01-01 07:00:00", "2026-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "tconst string, average_rating double, num_votes int, "
                                     "observed_at string, loaded_at string") \
        .selectExpr("tconst", "average_rating", "num_votes", "to_timestamp(observed_at) observed_at",
                    "to_timestamp(loaded_at) loaded_at")
    got = {r.tconst: r.lag_seconds for r in snapshots.late_snapshot_rows(df).collect()}
    assert got == {"b": 3901}


def test_describe_matches_sql(spark, sf001):
    assert_same_rows(jobs.table_describe(spark, sf001), sf001, profiling.TITLE_BASICS_DESCRIBE_SQL)


def test_describe_numbers_in_plain_form(spark):
    df = spark.createDataFrame([(1.5e7, "b"), (0.25, "a"), (None, None)], "x double, s string")
    got = {r.column_name: (r["count"], r.min, r.max, r.stddev) for r in profiling.table_describe(df).collect()}
    assert got["x"][:3] == (2, "0.25", "15000000")
    assert got["s"] == (2, "a", "b", None)


def test_column_profile_matches_sql(spark, sf001):
    assert_same_rows(jobs.table_column_profile(spark, sf001), sf001, profiling.TABLE_COLUMN_PROFILE_SQL)


@pytest.mark.parametrize("column", ["is_adult", "start_year", "end_year", "runtime_minutes"])
def test_numeric_summary_quartiles(spark, sf001, column):
    got = {r.column_name: r for r in jobs.table_numeric_summary(spark, sf001).collect()}
    assert set(got) == {"is_adult", "start_year", "end_year", "runtime_minutes"}
    _, vals = duckdb_rows(sf001, f"SELECT {column} FROM title_basics WHERE {column} IS NOT NULL ORDER BY 1")
    values = [v for (v,) in vals]
    r = got[column]
    n = len(values)
    assert r["count"] == n and r.min == values[0] and r.max == values[-1]
    assert math.isclose(r.mean, sum(values) / n, rel_tol=1e-9)
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_preview_rows_come_from_the_table(spark, sf001):
    rows = jobs.table_preview(spark, sf001).collect()
    _, all_rows = duckdb_rows(sf001, "SELECT * FROM title_basics")
    assert len(rows) == 10 and set(canonical(rows)) <= set(canonical(all_rows))


def test_command_line_query(spark, sf0001, scratch_dir):
    from marquee.__main__ import main
    main(["query", "title_type_counts", "--tables", sf0001, "--out", scratch_dir, "--shuffle-partitions", "4"])
    back = spark.read.option("header", True).csv(os.path.join(scratch_dir, "title_type_counts"))
    assert back.count() == jobs.title_type_counts(spark, sf0001).count()


def test_exact_numeric_summary_matches_sql(spark, sf001):
    df = load_table(spark, sf001, "title_basics")
    assert_same_rows(profiling.table_numeric_summary(df, exact=True), sf001,
                     profiling.TITLE_BASICS_EXACT_NUMERIC_SUMMARY_SQL)


def test_duplicate_counts_without_writing(spark, data_root):
    odd = f"{data_root}/odd"
    tables = {n: load_table(spark, odd, n) for n in quality.DUPLICATE_TABLES}
    assert_same_rows(quality.duplicate_counts(tables), odd, quality.DUPLICATE_ROW_QUARANTINE_SQL)
