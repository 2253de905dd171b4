"""The catalogue reports against DuckDB reference SQL and against their definitions."""

import os

import pytest

from marquee import jobs
from marquee.plans import crew, episodes, people, ratings, reports, titles
from marquee.sources.catalogue import SCHEMAS, TSV_FILES
from tests.oracle import duckdb_rows


def test_forward_max_small_blocks(spark):
    rows = [(f"tt{i:09d}", r, v) for i, (r, v) in enumerate(
        [(9.0, 70), (1.0, 60), (2.0, 50), (3.0, 40), (4.0, 30), (8.0, 20), (5.0, 10), (None, None)])]
    df = spark.createDataFrame(rows, "tconst string, average_rating double, num_votes int")
    out = ratings.ratings_forward_max(df, partitions=3, block_rows=4)
    got = {r.tconst: r.highest_rating_group for r in out.collect()}
    assert [got[f"tt{i:09d}"] for i in range(8)] == [9.0, 8.0, 8.0, 8.0, 8.0, 8.0, 5.0, None]


def test_running_totals_example(spark):
    df = spark.createDataFrame([("a", 9.0, 1), ("b", 9.0, 2), ("c", 6.0, 4), ("d", None, 8)],
                               "tconst string, average_rating double, num_votes int")
    got = {r.tconst: (r.running_total_votes, r.running_avg_rating)
           for r in ratings.ratings_running_totals(df, buckets=2).collect()}
    assert got == {"a": (3, 9.0), "b": (3, 9.0), "c": (7, 8.0), "d": (15, 8.0)}


def test_rank_then_limit_matches_full_rank(spark, sf001):
    ep = spark.read.parquet(f"{sf001}/title_episode.parquet")
    full = {r.tconst: r.episode_rank for r in episodes.episode_rank_in_season(ep, None).collect()}
    for r in episodes.episode_rank_in_season(ep, 50).collect():
        assert full[r.tconst] == r.episode_rank
    nb = spark.read.parquet(f"{sf001}/name_basics.parquet")
    full = {(r.title, r.primary_name, r.birth_year): r.rank
            for r in people.title_oldest_rank(nb, None).collect()}
    for r in people.title_oldest_rank(nb, 10).collect():
        assert full[(r.title, r.primary_name, r.birth_year)] == r.rank


def test_open_limits_are_valid(spark, sf001):
    _, qualifying = duckdb_rows(sf001, "SELECT tconst FROM title_episode "
                                       "WHERE season_number = 1 AND episode_number < 10")
    got = jobs.episodes_early_in_season(spark, sf001).collect()
    assert len(got) == min(5, len(qualifying))
    assert {r.tconst for r in got} <= {r[0] for r in qualifying}
    _, maxes = duckdb_rows(sf001, "SELECT parent_tconst, max(season_number) FROM title_episode "
                                  "WHERE parent_tconst IS NOT NULL AND season_number IS NOT NULL "
                                  "GROUP BY 1")
    truth = dict(maxes)
    for r in jobs.series_latest_season(spark, sf001).collect():
        assert truth[r.parent_tconst] == r.max_season_number


def test_top_k_counts_are_a_valid_top(spark, sf001):
    _, counts = duckdb_rows(sf001, "SELECT nconst, count(*) FROM title_principals "
                                   "WHERE category = 'director' GROUP BY 1 ORDER BY 2 DESC")
    got = [r.nconst for r in jobs.people_top_in_category(spark, sf001).collect()]
    c = dict(counts)
    assert sorted((c[n] for n in got), reverse=True) == [x[1] for x in counts[:5]]
    _, best = duckdb_rows(sf001, "SELECT max(n) FROM (SELECT nconst, count(DISTINCT category) n "
                                 "FROM title_principals GROUP BY 1)")
    _, mine = duckdb_rows(sf001, "SELECT nconst, count(DISTINCT category) FROM title_principals GROUP BY 1")
    top = jobs.people_most_categories(spark, sf001).collect()[0].nconst
    assert dict(mine)[top] == best[0][0]


def test_largest_crew_members(spark):
    df = spark.createDataFrame([("t1", "nm2,nm1", "nm1,nm3"), ("t2", None, None), ("t3", "nm1", None)],
                               "tconst string, directors string, writers string")
    got = {r.tconst: (r.whole_crew, r.total_count) for r in crew.titles_largest_crew(df).collect()}
    assert got == {"t1": ("nm1,nm2,nm3", 3), "t2": ("", 1), "t3": ("nm1", 1)}


def test_directors_in_cast_substring_rule(spark):
    crew_df = spark.createDataFrame([("t1", "nm6000123457", None)], "tconst string, directors string, writers string")
    pr = spark.createDataFrame(
        [("t1", 1, "nm600012345", "actor", None, '["A"]'), ("t1", 2, "nm6000123457", "self", None, '["B"]'),
         ("t1", 3, "nm6000123457", "director", None, None)],
        "tconst string, ordering int, nconst string, category string, job string, characters string")
    got = sorted((r.director, r.idx) for r in crew.directors_in_cast(crew_df, pr).collect())
    assert got == [("nm600012345", 1), ("nm6000123457", 2)]


def test_actor_name_pieces(spark):
    names = spark.createDataFrame(
        [("nm1", "Kora Len, Jr.", None, None, "actor", "tt1"), ("nm2", "Ann", None, None, "actress", "tt1,tt2")],
        "nconst string, primary_name string, birth_year int, death_year int, "
        "primary_profession string, known_for_titles string")
    r = spark.createDataFrame([("tt1", 7.5, 10)], "tconst string, average_rating double, num_votes int")
    got = sorted((x.actor, x.avg_rating) for x in people.actors_top_rated(names, r).collect())
    assert got == [(" Jr.", 7.5), ("Kora Len", 7.5)]


def test_director_mean_whole_entries(spark):
    c = spark.createDataFrame([("t1", "nm1,nm12", None), ("t2", "nm12", None)],
                              "tconst string, directors string, writers string")
    r = spark.createDataFrame([("t1", 6.0, 1), ("t2", 9.0, 1)], "tconst string, average_rating double, num_votes int")
    assert ratings.director_mean_rating(c, r, "nm1").collect()[0].avg_rating == 6.0
    assert ratings.director_mean_rating(c, r, "nm9").collect()[0].avg_rating is None


def test_null_is_a_group_for_year_bounds(spark):
    df = spark.createDataFrame([("t1", None, "a", "a", 0, 1990, None, None, None),
                                ("t2", None, "b", "b", 0, 2000, 2001, None, None),
                                ("t3", "movie", "c", "c", 0, None, None, None, None)],
                               "tconst string, title_type string, primary_title string, original_title string, "
                               "is_adult int, start_year int, end_year int, runtime_minutes int, genres string")
    got = {r.tconst: (r.min_start_year, r.max_start_year, r.max_end_year)
           for r in titles.title_type_year_bounds(df).collect()}
    assert got == {"t1": (1990, 2000, 2001), "t2": (1990, 2000, 2001), "t3": (None, None, None)}


def test_opt_in_exact_and_empty_rules(spark):
    c = spark.createDataFrame([("t1", "nm6000123457", None), ("t2", None, None)],
                              "tconst string, directors string, writers string")
    pr = spark.createDataFrame(
        [("t1", 1, "nm600012345", "actor", None, '["A"]'), ("t1", 2, "nm6000123457", "self", None, '["B"]')],
        "tconst string, ordering int, nconst string, category string, job string, characters string")
    assert [r.director for r in crew.directors_in_cast(c, pr, exact=True).collect()] == ["nm6000123457"]
    got = {r.tconst: r.total_count for r in crew.titles_largest_crew(c, drop_empty=True).collect()}
    assert got == {"t1": 1, "t2": 0}
    names = spark.createDataFrame(
        [("nm1", "A, B", None, None, "co_producer", "tt1"), ("nm2", "C", None, None, "producer,actor", "tt1,tt2"),
         ("nm3", "D", None, None, "actress", "tt2")],
        "nconst string, primary_name string, birth_year int, death_year int, "
        "primary_profession string, known_for_titles string")
    assert [r.nconst for r in people.people_living_producers(names, exact=True).collect()] == ["nm2"]
    assert [r.nconst for r in people.people_living_producers(names).collect()] == ["nm1", "nm2"]
    r = spark.createDataFrame([("tt1", 6.0, 1), ("tt2", 8.0, 1)], "tconst string, average_rating double, num_votes int")
    got = sorted((x.actor, x.avg_rating) for x in people.actors_top_rated(names, r, all_known_titles=True,
                                                                         exact=True).collect())
    assert got == [("C", 7.0), ("D", 8.0)]


def test_text_tables_are_counted_while_they_are_loaded(spark, scratch_dir, monkeypatch):
    # Made-up dump: each table has one line more than the one before, all lines alike, and the last one has no file.
    *written, empty = TSV_FILES
    for lines, name in enumerate(written):
        header, line = "\t".join(SCHEMAS[name].names), "\t".join(["1"] + ["\\N"] * (len(SCHEMAS[name].names) - 1))
        with open(f"{scratch_dir}/{TSV_FILES[name]}", "w", encoding="utf-8") as file:
            file.write("\n".join([header] + [line] * lines) + "\n")
    os.mkdir(f"{scratch_dir}/{TSV_FILES[empty]}")
    monkeypatch.setattr(reports, "run_report_batch", lambda spark, *_: spark.createDataFrame([], "report string, row_count bigint"))
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1)), "count", lambda _: pytest.fail("a loaded table is read again to count it"))
        got = reports.run_text_dump(spark, scratch_dir, f"{scratch_dir}/reports")
    assert {r.name: r.row_count for r in got.collect()} == {name: n for n, name in enumerate(written)} | {empty: 0}
