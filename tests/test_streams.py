"""Streaming jobs: results equal the batch answers, also across a stop and restart.

The feed is cut into files in arrival order; the first half is processed,
the stream stops, the rest arrives, and the stream restarts from its
checkpoint.
"""

import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import snapshots
from marquee.sources.catalogue import SCHEMAS
from marquee.streaming import feeds
from tests.oracle import assert_same_rows, canonical


def _split_table(src_dir: str, table: str, dest: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` Parquet files in row (arrival) order."""
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    n = con.execute(f"SELECT count(*) FROM '{src_dir}/{table}.parquet'").fetchall()[0][0]
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' LIMIT {size} OFFSET {i * size}) "
                    f"TO '{path}' (FORMAT PARQUET)")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def staged_feed(sf0001, scratch_dir):
    """A feed folder where only the first half of the files has arrived yet."""
    landing = os.path.join(scratch_dir, "landing")
    paths = _split_table(sf0001, "rating_snapshots", landing, 4)
    held = os.path.join(scratch_dir, "held")
    os.makedirs(held)
    for p in paths[2:]:
        os.rename(p, os.path.join(held, os.path.basename(p)))

    def arrive_rest():
        for p in paths[2:]:
            os.rename(os.path.join(held, os.path.basename(p)), p)
    return landing, arrive_rest


def _stream(spark, folder, table="rating_snapshots"):
    return feeds.read_table_stream(spark, folder, table, files_per_trigger=1)


def test_dedup_survives_restart(spark, sf0001, scratch_dir, staged_feed):
    landing, arrive_rest = staged_feed
    out, ck = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ck")
    feeds.stream_dedup(spark, _stream(spark, landing), out, ck)
    arrive_rest()
    result = feeds.stream_dedup(spark, _stream(spark, landing), out, ck)
    assert_same_rows(result, sf0001, feeds.SNAPSHOT_STREAM_DEDUP_SQL)


@pytest.mark.parametrize("job,sql", [(jobs.snapshot_stream_dedup, feeds.SNAPSHOT_STREAM_DEDUP_SQL),
                                     (jobs.vote_gains_daily, snapshots.VOTE_GAINS_DAILY_SQL),
                                     (jobs.vote_surge_alerts, snapshots.VOTE_SURGES_SQL)])
def test_job_called_again_with_its_folder_goes_on(spark, sf0001, scratch_dir, staged_feed, job, sql):
    landing, arrive_rest = staged_feed
    out = os.path.join(scratch_dir, "run")
    job(spark, landing, out)
    arrive_rest()
    assert_same_rows(job(spark, landing, out), sf0001, sql)
    assert sorted(os.listdir(f"{out}/checkpoint/commits"))[-1] == "1"


def test_upsert_survives_restart(spark, sf0001, scratch_dir, staged_feed):
    landing, arrive_rest = staged_feed
    base = spark.read.parquet(f"{sf0001}/title_ratings.parquet")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    feeds.stream_ratings_upsert(spark, base, _stream(spark, landing), table, ck)
    arrive_rest()
    result = feeds.stream_ratings_upsert(spark, base, _stream(spark, landing), table, ck)
    assert_same_rows(result, sf0001, snapshots.RATINGS_SNAPSHOT_UPSERT_SQL)


def test_daily_gains_and_hourly_counts_survive_restart(spark, sf0001, scratch_dir, staged_feed):
    landing, arrive_rest = staged_feed
    g_out, g_ck = os.path.join(scratch_dir, "gains"), os.path.join(scratch_dir, "gains_ck")
    h_out, h_ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "hours_ck")
    feeds.stream_vote_gains(spark, _stream(spark, landing), g_out, g_ck)
    feeds.stream_hourly_counts(spark, _stream(spark, landing), h_out, h_ck)
    arrive_rest()
    gains = feeds.stream_vote_gains(spark, _stream(spark, landing), g_out, g_ck)
    hours = feeds.stream_hourly_counts(spark, _stream(spark, landing), h_out, h_ck)
    assert_same_rows(gains, sf0001, snapshots.VOTE_GAINS_DAILY_SQL)
    assert_same_rows(hours, sf0001, feeds.SNAPSHOT_HOURLY_COUNTS_SQL)


def test_replayed_batch_does_not_double_count(spark, sf0001, scratch_dir, staged_feed):
    landing, arrive_rest = staged_feed
    arrive_rest()
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    first = canonical(feeds.stream_hourly_counts(spark, _stream(spark, landing), out, ck).collect())
    # forget that the last batch was committed, as after a crash between write and commit
    commits = os.path.join(ck, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = canonical(feeds.stream_hourly_counts(spark, _stream(spark, landing), out, ck).collect())
    assert first == again


def test_a_batch_writes_about_one_file_for_each_day(spark, sf0001, scratch_dir):
    feed = feeds.read_table_stream(spark, sf0001, "rating_snapshots")
    clean = feeds.stream_dedup(spark, feed, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    days = spark.read.parquet(f"{scratch_dir}/out/rows").select("loaded_day").distinct().count()
    assert days <= len(clean.inputFiles()) <= days + 4


def test_surges_across_days_and_late_rows(spark, data_root):
    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        assert_same_rows(jobs.vote_surge_alerts(spark, folder), folder, snapshots.VOTE_SURGES_SQL)
    # Made up for the test: votes double at 23:30 and stay high over midnight until a day has passed.
    rows = [("tt1", 5.0, votes, f"2026-01-0{day} {time}:00", f"2026-01-0{4 - day} 00:00:00") for votes, day, time in
            [(100, 1, "22:00"), (200, 1, "23:30"), (210, 2, "00:30"), (205, 2, "21:59"), (205, 2, "22:01"), (400, 3, "01:00")]]
    feed = spark.createDataFrame(rows, "tconst string, average_rating double, num_votes int, observed_at string, loaded_at string")
    feed = feed.withColumn("observed_at", F.col("observed_at").cast("timestamp")).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    got = snapshots.vote_surges(feed).selectExpr("cast(started_at as string)", "cast(ended_at as string)", "base_votes", "top_votes")
    assert sorted(map(tuple, got.collect())) == [("2026-01-01 23:30:00", "2026-01-02 21:59:00", 100, 210),
                                                 ("2026-01-03 01:00:00", "2026-01-03 01:00:00", 205, 400)]


def test_category_counts_survive_restart(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    paths = _split_table(sf0001, "title_principals", landing, 3)
    held = os.path.join(scratch_dir, "held")
    os.makedirs(held)
    os.rename(paths[2], os.path.join(held, "x.parquet"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    feeds.stream_category_counts(spark, _stream(spark, landing, "title_principals"), out, ck)
    os.rename(os.path.join(held, "x.parquet"), paths[2])
    result = feeds.stream_category_counts(spark, _stream(spark, landing, "title_principals"), out, ck)
    assert_same_rows(result, sf0001, feeds.CREDITS_CATEGORY_RUNNING_COUNTS_SQL)


def test_empty_feed_gives_empty_results(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    folder = os.path.join(landing, "rating_snapshots.parquet")
    os.makedirs(folder)
    load = spark.read.parquet(f"{sf0001}/rating_snapshots.parquet").limit(0)
    load.write.mode("overwrite").parquet(folder)
    hours = feeds.stream_hourly_counts(spark, _stream(spark, landing), os.path.join(scratch_dir, "h"),
                                       os.path.join(scratch_dir, "hck"))
    gains = feeds.stream_vote_gains(spark, _stream(spark, landing), os.path.join(scratch_dir, "g"),
                                    os.path.join(scratch_dir, "gck"))
    assert hours.count() == 0 and gains.count() == 0
    assert hours.columns == ["window_start", "window_end", "updates", "titles"]


def test_running_stream_keeps_the_view_current(spark, sf0001, scratch_dir, staged_feed):
    landing, arrive_rest = staged_feed
    out, ck = os.path.join(scratch_dir, "gains"), os.path.join(scratch_dir, "ck")
    query = feeds.stream_vote_gains(spark, _stream(spark, landing), out, ck, trigger_every="1 second")
    try:
        query.processAllAvailable()
        partial = feeds.read_vote_gains(spark, out).count()
        arrive_rest()
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < partial
    assert_same_rows(feeds.read_vote_gains(spark, out), sf0001, snapshots.VOTE_GAINS_DAILY_SQL)


def test_rows_that_arrive_in_any_order_all_count(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    snapshots = spark.read.parquet(f"{sf0001}/rating_snapshots.parquet").withColumn("month", F.month("observed_at"))
    for i, months in enumerate(([4], [5, 6], [2], [1, 3])):
        part = snapshots.where(F.col("month").isin(months)).drop("month").coalesce(1)
        part.write.mode("append").parquet(f"{landing}/rating_snapshots.parquet")
        if i % 2:  # a stop and a restart in the middle
            clean = feeds.stream_dedup(spark, _stream(spark, landing), f"{scratch_dir}/clean", f"{scratch_dir}/ck1")
            hours = feeds.stream_hourly_counts(spark, _stream(spark, landing), f"{scratch_dir}/hours", f"{scratch_dir}/ck2")
    assert_same_rows(clean, sf0001, feeds.SNAPSHOT_STREAM_DEDUP_SQL)
    assert_same_rows(hours, sf0001, feeds.SNAPSHOT_HOURLY_COUNTS_SQL)


def test_surges_compare_each_observation_with_running_minima(spark):
    # A frame that moves along is worked out anew for each row, which takes hours for a title with many observations a day.
    feed = spark.createDataFrame([], SCHEMAS["rating_snapshots"])
    plan = snapshots.vote_surges(feed)._jdf.queryExecution().optimizedPlan().toString()
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)
    assert frames and set(frames) == {"unboundedpreceding$()"}
