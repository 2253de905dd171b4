"""The clustered layout of the feed, and linking people without known pairs."""

import os
from collections import Counter, defaultdict

import pytest

from marquee.plans import layout, linkage
from marquee.sources.catalogue import load_table
from tests.oracle import canonical


@pytest.mark.parametrize(("folder", "files"), [("sf0.01", 64), ("odd", 12), ("odd", 1)])
def test_lookups_by_title_or_day_read_few_files(spark, data_root, scratch_dir, folder, files):
    feed = load_table(spark, f"{data_root}/{folder}", "rating_snapshots")
    layout.write_clustered_feed(feed, f"{scratch_dir}/feed", files)
    written = spark.read.parquet(f"{scratch_dir}/feed")
    rows = feed.collect()
    assert canonical(written.collect()) == canonical(rows)
    ranges = layout.feed_file_ranges(written).collect()
    assert len(ranges) == files and sum(r["row_count"] for r in ranges) == len(rows)
    assert {r["file"] for r in ranges} == {f for f in os.listdir(f"{scratch_dir}/feed") if f.endswith(".parquet")}
    if files == 64:
        assert max(r["row_count"] for r in ranges) < 3 * len(rows) / files
        titles = {r["tconst"] for r in rows}
        days = {r["observed_at"].date() for r in rows}
        by_title = sum(r["row_count"] for t in titles for r in ranges if r["min_tconst"] <= t <= r["max_tconst"])
        by_day = sum(r["row_count"] for d in days for r in ranges if r["min_observed_at"].date() <= d <= r["max_observed_at"].date())
        assert by_title / len(titles) / len(rows) < 0.2 and by_day / len(days) / len(rows) < 0.2


def test_similar_names_equal_a_comparison_of_all(spark):
    names = ["ana lo", "anna lo", "ana ko", "an alo", "bo", "b", "c", "o", "bob", "obo", "日本", "日木", "x" * 300, "x" * 299 + "y"]

    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    table = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r["listed_name"], r["name"]): r["apart"] for r in linkage.similar_names(table, table).collect()}
    assert all(apart(a, b) == n for (a, b), n in got.items())
    # One-letter names share nothing once their letter is replaced.
    assert {(a, b) for a in names for b in names if apart(a, b) <= 1 and (a == b or len(a + b) > 2)} <= got.keys()


def test_years_agree_by_chance_as_often_as_in_all_pairs(spark):
    left, right = [(1950, 3), (1951, 1), (None, 2), (1990, 1)], [(1950, 2), (1952, 5), (None, 1)]
    counts = defaultdict(float)
    for a, n in left:
        for b, m in right:
            gap = None if a is None or b is None else abs(a - b)
            counts["unknown" if gap is None else {0: "same", 1: "next"}.get(gap, "other")] += n * m / 56
    tables = [spark.createDataFrame(side, "birth_year int, people long") for side in (left, right)]
    assert linkage.chance_agreement(*tables) == pytest.approx(counts)


def test_records_without_a_certain_partner_stay_alone(spark):
    # People and records are made up for the test.
    people = [(f"nm{i}", f"{a}{b} {c}ovan", 1900 + i % 90) for i, (a, b, c) in
              enumerate((a, b, c) for a in ("mar", "tel", "sou") for b in ("ilka", "endro", "usto") for c in ("Bresk", "Dunal", "Fim", "Gort"))]
    people += [("nm90", "Twin Person", 1970), ("nm91", "twin  person", 1970), ("nm92", None, 1970), ("nm93", "", None)]
    listed = [(n, name.replace("o", "oo", 1) if name else name, year) for n, name, year in people]
    listed += [("new", "Nobody Known", 1970), ("none", None, None), ("nm0", listed[0][1], None)]
    got = linkage.link_people(spark.createDataFrame(listed, "record_id string, name string, birth_year int"),
                              spark.createDataFrame(people, "nconst string, primary_name string, birth_year int")).collect()
    assert Counter(r["record_id"] for r in got) == Counter(r[0] for r in listed)
    for r in got:
        alone = r["record_id"] in {"new", "none", "nm90", "nm91", "nm92", "nm93"}
        assert r["nconst"] == (None if alone else r["record_id"]), r


def test_empty_lists(spark):
    listed = spark.createDataFrame([], "record_id string, name string, birth_year int")
    people = spark.createDataFrame([], "nconst string, primary_name string, birth_year int")
    assert linkage.link_people(listed, people).count() == 0
    one = spark.createDataFrame([("r", "a b", 1)], listed.schema)
    assert [tuple(r) for r in linkage.link_people(one, people).collect()] == [("r", None, None)]
