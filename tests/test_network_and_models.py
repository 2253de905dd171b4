"""Graph jobs, sketches, samples and models against brute-force answers."""

import math
import re
import unicodedata
from collections import defaultdict, deque

import numpy as np
import pytest

from marquee import jobs
from marquee.operators.influence import weighted_pagerank
from marquee.plans import catalogue, learning
from marquee.session import stored_by
from tests.oracle import duckdb_rows


def _edges(tables_dir):
    _, rows = duckdb_rows(tables_dir, "SELECT DISTINCT tconst, nconst FROM title_principals")
    return rows


def _people_graph(edges):
    by_title = defaultdict(set)
    for t, n in edges:
        by_title[t].add(n)
    adj = defaultdict(set)
    for people in by_title.values():
        for p in people:
            adj[p] |= people - {p}
            adj.setdefault(p, set())
    return by_title, adj


def test_components_match_union_find(spark, sf001):
    _, adj = _people_graph(_edges(sf001))
    parent = {p: p for p in adj}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for p, qs in adj.items():
        for q in qs:
            a, b = find(p), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in adj:
        members[find(p)].append(p)
    expected = {p: min(ms) for ms in members.values() for p in ms}
    got = {r.nconst: r.component for r in jobs.collaboration_components(spark, sf001).collect()}
    assert got == expected


def test_hops_match_breadth_first_search(spark, sf001):
    _, adj = _people_graph(_edges(sf001))
    source = min(adj)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {r.nconst: r.hops for r in jobs.degrees_of_separation(spark, sf001).collect()}
    assert got == dist


def test_cores_equal_peeling_the_graph(spark, sf0001):
    _, adj = _people_graph(_edges(sf0001))
    left, expected, k = {p: set(qs) for p, qs in adj.items()}, {}, 0
    while left:
        loosest = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[loosest]))
        expected[loosest] = k
        for other in left.pop(loosest):
            left[other].discard(loosest)
    got = {r.nconst: r.core for r in jobs.collaboration_cores(spark, sf0001).collect()}
    assert got == expected


def test_pagerank_with_one_person_on_every_title(spark):
    edges = spark.range(40).selectExpr("concat('t', id) AS tconst", "explode(array('host', concat('guest', id))) AS nconst")
    got = {r.nconst: r.pagerank for r in weighted_pagerank(edges, partitions=4).collect()}
    assert len(got) == 41 and math.isclose(sum(got.values()), 1, rel_tol=1e-4)
    assert math.isclose(got["host"], (0.15 / 41 + 0.85) / 1.85, rel_tol=1e-4)


def test_tables_stored_by_a_column_are_grouped_without_a_shuffle(spark):
    table = stored_by(spark.range(100).selectExpr("id % 7 AS k", "id"), "k", "test")
    counts = table.groupBy("k").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["count"] for r in counts.collect()) == [14] * 5 + [15] * 2
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("test_")]


def normalize_one(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).lower()).strip()


def test_duplicate_title_text_groups_brute_force(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT tconst, primary_title FROM title_basics")
    groups = defaultdict(set)
    for t, title in rows:
        groups[normalize_one(title)].add(t)
    expected = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized_title: (r.title_count, r.first_tconst)
           for r in jobs.duplicate_title_text_groups(spark, sf001).collect()}
    assert got == expected


def test_normalization_rules():
    assert normalize_one("  THE Big   Show ") == "the big show"
    assert normalize_one("ﬁlm") == "film"
    assert normalize_one("Café") != normalize_one("Cafe")


def test_person_duplicate_candidates(spark):
    names = spark.createDataFrame(
        [("nm2", "Ana  Bell", 1970, None, None, None), ("nm1", " ana bell", 1970, None, None, None),
         ("nm3", "Ana Bell", 1971, None, None, None), ("nm4", None, 1970, None, None, None),
         ("nm5", "ANA BELL", None, None, None, None)],
        "nconst string, primary_name string, birth_year int, death_year int, "
        "primary_profession string, known_for_titles string")
    got = [(r.normalized_name, r.birth_year, r.people, list(r.nconsts))
           for r in catalogue.person_duplicate_candidates(names).collect()]
    assert got == [("ana bell", 1970, 2, ["nm1", "nm2"])]


def test_sample_by_type_bounds(spark, sf001):
    _, sizes = duckdb_rows(sf001, "SELECT title_type, count(*) FROM title_basics GROUP BY 1")
    got = jobs.title_sample_by_type(spark, sf001).collect()
    assert len({r.tconst for r in got}) == len(got)
    counts = defaultdict(int)
    for r in got:
        counts[r.title_type] += 1
    for t, n in sizes:
        s = counts[t]
        assert s >= 1 and abs(s - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (t, n, s)


def test_approximate_counts_within_bounds(spark, sf001):
    _, exact = duckdb_rows(sf001, "SELECT category, count(DISTINCT nconst) FROM title_principals GROUP BY 1")
    got = {r.category: r.people for r in jobs.approx_people_per_category(spark, sf001).collect()}
    for c, e in exact:
        assert abs(got[c] - e) <= 0.1 * e + 1
    _, exact = duckdb_rows(sf001, "SELECT region, count(DISTINCT title_id) FROM title_akas GROUP BY 1")
    got = {r.region: r.titles for r in jobs.approx_titles_per_region(spark, sf001).collect()}
    for c, e in exact:
        assert abs(got[c] - e) <= 0.1 * e + 1
    _, total = duckdb_rows(sf001, "SELECT count(*) FROM title_principals")
    r_rows = total[0][0]
    _, exact = duckdb_rows(sf001, "SELECT nconst, count(*) FROM title_principals GROUP BY 1")
    exact = dict(exact)
    got = {r.nconst: r.est_rows for r in jobs.approx_top_credited_people(spark, sf001).collect()}
    assert len(got) <= 20
    for p, c in exact.items():
        if c > 0.01 * r_rows:
            assert p in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * r_rows


def test_rating_quantiles_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT b.title_type, r.average_rating FROM title_ratings r "
                                 "JOIN title_basics b USING (tconst) WHERE r.average_rating IS NOT NULL")
    by_type = defaultdict(list)
    for t, v in rows:
        by_type[t].append(v)
    for r in jobs.approx_rating_quantiles_by_type(spark, sf001).collect():
        values = sorted(by_type[r.title_type])
        n = len(values)
        assert r.rated == n
        for q, got in ((0.5, r.median_rating), (0.9, r.p90_rating)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_rating_model_beats_the_mean(spark, sf001):
    pred = {r.tconst: r.predicted_rating for r in jobs.rating_regression(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT r.tconst, r.average_rating FROM title_ratings r "
                                 "JOIN title_basics b USING (tconst) WHERE r.average_rating IS NOT NULL")
    assert set(pred) == {t for t, _ in rows}
    assert all(math.isfinite(v) for v in pred.values())
    train = [v for t, v in rows if t[-1] not in "01"]
    test = [(t, v) for t, v in rows if t[-1] in "01"]
    mean = sum(train) / len(train)
    base = math.sqrt(sum((v - mean) ** 2 for _, v in test) / len(test))
    model = math.sqrt(sum((v - pred[t]) ** 2 for t, v in test) / len(test))
    assert model <= 0.92 * base, (model, base)


def test_forecast_matches_least_squares(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/rating_snapshots.parquet")
    got = {r.tconst: r for r in learning.vote_growth_forecast(feed, horizon_days=30).collect()}
    _, rows = duckdb_rows(sf0001, "SELECT DISTINCT tconst, epoch(observed_at), loaded_at, num_votes "
                                  "FROM rating_snapshots WHERE num_votes IS NOT NULL")
    t0 = min(r[1] for r in rows)
    series = defaultdict(list)
    for t, e, _, v in rows:
        series[t].append(((e - t0) / 86400.0, v))
    for t, pts in series.items():
        xs = np.array([x for x, _ in pts])
        ys = np.array([y for _, y in pts], dtype=float)
        if len(pts) > 1 and xs.var() * len(xs) > 1e-9:
            slope, intercept = np.polyfit(xs, ys, 1)
            expect = max(round(slope * (xs.max() + 30) + intercept), 0)
            assert abs(got[t].forecast_votes - expect) <= 1, t
        assert got[t].observations == len(pts)


def test_clusters_cover_everybody(spark, sf0001):
    got = jobs.person_profession_clusters(spark, sf0001).collect()
    _, people = duckdb_rows(sf0001, "SELECT count(*) FROM (SELECT nconst FROM title_principals UNION SELECT nconst FROM name_basics)")
    assert len(got) == people[0][0]
    assert len({r.cluster for r in got}) > 1


def test_top_titles_per_genre_valid(spark, sf001):
    _, rows = duckdb_rows(sf001, """
        SELECT g, b.tconst, r.num_votes FROM title_basics b,
          unnest(list_distinct(string_split(b.genres, ','))) AS u(g)
        JOIN title_ratings r ON r.tconst = b.tconst
        WHERE b.genres IS NOT NULL AND r.num_votes IS NOT NULL""")
    votes = defaultdict(list)
    for g, _, v in rows:
        votes[g].append(v)
    got = defaultdict(list)
    for r in jobs.top_titles_per_genre(spark, sf001).collect():
        got[r.genre].append(r.num_votes)
    assert set(got) == set(votes)
    for g, vs in votes.items():
        assert sorted(got[g], reverse=True) == sorted(vs, reverse=True)[:10]
