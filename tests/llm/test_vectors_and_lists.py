"""Vector searches against brute force, and URL lists at different times."""

from datetime import datetime

import numpy as np

from marquee.llm.exact_search import read_lists, top_inner_products
from marquee.llm.url_lists import filter_urls
from marquee.llm.vector_graph import nearest_neighbours


def vectors(spark, n):
    points = np.random.default_rng(2).normal(size=(n, 16))
    points[5] = points[40]  # a tie
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(n, None, "x"), (n + 1, [1.0, None], "x"), (n + 2, [float("nan")] * 16, "x"), (n + 3, [float("inf")] * 16, "x")]
    return points, spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<double>, shard string")


def test_top_inner_products_equal_brute_force(spark):
    points, table = vectors(spark, 900)
    whole = np.floor(64 * points)
    for shard_rows in (200, 10_000):
        got = {}
        for r in sorted(top_inner_products(table, shard_rows=shard_rows, block_rows=20).collect()):
            got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert set(got) == set(range(0, 900, 20))
        for q, found in got.items():
            scores = whole @ whole[q]
            best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
            assert found == [(i, int(scores[i])) for i in best]
    assert top_inner_products(table.limit(0)).count() == 0
    assert top_inner_products(table.where("vec_id < 3")).count() == 2


def test_reading_stops_early_where_few_vectors_stand_out():
    draw = np.random.default_rng(3)
    for values, most in ((np.floor(64 * draw.pareto(1.5, (4000, 32))), 0.3), (np.floor(64 * draw.normal(size=(4000, 32))), 1.0)):
        weights = np.stack([values[0], -values[1], np.where(np.arange(32) % 2, values[2], 0)])
        found, read = read_lists(values, weights, 10)
        for own, rows in zip(weights, found, strict=True):
            assert set(np.argsort(-(values @ own), kind="stable")[:10]) <= set(rows) and len(rows) < 100
        assert read[0] <= most


def test_nearest_neighbours_recall(spark):
    points, table = vectors(spark, 3000)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    got = {}
    for r in sorted(nearest_neighbours(table, shard_rows=1000).collect()):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q, found in got.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        hits += len({i for i, _ in found} & set(np.argsort(-cosines)[:5].tolist()))
        assert len(found) == 5 and all(abs(cosines[i] - s) < 1e-12 for i, s in found)
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.95 * 5 * len(got)
    assert nearest_neighbours(table.limit(0)).count() == 0
    small = spark.createDataFrame([(0, [0.0, 0.0]), (50, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_neighbours(small).collect()] == [(50, 1, 1)]


def test_nearest_neighbours_among_copies(spark):
    points = np.random.default_rng(4).normal(size=(3000, 16))
    # A third are copies of 50 vectors, every other one of another length.
    for i in range(0, 3000, 3):
        points[i] = points[3 * (i // 3 % 50) + 1] * (1 + i % 2 * 0.7)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    got = {}
    for r in sorted(nearest_neighbours(table, shard_rows=1000).collect()):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 50):
        cosines = (unit @ unit[q]).round(12)
        cosines[q] = -2
        best = np.lexsort((np.arange(3000), -cosines))[:5].tolist()
        hits += len(set(got[q]) & set(best))
        if cosines[best[-1]] == 1:
            assert got[q] == best
    assert hits >= 0.95 * 5 * 60


def test_urls_are_judged_by_the_list_of_their_day(spark):
    def day(n):
        return datetime(2025, 1, n)

    entries = spark.createDataFrame([
        ("bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("BAD.example", "block", day(20)),
        ("bad.example/fine", "allow", day(1)), (None, "block", day(1)), ("x.example", None, day(1))],
        "rule string, action string, listed_at timestamp")
    captures = [("http://www.bad.example/a", 4, False), ("http://www.bad.example/a", 5, True), ("http://www.bad.example/a", 10, False),
                ("https://u:p@BAD.example:80/b?q#f", 25, True), ("http://bad.example/fine/x", 25, False), ("http://notbad.example/", 25, False),
                (None, 25, False), ("", 25, False), ("no url", 25, False), ("http://x.example", 3, False)]
    table = spark.createDataFrame([(i, u, day(d), "extra") for i, (u, d, _) in enumerate(captures)],
                                  "page_id long, url string, fetched_at timestamp, rule string")
    got = {r["page_id"]: r["blocked"] for r in filter_urls(table.unionByName(table.limit(1)), entries).collect()}
    assert got == {i: blocked for i, (_, _, blocked) in enumerate(captures)}
    assert filter_urls(table, entries.limit(0)).where("blocked").count() == 0 and filter_urls(table.limit(0), entries).count() == 0
