"""The distributed ordering operators against brute force on generated rows.

Inputs include NULL keys, ties and tiny partitions; bucket and block sizes
are set small so every code path (several buckets, halo copies) runs.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.ordering import (cumulative_by_key, forward_window_max, running_max_before,
                                        with_global_position)
from marquee.plans.ratings import ratings_forward_max

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 9)), min_size=1, max_size=40),
       st.booleans())
def test_cumulative_by_key(spark, rows, descending):
    df = spark.createDataFrame(rows, "k int, v int").groupBy("k").agg(F.sum("v").cast("long").alias("v"))
    got = {r.k: r.cum_v for r in cumulative_by_key(df, "k", ["v"], descending=descending, buckets=3).collect()}
    totals = {}
    for k, v in rows:
        totals[k] = totals.get(k, 0) + v
    for k, cum in got.items():
        if k is None:
            assert cum is None
        else:
            before = [t for kk, t in totals.items() if kk is not None and (kk >= k if descending else kk <= k)]
            assert cum == sum(before)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=40))
def test_running_max_before(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int").groupBy("k").agg(F.max("v").alias("v"))
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m", buckets=3).collect()}
    best = {}
    for k, v in rows:
        best[k] = max(best.get(k, v), v)
    for k, m in got.items():
        prior = [v for kk, v in best.items() if kk < k]
        assert m == (max(prior) if prior else None)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.floats(0, 10))),
                min_size=1, max_size=40),
       st.integers(1, 5), st.integers(1, 4))
def test_positions_and_forward_max(spark, rows, partitions, following):
    data = [(f"id{i:03d}", v, x) for i, (v, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, votes int, x double")
    order = [F.col("votes").desc_nulls_last(), F.col("id")]
    positioned = with_global_position(df, order, partitions)
    out = forward_window_max(positioned, "x", following, "m", block_rows=3).collect()
    expected_order = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    pos = {r.id: r._pos for r in out}
    assert [pos[r[0]] for r in expected_order] == list(range(len(data)))
    xs = [r[2] for r in expected_order]
    got = {r.id: r.m for r in out}
    for i, r in enumerate(expected_order):
        window = [x for x in xs[i:i + following + 1] if x is not None]
        assert got[r[0]] == (max(window) if window else None)


def test_forward_max_equals_a_plain_window_on_many_rows(spark):
    # 400,000 titles, each with votes of its own, so the order is total.
    rows = spark.range(400_000).select(
        F.format_string("tt%09d", "id").alias("tconst"),
        (F.pmod(F.xxhash64("id"), F.lit(91)) / 10 + 1).alias("average_rating"),
        F.pmod(F.col("id") * 7919, F.lit(400_000)).cast("int").alias("num_votes"))
    plain = rows.withColumn("best", F.max("average_rating").over(
        Window.orderBy(F.desc("num_votes")).rowsBetween(0, 4))).select("tconst", "best")
    for partitions in (4, 8, 16):
        found = ratings_forward_max(rows, partitions=partitions)
        assert found.join(plain, "tconst").where("best = highest_rating_group").count() == 400_000


def test_components_of_a_long_chain_and_a_star(spark):
    # Ids fall along the chain after the smallest one, which slows label passing most.
    order = [0, *range(299, 0, -1)]
    links = [*zip(order, order[1:], strict=False), *((1000, i) for i in range(1001, 1400)), (5000, 5000), (None, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1400)}
