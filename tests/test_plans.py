"""Plan shape and determinism.

No query may run a row-at-a-time Python UDF, and no single-partition
exchange may carry a table-sized input: whatever funnels into one task must
first be reduced by an aggregate or a per-task limit, or be a broadcast
side.  Results must not depend on how the input is partitioned.
"""

import re

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import crew, episodes, people, ratings, snapshots
from marquee.sources.catalogue import load_table
from tests.oracle import canonical

LAZY_JOBS = [
    "episodes_in_season", "episodes_early_in_season", "series_latest_season", "episode_rank_in_season",
    "ratings_high_count", "ratings_few_votes_count", "ratings_votes_by_band", "ratings_running_totals",
    "ratings_forward_max", "director_mean_rating", "credits_per_title", "people_top_in_category",
    "people_most_categories", "directors_of_top_rated", "people_multi_category", "people_first_titles",
    "titles_without_writers", "titles_largest_crew", "titles_solo_creator", "directors_in_cast",
    "writer_title_rank", "director_title_counts", "titles_non_adult_count", "title_type_counts",
    "title_most_writers", "titles_with_max_runtime", "title_type_year_bounds", "people_living_producers",
    "profession_combo_counts", "birth_year_counts", "actors_top_rated", "profession_youngest_rank",
    "title_oldest_rank", "aliases_region_count", "alias_languages", "alias_type_counts",
    "aliases_censored_pairs", "title_localization_rank", "region_dvd_rank", "alias_cross_script_matching",
    "table_preview", "table_row_count", "table_column_profile", "table_describe", "table_numeric_summary",
    "reference_integrity_check", "series_episode_summary", "person_rating_profile", "genre_year_stats",
    "cast_size_distribution", "known_for_credit_mismatch", "region_language_counts",
    "title_type_decade_rollup", "runtime_quantiles_by_type", "top_titles_per_genre", "director_writer_pairs",
    "duplicate_title_text_groups", "person_duplicate_candidates", "title_sample_by_type",
    "series_rating_trend", "person_career_span", "genre_pair_counts", "approx_people_per_category", "approx_titles_per_region",
    "approx_rating_quantiles_by_type", "approx_top_credited_people", "trending_titles_daily",
    "vote_count_regressions", "vote_growth_forecast", "collaboration_pairs",
]
PANDAS_UDF_JOBS = {"duplicate_title_text_groups", "person_duplicate_candidates", "alias_cross_script_matching"}

PASS_THROUGH = {"Project", "Filter", "Sort", "InputAdapter", "ColumnarToRow", "AQEShuffleRead",
                "ShuffleQueryStage", "WholeStageCodegen", "Window", "Generate", "Expand", "Union",
                "SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "CartesianProduct",
                "BroadcastNestedLoopJoin", "Exchange", "WindowGroupLimit", "CollectMetrics",
                "ArrowEvalPython", "TakeOrderedAndProject", "GlobalLimit"}
BOUNDED = {"HashAggregate", "ObjectHashAggregate", "SortAggregate", "LocalLimit", "BroadcastExchange",
           "LocalTableScan", "SortBasedAggregate"}


def _parse(tree: str):
    """(name, text, children) nodes from Spark's indented tree string."""
    root = {"name": "root", "text": "", "children": [], "depth": -1}
    stack = [root]
    for line in tree.splitlines():
        m = re.search(r"[A-Za-z]", line)
        if not m:
            continue
        depth = m.start()
        text = line[depth:]
        text = re.sub(r"^\*\(\d+\)\s*", "", text)
        name = re.match(r"[A-Za-z]+", text).group(0)
        node = {"name": name, "text": text, "children": [], "depth": depth}
        while stack[-1]["depth"] >= depth:
            stack.pop()
        stack[-1]["children"].append(node)
        stack.append(node)
    return root


def _bounded(node) -> bool:
    if node["name"] in BOUNDED:
        return True
    if node["name"] in PASS_THROUGH and node["children"]:
        return all(_bounded(c) for c in node["children"])
    return False


def _single_partition_inputs_bounded(node, problems):
    if node["name"] == "Exchange" and "SinglePartition" in node["text"]:
        if not all(_bounded(c) for c in node["children"]):
            problems.append(node["text"][:80])
    for c in node["children"]:
        _single_partition_inputs_bounded(c, problems)


def _plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().treeString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    text = _plan_text(df)
    assert "BatchEvalPython" not in text
    if name not in PANDAS_UDF_JOBS:
        assert "ArrowEvalPython" not in text
    problems = []
    _single_partition_inputs_bounded(_parse(text), problems)
    assert not problems, problems


def test_checker_flags_a_global_window(spark, sf001):
    from pyspark.sql import Window
    df = load_table(spark, sf001, "title_ratings")
    bad = df.withColumn("r", F.rank().over(Window.orderBy("average_rating")))
    problems = []
    _single_partition_inputs_bounded(_parse(_plan_text(bad)), problems)
    assert problems


@pytest.mark.parametrize("layout", ["one", "many"])
def test_same_answer_under_other_partitioning(spark, sf001, layout):
    def shaped(name):
        df = load_table(spark, sf001, name)
        return df.repartition(1) if layout == "one" else df.repartition(13, F.rand(7))

    def base(name):
        return load_table(spark, sf001, name)

    pairs = [
        (lambda t: ratings.ratings_running_totals(t("title_ratings"), buckets=5)),
        (lambda t: ratings.ratings_forward_max(t("title_ratings"), partitions=5, block_rows=50)),
        (lambda t: snapshots.vote_count_regressions(t("rating_snapshots"))),
        (lambda t: snapshots.late_snapshot_rows(t("rating_snapshots"))),
        (lambda t: episodes.episode_rank_in_season(t("title_episode"))),
        (lambda t: crew.writer_title_rank(t("title_crew"), t("title_ratings"))),
    ]
    for build in pairs:
        assert canonical(build(shaped).collect()) == canonical(build(base).collect())


def test_rows_are_not_shuffled_to_meet_their_group(spark, sf001):
    """With a limit that only the table of groups stays under, no exchange holds the titles."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        bounds = jobs.title_type_year_bounds(spark, sf001)
        bounds.collect()
        final = bounds._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in final and "hashpartitioning" not in final


def test_all_ranks_of_a_profession_agree_with_those_shown(spark, sf001):
    names = load_table(spark, sf001, "name_basics")
    every = people.profession_youngest_rank(names, limit=None)
    order = ["profession", "rank", "primary_name"]
    assert people.profession_youngest_rank(names, limit=50).collect() == every.orderBy(*order).limit(50).collect()
