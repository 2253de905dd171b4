"""Refreshing stored profiles, and characters counted by brute force."""

import json
import re
import unicodedata
from collections import defaultdict

import pytest

from marquee import jobs
from marquee.plans import credits, profiles
from marquee.sources.catalogue import load_table
from tests.oracle import assert_same_rows, canonical


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_profiles_are_those_of_the_new_dump(spark, data_root, scratch_dir, folder):
    tables = f"{data_root}/{folder}"
    for _ in range(2):  # A second run replaces the first one's files.
        changed = jobs.person_profile_refresh(spark, tables, scratch_dir)
    assert_same_rows(changed, tables, profiles.PROFILE_CHANGES_SQL)
    current = jobs.person_rating_profile(spark, tables)
    refreshed = spark.read.parquet(f"{scratch_dir}/profiles")
    assert canonical(refreshed.select(*current.columns).collect()) == canonical(current.collect())
    assert profiles.profile_changes(refreshed, current).isEmpty()


def counted(credit_rows, years):
    found = defaultdict(lambda: (set(), set()))
    for tconst, nconst, category, text in credit_rows:
        try:
            names = json.loads(text or "")
        except ValueError:
            continue
        if category not in ("actor", "actress") or not isinstance(names, list) or not all(isinstance(n, str) for n in names):
            continue
        for name in names:
            character = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower()).strip()
            if character:
                found[character][0].add(nconst)
                found[character][1].add(tconst)
    rows = []
    for character, (people, titles) in found.items():
        known = [years[t] for t in titles if years.get(t) is not None]
        rows.append((character, len(people), len(titles), min(known, default=None), max(known, default=None)))
    return canonical(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_characters_equal_brute_force(spark, data_root, folder):
    basics = load_table(spark, f"{data_root}/{folder}", "title_basics")
    principals = load_table(spark, f"{data_root}/{folder}", "title_principals")
    # Made up for the test: lists that are broken, nested, escaped, empty or very long.
    own = ['["A", "a ", "A"]', '["A"] x', '["A",]', '["A" "B"]', "[]", "[1]", '["A", null]', '[["A"]]', '{"a": "A"}', '"A"', "", "[",
           r'["say \"hi\"", "back\\slash"]', r'["Émile"]', ' [ "B" , "C" ] ', '["\t"]', '["[x], y"]', json.dumps(["z" * 50_000] * 3),
           json.dumps([f"n{i}" for i in range(5000)])]
    rows = [(f"own{i}", "nm1", "actor", text) for i, text in enumerate(own)] + [("own0", "nm2", "self", '["A"]')]
    columns = ["tconst", "nconst", "category", "characters"]
    every = principals.select(*columns).unionByName(spark.createDataFrame(rows, columns))
    expected = counted([tuple(r) for r in every.collect()], dict(basics.select("tconst", "start_year").collect()))
    assert canonical(credits.character_portrayals(every, basics).collect()) == expected
