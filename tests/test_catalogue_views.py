"""Cross-table reports, quality checks and profiles against reference SQL."""

import re
import unicodedata
from collections import Counter

import pytest

from marquee import jobs
from marquee.plans import changes, quality
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_comparison_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = jobs.catalogue_snapshot_diff(spark, tables)
    assert_same_rows(found.select("entity", "key", "change"), tables, changes.CATALOGUE_CHANGES_SQL)
    assert found.where("(change = 'changed') != (size(changed_columns) > 0)").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_index_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, rows = duckdb_rows(tables, "SELECT tconst, primary_title FROM title_basics UNION SELECT tconst, original_title "
                                  "FROM title_basics UNION SELECT title_id, title FROM title_akas")
    names = set()
    for title, name in rows:
        text = unicodedata.normalize("NFKC", name or "").lower()
        kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
        names.add((title, tuple(re.findall("[^ ]+", kept))))
    expected = Counter((word, title) for title, words in names for word in set(words))
    got = {(r.term, r.tconst): r.name_count for r in jobs.title_name_index(spark, tables).collect()}
    assert got == expected
