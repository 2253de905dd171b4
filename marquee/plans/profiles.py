"""Keeping stored rating profiles of people up to date when a new dump arrives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.catalogue import PERSON_RATING_PROFILE_SQL

PROFILE_VALUES = ["title_count", "rated_title_count", "mean_rating", "total_votes"]
# Means are sums in any order, so they may differ by rounding.
ROUNDING = 1e-9


def profile_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """People whose profile was added, removed or changed, with their current values.

    Both tables come from ``person_rating_profile``.  Profiles that only differ
    by rounding are the same.  The values are NULL for removed ones.
    """
    def same(name: str) -> Column:
        old, new = F.col(f"_old.{name}"), F.col(f"_new.{name}")
        close = F.coalesce(F.abs(old - new) <= ROUNDING, F.lit(False)) if name == "mean_rating" else F.lit(False)
        return old.eqNullSafe(new) | close

    both = (stored.select("nconst", F.struct(*PROFILE_VALUES).alias("_old"))
            .join(current.select("nconst", F.struct(*PROFILE_VALUES).alias("_new")), "nconst", "full_outer"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~reduce(Column.__and__, map(same, PROFILE_VALUES)), "changed"))
    return both.select("nconst", change.alias("change"), "_new.*").where(F.col("change").isNotNull())


def with_profile_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored profiles after the changes."""
    kept = stored.join(changes, "nconst", "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").drop("change"))


EARLIER_PROFILE_SQL = (PERSON_RATING_PROFILE_SQL.replace("title_principals", "title_principals_earlier")
                       .replace("title_ratings", "title_ratings_earlier"))
PROFILE_CHANGES_SQL = f"""
WITH o AS ({EARLIER_PROFILE_SQL}), n AS ({PERSON_RATING_PROFILE_SQL})
SELECT coalesce(n.nconst, o.nconst) AS nconst,
       CASE WHEN o.nconst IS NULL THEN 'added' WHEN n.nconst IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.title_count, n.rated_title_count, n.mean_rating, n.total_votes
FROM o FULL JOIN n ON o.nconst = n.nconst
WHERE o.nconst IS NULL OR n.nconst IS NULL
   OR (o.title_count, o.rated_title_count, o.total_votes) IS DISTINCT FROM (n.title_count, n.rated_title_count, n.total_votes)
   OR round(o.mean_rating, 8) IS DISTINCT FROM round(n.mean_rating, 8)
"""
