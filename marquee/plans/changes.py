"""Differences between two dumps of the catalogue.

Each table is compared by its key with one full outer join: rows only in
the newer dump are inserted, rows only in the older one deleted, and rows
in both whose values differ (NULL equal to NULL) changed, with the names of
the columns that changed.  Exact copies within a dump count once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables compared by the dump diff and the columns that identify a row.
DIFF_KEYS: dict[str, tuple[str, list[str]]] = {
    "title_basics": ("title", ["tconst"]),
    "title_principals": ("credit", ["tconst", "ordering"]),
    "title_ratings": ("rating", ["tconst"]),
}


def table_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], entity: str) -> DataFrame:
    """Inserted, deleted and changed rows of one table, keyed by ``keys``."""
    values = [c for c in new.columns if c not in keys]
    o = old.distinct().select(*keys, F.struct(*values).alias("_old"))
    n = new.distinct().select(*keys, F.struct(*values).alias("_new"))
    joined = o.join(n, list(keys), "full_outer")
    changed_cols = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(F.col("_new").isNull(), F.lit("deleted"))
              .when(F.size(changed_cols) > 0, F.lit("changed")))
    key_text = F.concat_ws("#", *[F.col(k).cast("string") for k in keys])
    return (joined.select(F.lit(entity).alias("entity"), key_text.alias("key"), change.alias("change"),
                          F.when(change == "changed", changed_cols)
                          .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def catalogue_snapshot_diff(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Titles, credits and ratings inserted, deleted or changed between two dumps."""
    parts = [table_diff(old[t], new[t], keys, entity) for t, (entity, keys) in DIFF_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Which rows differ between the dumps, and how.
CATALOGUE_CHANGES_SQL = """
WITH credits AS (SELECT DISTINCT * FROM title_principals),
earlier_credits AS (SELECT DISTINCT * FROM title_principals_earlier)
SELECT 'title' AS entity, coalesce(n.tconst, o.tconst) AS key,
       CASE WHEN o.tconst IS NULL THEN 'inserted' WHEN n.tconst IS NULL THEN 'deleted' ELSE 'changed' END AS change
FROM title_basics n FULL JOIN title_basics_earlier o ON n.tconst = o.tconst WHERE n IS DISTINCT FROM o
UNION ALL
SELECT 'rating', coalesce(n.tconst, o.tconst),
       CASE WHEN o.tconst IS NULL THEN 'inserted' WHEN n.tconst IS NULL THEN 'deleted' ELSE 'changed' END
FROM title_ratings n FULL JOIN title_ratings_earlier o ON n.tconst = o.tconst WHERE n IS DISTINCT FROM o
UNION ALL
SELECT 'credit', coalesce(n.tconst, o.tconst) || '#' || coalesce(n.ordering, o.ordering),
       CASE WHEN o.tconst IS NULL THEN 'inserted' WHEN n.tconst IS NULL THEN 'deleted' ELSE 'changed' END
FROM credits n FULL JOIN earlier_credits o ON n.tconst = o.tconst AND n.ordering = o.ordering
WHERE n IS DISTINCT FROM o
"""
