"""Data quality: declared NOT NULL columns, dangling references, exact copies.

Each check returns a small DataFrame of counts; the ``*_with_quarantine``
variants also write the offending rows aside and the clean rows onward, so
valid data stays loadable unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import nonempty_entries
from marquee.sources.catalogue import DECLARED_NOT_NULL


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_not_null_check(tables: Mapping[str, DataFrame],
                          declared: Mapping[str, list[str]] = DECLARED_NOT_NULL) -> DataFrame:
    """NULLs in each declared NOT NULL column, one aggregation pass per table."""
    parts = []
    for name, cols in declared.items():
        df = tables[name]
        agg = df.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"_n{i}").cast("long").alias("null_rows"),
                         F.col("_total").cast("long").alias("total_rows"))
                for i, c in enumerate(cols)]
        parts.append(agg.select(F.inline(F.array(*rows))))
    return _union_all(parts)


def not_null_violation(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def quarantine_not_null(tables: Mapping[str, DataFrame], out_dir: str,
                        declared: Mapping[str, list[str]] = DECLARED_NOT_NULL) -> dict[str, str]:
    """Write each table's violating rows to ``<out>/<table>``; the table itself stays as it is."""
    written = {}
    for name, cols in declared.items():
        folder = f"{out_dir}/{name}"
        tables[name].where(not_null_violation(cols)).write.mode("overwrite").parquet(folder)
        written[name] = folder
    return written


def _dangling(check: str, refs: DataFrame, targets: DataFrame) -> DataFrame:
    """Count references (column ``ref``) whose id is missing from ``targets`` (column ``id``).

    References are first counted per id with map-side combining, so a hot id
    (a blockbuster title in the feed) becomes one row before any shuffle; the
    anti join then compares distinct ids only.
    """
    per_id = (refs.where(F.col("ref").isNotNull() & (F.col("ref") != ""))
              .groupBy("ref").agg(F.count(F.lit(1)).alias("_refs")))
    missing = per_id.join(targets.select(F.col("id").alias("ref")).distinct(), "ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_refs"), F.lit(0)).cast("long").alias("dangling_refs"),
                       F.count(F.lit(1)).alias("dangling_ids")).select(
        F.lit(check).alias("check"), "dangling_refs", "dangling_ids")


def reference_integrity_check(t: Mapping[str, DataFrame]) -> DataFrame:
    """References to titles or people that do not exist, ten checks."""
    titles = t["title_basics"].select(F.col("tconst").alias("id"))
    people = t["name_basics"].select(F.col("nconst").alias("id"))

    def col_refs(table: str, col: str) -> DataFrame:
        return t[table].select(F.col(col).alias("ref"))

    def list_refs(table: str, col: str) -> DataFrame:
        return t[table].select(F.explode(nonempty_entries(col)).alias("ref"))

    checks = [
        _dangling("episode_parent", col_refs("title_episode", "parent_tconst"), titles),
        _dangling("episode_title", col_refs("title_episode", "tconst"), titles),
        _dangling("ratings_title", col_refs("title_ratings", "tconst"), titles),
        _dangling("principals_title", col_refs("title_principals", "tconst"), titles),
        _dangling("akas_title", col_refs("title_akas", "title_id"), titles),
        _dangling("snapshot_title", col_refs("rating_snapshots", "tconst"), titles),
        _dangling("principals_person", col_refs("title_principals", "nconst"), people),
        _dangling("crew_director", list_refs("title_crew", "directors"), people),
        _dangling("crew_writer", list_refs("title_crew", "writers"), people),
        _dangling("known_for_title", list_refs("name_basics", "known_for_titles"), titles),
    ]
    return _union_all(checks)


REFERENCE_INTEGRITY_CHECK_SQL = """
WITH t AS (SELECT DISTINCT tconst AS id FROM title_basics),
     p AS (SELECT DISTINCT nconst AS id FROM name_basics),
refs AS (
  SELECT 'episode_parent' AS chk, parent_tconst AS ref, 't' AS tgt FROM title_episode
  UNION ALL SELECT 'episode_title', tconst, 't' FROM title_episode
  UNION ALL SELECT 'ratings_title', tconst, 't' FROM title_ratings
  UNION ALL SELECT 'principals_title', tconst, 't' FROM title_principals
  UNION ALL SELECT 'akas_title', title_id, 't' FROM title_akas
  UNION ALL SELECT 'snapshot_title', tconst, 't' FROM rating_snapshots
  UNION ALL SELECT 'principals_person', nconst, 'p' FROM title_principals
  UNION ALL SELECT 'crew_director', unnest(string_split(directors, ',')), 'p' FROM title_crew
  UNION ALL SELECT 'crew_writer', unnest(string_split(writers, ',')), 'p' FROM title_crew
  UNION ALL SELECT 'known_for_title', unnest(string_split(known_for_titles, ',')), 't' FROM name_basics),
checks(chk) AS (VALUES ('episode_parent'), ('episode_title'), ('ratings_title'), ('principals_title'),
  ('akas_title'), ('snapshot_title'), ('principals_person'), ('crew_director'), ('crew_writer'),
  ('known_for_title')),
bad AS (
  SELECT chk, ref FROM refs
  WHERE ref IS NOT NULL AND ref <> ''
    AND ((tgt = 't' AND ref NOT IN (SELECT id FROM t)) OR (tgt = 'p' AND ref NOT IN (SELECT id FROM p))))
SELECT c.chk AS "check", count(b.ref)::BIGINT AS dangling_refs, count(DISTINCT b.ref)::BIGINT AS dangling_ids
FROM checks c LEFT JOIN bad b ON b.chk = c.chk GROUP BY c.chk
"""


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and removed copies per table (NULL equals NULL)."""
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(grouped.agg(F.sum("_copies").cast("long").alias("input_rows"),
                                 F.count(F.lit(1)).alias("output_rows"))
                     .select(F.lit(name).alias("table_name"), "input_rows", "output_rows",
                             (F.col("input_rows") - F.col("output_rows")).alias("removed_rows")))
    return _union_all(parts)


def write_deduplicated(df: DataFrame, out_dir: str) -> None:
    """Write one copy of every row to ``<out>/kind=clean`` and the removed
    copies to ``<out>/kind=quarantine`` (a row seen k times is quarantined
    k-1 times, numbered 2..k).  Both come from one aggregation, which the
    plan computes once and reads twice.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    clean = grouped.select(*df.columns, F.lit(None).cast("int").alias("copy_number"),
                           F.lit("clean").alias("kind"))
    copies = (grouped.where(F.col("_copies") > 1)
              .select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("copy_number"),
                      F.lit("quarantine").alias("kind")))
    clean.unionByName(copies).write.mode("overwrite").partitionBy("kind").parquet(out_dir)


def written_duplicate_counts(spark, out_dir: str, name: str) -> DataFrame:
    """Counts for one table from what ``write_deduplicated`` wrote (Parquet
    footers answer the counts, so the table is not grouped a second time)."""
    written = spark.read.parquet(out_dir)
    return (written.agg(F.count(F.lit(1)).alias("input_rows"),
                        F.count_if(F.col("kind") == "clean").alias("output_rows"))
            .select(F.lit(name).alias("table_name"), "input_rows", "output_rows",
                    (F.col("input_rows") - F.col("output_rows")).alias("removed_rows")))


DUPLICATE_TABLES = ["title_principals", "title_akas", "rating_snapshots"]

DUPLICATE_ROW_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS input_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS output_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT "
    f"AS removed_rows" for t in DUPLICATE_TABLES)

SOURCE_NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_rows, "
    f"count(*)::BIGINT AS total_rows FROM {t}"
    for t, cols in DECLARED_NOT_NULL.items() for c in cols)
