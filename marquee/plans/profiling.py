"""Table profiling: preview, row counts, column profiles, statistics.

Each profile is one aggregation pass over the table, whatever its width,
with the per-column results turned into rows afterwards (``stack``), so the
cost is a single scan with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
           T.DecimalType)


def table_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A few unchanged rows of a table; the scan stops once ``n`` rows are read."""
    return df.limit(n)


def table_row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, repeated rows included (Parquet answers from file footers)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table: position, type and NULL count."""
    parts = []
    for name, df in tables.items():
        nulls = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                         for i, f in enumerate(df.schema.fields)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"),
                         F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.col(f"_n{i}").cast("long").alias("null_count"))
                for i, f in enumerate(df.schema.fields)]
        parts.append(nulls.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _plain_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text in plain decimal form for numbers (no exponent)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        s = c.try_cast("decimal(38,12)").cast("string")
        return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return c.cast("string")


def table_describe(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every column, in one pass.

    Means and deviations are for number columns only; min and max are text,
    in numeric order for numbers and binary order for text.
    """
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        numeric = isinstance(f.dataType, NUMERIC)
        aggs += [F.count(c).alias(f"_c{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        if numeric:
            aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_samp(c).alias(f"_s{i}")]
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_c{i}").cast("long").alias("count"),
            (F.col(f"_m{i}") if numeric else F.lit(None)).cast("double").alias("mean"),
            (F.col(f"_s{i}") if numeric else F.lit(None)).cast("double").alias("stddev"),
            _plain_text(F.col(f"_lo{i}"), f.dataType).alias("min"),
            _plain_text(F.col(f"_hi{i}"), f.dataType).alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def table_numeric_summary(df: DataFrame, accuracy: int = 100_000, exact: bool = False,
                          types: tuple[type, ...] = (T.IntegerType,)) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of the columns of ``types``.

    Quartiles use ``percentile_approx`` with relative rank error
    1/``accuracy``; ``exact=True`` uses ``percentile_disc`` instead, which
    keeps a count per distinct value.  Everything else is exact.  Quartiles,
    minimum and maximum are cast to int, the type of the default columns.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, types)]
    aggs, rows = [], []
    for i, name in enumerate(cols):
        c = F.col(name)
        if exact:
            quartiles = F.array(*[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{name}`)")
                                  for q in (0.25, 0.5, 0.75)])
        else:
            quartiles = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(c).alias(f"_c{i}"), F.avg(c).alias(f"_m{i}"),
                 F.stddev_samp(c).alias(f"_s{i}"), F.min(c).alias(f"_lo{i}"),
                 F.max(c).alias(f"_hi{i}"), quartiles.alias(f"_q{i}")]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"_c{i}").cast("long").alias("count"),
            F.col(f"_m{i}").cast("double").alias("mean"), F.col(f"_s{i}").cast("double").alias("stddev"),
            F.col(f"_lo{i}").cast("int").alias("min"),
            F.col(f"_q{i}")[0].cast("int").alias("p25"), F.col(f"_q{i}")[1].cast("int").alias("p50"),
            F.col(f"_q{i}")[2].cast("int").alias("p75"), F.col(f"_hi{i}").cast("int").alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def table_row_count_sql(tables: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in tables)


TABLE_ROW_COUNT_SQL = table_row_count_sql(
    ["title_basics", "title_episode", "title_ratings", "title_principals", "title_crew", "name_basics",
     "title_akas", "rating_snapshots"])


def _column_profile_sql() -> str:
    from marquee.sources.catalogue import ALL_TABLES, SCHEMAS
    parts = []
    for t in ALL_TABLES:
        for i, f in enumerate(SCHEMAS[t].fields):
            parts.append(f"SELECT '{t}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, "
                         f"count_if({f.name} IS NULL)::BIGINT AS null_count FROM {t}")
    return " UNION ALL ".join(parts)


def _describe_sql(table: str) -> str:
    from marquee.sources.catalogue import SCHEMAS
    parts = []
    for f in SCHEMAS[table].fields:
        numeric = isinstance(f.dataType, NUMERIC)
        mean = f"avg({f.name})::DOUBLE" if numeric else "NULL::DOUBLE"
        sd = f"stddev_samp({f.name})::DOUBLE" if numeric else "NULL::DOUBLE"
        parts.append(f"SELECT '{f.name}' AS column_name, count({f.name})::BIGINT AS count, {mean} AS mean, "
                     f"{sd} AS stddev, min({f.name})::VARCHAR AS min, max({f.name})::VARCHAR AS max "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


TABLE_COLUMN_PROFILE_SQL = _column_profile_sql()
TITLE_BASICS_DESCRIBE_SQL = _describe_sql("title_basics")


def _numeric_summary_sql(table: str) -> str:
    from marquee.sources.catalogue import SCHEMAS
    parts = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, T.IntegerType):
            c = f.name
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
                f"stddev_samp({c})::DOUBLE AS stddev, min({c})::INT AS min, "
                f"quantile_disc({c}, 0.25)::INT AS p25, quantile_disc({c}, 0.5)::INT AS p50, "
                f"quantile_disc({c}, 0.75)::INT AS p75, max({c})::INT AS max FROM {table}")
    return " UNION ALL ".join(parts)


# The exact form of the integer-column summary (quartiles by percentile_disc).
TITLE_BASICS_EXACT_NUMERIC_SUMMARY_SQL = _numeric_summary_sql("title_basics")
