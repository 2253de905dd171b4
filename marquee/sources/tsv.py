"""The catalogue's tab-separated text format.

Files carry a header line, tabs between fields, ``\\N`` for NULL and no
quoting.  Fields bind by position under the declared schema (never inferred):
an empty or non-numeric int field becomes NULL, a short line is padded with
NULLs and extra fields are dropped.  Quoting is switched off so a double quote
inside a field, common in ``characters``, never joins fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.catalogue import SCHEMAS

NULL_TOKEN = "\\N"


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text under an explicit schema."""
    return (spark.read
            .schema(schema)
            .option("sep", "\t")
            .option("header", True)
            .option("nullValue", NULL_TOKEN)
            .option("quote", "")
            .option("escape", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(path))


def read_catalogue_tsv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one catalogue table from its dump under the table's declared schema."""
    return read_tsv(spark, path, SCHEMAS[table])


def load_catalogue_tsv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven catalogue tables from a folder holding the dump's ``*.tsv`` files."""
    from marquee.sources.catalogue import CATALOGUE_TABLES, TSV_FILES
    return {t: read_catalogue_tsv(spark, f"{folder.rstrip('/')}/{TSV_FILES[t]}", t)
            for t in CATALOGUE_TABLES}
