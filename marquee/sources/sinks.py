"""Writing reports.

Result sets are written as comma-delimited text with a header through
Spark's own writer, so any file system the cluster mounts works and each
task writes its own part file.  The options make the round trip exact:
outer spaces are kept, quotes are doubled (RFC 4180), NULL is an empty
unquoted field and an empty string a quoted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays (not writable as CSV) become comma-joined text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ",").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, folder: str) -> None:
    """Write a result set to ``folder``, replacing whatever was there."""
    _csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv_report(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_csv_report`` under its schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "PERMISSIVE").csv(folder))


def report_csv_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` and return the rows read back under the same schema."""
    write_csv_report(df, folder)
    return read_csv_report(df.sparkSession, folder, df.schema)


def write_scalar_report(value_df: DataFrame, out_dir: str, name: str) -> str:
    """Write a report of a single value to ``<out>/<name>/<name>.txt``; returns the file's path."""
    write_text_report(value_df.limit(1), out_dir, name)
    return f"{out_dir.rstrip('/')}/{name}/{name}.txt"


def write_text_report(df: DataFrame, out_dir: str, name: str) -> int:
    """Write a short report to ``<out>/<name>/<name>.txt``; returns its number of rows.

    One line per row, the values separated by tabs, NULL as nothing.  Rows pass
    one partition at a time.  The file is written through the Hadoop file system
    of the target folder, so missing folders are created and an earlier file is
    replaced.
    """
    spark = df.sparkSession
    line = F.array_join(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]), "\t")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}/{name}.txt")
    fs = path.getFileSystem(conf)
    fs.mkdirs(path.getParent())
    rows = 0
    stream = fs.create(path, True)
    try:
        for row in df.select(line.alias("line")).toLocalIterator():
            stream.write(bytearray((("\n" if rows else "") + row.line).encode("utf-8")))
            rows += 1
    finally:
        stream.close()
    return rows


def read_text_file(spark: SparkSession, path: str) -> str:
    """The whole content of one small text file."""
    rows = spark.read.option("wholetext", "true").text(path).collect()
    return rows[0].value if rows else ""


# A round trip of the people table must give back the table itself.
NAME_TABLE_ROUND_TRIP_SQL = "SELECT * FROM name_basics"
