"""How many texts Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT = "10000"
ROWS = "500"


def bound_batches(spark: SparkSession) -> None:
    """Make Arrow batches hold 500 rows in this session, unless it has a size of its own.

    Spark's default of 10,000 suits numbers.  So many texts, and the token ids
    made from them, would take hundreds of MB in every running task.
    """
    if spark.conf.get(KEY) == SPARK_DEFAULT:
        spark.conf.set(KEY, ROWS)
