"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes (a side is broadcast only when its
# measured size is under the threshold, otherwise the join stays a shuffle
# join with skew splitting) and coalesces small shuffle partitions, scans
# split files at 128 MB so a task's input fits in memory,
# timestamps are handled in UTC, and Arrow moves batches to the few
# vectorized Python helpers.  On a cluster, set spark.sql.shuffle.partitions
# to a few times the total cores; adaptive execution merges the excess.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_ROOT_KEY = "marquee.output.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master=None`` leaves the master to ``spark-submit`` (or Spark's default).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the folder already set on the
    context).  When neither is set, a folder under the SQL warehouse, the
    other shared location every cluster configures, is used.  Jobs that cut
    lineage or keep streaming progress write below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs that produce files write when no folder is passed.

    ``marquee.output.dir`` if set, else a folder under the checkpoint root.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/marquee-output"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh folder and read it back.

    This cuts lineage, and Spark knows the size of files before it plans: a join
    with a small stored table is a broadcast join from the start, and with a
    large one a shuffle join.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_by(df: DataFrame, column: str, purpose: str, parts: int | None = None) -> DataFrame:
    """``stored``, with the rows dealt and sorted by a column: joining or grouping by it doesn't shuffle them again.

    A checkpoint forgets how its rows are dealt when adaptive execution is on.
    Buckets need a name in the catalog, which is given up as soon as the table is read.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{purpose}_{uuid.uuid4().hex}"
    (df.repartition(parts, column).write.format("parquet").bucketBy(parts, column).sortBy(column)
     .option("path", fresh_folder(spark, purpose)).saveAsTable(name))
    table = spark.table(name)
    table.schema  # resolves the files while the name exists
    spark.sql(f"DROP TABLE {name}")
    return table
