"""From raw documents to token ids: the whole preparation of a training corpus.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns it got; the last one returns token ids.  ``run`` writes
each stage's result to shared storage and reads it back for the next.

Ids may be missing or repeated: stages tell rows apart by numbers of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, jobs, languages, mixture, near_copies, private_data
from marquee.session import fresh_folder


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, ``_row``.  A table read from files gives a row the same one every time."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language at all, and name the language where it's missing.

    Languages are learned from the labelled documents; without any, all stay.
    """
    prototypes = languages.learn_languages(docs)
    if not prototypes:
        return docs
    found = docs.withColumn("_language", languages.language(F.col("text"), prototypes)["lang"])
    return (found.where(F.col("_language") != languages.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    docs = numbered(docs)
    kept = near_copies.near_copies(docs, key="_row").where("kept").select("_row")
    return docs.join(kept, "_row", "left_semi").drop("_row")


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    columns, docs = docs.columns, numbered(docs)
    found = private_data.find_private_data(docs, key="_row").select("_row", F.concat("spans", "learned").alias("_spans"))
    # Most documents have none, and their texts needn't pass through Python.
    found = found.where(F.size("_spans") > 0)
    joined = docs.join(found, "_row", "left")
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(private_data.redact(F.col("text"), F.col("_spans")))
    return (joined.withColumn("text", clean).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source has its share of the words."""
    columns, docs = docs.columns, numbered(docs)
    # The draw depends on the id, so that it doesn't change with the order of the rows.
    copies = mixture.mix_sources(docs, also=["_row"]).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return (docs.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*columns))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it."""
    ranks = jobs.vocabulary(spark, "byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    same = byte_bpe.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("private data", redact_private_data),
    ("mixture", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result stays in the output folder."""
    docs = jobs.documents_table(spark, tables_dir)
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
