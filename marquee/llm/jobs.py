"""Runnable jobs over the tables ``documents`` and ``embeddings`` of a folder.

Every function takes ``(spark, tables_dir)``, applies one operator of this
package to the whole table and returns its result with digests in place of
long texts.  Vocabulary files are read from the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (byte_bpe, collocations, exact_search, languages, line_copies, manifest, mixture, near_copies,
                         private_data, repeats, token_count, vector_graph)
from marquee.sources.catalogue import table_path

TOKEN_LIMIT = 512


def documents_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def vocabulary(spark: SparkSession, name: str) -> Broadcast:
    return token_count.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = documents_table(spark, root).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count.token_count(F.col("text"), vocabulary(spark, "byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    documents = documents_table(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prototypes = languages.learn_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             languages.language(F.col("text"), prototypes).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token ids and the text decoded from them, as digests."""
    ranks = vocabulary(spark, "byte_bpe_50k.tiktoken")
    encoded = documents_table(spark, root).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return (encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixture.mix_sources(documents_table(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def embedding_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every 20th one."""
    return exact_search.top_inner_products(spark.read.parquet(table_path(root, "embeddings")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings by cosine for every 50th one."""
    return vector_graph.nearest_neighbours(spark.read.parquet(table_path(root, "embeddings")))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in each document."""
    found = private_data.find_private_data(documents_table(spark, root))
    places = {name: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
              for name, spans in (("base", F.col("spans")), ("all", F.array_sort(F.concat("spans", "learned"), by_kind)))}
    found = found.withColumn("kinds", F.col("spans.kind"))
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}")
              for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places["base"], 256).alias("base_sha256"), places["all"].alias("spans"),
                        F.size("learned").alias("n_learned"))


def by_kind(a: Column, b: Column) -> Column:
    """Order of spans: kinds as the library lists them, then start."""
    kinds = F.array(*map(F.lit, private_data.KINDS))
    first, second = (F.struct(F.array_position(kinds, x["kind"]), x["start"], x["end"]) for x in (a, b))
    return F.when(first < second, -1).when(first > second, 1).otherwise(0)


def document_repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the sequences of 35 words that also start elsewhere."""
    kept = repeats.remove_repeats(documents_table(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose three-word shingles are 85 percent alike."""
    return near_copies.near_copies(documents_table(spark, root), shingle=3, percent=85)


def document_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the long lines that at least five documents share, but for the last of these."""
    kept = line_copies.remove_shared_lines(documents_table(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"), "keep")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs that documents are unchanged, tried on a third of them with the text in lower case."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", line_copies.UPPER, line_copies.LOWER)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.digest([*map(F.col, fields[:-1]), lower]))
    proved = manifest.manifest(documents_table(spark, root), fields, altered=altered)
    return (proved.withColumn("folded_root", manifest.root_of(F.coalesce("altered", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path.siblings", ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    return collocations.collocations(documents_table(spark, root))
