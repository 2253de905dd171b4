"""The corpus pipeline on a small sample of the tables."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_follow_each_other(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "ids", "n_tokens"} <= set(result.columns) and result.where("not decodes").count() == 0
    ids = {r["doc_id"] for r in result.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.dtypes == docs.dtypes and kept.count() > 0
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_rows_without_an_id_of_their_own_are_told_apart(spark, sf0001, scratch_dir):
    # Made up for the test: no ids, one id for several texts, texts without words, repeated rows.
    texts = [" ".join(f"w{row}x{k}" for k in range(40)) for row in range(12)]
    odd = [None, None, 7, 7, 7, 7, 1, 1, None, 2, 2, 3]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(odd, texts, strict=True)] + [(7, "", "en", "a", 0), (7, None, "en", None, None)]
    rows += [(None, None, None, None, None), (7, texts[2], "en", "a", 1), (None, texts[8], "en", "a", 1)]
    schema = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").schema
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    given = Counter(r["text"] for r in docs.collect())

    kept = Counter(r["text"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, sf0001).collect())
    assert kept == Counter({t: n if not t else 1 for t, n in given.items()})
    clean = Counter(r["text"] for r in corpus_pipeline.redact_private_data(spark, docs, sf0001).collect())
    assert clean == given
    mixed = corpus_pipeline.mix_sources(spark, docs, sf0001)
    assert all(n <= 2 * given[t] for t, n in Counter(r["text"] for r in mixed.collect()).items())
    words = docs.agg(F.sum(F.size(F.split("text", " "))).alias("n")).first()["n"]
    assert abs(mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] - 1.5 * words) <= 45
