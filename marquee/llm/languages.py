"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector is the
product of its letters' vectors, each rotated by its place; a text's vector is
the sum over its n-grams, and a language's prototype the sum over its texts.
Vectors of different n-grams are nearly orthogonal, so the cosine between a
text and a prototype measures the n-grams they share.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import bound_batches

DIMENSIONS = 512
# Characters whose n-grams are held at a time; longer texts are added up in parts.
PART = 400_000
# Different n-grams whose vectors are held at a time: languages with thousands of letters have very many.
GRAMS = 16_384
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    return (np.random.default_rng(code).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.int8)


def part_vectors(texts: list[str]) -> np.ndarray:
    """Sum of the vectors of the letter trigrams of each text; a word's edges count as a letter."""
    # Lower case text, ended by a space so that no trigram reaches into the next one.
    codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le"), np.uint32) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    codes = np.concatenate(codes)
    codes = np.where(letter_table()[codes], codes, 0)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    codes, row = codes[kept], row[kept]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    letters = np.flatnonzero(np.bincount(codes))
    place = np.zeros(int(letters[-1]) + 1, np.int64)
    place[letters] = np.arange(len(letters))
    codes, n = place[codes], len(letters)
    middle = np.flatnonzero(codes[1:-1] != place[0]) + 1
    if not len(middle):
        return vectors
    grams = (codes[middle - 1] * n + codes[middle]) * n + codes[middle + 1]
    keys, counts = np.unique(row[middle] * n**3 + grams, return_counts=True)
    rows, grams = np.divmod(keys, n**3)
    distinct, own = np.unique(grams, return_inverse=True)
    base = np.stack([letter_vector(int(c)) for c in letters])
    for first in range(0, len(distinct), GRAMS):
        some = distinct[first:first + GRAMS]
        bound = np.roll(base, 2, 1)[some // n**2] * np.roll(base, 1, 1)[some // n % n] * base[some % n]
        mine = np.flatnonzero((own >= first) & (own < first + GRAMS))
        ends = np.searchsorted(rows[mine], np.arange(len(texts) + 1))
        for i in np.flatnonzero(np.diff(ends)):
            at = mine[ends[i]:ends[i + 1]]
            vectors[i] += counts[at].astype(np.float32) @ bound[own[at] - first].astype(np.float32)
    return vectors


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each text, all zeros where a text is null or has no letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    part, rows, size = [], [], 0
    for i, text in enumerate(texts):
        for lo in range(0, len(text or ""), PART):
            part.append(text[lo:lo + PART])
            rows.append(i)
            size += len(part[-1])
            if size >= PART:
                np.add.at(out, rows, part_vectors(part))
                part, rows, size = [], [], 0
    if part:
        np.add.at(out, rows, part_vectors(part))
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(lengths > 0, lengths, 1)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    sample_rows: int = 20_000) -> dict[str, list[float]]:
    """Prototype of each language from its labelled rows.

    Of a language with more than ``sample_rows`` rows about so many are taken,
    chosen by a hash; a rarer one is learned from all its rows.
    Rows whose text or language is null teach nothing.  The result has one
    vector for each language, so it is small and travels with the predictions.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy("lang").agg((F.lit(sample_rows) / F.count("*")).alias("share"))
    # The text tells rows apart that share a key.
    draw = F.pmod(F.xxhash64("key", "text", F.lit("learn")), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch.column("text").to_pylist())
            for name, vector in zip(batch.column("lang").to_pylist(), vectors, strict=True):
                total[name] = total.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(total), pa.string()),
            "vector": pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))})

    parts = chosen.select("lang", "text").mapInArrow(sums, "lang string, vector array<double>")
    rows = (parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector")).collect())
    return {row["lang"]: [x["value"] for x in row["vector"]] for row in sorted(rows, key=lambda r: r["lang"])}


def language(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """Nearest language of each text and the cosine, as struct<lang, score>.

    The language is ``und`` and the score 0 where the text is null or has no
    letters, or where nothing was learned.  Ties go to the first language by name.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vectors = text_vectors(texts.to_pylist()).astype(np.float64)
            cosines = vectors @ matrix.T if names else np.zeros((len(texts), 1))
            best = cosines.argmax(1)
            known = vectors.any(1) & bool(names)
            yield pa.StructArray.from_arrays(
                [pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                 pa.array(np.where(known, cosines[np.arange(len(best)), best].clip(0, 1), 0.0), pa.float64())],
                ["lang", "score"])

    return nearest(text)
