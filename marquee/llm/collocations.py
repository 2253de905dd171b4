"""Phrases whose words belong together, mined from texts in shards.

A phrase that is frequent in the whole table is, in at least one of its shards,
frequent by a support lowered in proportion.  So each shard is mined completely
for locally frequent phrases, and only their union is counted exactly.

A shard may be far larger than a task.  Texts are dealt to chunks of a few MB,
which send the hashes of their phrases, sorted and packed, to the bucket that
the high bits name.  A bucket mines its part of each shard, and tells every
chunk which of its phrases to count, but for those that all shards together hold
too rarely.  Only these travel as text.  A hash that two phrases share makes one
more candidate, but no wrong count.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import bound_batches
from marquee.llm.words import BYTE_BASE, BYTES, WORD_BASE, mixed, run_hashes
from marquee.session import stored

CHUNK_BYTES = 4_000_000
PACKED = "lang string, chunk long, shard int, bucket long, hashes binary"
BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
BETWEEN = BREAKS | np.isin(np.arange(256), [*b" \t"])


class Spelled(NamedTuple):
    """The words of some texts: their bytes with one space after each, where each begins, its hash and its piece."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray


def spelled(texts: pa.ChunkedArray) -> Spelled:
    """Words in lower case (A-Z); pieces end at punctuation, line breaks and the ends of texts."""
    data = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode(), np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    inside = ~BETWEEN[data]
    first = inside & ~np.append(False, inside[:-1])
    last = np.append(False, inside[:-1]) & ~inside  # the byte after each word
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    hashes = run_hashes(BYTES[data], starts, ends, BYTE_BASE)
    pieces = np.cumsum(BREAKS[data])[starts]
    data[last] = 32
    kept = inside | last
    return Spelled(data[kept], np.append(np.cumsum(kept)[starts] - 1, kept.sum()), hashes, pieces)


def phrases(words: Spelled, length: int, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every phrase of so many words within a piece; languages have hashes of their own."""
    starts = np.arange(max(0, len(words.hashes) - length + 1))
    starts = starts[words.pieces[starts] == words.pieces[starts + length - 1]]
    seed = run_hashes(np.frombuffer(lang.encode() + b" ", np.uint8).astype(np.uint64), np.array([0]), np.array([len(lang.encode())]), BYTE_BASE)
    return starts, mixed(run_hashes(words.hashes, starts, starts + length, WORD_BASE) + seed)


def planes(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of sorted numbers, all first bytes first, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def numbers(packed: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return out.view(np.uint64)[:, 0]


def among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each hash is one of ``wanted``, which are sorted; takes time for the hashes, hardly for how many are wanted."""
    if not len(wanted):
        return np.zeros(len(hashes), bool)
    return np.take(wanted, np.searchsorted(wanted, hashes), mode="clip") == hashes


def worth_counting(sent: Iterable[np.ndarray], candidates: np.ndarray, most: int, least: int) -> list[np.ndarray]:
    """The candidates that each chunk has to count: those it sent, unless all chunks together hold them too rarely.

    A chunk sends its sorted hashes, each one up to ``most`` times, so one sent as often may stand for any number.
    """
    total, found = np.zeros(len(candidates), np.int64), []
    for hashes in sent:
        at = np.searchsorted(candidates, hashes[among(hashes, candidates)])
        np.add.at(total, at, 1)
        total[at[most - 1:][at[most - 1:] == at[:max(0, len(at) - most + 1)]]] += least
        found.append(np.unique(at))
    return [candidates[at[total[at] >= least]] for at in found]


def counted(words: Spelled, starts: np.ndarray, length: int) -> tuple[pa.Array, pa.Array]:
    """The different phrases that start at some words, as text, and how often each does."""
    begin = words.starts[starts]
    sizes = words.starts[starts + length] - 1 - begin
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    there = np.repeat((begin - ends[:-1]).astype(np.int32), sizes) + np.arange(ends[-1], dtype=np.int32)
    text = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(words.data[there]))
    found = pc.value_counts(text)
    return found.field("values"), found.field("counts")


def phrase_counts(documents: DataFrame, key: str, text: str, group: str, longest: int, least: int, shards: int) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``longest`` words with at least ``least`` occurrences.

    The empty phrase stands for all words of a language.
    """
    texts = (documents.where(F.length(text) > 0)
             .select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")))
    sizes = stored(texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")), "phrases")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    buckets = total // CHUNK_BYTES + 1
    # Bytes of a hash: enough for a thousand times as many phrases as there are.
    width = max(5, min(8, -(-(total.bit_length() + 10) // 8)))
    lowered = -(-least // shards)
    chunk = F.pmod(F.xxhash64("key", "text"), F.floor(F.col("bytes") / CHUNK_BYTES) + 1)
    chunks = texts.join(sizes, "lang").select("lang", chunk.alias("chunk"), "text").groupBy("lang", "chunk")

    def hashes_of(words: Spelled, length: int, lang: str) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = phrases(words, length, lang)
        return starts, hashes >> np.uint64(64 - 8 * width)

    def send(own: pa.Table) -> pa.Table:
        lang, number = own["lang"][0].as_py(), own["chunk"][0].as_py()
        words = spelled(own["text"])
        every = np.sort(np.concatenate([hashes_of(words, n, lang)[1] for n in range(1, longest + 1)]))
        # No phrase needs to be sent more often than makes it frequent.
        if len(every) > lowered:
            every = every[np.append(np.ones(lowered, bool), every[lowered:] != every[:-lowered])]
        bucket = (every >> np.uint64(8 * width - 32)) * np.uint64(buckets) >> np.uint64(32)
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(every) else np.zeros(0, np.int64)
        rows = len(cuts)
        return pa.table({"lang": pa.array([lang] * rows, pa.string()), "chunk": pa.array([number] * rows, pa.int64()),
                         "shard": pa.array([number % shards] * rows, pa.int32()), "bucket": pa.array(bucket[cuts].astype(np.int64)),
                         "hashes": pa.array([planes(part, width) for part in np.split(every, cuts[1:])][:rows], pa.binary())})

    def mine(rows: pa.Table) -> pa.Table:
        every = np.sort(np.concatenate([numbers(x.as_py(), width) for x in rows["hashes"]]))
        frequent = np.unique(every[lowered - 1:][every[lowered - 1:] == every[:len(every) - lowered + 1]])
        return pa.table({"bucket": rows["bucket"][:1], "frequent": pa.array([planes(frequent, width)], pa.binary())})

    def answer(rows: pa.Table, mined: pa.Table) -> pa.Table:
        candidates = np.unique(np.concatenate([numbers(x.as_py(), width) for x in mined["frequent"]]))
        asked = worth_counting((numbers(x.as_py(), width) for x in rows["hashes"]), candidates, lowered, least)
        answers = [planes(own, width) for own in asked]
        return pa.table({"lang": rows["lang"], "chunk": rows["chunk"], "hashes": pa.array(answers, pa.binary())})

    def count(own: pa.Table, answers: pa.Table) -> pa.Table:
        lang, words = own["lang"][0].as_py(), spelled(own["text"])
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *(numbers(x.as_py(), width) for x in answers["hashes"])]))
        found = [(pa.array([""]), pa.array([len(words.hashes)]))]
        for length in range(1, longest + 1):
            starts, hashes = hashes_of(words, length, lang)
            found.append(counted(words, starts[among(hashes, wanted)], length))
        text, counts = (pa.chunked_array([part[i] for part in found]) for i in (0, 1))
        return pa.table({"lang": pa.array([lang] * len(text), pa.string()), "phrase": text, "count": counts})

    # One shuffle by bucket serves both the mining of each shard and the answers.
    sent = chunks.applyInArrow(send, PACKED).repartition("bucket")
    mined = sent.groupBy("bucket", "shard").applyInArrow(mine, "bucket long, frequent binary")
    answers = sent.groupBy("bucket").cogroup(mined.groupBy("bucket")).applyInArrow(answer, "lang string, chunk long, hashes binary")
    return (chunks.cogroup(answers.groupBy("lang", "chunk")).applyInArrow(count, "lang string, phrase string, count long")
            .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("phrase") == "")))


def part(words: Column | str, start: Column, length: Column) -> Column:
    """So many words of a phrase from a place on (from 1), as text."""
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, key: str = "doc_id", text: str = "text", group: str = "lang", longest: int = 3,
                 least: int = 10, covered: int = 50, top: int = 2000, shards: int = 3) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line breaks
    and into words at spaces and tabs.  Candidates are phrases of 2 to
    ``longest`` words that occur a >= ``least`` times within pieces.  A cut
    into two parts that occur l and r times scores a million times a * a / (l * r),
    rounded down; a phrase has the score of its lowest cut, the first one of
    equals.  Phrases are left out if a longer candidate around them occurs at
    least ``covered`` percent as often.

    Returns each language's first ``top`` phrases by score, a (both descending)
    and phrase: lang, rank, phrase, a, l, r, n (all words of the language) and score.
    A null language is ``und``; null and empty texts have no words; an empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    counts = stored(phrase_counts(documents, key, text, group, longest, least, shards), "phrases")
    several = (counts.where(F.contains("phrase", F.lit(" ")))
               .select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("count").alias("a")))
    size = F.size("words")

    inner = several.where(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = (inner.groupBy("lang", part("words", F.col("start"), F.col("length")).alias("phrase"))
              .agg(F.max("a").alias("around")))
    kept = (several.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a"))))

    cut = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part("words", F.lit(1), F.col("k")).alias("left"),
                     part("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Counts have up to 15 digits, so no product passes the 38 digits of a decimal.
    whole = {name: F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r")}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole["a"] * whole["a"]), whole["l"] * whole["r"])
    scored = (cut.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.*"))

    # The best of each part of a language first, as one language may have most phrases.  With this number
    # of parts, ranking a part takes about as many rows as ranking what all parts pass on.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    parts = isqrt(counts.count() // top) + 1
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
