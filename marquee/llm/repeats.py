"""Removal of word sequences that repeat anywhere in a table of texts.

Repeats are found through anchors.  Every text is cut into blocks of words that
don't overlap, the index, and every rolling window of a block's length, of all
texts, probes it.  Blocks are so short that each repeat worth removing holds a
whole one.  Hits are then extended: the long sequences around a hit block are
compared exactly, and runs of repeated ones join into maximal repeats.

Texts are dealt to chunks of a few MB.  A chunk sends each hash at most twice,
sorted and packed, to the bucket that its high bits name; the bucket sees all
occurrences and answers with one bit for each hash it was asked about.  So a
passage that a third of all texts share costs as much as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import bound_batches
from marquee.llm.words import Words, windows, word_hashes

ASKED = "chunk int, bucket int, asked binary, bytes_each int"
ANSWER = "chunk int, bucket int, answer binary"
CHUNK_BYTES = 6_000_000
# Bits of a hash that look for anchors.  Chance hits only cost time, as they are compared again.
ANCHOR_BITS = 47


def at_most_twice(ordered: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The first and last entry of each run of equal keys in a sorted array."""
    first, last = np.ones(len(key), bool), np.ones(len(key), bool)
    first[1:] = last[:-1] = key[1:] != key[:-1]
    return ordered[first | last]


def packed(chunk: int, ordered: np.ndarray, bits: int, buckets: int) -> pa.Table:
    """A row for each bucket with the hashes of ``bits`` bits that fall to it.

    Byte planes of sorted numbers compress well: the high bytes hardly change.
    """
    limits = np.array([-(-(b << bits) // buckets) for b in range(buckets)], np.uint64)
    cuts = np.append(np.searchsorted(ordered, limits), len(ordered))
    width = -(-bits // 8)
    planes = ordered.view(np.uint8).reshape(-1, 8)[:, :width]
    some = np.flatnonzero(np.diff(cuts))
    return pa.table({"chunk": pa.array(np.full(len(some), chunk), pa.int32()), "bucket": pa.array(some, pa.int32()),
                     "asked": pa.array([planes[cuts[b]:cuts[b + 1]].T.tobytes() for b in some], pa.binary()),
                     "bytes_each": pa.array(np.full(len(some), width), pa.int32())})


def unpacked(asked: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(asked) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(asked, np.uint8).reshape(width, -1).T
    return out.view(np.uint64)[:, 0]


def answered(rows: pa.Table, anchors: bool) -> pa.Table:
    """For each asked hash of a bucket, whether it occurs more than once in all chunks.

    With ``anchors`` the lowest bit of a number marks an index block, and only
    those get an answer.
    """
    shift = np.uint64(anchors)
    asked = [unpacked(a.as_py(), w.as_py()) for a, w in zip(rows["asked"], rows["bytes_each"], strict=True)]
    every = np.sort(np.concatenate(asked) >> shift)
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    answers = []
    for own in asked:
        own = own[own & np.uint64(1) == 1] if anchors else own
        at = np.searchsorted(repeated, own >> shift)
        hit = np.append(repeated, 0)[at] == own >> shift if len(repeated) else np.zeros(len(own), bool)
        answers.append(np.packbits(hit & (at < len(repeated))).tobytes())
    return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "answer": pa.array(answers, pa.binary())})


def repeated_hashes(asked: pa.Table, answers: pa.Table, anchors: bool) -> np.ndarray:
    """The hashes among ``asked`` whose answer is yes, sorted."""
    by_bucket = dict(zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist(), strict=True))
    found = [np.zeros(0, np.uint64)]
    for bucket, packed_hashes, width in zip(*(asked[c].to_pylist() for c in ("bucket", "asked", "bytes_each")), strict=True):
        own = unpacked(packed_hashes, width)
        own = own[own & np.uint64(1) == 1] if anchors else own
        found.append(own[np.unpackbits(np.frombuffer(by_bucket[bucket], np.uint8), count=len(own)).astype(bool)])
    return np.unique(np.concatenate(found) >> np.uint64(anchors))


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def probes(chunk: int, words: Words, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Starts and hashes of a chunk's index blocks, and the packed rolling windows, blocks marked."""
    starts, hashes = windows(words, block)
    hashes = hashes >> np.uint64(64 - ANCHOR_BITS)
    text_start = np.repeat(words.ends[:-1], np.diff(words.ends))
    own = (starts - text_start[starts]) % block == 0
    marked = np.sort(hashes << np.uint64(1) | own.astype(np.uint64))
    return starts[own], hashes[own], packed(chunk, at_most_twice(marked, marked >> np.uint64(1)), ANCHOR_BITS + 1, buckets)


def around(words: Words, hits: np.ndarray, width: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the sequences of ``width`` words that hold a hit block whole."""
    starts, hashes = windows(words, width)
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(marks, np.maximum(hits - (width - block), 0), 1)
    np.add.at(marks, hits + 1, -1)
    near = np.cumsum(marks)[starts] > 0
    return starts[near], hashes[near]


def without(text: str | None, removed: np.ndarray) -> str:
    """The words of a text that aren't removed, joined by one space."""
    own = (text or "").encode().split()
    if removed.any():
        own = [word for word, gone in zip(own, removed, strict=True) if not gone]
    return b" ".join(own).decode()


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 35) -> DataFrame:
    """Each text without the words covered by a sequence of ``width`` words that also starts elsewhere.

    Elsewhere is any other place of any text, the same one included, and all
    copies lose the sequence.  Returns key, n_words, n_removed and kept (the
    words left, joined by one space) for every row.  Null and empty texts have
    no words; repeated rows repeat each other whole if they have enough words.
    An empty table gives an empty result.

    Sequences count as equal if 64-bit hashes of theirs do, which among 10^12
    candidates is wrong for about one in 10^7.
    """
    bound_batches(documents.sparkSession)
    block = (width + 1) // 2  # any sequence of 2 * block - 1 words holds a whole block
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(total // CHUNK_BYTES) + 1
    chunk = F.pmod(F.xxhash64("key", "text"), F.lit(chunks)).cast("int")
    texts = texts.withColumn("chunk", chunk)

    def index(own: pa.Table) -> pa.Table:
        return probes(own["chunk"][0].as_py(), word_hashes(own["text"]), block, chunks)[2]

    def candidates(own: pa.Table, anchors: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, pa.Table]:
        number, words = own["chunk"][0].as_py(), word_hashes(own["text"])
        blocks, hashes, asked = probes(number, words, block, chunks)
        hits = blocks[member(hashes, repeated_hashes(asked, anchors, True))]
        starts, hashes = around(words, hits, width, block)
        ordered = np.sort(hashes)
        return words, starts, hashes, packed(number, at_most_twice(ordered, ordered), 64, chunks)

    def extend(own: pa.Table, anchors: pa.Table) -> pa.Table:
        return candidates(own, anchors)[3]

    def remove(own: pa.Table, answers: pa.Table) -> pa.Table:
        of_blocks = answers["of_blocks"].to_numpy()
        words, starts, hashes, asked = candidates(own, answers.filter(pa.array(of_blocks)))
        starts = starts[member(hashes, repeated_hashes(asked, answers.filter(pa.array(~of_blocks)), False))]
        marks = np.zeros(len(words.hashes) + 1, np.int64)
        marks[starts] += 1
        np.add.at(marks, starts + width, -1)
        gone = np.cumsum(marks[:-1]) > 0
        parts = [gone[a:b] for a, b in zip(words.ends[:-1], words.ends[1:], strict=True)]
        return pa.table({"key": own["key"], "n_words": np.diff(words.ends),
                         "n_removed": pa.array([int(p.sum()) for p in parts], pa.int64()),
                         "kept": pa.array((without(t.as_py(), p) for t, p in zip(own["text"], parts, strict=True)), pa.string())})

    grouped = texts.groupBy("chunk")
    blocks = (grouped.applyInArrow(index, ASKED).groupBy("bucket")
              .applyInArrow(lambda rows: answered(rows, True), ANSWER))
    sequences = (grouped.cogroup(blocks.groupBy("chunk")).applyInArrow(extend, ASKED).groupBy("bucket")
                 .applyInArrow(lambda rows: answered(rows, False), ANSWER))
    answers = blocks.withColumn("of_blocks", F.lit(True)).unionByName(sequences.withColumn("of_blocks", F.lit(False)))
    kind = documents.schema[key].dataType.simpleString()
    return (grouped.cogroup(answers.groupBy("chunk"))
            .applyInArrow(remove, f"key {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))
