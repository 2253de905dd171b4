"""Removal of lines that many documents share.

Every long enough line becomes a row of its hash, document and place.  The rows
are range-partitioned by hash with the largest document first, so that a single
pass over each sorted partition meets the document that keeps a line before the
ones that lose it.  A hash that fills several partitions is no problem: its rows
are also split by document, and the few counts at the partitions' borders tell
each one how the others' share of it went on.  What comes back for a document is
a compressed bitmap of the lines it keeps, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.batches import bound_batches
from marquee.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Border(NamedTuple):
    """A hash that a partition shares with others, and its documents before and after the partition."""

    hash: int
    before: int
    after: int


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space around them, and A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def lost_lines(batches: Iterator[pa.RecordBatch], borders: dict[int, list[Border]], least: int) -> Iterator[pa.RecordBatch]:
    """The rows of a sorted partition that repeat a line of an earlier document, if ``least`` documents have it.

    Rows of an unfinished hash wait until enough documents have been seen, so
    never more than those of ``least`` documents are held.
    """
    run, doc, docs, waiting, after = None, None, 0, [], {}
    for rows in batches:
        if not rows.num_rows:
            continue
        hashes, owners = rows["hash"].to_numpy(), rows["doc"].to_numpy()
        if run is None:
            own = borders.get(rows["part"][0].as_py(), [])
            after = {b.hash: b.after for b in own}
            run, docs = next(((b.hash, b.before) for b in own if b.hash == hashes[0]), (None, 0))
        new_run = np.append(hashes[0] != run, hashes[1:] != hashes[:-1])
        new_doc = new_run | np.append(owners[0] != doc, owners[1:] != owners[:-1])
        # Which document of its run each row belongs to; run 0 began in an earlier batch.
        starts, seen = np.flatnonzero(new_run), np.cumsum(new_doc)
        of_run = np.cumsum(new_run)
        place = seen - np.append(-docs, seen[starts] - 1)[of_run]
        totals = np.append(docs, place)[np.append(starts, len(place))]
        frequent = totals >= least
        if frequent[0]:
            yield from waiting
        if frequent[0] or len(starts):
            waiting = []
        later = place > 1
        yield rows.filter(pa.array(later & frequent[of_run]))
        if not frequent[-1]:
            waiting.append(rows.filter(pa.array(later & (of_run == len(starts)))))
        run, doc, docs = hashes[-1], owners[-1], int(totals[-1])
    if docs + after.get(run, 0) >= least:
        yield from waiting


def shared_by_partitions(rows: DataFrame) -> dict[int, list[Border]]:
    """For each partition the first and last hash that goes on in others; at most two for each partition."""
    ends = rows.groupBy("part").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    ends = ends.select("part", F.explode(F.array_distinct(F.array("low", "high"))).alias("hash"))
    counts = rows.join(F.broadcast(ends), ["part", "hash"]).groupBy("part", "hash").agg(F.count_distinct("doc").alias("docs"))
    of_hash = Window.partitionBy("hash").orderBy("part")
    before = F.sum("docs").over(of_hash.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("docs").over(of_hash.rowsBetween(1, Window.unboundedFollowing))
    found = counts.select("part", "hash", F.coalesce(before, F.lit(0)), F.coalesce(after, F.lit(0)))
    borders: dict[int, list[Border]] = {}
    for part, *border in found.collect():
        if border[1] or border[2]:
            borders.setdefault(part, []).append(Border(*border))
    return borders


@F.arrow_udf(T.BinaryType())
def bitmap(lost: pa.Array) -> pa.Array:
    """A compressed bitmap with a 0 for each lost line; lines after its end are kept."""
    maps = []
    for places in lost:
        own = places.values.to_numpy()
        kept = np.ones((own.max() // 8 + 1) * 8, bool)
        kept[own] = False
        maps.append(zlib.compress(np.packbits(kept).tobytes()))
    return pa.array(maps, pa.binary())


@F.arrow_udf(T.StringType())
def kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The lines of each text that its bitmap keeps, joined by line breaks; null for null."""
    out = []
    for own, packed in zip(text, keep, strict=True):
        if own.is_valid and packed.is_valid:
            lines = own.as_py().split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8))[:len(lines)]
            out.append("\n".join([line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits):]))
        else:
            out.append(None)
    return pa.array(out, pa.string())


def remove_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 40,
                        documents_at_least: int = 5) -> DataFrame:
    """Each text without the lines that also stand in a document with a larger key.

    Only lines of ``shortest`` code points or more that at least
    ``documents_at_least`` documents hold are removed; white space around a line
    and the case of A-Z don't matter.  Returns key, n_lines, n_dropped, keep (a
    compressed bitmap, null if all lines stay) and kept (the text that is left).

    A null or empty text is one empty line.  Rows with one key are one document
    with several texts, and null is the smallest key.  An empty table gives an
    empty result.  Lines are compared by 64-bit hashes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    whole = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A row is found again by its key and text; equal rows lose the same lines.
    row = [F.xxhash64("key").alias("doc"), F.xxhash64("text").alias("copy")]
    lines = (whole.select("key", *row, F.posexplode(F.split("text", "\n", -1)).alias("line", "own"))
             .where(F.length("own") >= shortest)
             .select("key", "doc", "copy", "line", line_key(F.col("own")).alias("own"))
             .where(F.length("own") >= shortest)
             .select(F.xxhash64("own").alias("hash"), "key", "doc", "copy", "line").checkpoint())  # ranging reads them twice
    order = [F.col("hash"), F.col("key").desc_nulls_last()]
    ranged = (lines.repartitionByRange(*order).sortWithinPartitions(*order)
              .select(F.spark_partition_id().alias("part"), "hash", "doc", "copy", "line").checkpoint())
    borders = shared_by_partitions(ranged)
    kind = "part int, hash long, doc long, copy long, line int"
    lost = ranged.mapInArrow(lambda batches: lost_lines(batches, borders, documents_at_least), kind)
    maps = (lost.groupBy("doc", "copy").agg(F.collect_set("line").alias("lost"))
            .select("doc", "copy", F.size("lost").alias("n_dropped"), bitmap("lost").alias("keep")))
    found = whole.select("key", "text", *row).join(maps, ["doc", "copy"], "left")
    # Only texts that lose a line pass through Python.
    changed = kept_lines(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep"))
    return found.select(F.col("key").alias(key), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep",
                        F.coalesce(changed, "text").alias("kept"))
