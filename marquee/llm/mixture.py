"""Mixing sources of documents to target weights by Pareto order sampling.

Each source gets a target in words.  A target of r times the source's size
takes floor(r) certain copies of every document; the remaining fraction is a
sample without replacement.  Documents are ranked by random odds divided by
their inclusion odds, and the first ones are taken until their words reach the
remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source from a table (source, source_size).

    Sources in code point order, null last, weigh ``weights``, repeating.  They
    share ``share`` times all sizes; no target exceeds ``most`` times its
    source's size, and the excess goes to the others by weight.  That is the
    level t at which the sum of min(cap, weight * t) is the whole: sources in
    order of cap / weight are full up to the first one that t doesn't fill.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes
            .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * float(most))
            .withColumn("level", level)
            .withColumn("place", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.row_number().over(filling)))
            .withColumn("level", F.min_by("level", "place").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target")))


def mix_sources(documents: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                odds: str | None = None, also: Sequence[str] = (), seed: int = 7, bin_rows: int = 20_000) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns key, source, size (words), source_size, target and copies for every
    row, and the columns named by ``also``.  ``odds`` names a column of positive
    factors of the inclusion odds (of quality, say).  Without it they are the
    square root of the size, as longer documents teach more context: one with
    four times the words has twice the odds of being in the sample.
    Each source misses its target by at most about half a document.

    A null source is a source of its own, and a null or empty text has size 0.
    Repeated rows draw the same number and are taken one after another.  An
    empty table gives an empty result.  The draw depends on key and seed alone,
    so reruns agree.

    Ranking a source whole would put a large source into one task.  Ranks are
    therefore cut into bins of about ``bin_rows`` rows; sums of the bins show
    in which bin each source's sample ends, and only that bin is sorted.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    random = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    factor = F.coalesce(F.col(odds).cast("double"), F.lit(1.0)) if odds else F.sqrt(F.greatest("size", F.lit(1)))
    rows = (documents
            .select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                    random.alias("random"), *([F.col(odds)] if odds else []), *also)
            .withColumn("factor", factor)
            # odds of the draw over the odds of inclusion, mapped to 0..1; the source's own
            # inclusion odds are the same factor for all its documents and leave the order as it is
            .withColumn("rank", F.col("random") / (F.col("random") + (1 - F.col("random")) * F.col("factor")))
            .select("key", "source", "size", "rank", *also).checkpoint())
    bins = max(1, rows.count() // bin_rows)
    rows = rows.withColumn("bin", F.least(F.floor(F.col("rank") * bins), F.lit(bins - 1)))

    per_bin = rows.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    targets = source_targets(per_bin.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (targets.withColumn("whole", F.floor(rate))
               .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")))
    in_order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (per_bin.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("before") <= F.col("need"))
            .groupBy("of").agg(F.max_by(F.struct("bin", "before"), "bin").alias("end"),
                                   *(F.first(c).alias(c) for c in ("source_size", "target", "whole", "need"))))
    # A row for each source, stored so that Spark knows its size and needn't gather a large source's documents.
    known = rows.join(stored(ends, "mixture"), F.col("source").eqNullSafe(F.col("of")))
    last = known.where(F.col("bin") == F.col("end.bin"))
    ranked = Window.partitionBy("source").orderBy("rank", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("end.before") + F.coalesce(F.sum("size").over(ranked), F.lit(0)) + F.col("size") / 2
    last = last.withColumn("drawn", (middle <= F.col("need")).cast("int"))
    rest = (known.where(F.col("bin") != F.col("end.bin"))
            .withColumn("drawn", (F.col("bin") < F.col("end.bin")).cast("int")))
    return rest.unionByName(last).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        # texts without words fit in even where nothing is left to take
        F.least(F.col("whole") + F.col("drawn"), F.lit(int(most))).cast("int").alias("copies"), *also)
