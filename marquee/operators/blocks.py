"""Nodes of a graph dealt into blocks, whose numbers travel as arrays in an agreed order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

#: monotonically_increasing_id holds the partition above these bits, the row's place in it below.
PLACE_BITS = 33
#: In place of a block: the row is about the block itself.
ITSELF = -1
#: A block's links are worked on in the memory of one task.
LINKS_PER_BLOCK = 2_000_000


def block_count(links: DataFrame) -> int:
    """How many blocks to deal a stored table of links into: at least the session's number of shuffle partitions."""
    return max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), links.count() // LINKS_PER_BLOCK)


def numbered(nodes: DataFrame, parts: int) -> DataFrame:
    """Each different node of a one-column table with its ``number``: its block and its place there."""
    name = nodes.columns[0]
    return stored(nodes.distinct().repartition(parts, name).withColumn("number", F.monotonically_increasing_id()), "numbers")


def rows(schema: str, found: list[tuple]) -> pa.Table:
    """An Arrow table of int, long, double and binary columns."""
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array([row[i] for row in found], types[kind]) for i, (name, kind) in enumerate(fields)})


def arrays(table: pa.Table, block: str, column: str, kind: type) -> dict[int, np.ndarray]:
    """The arrays of a binary column by the number of a block, in its order."""
    found = zip(table[block].to_pylist(), table[column].to_pylist(), strict=True)
    return {b: np.frombuffer(values, kind) for b, values in sorted(found, key=lambda pair: pair[0])}
