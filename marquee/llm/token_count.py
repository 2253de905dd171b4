"""Token counts of texts under a byte-level BPE vocabulary, without producing ids.

A piece of n bytes starts as n symbols and every merge removes one, so its
token count is n minus the merges.  Merging keeps the symbols in a linked list
and the mergeable pairs in a heap (``pieces.merge_by_heap``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import bound_batches
from marquee.llm.pieces import ID_BITS, MEMORABLE, SPLIT, before_stops, independent_chunks, merge_by_heap

# Counts remembered per Python worker before a new generation begins, up to 250 bytes each.
REMEMBERED = 250_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PieceCounter(dict):
    """Token count of each chunk of text, worked out when first asked for."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.pairs = {ids[a] << ID_BITS | ids[b]: rank << ID_BITS | ids[a + b]
                      for rank, (a, b) in enumerate(merges)}
        self.byte_ids = [ids[c] for c in byte_characters()]
        self.older: dict[str, int] = {}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def __missing__(self, chunk: str) -> int:
        if chunk in self.older:
            self[chunk] = self.older[chunk]
            return self[chunk]
        stem, tail = before_stops(chunk)
        count = self[stem] + self[tail] if tail else 0
        for piece in () if tail else SPLIT.findall(chunk):
            symbols = [self.byte_ids[b] for b in piece.encode()]
            count += len(symbols) - merge_by_heap(symbols, self.pairs)
        if len(chunk) <= MEMORABLE:
            self[chunk] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text.  A special string inside it is one token, as in the tokenizers library."""
        if not text:
            return 0
        if len(self) > REMEMBERED:
            # What is still in use comes back from the older generation, and the rest goes with it.
            self.older = dict(self)
            self.clear()
        parts, found = [text], 0
        for special in self.special:
            if special in text:
                parts = [x for part in parts for x in part.split(special)]
                found = len(parts) - 1
        return found + sum(sum(map(self.__getitem__, independent_chunks(part))) for part in parts)


@lru_cache(maxsize=2)
def piece_counter(vocabulary: bytes) -> PieceCounter:
    return PieceCounter(vocabulary)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, of a few MB whatever the data, to the executors."""
    bound_batches(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(text: Column, vocabulary: Broadcast) -> Column:
    """Number of tokens of each text; ``vocabulary`` is a tokenizers .json file.

    No begin, end or other special tokens are added, and nothing is cut off.
    A null or empty text has 0 tokens.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = piece_counter(vocabulary.value)
        for texts in batches:
            yield pa.array((counter.count(x.as_py()) for x in texts), pa.int64())

    return count(text)
