"""Byte-level BPE encoding and decoding in numpy matrices.

The different pieces of some texts are grouped by length and become the columns
of a matrix.  In each round every column merges its leftmost pair of the lowest
rank.  Ranks of pairs come from a hash table in a numpy array.  Only very long
pieces are handled one by one, as texts have too many different words for that.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.pieces import ID_BITS, merge_by_heap, piece_starts

# Longer pieces take as many rounds as they have merges, so a heap merges them one by one.
WIDEST = 256
PLACE_BITS = 8
# Above all ranks.
NO_PAIR = np.int32(1 << ID_BITS)


class PairRanks:
    """Ranks of symbol pairs in an open-addressing hash table that whole arrays are looked up in."""

    def __init__(self, pairs: dict[int, int]):
        self.bits = max(8, (4 * len(pairs)).bit_length())
        keys, ranks = (np.fromiter(x, np.int64, len(pairs)) for x in (pairs.keys(), pairs.values()))
        # A pair and its rank share an entry; free entries are -1.
        self.entries = np.full(1 << self.bits, -1, np.int64)
        slots = self.slots(keys)
        while len(keys):
            free = np.flatnonzero(self.entries[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.entries[slots[placed]] = keys[placed] << ID_BITS | ranks[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, ranks, slots = keys[left], ranks[left], slots[left] + 1 & (1 << self.bits) - 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where it can't merge or where one side is missing (-1)."""
        keys = left.astype(np.int64) << ID_BITS | right
        slots = self.slots(keys)
        entries = self.entries[slots]
        there = entries >> ID_BITS
        found = np.where((there == keys) & (keys >= 0), entries & (1 << ID_BITS) - 1, NO_PAIR).astype(np.int32)
        open_ = np.flatnonzero((there != keys) & (there >= 0) & (keys >= 0))
        while len(open_):
            slots[open_] = slots[open_] + 1 & (1 << self.bits) - 1
            entries = self.entries[slots[open_]]
            there = entries >> ID_BITS
            hit = there == keys[open_]
            found[open_[hit]] = entries[hit] & (1 << ID_BITS) - 1
            open_ = open_[~hit & (there >= 0)]
        return found


def token_ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}


class Encoder:
    """Ids of texts under a table of ranks."""

    def __init__(self, vocabulary: bytes):
        self.ranks = token_ranks(vocabulary)
        self.tokens = pa.array(self.ranks.keys(), pa.binary())
        self.token_ids = pa.array(self.ranks.values(), pa.int32())
        pairs = {self.ranks[token[:i]] << ID_BITS | self.ranks[token[i:]]: rank
                 for token, rank in self.ranks.items() for i in range(1, len(token))
                 if token[:i] in self.ranks and token[i:] in self.ranks}
        self.pairs = PairRanks(pairs)
        self.heap_pairs = {pair: rank << ID_BITS | rank for pair, rank in pairs.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Ids of each piece."""
        ends = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
        symbols = self.byte_ids[np.frombuffer(pieces.buffers()[2], np.uint8)]
        starts, lengths = ends[:-1], np.diff(ends)
        whole = pc.index_in(pieces, self.tokens)
        # Width of each piece's matrix; 0 for pieces that are tokens themselves.
        groups = np.where(whole.is_valid().to_numpy(zero_copy_only=False), 0, np.minimum(-(-lengths // 4) * 4, WIDEST + 1))
        order, counts, ids = [], [], []
        for width in np.unique(groups).tolist():
            rows = np.flatnonzero(groups == width)
            step = len(rows) if width == 0 else 1 if width > WIDEST else max(1, 500_000 // width)
            for part in (rows[k:k + step] for k in range(0, len(rows), step)):
                if width == 0:
                    found = np.ones(len(part), np.int64), self.token_ids.take(whole.take(pa.array(part))).to_numpy()
                elif width > WIDEST:
                    long = symbols[starts[part[0]]:ends[part[0] + 1]].tolist()
                    merge_by_heap(long, self.heap_pairs)
                    left = np.array([s for s in long if s >= 0], np.int32)
                    found = np.array([len(left)]), left
                else:
                    found = self.merge(symbols, starts[part], lengths[part], width)
                order.append(part)
                counts.append(found[0])
                ids.append(found[1])
        offsets = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
        encoded = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
        return encoded.take(pa.array(np.argsort(np.concatenate(order))))

    def merge(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of up to ``width`` bytes, one pair a piece and round; return how many ids each has, and the ids.

        Each column is a piece.  Its symbols form a linked list of cells, which ends
        on both sides in the last row.
        """
        n, places = len(starts), np.arange(width + 1, dtype=np.int32)[:, None]
        ids = np.where(places < lengths, symbols[np.minimum(starts + places, len(symbols) - 1)], np.int32(-1))
        keys = np.full(ids.shape, NO_PAIR << PLACE_BITS)
        keys[:-1] = self.pairs(ids[:-1].ravel(), ids[1:].ravel()).reshape(width, n) << PLACE_BITS | places[:-1]
        cells = np.arange(ids.size, dtype=np.int32)
        before, after = np.roll(cells, n), cells + np.int32(n)
        flat_ids, flat_keys = ids.ravel(), keys.ravel()
        while True:
            best = keys.min(0)
            columns = np.flatnonzero(best < NO_PAIR << PLACE_BITS)
            if not len(columns):
                break
            best = best[columns]
            merged, place = best >> PLACE_BITS, best & (1 << PLACE_BITS) - 1  # the rank of a merged pair is its id
            cell = place * n + columns
            gone, previous = after[cell], before[cell]
            following = after[gone]
            flat_ids[cell], flat_ids[gone], flat_keys[gone] = merged, -1, NO_PAIR << PLACE_BITS
            after[cell], before[following] = following, cell
            ranks = self.pairs(np.concatenate([merged, flat_ids[previous]]), np.concatenate([flat_ids[following], merged]))
            flat_keys[cell] = ranks[:len(cell)] << PLACE_BITS | place
            flat_keys[previous] = ranks[len(cell):] << PLACE_BITS | previous // n
        left = ids.T >= 0
        return left.sum(1), ids.T[left]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as int32 bytes."""
        text = "".join(texts)
        if not text:
            return [b""] * len(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        starts, utf8 = piece_starts(text, bounds), text.encode()
        of_texts = np.searchsorted(starts, bounds)
        if len(utf8) > len(text):
            starts = np.flatnonzero(np.frombuffer(utf8, np.int8) >= -64)[starts]  # bytes that begin a character
        offsets = np.append(starts, len(utf8)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(utf8)])
        different = pieces.dictionary_encode()
        encoded = self.encode_pieces(different.dictionary).take(different.indices)
        ids, ends = encoded.values.to_numpy(), encoded.offsets.to_numpy()[of_texts]
        return [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> pa.BinaryArray:
    """The bytes of each id, all that decoding needs; null for numbers that aren't ids."""
    tokens = {rank: token for token, rank in token_ranks(vocabulary).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def slices(texts: pa.Array, characters: int = 500_000) -> Iterator[list[str]]:
    """The texts in order, nulls as empty, in lists of about so many characters."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of each text as array<int>; ``vocabulary`` is a tiktoken rank file.

    Special strings inside a text are ordinary text.  A null or empty text has
    no ids.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(vocabulary.value)
        # The results of a batch may come in parts, which bounds what is held at a time.
        for encoded in (own.encode(part) for texts in batches for part in slices(texts)):
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes that token ids stand for, empty for null or no ids."""
    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(vocabulary.value)
        for lists in (batch[i:i + 200] for batch in batches for i in range(0, len(batch), 200)):
            found = tokens.take(lists.flatten())
            if found.null_count:
                raise KeyError("Some ids aren't in the vocabulary")
            ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
            yield pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"")

    return decoded(ids)
