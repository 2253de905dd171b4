"""Words of many texts at once, as hashes in numpy arrays.

A word is a run of bytes other than the six ASCII white space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# An odd random number for each byte, and odd bases for the positions of bytes and words.
BYTES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
# Bytes hashed at a time, which takes some tens of bytes of memory for each.
PART = 250_000


class Words(NamedTuple):
    """Hashes of the words of a column of texts, and where each text's words begin and end."""

    hashes: np.ndarray
    ends: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i below n."""
    factors = np.ones((2, n), np.uint64)
    factors[:, 1:] = np.array([[base], [pow(base, -1, 2**64)]], np.uint64)
    return tuple(np.multiply.accumulate(factors, axis=1))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each run values[start:end], from sums of values times powers of the base."""
    up, down = powers(base, len(values) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words_in_parts(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of each text, some whole texts at a time; null texts have none.  ``lower`` makes A-Z equal a-z."""
    table = BYTES.copy()
    if lower:
        table[65:91] = table[97:123]
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        flat = chunk.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1, flat.offset * 8)
        data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
        lo = 0
        while lo < len(flat):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + PART, "right")) - 1)
            part, edges = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            lo = hi
            # A word starts or ends at white space and where its text does.
            inside = ~SPACES[part]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            full = np.diff(edges) > 0
            first[edges[:-1][full]] = inside[edges[:-1][full]]
            last[edges[1:][full] - 1] = inside[edges[1:][full] - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            yield Words(run_hashes(table[part], starts, ends, BYTE_BASE), np.searchsorted(starts, edges).astype(np.int64))


def word_hashes(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """The words of all texts together; see ``words_in_parts``."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for words in words_in_parts(texts, lower):
        hashes.append(words.hashes)
        counts.append(np.diff(words.ends))
    return Words(np.concatenate(hashes), np.cumsum(np.concatenate(counts)))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``width`` words that lies in one text."""
    text_end = np.repeat(words.ends[1:], np.diff(words.ends))
    starts = np.flatnonzero(np.arange(len(text_end)) + width <= text_end)
    return starts, run_hashes(words.hashes, starts, starts + width, WORD_BASE)
