"""Splitting text into the pieces that byte-level BPE vocabularies merge separately."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex

# The split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)
CONTRACTION = regex.compile("'(?:[stmd]|re|ve|ll)")
SPACE_RUN = regex.compile(r"\s\s")
# White space and what follows it up to the next white space.
SPACED = regex.compile(r"\s*\S+|\s+")

# Longer strings seldom occur twice, so their results aren't remembered.
MEMORABLE = 40

# Symbol ids must stay below this many bits; public vocabularies have 17 or 18.
ID_BITS = 21


def independent_chunks(text: str) -> list[str]:
    """Cut a text into strings whose pieces don't depend on their neighbours.

    No piece reaches from other characters into white space after them, so texts
    are cut there, which keeps the distinct strings few and worth remembering.
    Without runs of white space, plain replacements do it faster.
    """
    if "\0" in text or SPACE_RUN.search(text):
        return SPACED.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def before_stops(chunk: str) -> tuple[str, str]:
    """Cut full stops and commas off a chunk that ends in a letter before them; they are a piece of their own."""
    stem = chunk.rstrip(".,")
    return (stem, chunk[len(stem):]) if stem[-1:].isalpha() else (chunk, "")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """0 for white space, 1 for letters, 2 for numbers and 3 for all else, by code point."""
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(every), 3, np.uint8)
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    return kinds


def piece_starts(text: str, bounds: np.ndarray) -> np.ndarray:
    """Where the matches of the split pattern begin in several texts that were joined.

    ``bounds`` has the places where texts begin, and the end.  A piece is a run
    of one kind of characters, with the space before it.  Of a longer run of white
    space, the last character stands apart from the rest if something follows.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = character_kinds()[points]
    first = np.zeros(len(points) + 1, bool)
    first[bounds] = True
    starts = first.copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]
    leads = (kinds[:-1] == 0) & (kinds[1:] != 0) & ~first[1:-1]
    starts[:-2] |= leads
    starts[1:-1] &= ~(leads & (points[:-1] == ord(" ")))
    for quote in np.flatnonzero(starts[:-1] & (points == ord("'"))).tolist():
        found = CONTRACTION.match(text, quote)
        if found and not first[quote + 1:found.end()].any():
            starts[quote + 1], starts[found.end()] = False, True
    return np.flatnonzero(starts[:-1])


def merge_by_heap(symbols: list[int], pairs: dict[int, int]) -> int:
    """Merge adjacent symbols in place, lowest rank first; return the number of merges.

    ``pairs`` maps ``left << ID_BITS | right`` to ``rank << ID_BITS | merged``.
    The symbols form a linked list, and a heap holds the rank and position of
    every adjacent pair that can merge, so n symbols take O(n log n).  Equal
    ranks merge from the left.  Symbols that were merged away become -1.
    """
    n = len(symbols)
    symbols.append(-1)  # ends the list; no pair holds it
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = []
    for i in range(n - 1):
        found = pairs.get(symbols[i] << ID_BITS | symbols[i + 1])
        if found is not None:
            heap.append(found >> ID_BITS << 40 | i)
    heapify(heap)
    merges = 0
    while heap:
        item = heappop(heap)
        i = item & 0xFFFFFFFFFF
        if symbols[i] < 0:
            continue
        j = after[i]
        found = pairs.get(symbols[i] << ID_BITS | symbols[j])
        if found is None or found >> ID_BITS != item >> 40:
            continue  # one of the two has been merged since
        merges += 1
        symbols[i], symbols[j] = found & (1 << ID_BITS) - 1, -1
        k = after[i] = after[j]
        before[k] = i
        for left, right in ((before[i], i), (i, k)):
            if left >= 0:
                found = pairs.get(symbols[left] << ID_BITS | symbols[right])
                if found is not None:
                    heappush(heap, found >> ID_BITS << 40 | left)
    symbols.pop()
    return merges
