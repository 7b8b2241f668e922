"""Words of whole texts as byte spans and 64-bit hashes, computed for blocks of documents at once.

All word rules used here separate words by ASCII characters only, so they can be applied to the
UTF-8 bytes. Lower-casing of A-Z is part of the hash table, not a copy of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on together; a longer document is a block of its own.
BLOCK_BYTES = 1 << 19

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLAIN = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Bytes that belong to words: everything but white space, or ASCII letters, digits and all non-ASCII text.
SPACED, ALNUM = (~_WHITE).astype(np.uint8), _PLAIN.astype(np.uint8)

_RATIO = 0x9E3779B97F4A7C15
_EXACT = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64; kept for the usual block length."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n > BLOCK_BYTES:
            return table
        _powers[base] = table
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Block:
    """Consecutive rows of a text column: their bytes end to end, and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block in order: row within the block, byte span, hash; bounds[r]:bounds[r + 1] are row r's."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of whole documents. Null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def prefix_hashes(data: np.ndarray, fold: bool = True) -> np.ndarray:
    """Sums from which span_hashes takes the hash of any byte span; with fold, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * _power(_RATIO, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, the same wherever the span stands."""
    inverse = _power(pow(_RATIO, -1, 1 << 64), len(sums) - 1)
    return mix((sums[end] - sums[start]) * inverse[start])


def words(block: Block, kind: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Find and hash the words of a block; words never cross documents."""
    inside = kind[block.data]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges], after[edges - 1] = 0, 0
    start, end = np.flatnonzero(inside > before), np.flatnonzero(inside > after) + 1
    bounds = np.searchsorted(start, block.offsets)
    row = np.repeat(np.arange(block.rows), np.diff(bounds))
    return Words(row, start, end, span_hashes(prefix_hashes(block.data, fold), start, end), bounds)


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `length` words within one document."""
    n = len(found.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(found.row[:n] == found.row[length - 1 :])
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + found.hash[i : i + n]
    return at, mix(total[at])


def repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does an equal one stand earlier in its row, and is there any other equal one in its row?"""
    key = mix(hashes + row.astype(np.uint64) * np.uint64(_RATIO))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, several = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return later, several
