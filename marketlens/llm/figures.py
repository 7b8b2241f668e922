"""Plain figures of whole texts: words, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np

from marketlens.llm.words import SPACED, Block, Words, prefix_hashes, repeated, span_hashes, windows

#: Characters that prose rarely uses and markup or table debris often does.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5


def per_row(block: Block, flags: np.ndarray) -> np.ndarray:
    """Sum of a per-byte flag over each row."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[block.offsets])


def duplicate_lines(block: Block, found: Words) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.union1d(breaks + 1, block.offsets[:-1])
    start = start[start < len(block.data)]
    row = np.searchsorted(block.offsets, start, "right") - 1
    stops = np.append(breaks, len(block.data))
    end = np.minimum(stops[np.searchsorted(stops, start)], block.offsets[row + 1])
    spoken = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end, row = start[spoken], end[spoken], row[spoken]
    later, _ = repeated(row, span_hashes(prefix_hashes(block.data, fold=False), start, end))
    return np.bincount(row[later], minlength=block.rows)


def repeated_words(block: Block, found: Words) -> np.ndarray:
    """Words of each row that lie in a five-word window found more than once in the row."""
    at, hashes = windows(found, WINDOW)
    _, several = repeated(found.row[at], hashes)
    edges = np.zeros(len(found.hash) + 1, np.int64)
    np.add.at(edges, at[several], 1)
    np.add.at(edges, at[several] + WINDOW, -1)
    return np.bincount(found.row[np.cumsum(edges[:-1]) > 0], minlength=block.rows)


def base_figures(block: Block, found: Words) -> dict[str, np.ndarray]:
    """The five base figures of each row; `found` must hold the case-sensitive words of the block."""
    letters = SPACED[block.data].astype(bool) & ((block.data & 0xC0) != 0x80)
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": per_row(block, letters),
        "n_symbols": per_row(block, SYMBOLS[block.data]),
        "n_dup_lines": duplicate_lines(block, found),
        "n_repeat_words": repeated_words(block, found),
    }
