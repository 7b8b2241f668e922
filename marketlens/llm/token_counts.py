"""Exact token counts of texts and of all their prefixes, by dynamic programming over prefixes.

The encoding of a prefix is the encoding of a shorter prefix and one more token, where the last two
tokens must stay apart when encoded together. So one pass over a piece of text gives the number of
tokens of every prefix, each from an earlier one. The tables of distinct pieces are kept and added up,
and questions such as "how much of this text fits a budget?" need no second encoding.

Null texts count as empty. Every input row yields one row.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.frames import map_texts
from marketlens.llm.tokens import Encoder, byte_ranks, library, merge_piece, split
from marketlens.llm.words import Block, blocks, prefix_hashes, span_hashes

#: Contractions are split by their whole form; cut short, they are an apostrophe and a letter.
_LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


class PrefixCounter(Encoder):
    """Remembers, for each distinct piece, the number of tokens of its every prefix."""

    def __init__(self, path: str):
        super().__init__(path)
        self.ranks, self.merge, self.apart = byte_ranks(path), merge_piece(path), {}
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each byte, longest first
        for token in self.ranks:
            self.endings.add_word(token.decode("latin-1"), token)
        self.endings.make_automaton()

    def learn(self, piece: bytes) -> bytes | list[int]:
        """Tokens of piece[:1], piece[:2], ... piece, as bytes if they are small enough."""
        ranks, apart, n = self.ranks, self.apart, len(piece)
        counts, last = [0] * (n + 1), [b""] * (n + 1)
        for end, token in self.endings.iter(piece.decode("latin-1")):
            stop = end + 1
            if counts[stop]:
                continue
            start = stop - len(token)
            if start:
                pair = (last[start], token)
                if pair not in apart:
                    apart[pair] = self.merge(pair[0] + token) == [ranks[pair[0]], ranks[token]]
                if not apart[pair]:
                    continue
            counts[stop], last[stop] = counts[start] + 1, token
        if piece in _LONG_CONTRACTIONS:
            counts[2] = 2
        return bytes(counts[1:]) if max(counts) < 256 else counts[1:]

    def count(self, block: Block, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each row, and bytes of its longest prefix of at most `limit` tokens that doesn't end in white space."""
        if len(self.apart) > 500_000:
            self.apart = {}
        cut = split(block)
        found, place = self.distinct(block.data, cut.start, cut.end, span_hashes(prefix_hashes(block.data, fold=False), cut.start, cut.end))
        before = np.append(0, np.cumsum(np.fromiter((x[-1] for x in found), np.int64, len(found))[place]))
        totals, fits = np.diff(before[cut.bounds]), np.diff(block.offsets)
        for row in np.flatnonzero(totals > limit):
            first, last = cut.bounds[row], cut.bounds[row + 1]
            piece = first + int(np.searchsorted(before[first:last] - before[first], limit)) - 1
            fits[row] = self.fitting(block, found, place, cut.start, before, piece, first, limit) - block.offsets[row] if limit > 0 else 0
        for row in np.flatnonzero(cut.rare):
            text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().decode()
            whole = library(self.path).encode(text, add_special_tokens=False)
            totals[row] = len(whole.ids)
            fits[row] = len(text[: whole.offsets[limit - 1][1] if limit > 0 else 0].encode()) if len(whole.ids) > limit else len(text.encode())
        return totals, fits

    @staticmethod
    def fitting(block: Block, found: list, place: np.ndarray, starts: np.ndarray, before: np.ndarray, piece: int, first: int, limit: int) -> int:
        """End of the longest fitting prefix that ends in `piece` or, if none does, before it."""
        while piece >= first:
            counts = np.array(list(found[place[piece]])) + (before[piece] - before[first])
            for length in np.flatnonzero(counts <= limit)[::-1] + 1:
                end = starts[piece] + length
                ends_character = end == len(block.data) or (block.data[end] & 0xC0) != 0x80
                if ends_character and block.data[end - 1] not in b" \t\r\n":
                    return int(end)
            piece -= 1
        return int(starts[first])


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter for each worker process and tokenizer file."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_tokens, over_limit and fit_bytes.

    `fit_bytes` is the length of the longest prefix that has at most `limit` tokens and doesn't end in
    white space; whole texts within the limit fit as they are. In texts with rare characters the prefix
    ends with a token of the whole text.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [(np.diff(block.offsets), *counter(tokenizer).count(block, limit)) for block in blocks(batch.column(1))]
        n_bytes, n_tokens, fits = (np.concatenate(x) for x in zip(*parts))
        columns = [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit), pa.array(fits)]
        return pa.RecordBatch.from_arrays(columns, [id, "n_bytes", "n_tokens", "over_limit", "fit_bytes"])

    kind = docs.schema[id].dataType.simpleString()
    return map_texts(docs.select(id, text), work, f"`{id}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long")
