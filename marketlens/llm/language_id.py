"""Language identification by prediction by partial matching over bytes.

For each language, counts of byte triples are gathered from all labelled texts and then frozen. They
form context trees of order two: a byte costs -log2 of its share in its two-byte context, or an escape
and then its cost in the shorter context, down to a uniform code. A text gets the language under which
its exact code length is smallest. Upper case, digits, white space and punctuation are folded first.

Null texts and texts without a letter are "und" with score 0, as is everything if nothing was learned.
Every input row yields one row. The tables take 4 bytes for each language and triple of symbols seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.figures import per_row
from marketlens.llm.frames import map_texts
from marketlens.llm.words import Block, blocks

UNKNOWN = "und"

_FOLD = np.full(256, ord("."), np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x30:0x3A], _FOLD[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = ord("0"), ord(" ")
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])


def triples(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and folded bytes of every three neighbouring bytes of one row."""
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    if len(row) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    folded = _FOLD[block.data].astype(np.int32)
    one = row[:-2] == row[2:]
    return row[2:][one], (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:])[one]


def triple_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of byte triples by language; texts: text, lang."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang = batch.column(1).dictionary_encode()
        code, keys, sums = lang.indices.to_numpy(), [], []
        for block in blocks(batch.column(0)):
            row, triple = triples(block)
            key, n = np.unique(code[block.first + row].astype(np.int64) << 24 | triple, return_counts=True)
            keys.append(key), sums.append(n)
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.concatenate(sums), len(key)).astype(np.int64)
        return pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(key >> 24)), pa.array(key & 0xFFFFFF), pa.array(n)], ["lang", "triple", "n"])

    return map_texts(texts, count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen code lengths in bits of each symbol after each two symbols, for each language."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(set(counts.column("lang").to_pylist()))
        triple, n = counts.column("triple").to_numpy(), counts.column("n").to_numpy()
        lang = np.searchsorted(self.languages, counts.column("lang").to_pylist()) if self.languages else np.zeros(0, int)
        parts = [triple >> 16, triple >> 8 & 255, triple & 255]
        used = np.unique(np.concatenate(parts))
        self.symbol = np.full(256, len(used), np.int32)  # the last symbol stands for all bytes never seen
        self.symbol[used] = np.arange(len(used))
        self.symbols = len(used) + 1
        self.bits = np.zeros((self.symbols**3, len(self.languages)), np.float32)
        for i in range(len(self.languages)):
            seen = np.zeros((self.symbols,) * 3)
            seen[tuple(self.symbol[part[lang == i]] for part in parts)] = n[lang == i]
            share = np.full(self.symbols, 1 / 256)
            for level in (seen.sum((0, 1)), seen.sum(0), seen):
                share = self.escaped(level, share)
            self.bits[:, i] = -np.log2(share).ravel()

    @staticmethod
    def escaped(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Shares in each context; what a context has never seen escapes to the shorter one, as often as it met new symbols."""
        distinct = (seen > 0).sum(-1, keepdims=True)
        total = seen.sum(-1, keepdims=True) + distinct
        escape = np.where(total > 0, distinct / np.maximum(total, 1), 1.0)
        return np.where(seen > 0, seen / np.maximum(total, 1), escape * shorter)

    def lengths(self, block: Block) -> np.ndarray:
        """Code length of each row under each language."""
        row, triple = triples(block)
        s, n = self.symbol, self.symbols
        bits = self.bits[(s[triple >> 16] * n + s[triple >> 8 & 255]) * n + s[triple & 255]]
        return np.stack([np.bincount(row, bits[:, i], block.rows) for i in range(len(self.languages))], 1)


def has_letter(block: Block) -> np.ndarray:
    """Does each row hold a letter of any script?"""
    found = per_row(block, _LETTER[block.data]) > 0
    for row in np.flatnonzero(~found & (per_row(block, block.data >= 0x80) > 0)):
        found[row] = any(map(str.isalpha, block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().decode()))
    return found


def identify_languages(docs: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Language of every document, learned from the texts of `labelled`: id, lang_pred, score (its posterior share)."""
    texts = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    trees = ContextTrees(triple_counts(texts).toArrow())  # at most one row for each language and triple

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = [], []
        for block in blocks(batch.column(1)):
            if not trees.languages:
                names += [UNKNOWN] * block.rows
                scores.append(np.zeros(block.rows))
                continue
            bits, known = trees.lengths(block), has_letter(block)
            best = bits.argmin(1)
            scores.append(np.where(known, 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1), 0.0))
            names += [trees.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(np.concatenate(scores))], [id, "lang_pred", "score"])

    return map_texts(docs.select(id, text), judge, f"`{id}` {docs.schema[id].dataType.simpleString()}, lang_pred string, score double")
