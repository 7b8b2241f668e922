"""Token ids of whole texts as a tokenizer file's library gives them, computed once per distinct word.

Byte-level BPE splits a text by a pattern and encodes each piece on its own. Here the pieces of a whole
block of documents are found at once, and each distinct piece is encoded once and remembered. Documents
with rare kinds of white space, characters that are new to Unicode or what may be a special string go
through the library whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm.figures import per_row
from marketlens.llm.words import Block, prefix_hashes, span_hashes

#: Classes of the split pattern: letters, digits, white space, anything else; and bytes that continue a character.
_LETTER, _DIGIT, _SPACE, _OTHER, _REST, _RARE = range(6)
_KIND = np.full(256, _RARE, np.uint8)
_KIND[0x21:0x7F], _KIND[0x80:0xC0] = _OTHER, _REST
_KIND[0x30:0x3A], _KIND[[0x09, 0x0A, 0x0D, 0x20]] = _DIGIT, _SPACE
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
#: Distinct pieces remembered by each Python worker before it starts afresh.
REMEMBERED = 250_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Class of every character of up to three bytes.

    Only characters that old and new versions of Unicode class alike count; the others are rare, as the
    library may know another version.
    """

    def kind(char: str) -> int:
        old, new = unicodedata.ucd_3_2_0.category(char)[0], unicodedata.category(char)[0]
        return _RARE if old != new or new in "ZC" else _LETTER if new == "L" else _DIGIT if new == "N" else _OTHER

    return np.array([kind(chr(code)) for code in range(1 << 16)], np.uint8)


@lru_cache(maxsize=2)
def byte_ranks(path: str) -> dict[bytes, int]:
    """The file's vocabulary as byte strings. It writes bytes that don't print as characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    odd = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(odd)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content["added_tokens"]}
    return {bytes(byte[c] for c in word): rank for word, rank in content["model"]["vocab"].items() if word not in special}


@lru_cache(maxsize=2)
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def merge_piece(path: str):
    """Function from the bytes of one piece to its ids."""
    return tiktoken.Encoding("pieces", pat_str=r"\S+|\s+", mergeable_ranks=byte_ranks(path), special_tokens={})._core_bpe.encode_single_piece


@dataclass
class Pieces:
    """Byte spans of the pieces of a block; bounds[r]:bounds[r + 1] are row r's. Rare rows need the library."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    rare: np.ndarray


def split(block: Block) -> Pieces:
    """Split each row as byte-level BPE does: runs of one class, a space before a run joined to it."""
    data, n = block.data, len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, np.zeros(block.rows + 1, np.int64), np.zeros(block.rows, bool))
    kind, after, second = _KIND[data], np.append(data[1:], 0), np.append(data[2:], [0, 0])[:n]
    two, three = np.flatnonzero((data >= 0xC0) & (data < 0xE0)), np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    kind[two] = character_kinds()[(data[two] & 0x1F).astype(int) << 6 | after[two] & 0x3F]
    kind[three] = character_kinds()[(data[three] & 0x0F).astype(int) << 12 | (after[three] & 0x3F).astype(int) << 6 | second[three] & 0x3F]
    rare = (kind == _RARE) | ((data == 0x3C) & (after == 0x7C))
    for _ in range(2):
        rest = np.flatnonzero(kind == _REST)
        kind[rest] = kind[rest - 1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    cut = np.append(True, kind[1:] != kind[:-1])
    joined = np.append(False, (kind[:-1] == _SPACE) & (kind[1:] != _SPACE))
    joined[edges] = False
    cut[edges] = True
    run = np.flatnonzero(joined)
    cut[run - 1] = True
    cut[run[data[run - 1] == 0x20]] = False
    ends = np.append(edges[1:], n)
    quote = np.flatnonzero((data == 0x27) & cut & (np.append(kind[1:], _SPACE) == _LETTER))
    if len(quote):  # an apostrophe that starts a piece takes the ending of a contraction with it
        limit = ends[np.searchsorted(edges, quote, "right") - 1]
        one, two = np.isin(after[quote], list(b"stmd")), np.isin(after[quote].astype(int) << 8 | second[quote], [0x7265, 0x7665, 0x6C6C])
        length = np.where(one & (quote + 1 < limit), 1, np.where(two & (quote + 2 < limit), 2, 0))
        quote, length, limit = quote[length > 0], length[length > 0], limit[length > 0]
        cut[quote + 1] = False
        stop = quote + 1 + length
        cut[stop[stop < limit]] = True
    start = np.flatnonzero(cut)
    return Pieces(start, np.append(start[1:], n), np.searchsorted(start, block.offsets), per_row(block, rare) > 0)


class Encoder:
    """Encodes blocks of documents with one tokenizer file, remembering the ids of each piece."""

    def __init__(self, path: str):
        self.path, self.known = path, {}

    def distinct(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[list, np.ndarray]:
        """What is remembered of each distinct piece, and the place of each piece in that list."""
        value, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, raw, keys = self.known, None, value.tolist()
        found = [known.get(key) for key in keys]
        for i, x in enumerate(found):
            if x is None:
                raw = raw or data.tobytes()
                found[i] = known[keys[i]] = self.learn(raw[start[first[i]] : end[first[i]]])
        return found, place

    def learn(self, piece: bytes) -> bytes:
        """Little-endian 32-bit ids of a piece."""
        return np.array(merge_piece(self.path)(piece), "<u4").tobytes()

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and where each row starts."""
        cut = split(block)
        found, place = self.distinct(block.data, cut.start, cut.end, span_hashes(prefix_hashes(block.data, fold=False), cut.start, cut.end))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), "<u4")
        each = sizes[place]
        stops = np.append(0, np.cumsum(each))
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[place] - stops[:-1], each) + np.arange(stops[-1])]
        bounds = stops[cut.bounds]
        if cut.rare.any():
            rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            for row in np.flatnonzero(cut.rare):
                text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().decode()
                rows[row] = np.array(library(self.path).encode(text, add_special_tokens=False).ids, "<u4")
            ids, bounds = np.concatenate(rows), np.append(0, np.cumsum([len(x) for x in rows]))
        return ids, bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer file."""
    return Encoder(path)
