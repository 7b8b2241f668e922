"""Licence scan by the positions of the rarest words of licence notices.

Document frequencies of all notice words are counted over the whole corpus. Of each notice, the words of
highest inverse document frequency are looked up in the documents: one more than may differ, so that at
least one of them stands in place wherever the notice counts. A document word at `place` that a notice has
at `position` suggests that the notice starts at `place - position`; there the two are compared word by
word. A notice counts if enough words agree and its key phrase stands where it should. Plain mentions of a
licence by name are found as well.

Null texts count as empty. Every input row yields one row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import map_texts
from marketlens.llm.words import ALNUM, Words, blocks, words

#: Names by which a licence is mentioned, and the label each stands for.
MENTIONS = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    phrase: str


#: Opening words of common notices, each with the phrase that must not be missing.
NOTICES = (
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("gpl", "licensed under the GNU General Public License, version 3", "gnu general public license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", "permission to use copy modify"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
)
#: Share of a notice's words that must agree.
LEAST_SHARE = 0.7

_RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"
)


def hashes(text: str) -> np.ndarray:
    """Word hashes of one text."""
    return next(words(block, ALNUM).hash for block in blocks(pa.array([text])))


def places(found: Words, phrase: np.ndarray) -> np.ndarray:
    """First words of all places where the phrase stands within a document."""
    n = len(found.hash) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(found.hash[:n] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[found.hash[at + i] == phrase[i]]
    return at[found.row[at] == found.row[at + len(phrase) - 1]]


def document_frequencies(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many each word of the sorted vocabulary stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for block in blocks(batch.column(0)):
                found = words(block, ALNUM)
                word = np.minimum(np.searchsorted(vocabulary, found.hash), len(vocabulary) - 1)
                known = vocabulary[word] == found.hash
                pairs = np.unique(found.row[known] * len(vocabulary) + word[known])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    total = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in counted.collect():  # one row for each notice word
        total[word] = n
    return int(total[-1]), total[:-1]


class NoticeIndex:
    """Words of all notices, and where each notice has them."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.texts = [hashes(notice.text) for notice in notices]
        self.phrases = [hashes(notice.phrase) for notice in notices]
        self.vocabulary = np.unique(np.concatenate(self.texts))

    def rarest(self, idf: np.ndarray) -> list[list[tuple[int, int]]]:
        """Vocabulary number and position of each notice's rarest words, one more than may differ."""
        chosen = []
        for text in self.texts:
            word = np.searchsorted(self.vocabulary, text)
            may_differ = sum(n / len(text) >= LEAST_SHARE for n in range(len(text)))
            positions = np.argsort(-idf[word], kind="stable")[: may_differ + 1]
            chosen.append([(int(word[p]), int(p)) for p in positions])
        return chosen

    def matches(self, found: Words, rarest: list[list[tuple[int, int]]]) -> Iterator[tuple[int, str, float]]:
        """Row, label and share of agreeing words of each notice that stands in a document."""
        word = np.minimum(np.searchsorted(self.vocabulary, found.hash), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[word] == found.hash)
        word = word[at]
        for notice, text, phrase, looked_up in zip(self.notices, self.texts, self.phrases, rarest):
            starts = np.unique(np.concatenate([at[word == w] - position for w, position in looked_up]))
            starts = starts[starts >= 0]
            stops = np.minimum(starts + len(text), found.bounds[found.row[starts] + 1])
            agreeing = np.zeros(len(starts), np.int64)
            for i, expected in enumerate(text):
                agreeing += (starts + i < stops) & (found.hash[np.minimum(starts + i, len(found.hash) - 1)] == expected)
            enough = agreeing / len(text) >= LEAST_SHARE
            if enough.any():
                starts, stops, share = starts[enough], stops[enough], agreeing[enough] / len(text)
                phrases = np.append(places(found, phrase), len(found.hash))
                inside = phrases[np.searchsorted(phrases, starts)] < stops
                for start, agreed in zip(starts[inside], share[inside]):
                    yield int(found.row[start]), notice.label, float(agreed)


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licences of every document.

    Returns id, n_words, n_base (mentions by name), first_word and last_word (of the first and last one),
    base_labels (from mentions), labels (from notices too) and score: the best share of a notice's words
    found, at least 0.5 with any mention, else 0.
    """
    index = NoticeIndex(notices)
    mentions = [(hashes(phrase), label) for phrase, label in MENTIONS]
    n_docs, seen_in = document_frequencies(docs, text, index.vocabulary)
    rarest = index.rarest(np.log((n_docs + 1) / (seen_in + 1)))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for block in blocks(batch.column(1)):
            found = words(block, ALNUM)
            rows = [[n, 0, None, None, set(), set(), 0.0] for n in np.diff(found.bounds).tolist()]
            for phrase, label in mentions:
                for at in places(found, phrase).tolist():
                    row, at = rows[found.row[at]], at - int(found.bounds[found.row[at]])
                    row[1] += 1
                    row[2], row[3] = min(at, at if row[2] is None else row[2]), max(at, at if row[3] is None else row[3])
                    row[4].add(label), row[5].add(label)
                    row[6] = max(row[6], 0.5)
            for r, label, share in index.matches(found, rarest):
                rows[r][5].add(label)
                rows[r][6] = max(rows[r][6], share)
            out += [(*row[:4], sorted(row[4]), sorted(row[5]), row[6]) for row in rows]
        types = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*out), types))], names)

    names = [id, *(part.split()[0] for part in _RESULT.split(", "))]
    return map_texts(docs.select(id, text), scan, f"`{id}` {docs.schema[id].dataType.simpleString()}, {_RESULT}")
