"""Harmonic packing of tokenized documents into sequences of fixed capacity.

A document is its token ids and an end id. Whole capacities are cut off first. The rest, of length r,
belongs to class k = capacity // r, and k documents of class k share a sequence, whatever else comes;
no bin is ever searched, so each worker packs its own partition alone. The room that a full bin leaves
is filled by cutting a later document into it: one of class 1, which would waste most on its own, or any
document once more than `OPEN_BINS` bins have room.

When a partition ends, its waiting documents fill the remaining room and then new sequences; the last
tokens go to sequences whose lengths are powers of two, which need no padding. Null texts are empty
documents of one end id. Every row is packed, repeated ids too.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketlens.llm.tokens import encoder
from marketlens.llm.words import blocks

CAPACITY = 1024
END_ID = 0
OPEN_BINS = 4
_FIELDS = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents into sequences; `placed` collects (document, start, ids, size, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.placed: list[tuple] = []
        self.waiting: dict[int, list[tuple]] = defaultdict(list)  # rests by class
        self.room: deque[tuple[int, int]] = deque()  # sequence and offset where full bins have room

    def place(self, piece: tuple, sequence: int, offset: int) -> int:
        self.placed.append((*piece, sequence, offset))
        return offset + len(piece[2]) // 4

    def close(self, pieces: list[tuple]) -> None:
        """Put pieces that fit together into a new sequence and note the room they leave."""
        offset = 0
        for piece in pieces:
            offset = self.place(piece, self.sequence, offset)
        if offset < self.capacity:
            self.room.append((self.sequence, offset))
        self.sequence += 1

    def fill(self, piece: tuple) -> tuple | None:
        """Cut a piece into the room of earlier bins; returns what doesn't fit."""
        document, start, ids, size = piece
        while ids and self.room:
            sequence, offset = self.room.popleft()
            part = ids[: 4 * (self.capacity - offset)]
            stop = self.place((document, start, part, size), sequence, offset)
            if stop < self.capacity:
                self.room.appendleft((sequence, stop))
            start, ids = start + len(part) // 4, ids[len(part) :]
        return (document, start, ids, size) if ids else None

    def add(self, document: object, ids: bytes) -> None:
        size, whole = len(ids) // 4, len(ids) // 4 // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self.close([(document, start, ids[4 * start : 4 * (start + self.capacity)], size)])
        if whole == size:
            return
        rest = (document, whole, ids[4 * whole :], size)
        if len(self.room) > OPEN_BINS or size - whole > self.capacity // 2 and self.room:
            rest = self.fill(rest)
            if rest is None:
                return
        kind = self.capacity // (len(rest[2]) // 4)
        self.waiting[kind].append(rest)
        if len(self.waiting[kind]) == kind:
            self.close(self.waiting.pop(kind))

    def finish(self) -> None:
        """Place what still waits: into open room, then end to end into new sequences."""
        left = [rest for kind in sorted(self.waiting) for piece in self.waiting[kind] if (rest := self.fill(piece))]
        tokens = sum(len(piece[2]) // 4 for piece in left)
        while tokens:
            length = min(self.capacity, 1 << (tokens.bit_length() - 1))
            tokens -= length
            offset = 0
            while offset < length:
                document, start, ids, size = left.pop(0)
                part = ids[: 4 * (length - offset)]
                offset = self.place((document, start, part, size), self.sequence, offset)
                if len(part) < len(ids):
                    left.insert(0, (document, start + len(part) // 4, ids[len(part) :], size))
            self.sequence += 1
        self.waiting.clear()


def pack(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: id, start, ids (little-endian 32-bit), doc_tokens, sequence_id, offset."""
    kind = docs.schema[id]
    names = [id, *(field.split()[0] for field in _FIELDS.split(", "))]
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, types = Packer(capacity, TaskContext.get().partitionId() << 32), None

        def placed() -> Iterator[pa.RecordBatch]:
            for first in range(0, len(packer.placed), 10_000):
                columns = zip(*packer.placed[first : first + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)
            packer.placed.clear()

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            documents = batch.column(0).to_pylist()
            for block in blocks(batch.column(1)):
                ids, bounds = encoder(tokenizer).encode(block)
                raw = ids.tobytes()
                for row in range(block.rows):
                    packer.add(documents[block.first + row], raw[4 * bounds[row] : 4 * bounds[row + 1]] + end)
                yield from placed()
        packer.finish()
        yield from placed()

    return docs.select(id, text).mapInArrow(run, f"`{id}` {kind.dataType.simpleString()}, {_FIELDS}")
