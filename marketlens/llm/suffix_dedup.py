"""Removal of long repeated passages, found through suffix order.

Every byte that lies in a string of 100 bytes which also starts earlier in the corpus is removed. Texts
are UTF-8 bytes, ordered by document id; strings never cross documents and are judged on the input.

1. Each 100-byte string holds an anchor, the 32 bytes with the smallest hash in it. Equal strings have
   equal anchors, so each anchor and the bytes around it decide all strings that it stands for.
2. Anchors are grouped by their bytes. Where the surroundings are equal as well, all but the earliest
   occurrence are repeats. Only one occurrence of each different surrounding goes on.
3. Anchors with very many different surroundings are grouped anew by more of the bytes that their strings
   share: those that start far before the anchor by the bytes before it, the others by the bytes after it.
   Groups that are still too large are halved further, until all their strings are equal.
4. The surroundings of a group are cut into units, and a suffix array over the units puts them in order. The
   common bytes of neighbours then tell which strings are equal, and all but the earliest are repeats.

Ids must be distinct: rows that share one are judged as copies of one document. Rows without an id and
null or short texts stay as they are. Every input row yields one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import map_texts, saved, small_or_shuffled, stored, whole_groups
from marketlens.llm.suffix_order import suffix_array
from marketlens.llm.words import Block, blocks, prefix_hashes, span_hashes

LENGTH, ANCHOR = 100, 32
#: Bytes that a string can have before its anchor, and the unit in which surroundings are ordered.
BEFORE = LENGTH - ANCHOR
UNIT = 34
#: Surroundings that are ordered together, and the most that a group may have.
ORDERED = 20_000
BROADCAST_IDS = 4_000_000


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every `length` neighbouring values."""
    reach = 1
    while 2 * reach <= length:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = length - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(block: Block) -> tuple[np.ndarray, ...]:
    """Row, position, bytes that follow (up to 100), hash and surroundings' hash of every anchor."""
    n, none = len(block.data) - ANCHOR + 1, np.zeros(0, np.int64)
    if n < 1:
        return none, none, none, none, none
    sums = prefix_hashes(block.data, fold=False)
    start = np.arange(n)
    hashes = span_hashes(sums, start, start + ANCHOR) >> np.uint64(1)
    most = np.uint64(1 << 63)
    for edge in block.offsets[1:-1]:
        hashes[max(0, edge - ANCHOR + 1) : edge] = most  # these cross into the next document
    around = np.concatenate([np.full(BEFORE, most), hashes, np.full(BEFORE, most)])
    lowest = _sliding(_sliding(around, BEFORE + 1, np.minimum), BEFORE + 1, np.maximum)
    at = np.flatnonzero((hashes == lowest) & (hashes < most))
    row = np.searchsorted(block.offsets, at, "right") - 1
    first, last = block.offsets[row], block.offsets[row + 1]
    before = np.minimum(at - first, BEFORE)
    around = span_hashes(sums, at - before, np.minimum(last, at + LENGTH)) + before.astype(np.uint64)
    return row, at - first, np.minimum(last - at, LENGTH), hashes[at].view(np.int64), around.view(np.int64)


def anchor_rows(docs: DataFrame) -> DataFrame:
    """All anchors of all texts: anchor, around, id, at, after."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for block in blocks(batch.column(1)):
            row, *rest = anchors(block)
            parts.append((row + block.first, *rest))
        row, at, after, anchor, around = (np.concatenate(x) for x in zip(*parts))
        columns = [pa.array(anchor), pa.array(around), batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(after.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "around", "id", "at", "after"])

    return map_texts(docs, find, f"anchor long, around long, id {docs.schema['id'].dataType.simpleString()}, at int, after int")


def repeated_anchors(rows: DataFrame) -> DataFrame:
    """One row per document with repeated anchors: `spans` known to be repeats, and the anchors still `open`."""
    alike = Window.partitionBy("anchor", "around").orderBy("id", "at")
    all_around = Window.partitionBy("anchor")
    rows = rows.repartition("anchor").withColumn("place", F.row_number().over(alike))
    rows = rows.withColumn("differ", F.min("around").over(all_around) != F.max("around").over(all_around)).where("place > 1 or differ")
    start, stop = F.greatest(F.col("at") - BEFORE, F.lit(0)), F.col("at") + F.col("after")
    copy = (F.col("place") > 1) & (stop - start >= LENGTH)
    return rows.groupBy("id").agg(
        F.collect_list(F.when(copy, F.struct(start.alias("start"), stop.alias("stop")))).alias("spans"),
        F.collect_list(F.when(F.col("place") == 1, F.struct("anchor", "at"))).alias("open"),
    )


def surroundings(texts: DataFrame) -> DataFrame:
    """Bytes before each open anchor, nearest first, and from it on: anchor, id, at, before, after."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, ats, before, after, anchor = [], [], [], [], []
        for row, (text, asked) in enumerate(zip(batch.column(1), batch.column(2))):
            text = text.as_buffer().to_pybytes()
            for anchor_hash, at in zip(asked.values.field("anchor").to_pylist(), asked.values.field("at").to_pylist()):
                owner.append(row), ats.append(at), anchor.append(anchor_hash)
                before.append(text[max(0, at - BEFORE) : at][::-1])
                after.append(text[at : at + LENGTH])
        columns = [pa.array(anchor, pa.int64()), batch.column(0).take(pa.array(owner, pa.int64())), pa.array(ats, pa.int32()), pa.array(before, pa.binary()), pa.array(after, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "id", "at", "before", "after"])

    return map_texts(texts, cut, f"anchor long, id {texts.schema['id'].dataType.simpleString()}, at int, before binary, after binary")


def _matrix(values: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of equal width, and their lengths."""
    strings = values.to_pylist()
    whole = b"".join(x.ljust(width, b"\0") for x in strings)
    return np.frombuffer(whole, np.uint8).reshape(-1, width), np.fromiter(map(len, strings), np.int64, len(strings))


def _in_order(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common bytes of each string with the one before it in the order."""
    differ = strings[order[1:]] != strings[order[:-1]]
    return np.append(0, np.where(differ.any(1), differ.argmax(1), strings.shape[1]))


def repeats(before: np.ndarray, n_before: np.ndarray, after: np.ndarray, n_after: np.ndarray) -> np.ndarray:
    """For anchors in corpus order: does the string that starts s bytes before the anchor stand at an earlier one too?"""
    m = len(before)
    parts = [after[:, i : i + UNIT] for i in range(0, after.shape[1], UNIT)] + [before[:, i : i + UNIT] for i in range(0, before.shape[1], UNIT)]
    units = np.ascontiguousarray(np.stack(parts, 1)).view(f"S{UNIT}").ravel()
    _, names = np.unique(units, return_inverse=True)
    order = np.array(suffix_array(names.tolist()))
    ahead, back = order[order % len(parts) == 0] // len(parts), order[order % len(parts) == after.shape[1] // UNIT] // len(parts)
    common_ahead, common_back = _in_order(after, ahead), _in_order(before, back)
    found, kind_ahead, kind_back = np.zeros((m, BEFORE + 1), bool), np.zeros(m, np.int64), np.zeros(m, np.int64)
    for s in range(BEFORE + 1):
        kind_ahead[ahead] = np.cumsum(common_ahead < LENGTH - s)
        kind_back[back] = np.cumsum(common_back < s)
        inside = np.flatnonzero((n_before >= s) & (n_after >= LENGTH - s))
        kind = kind_ahead[inside] * (m + 1) + kind_back[inside]
        sorted_kinds = np.argsort(kind, kind="stable")
        same = kind[sorted_kinds[1:]] == kind[sorted_kinds[:-1]]
        found[inside[sorted_kinds[1:][same]], s] = True
    return found


def large_groups(rows: DataFrame, group: str) -> DataFrame:
    """Groups of more rows than are ordered together."""
    return saved(rows.groupBy(F.col(group).alias("group")).count().where(F.col("count") > ORDERED).select("group"))


def bounded_groups(around: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surroundings in groups that can be ordered, and spans of repeats found on the way: id, start, stop.

    `large` lists anchors with too many surroundings. A group decides the strings that start `low` to `high` bytes
    before the anchor. All of them hold the `low` bytes before it and LENGTH - high bytes from it on, so equal
    strings stay in one group.
    """
    rows = around.select(F.col("anchor").alias("group"), F.lit(0).alias("low"), F.lit(BEFORE).alias("high"), *around.columns)
    small, spans = [], around.select("id", F.col("at").alias("start"), F.col("at").alias("stop")).limit(0)
    while not large.isEmpty():
        listed = small_or_shuffled(large, BROADCAST_IDS)
        small.append(rows.join(listed, "group", "left_anti"))
        rows = rows.join(listed, "group", "left_semi")
        if len(small) > 1:
            equal = rows.where("low = high")
            first = small_or_shuffled(equal.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first")), BROADCAST_IDS)
            later = equal.join(first, "group").where(F.struct("id", "at") != F.col("first"))
            spans = spans.union(later.select("id", F.col("at") - F.col("low"), F.col("at") - F.col("low") + LENGTH))
        middle = F.expr("(low + high) div 2").cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
        rows = rows.where("low < high").withColumn("half", F.explode(halves)).select("half.*", *around.columns)
        rows = rows.where((F.length("before") >= F.col("low")) & (F.length("after") >= LENGTH - F.col("high")))
        shared = F.substring("before", F.lit(1), F.col("low")), F.substring("after", F.lit(1), LENGTH - F.col("high"))
        rows = stored(rows.select(F.xxhash64("anchor", "low", *shared).alias("group"), "*"))
        large = large_groups(rows, "group")
    for part in small:
        rows = rows.union(part)
    return rows, spans


def repeated_spans(around: DataFrame) -> DataFrame:
    """Spans of repeated strings around open anchors in groups that can be ordered: id, start, stop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", ORDERED):
            group = table.column("group").to_numpy()
            like_last = np.append(False, group[1:] == group[:-1])
            table = table.filter(pa.array(like_last | np.append(like_last[1:], False)))
            low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
            for least, most in set(zip(low.tolist(), high.tolist())):
                rows = table.filter(pa.array((low == least) & (high == most)))
                found = repeats(*_matrix(rows.column("before"), BEFORE), *_matrix(rows.column("after"), -(-LENGTH // UNIT) * UNIT))
                found[:, :least], found[:, most + 1 :] = False, False
                edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                owner, nearest = np.nonzero(edge == 1)
                farthest = np.nonzero(edge == -1)[1] - 1
                at = rows.column("at").to_numpy()[owner]
                spans = [pa.array((at - farthest).astype(np.int32)), pa.array((at - nearest + LENGTH).astype(np.int32))]
                yield from pa.Table.from_arrays([rows.column("id").take(pa.array(owner)), *spans], ["id", "start", "stop"]).combine_chunks().to_batches()

    kind = around.schema["id"].dataType.simpleString()
    return around.repartition("group").sortWithinPartitions("group", "id", "at").mapInArrow(run, f"id {kind}, start int, stop int")


def without_spans(texts: DataFrame) -> DataFrame:
    """Cut spans out of texts: id, n_bytes, removed (merged spans), kept (bytes)."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            covered = np.zeros(len(data) + 1, np.int32)
            np.add.at(covered, spans.values.field("start").to_numpy(), 1)
            np.add.at(covered, spans.values.field("stop").to_numpy(), -1)
            gone = np.cumsum(covered[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.pad(gone, 1).astype(np.int8)))
            sizes.append(len(data)), kept.append(data[~gone].tobytes())
            removed.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_texts(texts, cut, f"id {kind}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without their repeated passages: id, n_bytes, removed (byte spans), kept (the remaining bytes)."""
    read = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    known = stored(repeated_anchors(anchor_rows(read.where("id is not null"))))
    asked = known.where("size(open) > 0").select("id", "open")
    texts = read.join(small_or_shuffled(asked.select("id"), BROADCAST_IDS), "id", "left_semi")
    large = large_groups(asked.select(F.explode("open.anchor").alias("anchor")), "anchor")
    around, equal = bounded_groups(surroundings(texts.join(asked, "id").select("id", "text", "open")), large)
    new = repeated_spans(around).union(equal)
    old = known.select("id", F.explode("spans").alias("span")).select("id", "span.*")
    spans = stored(old.union(new).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    ids = small_or_shuffled(spans.select("id"), BROADCAST_IDS)
    cut = without_spans(read.join(ids, "id", "left_semi").join(spans, "id").select("id", "text", "spans"))
    whole = read.join(ids, "id", "left_anti")
    none = F.array().cast("array<struct<start:long,stop:long>>")
    whole = whole.select("id", F.octet_length("text").cast("long"), none, F.col("text").cast("binary"))
    return cut.union(whole).withColumnRenamed("id", id)
