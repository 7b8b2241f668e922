"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products of vectors whose components were scaled by 256 and rounded down, so they are whole
numbers; higher ones come first, ties by smaller id. An anchor's positives are its best rows of the same label.
A positive with score p has the window of scores from 0.8 p to p; its negatives are the best rows in there.

Windows of one anchor overlap, yet each row is ranked once. The positives' scores, the windows' upper limits, cut
the scores into disjoint slots. Every task keeps the best few rows of each slot, and these are merged. The
rows up to a positive's own limit are then those of its slot and all lower ones, read from the top.

Rows are dealt evenly over tasks, whatever their label, and the anchors pass by in blocks, so a task holds
`SPAN` rows and one block at a time. Rows with a null id or label, a null vector or a component that is null or not
finite take no part. Shorter vectors count as filled up with zeros, and components beyond 4096 as 4096.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import saved

SCALE, LARGEST = 256, 4096
#: Rows that a task holds at a time, and scores that it computes at a time.
SPAN, CELLS = 200_000, 4_000_000
LOWEST_SHARE = 80
FOUND = "anchor_id long, slot int, vec_id long, score long"


class Vectors:
    """Ids, labels and scaled vectors of a table of rows; for anchors also the limits of their slots."""

    def __init__(self, rows: pa.Table):
        column = rows.column("embedding").combine_chunks()
        lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        data = np.zeros((len(column), int(lengths.max(initial=0))))
        data[np.arange(data.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        whole = np.isfinite(data).all(1)
        self.data = np.floor(np.clip(data[whole], -LARGEST, LARGEST) * SCALE)
        self.ids, self.labels = (rows.column(name).to_numpy()[whole] for name in ("vec_id", "label"))
        self.limits = [limits for limits, w in zip(rows.column("limits").to_pylist(), whole) if w]

    def scores(self, rows: Vectors, part: slice) -> np.ndarray:
        width = min(self.data.shape[1], rows.data.shape[1])
        left, right = self.data[:, :width], rows.data[part, :width]
        largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width
        kind = np.float32 if largest < 1 << 24 else np.float64  # exact for whole numbers of this size
        return left.astype(kind) @ right.astype(kind).T


def best(anchor: np.ndarray, slot: np.ndarray, id: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The first `most` entries of every anchor and slot."""
    order = np.lexsort((id, -score, slot, anchor))
    anchor, slot, id, score = anchor[order], slot[order], id[order], score[order]
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    first = np.arange(len(order)) - start < most
    return anchor[first], slot[first], id[first], score[first]


def compared(anchors: Vectors, rows: Vectors, most: int) -> pa.RecordBatch:
    """The best rows for each anchor: of its own label if it has no limits yet, else of other labels by slot."""
    found = [np.zeros(0, np.int64)] * 4
    slots = max(map(len, (limits or () for limits in anchors.limits)), default=0)
    if slots:
        limits = np.array([limits + [-np.inf] * (slots - len(limits)) for limits in anchors.limits])
        lowest = np.where(limits >= 0, limits, np.inf).min(1) * LOWEST_SHARE
    step = max(1, CELLS // max(1, len(anchors.ids)))
    for start in range(0, len(rows.ids) if len(anchors.ids) else 0, step):
        part = slice(start, start + step)
        scores = anchors.scores(rows, part)
        same = anchors.labels[:, None] == rows.labels[part]
        if slots:
            fits = ~same & (scores <= limits[:, :1]) & (100.0 * scores >= lowest[:, None])
        else:
            fits = same & (anchors.ids[:, None] != rows.ids[part])
            if scores.shape[1] > most:
                kept = np.where(fits, scores, -np.inf)
                fits &= scores >= np.partition(kept, -most, 1)[:, [-most]]
        at, row = np.nonzero(fits)
        score = scores[at, row]
        slot = (limits[at] >= score[:, None]).sum(1) if slots else np.zeros(len(at), np.int64)
        new = at, slot, rows.ids[part][row], score.astype(np.int64)
        found = best(*map(np.concatenate, zip(found, new)), most)
    at, slot, id, score = found
    return pa.record_batch([anchors.ids[at], slot.astype(np.int32), id, score], ["anchor_id", "slot", "vec_id", "score"])


def best_rows(rows: DataFrame, anchors: DataFrame, spans: int, most: int) -> DataFrame:
    """Compare all anchors with all rows; the best rows of every anchor and slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span, waiting, held = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for value in pc.unique(table.column("span")).to_pylist():
                if value != span:
                    span, waiting, held = value, [], None
                own = table.filter(pc.equal(table.column("span"), value))
                is_anchor = own.column("is_anchor")
                if (plain := own.filter(pc.invert(is_anchor))).num_rows:
                    waiting.append(plain)
                if waiting and (block := own.filter(is_anchor)).num_rows:
                    held = held or Vectors(pa.concat_tables(waiting))
                    yield compared(Vectors(block), held, most)

    span = F.pmod(F.xxhash64("vec_id"), F.lit(spans))
    dealt = rows.select(span.alias("span"), F.lit(False).alias("is_anchor"), "vec_id", "label", "embedding",
                        F.lit(None).cast("array<double>").alias("limits"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spans - 1).cast("long"))).alias("span"),
                            F.lit(True).alias("is_anchor"), "vec_id", "label", "embedding", "limits")
    together = dealt.unionByName(visits).repartition(spans, "span").sortWithinPartitions("span", "is_anchor")
    found = together.mapInArrow(run, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor and positive, the best rows of another label in the positive's window, ranked from 1.

    `rows` has vec_id, label and embedding; `is_anchor` is a condition on vec_id. Windows without a row give none.
    """
    usable = rows.select("vec_id", "label", "embedding").dropna()
    spans = max(-(-usable.count() // SPAN), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    anchors = usable.where(is_anchor)
    unlimited = anchors.withColumn("limits", F.lit(None).cast("array<double>"))
    slot = F.dense_rank().over(Window.partitionBy("anchor_id").orderBy(F.desc("score")))
    found = saved(best_rows(usable, unlimited, spans, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), slot.alias("slot")))
    limits = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set(F.col("positive_score").cast("double")), asc=False).alias("limits"))
    others = best_rows(usable, anchors.join(limits, "vec_id"), spans, negatives)
    entry = F.struct("slot", (-F.col("score")).alias("below"), "vec_id")
    ranked = others.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    from_slot = F.slice(F.filter("entries", lambda e: e["slot"] >= F.col("slot")), 1, negatives)
    inside = F.filter(from_slot, lambda e: -100 * e["below"] >= LOWEST_SHARE * F.col("positive_score"))
    return found.join(ranked, "anchor_id").select("*", F.posexplode(inside).alias("place", "entry")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("entry.vec_id").alias("negative_id"),
        "positive_score", (-F.col("entry.below")).alias("negative_score"))
