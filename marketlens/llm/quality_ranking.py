"""Quality classifier by pairwise ranking (Bradley-Terry).

A document's strength is a weighted sum of its features. In a pair of a good and a bad document, the
good one wins with the logistic of the difference of their strengths; the weights minimise the
logistic loss over many such pairs. The threshold is the quantile of strengths that matches the share of
bad documents, and scores are scaled so that it falls on a fixed value.

Every labelled document is learned from, whatever their number. They are dealt into groups that hold both classes, and
in its group each one meets a few of the other class. The figures of all documents are stored once, for learning and
scoring. Null texts count as empty. Every input row yields one row. If either label is missing, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.figures import base_figures, per_row
from marketlens.llm.frames import map_texts, stored
from marketlens.llm.words import Block, blocks, words

#: Opponents that each document of the more frequent class meets at least, and pairs that few documents are drawn into.
OPPONENTS, PAIRS = 3, 60_000
#: Documents of the rarer class that a group has about, if there are as many, and of the other class at most, about.
FEW, MANY = 1_000, 20_000
#: Score that the quantile threshold is mapped to.
THRESHOLD = 0.3

_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_MARK = np.isin(np.arange(256), list(b"!?\"'()[]{}/\\@^_~`;:=+"))
_STOP = np.isin(np.arange(256), list(b".,"))
_BREAK = np.isin(np.arange(256), [0x0A])


def features(block: Block) -> np.ndarray:
    """One row of bounded features for each document; shares are on a square-root scale to tell small ones apart."""
    found = words(block, fold=False)
    base = base_figures(block, found)
    echoes = np.bincount(found.row[1:][(found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])], minlength=block.rows)
    n_words, chars = np.maximum(base["n_words"], 1), np.maximum(base["word_chars"], 1)
    lines = per_row(block, _BREAK[block.data]) + 1
    kinds = [per_row(block, kind[block.data]) / chars for kind in (_UPPER, _DIGIT, _MARK, _STOP)]
    shares = [base["n_symbols"] / chars, base["n_dup_lines"] / lines, base["n_repeat_words"] / n_words, echoes / n_words, *kinds]
    length = np.log1p(base["n_words"])
    extent = [length / 10, base["n_words"] < 10, np.minimum(chars / n_words, 20) / 20, np.minimum(n_words / lines, 200) / 200]
    return np.stack([*np.sqrt(np.minimum(shares, 1)), *extent, *np.minimum(shares, 1)], 1)


def as_lists(x: np.ndarray) -> pa.Array:
    return pa.array(list(x), pa.list_(pa.float64()))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1)


def total(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of `work` over all feature rows; each task adds up its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [work(as_matrix(batch.column(0))) for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([as_lists(np.sum(parts, 0)[None])], ["part"])

    return as_matrix(rows.select("x").mapInArrow(run, "part array<double>").toArrow().column(0)).sum(0)


def meet(group: pa.Table, opponents: int) -> pa.Table:
    """Good minus bad features of the pairs in a group. Every document is in a pair, if both classes are there."""
    x, place = as_matrix(group.column("x")), group.column("place").to_numpy()
    order = np.lexsort((*x.T, place))
    x, good = x[order], group.column("good").to_numpy()[order]
    draw = np.random.Generator(np.random.PCG64(1))
    sides = [np.flatnonzero(good), np.flatnonzero(~good)]
    pairs = max(map(len, sides)) if all(map(len, sides)) else 0
    first, second = (np.concatenate([np.resize(draw.permutation(side), pairs) for _ in range(opponents)]) for side in sides)
    return pa.table({"x": as_lists(x[first.astype(int)] - x[second.astype(int)])})


def pairs_of(learned: DataFrame, bad: int, good: int) -> DataFrame:
    """Feature differences of pairs in which every labelled document takes part. Groups stay small however rare a class is."""
    few, many = sorted((bad, good))
    groups = max(1, few // FEW)
    slices = -(-many // (groups * MANY))
    one, every = F.array(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices))), F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))
    dealt = learned.withColumn("place", F.xxhash64("id")).select(
        "x", "good", "place", F.pmod("place", F.lit(groups)).alias("dealt"), F.explode(F.when(F.col("good") == F.lit(good <= bad), every).otherwise(one)).alias("slice"))
    opponents = max(OPPONENTS, -(-PAIRS // many))
    return dealt.groupBy("dealt", "slice").applyInArrow(lambda group: meet(group, opponents), "x array<double>")


class Ranking:
    """Weights of the features, and the map from strengths to scores."""

    def __init__(self, learned: DataFrame):
        counts = {row["good"]: row["count"] for row in learned.groupBy("good").count().collect()}
        self.fitted = len(counts) == 2
        if not self.fitted:
            return
        n = sum(counts.values())
        sums, squares = total(learned, lambda x: np.stack([x.sum(0), (x * x).sum(0)]).ravel()).reshape(2, -1) / n
        scale = np.sqrt(np.maximum(squares - sums * sums, 0)) + 1e-6
        pairs = stored(pairs_of(learned, counts[False], counts[True]))
        size, weights = len(scale), np.zeros(len(scale))

        def lean(x: np.ndarray) -> np.ndarray:
            x = x / scale
            lost = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
            return np.concatenate([[len(x)], x.T @ lost, ((x * (lost * (1 - lost))[:, None]).T @ x).ravel()])

        for _ in range(25):  # Newton steps on the logistic loss
            sums = total(pairs, lean)
            slope = sums[1:size + 1] / sums[0] - 1e-3 * weights
            step = np.linalg.solve(sums[size + 1:].reshape(size, size) / sums[0] + 1e-3 * np.eye(size), slope)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
        self.weights, self.cut = weights / scale, 0.0
        strengths = map_texts(learned.select("x"), lambda batch: pa.RecordBatch.from_arrays([pa.array(self.strengths(batch.column(0)))], ["strength"]), "strength double")
        self.cut = strengths.agg(F.percentile_approx("strength", counts[False] / n, 100_000)).first()[0]

    def strengths(self, x: pa.Array) -> np.ndarray:
        return as_matrix(x) @ self.weights

    def scores(self, x: pa.Array) -> np.ndarray:
        if not self.fitted:
            return np.full(len(x), 0.5)
        return 1 / (1 + np.exp(-np.clip(self.strengths(x) - self.cut, -500, 500)) * (1 - THRESHOLD) / THRESHOLD)


def rank_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Score of every document: id, score, predicted (1 from the threshold on). `labels` has the ids and labels to learn from."""
    kind = docs.schema[id].dataType.simpleString()
    chosen = labels.select(F.col(id).alias("labelled"), (F.col(label).cast("int") > 0).alias("good")).where("labelled is not null and good is not null")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.concatenate([features(block) for block in blocks(batch.column(1))])
        return pa.RecordBatch.from_arrays([batch.column(0), as_lists(x)], ["id", "x"])

    described = stored(map_texts(docs.select(F.col(id).alias("id"), text), describe, f"id {kind}, x array<double>"))
    ranking = Ranking(stored(described.join(chosen, F.col("id") == F.col("labelled")).select("id", "good", "x")))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = ranking.scores(batch.column(1))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], [id, "score", "predicted"])

    return map_texts(described, judge, f"`{id}` {kind}, score double, predicted int")
