"""Quality rules: base rules on words and repetition, then a hashed n-gram log-likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets. One multinomial over the buckets is
counted from trusted documents, one from the whole corpus. A document's score is the mean logarithm
of trusted over corpus probability of its n-grams; documents under a fixed threshold are rejected.
The threshold is deterministic: the same corpus always keeps the same documents.

Null texts count as empty and fail the base rules. Every input row yields one row, repeated ids too.
Without trusted documents the ratio is 0 everywhere, and only the base rules reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.figures import base_figures
from marketlens.llm.frames import all_columns, map_texts, small_or_shuffled
from marketlens.llm.words import Words, blocks, mix, words

BUCKETS = 1 << 16
MIN_SCORE = -0.15
#: N-grams added to a bucket's trusted and expected counts, so that chance doesn't decide about rare ones.
PRIOR = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Ids of trusted documents are broadcast up to this number (8 bytes each) and shuffled beyond it.
BROADCAST_IDS = 4_000_000

_RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, llr double, kept boolean"
)


def ngram_buckets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and every pair of neighbouring words."""
    pairs = np.flatnonzero(found.row[:-1] == found.row[1:])
    joined = mix(found.hash[pairs] * np.uint64(3) + found.hash[pairs + 1])
    buckets = np.concatenate([found.hash, joined]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.concatenate([found.row, found.row[pairs]]), buckets.astype(np.int64)


def bucket_counts(docs: DataFrame, text: str, trusted: str) -> np.ndarray:
    """N-gram counts per bucket over all documents, and over those whose `trusted` column is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen = np.asarray(batch.column(1).fill_null(False).to_pylist(), bool)
            for block in blocks(batch.column(0)):
                row, bucket = ngram_buckets(words(block))
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[chosen[block.first + row]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "raw", "target"])

    counted = docs.select(text, trusted).mapInArrow(count, "bucket long, raw long, target long")
    rows = counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()  # at most BUCKETS rows
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in rows:
        counts[:, bucket] = raw, target
    return counts


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """log(trusted / corpus) of each bucket, drawn to 0 where little was counted; 0 everywhere if nothing is trusted."""
    raw, target = counts
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + PRIOR) / (expected + PRIOR))


def quality_rules(
    docs: DataFrame, trusted_ids: DataFrame, id: str = "doc_id", text: str = "text", min_score: float = MIN_SCORE, carry: bool = False
) -> DataFrame:
    """Figures, score and verdict of every document. `trusted_ids` has one column: ids of trusted documents.

    With `carry`, a struct column `document` holds the input row, so that a filter needs no join.
    """
    ids = trusted_ids.toDF("trusted_id").where("trusted_id is not null").distinct()
    ids = small_or_shuffled(ids.withColumn("is_trusted", F.lit(True)), BROADCAST_IDS)
    marked = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(ids, F.col("id") == F.col("trusted_id"), "left")
    ratio = log_ratio(bucket_counts(marked, "text", "is_trusted"))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        texts = batch.column(1).field(text) if carry else batch.column(1)
        for block in blocks(texts):
            figures = base_figures(block, words(block, fold=False))
            row, bucket = ngram_buckets(words(block))
            n = np.bincount(row, minlength=block.rows)
            score = np.bincount(row, ratio[bucket], block.rows) / np.maximum(n, 1)
            parts.append([*figures.values(), score])
        n_words, chars, symbols, lines, repeats, score = (np.concatenate(x) for x in zip(*parts))
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
        values = [n_words, chars, symbols, lines, repeats, failed, score, ~failed & (score >= min_score)]
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values), *batch.columns[1 : 1 + carry]], names)

    names = [id, *(part.split()[0] for part in _RESULT.split(", "))] + ["document"] * carry
    read = docs.select(F.col(id), F.struct(*all_columns(docs)).alias("document") if carry else F.col(text))
    return map_texts(read, judge, StructType([read.schema[id], *StructType.fromDDL(_RESULT), *read.schema[1 : 1 + carry]]))
