"""Benchmark decontamination with a positional inverted index of the training texts.

1. Count how often every benchmark word stands in the corpus.
2. Mark, in every benchmark window, its rarest words; only their corpus postings are stored.
3. Join postings and benchmark positions by word. A posting at `position` of a word that an item has
   at `offset` puts the item's start at `position - offset`; an item whose rare words agree on one
   start is a phrase candidate, and one whose rare words nearly agree is a proximity match.
4. Compare item and document word by word along each candidate start.

A window is ten consecutive item words; a shorter item is one window. Null and wordless texts match
nothing. Rows that repeat an id or have none are judged by their own texts, and so are items. Items with a
null id count as hits but are not listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import hash_filter, map_texts, passes, saved, small_or_shuffled
from marketlens.llm.words import ALNUM, blocks, words

WINDOW = 10
#: Rare words that are looked up for each window.
RARE = 2
#: Words by which the starts of a proximity match may differ.
SLACK = 5
BROADCAST_ROWS = 2_000_000


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _joined(parts: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays(parts)


def item_words(items: DataFrame, item: str, text: str) -> DataFrame:
    """Word hashes of every item that has words: item, words, and phrase, which tells texts of one item apart."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [words(block, ALNUM) for block in blocks(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), _joined([_lists(w.bounds, w.hash.view(np.int64)) for w in found])], ["item", "words"])

    read = items.select(F.col(item).cast("string").alias("item"), text).distinct()
    found = map_texts(read, split, "item string, words array<long>").where("size(words) > 0")
    return found.withColumn("phrase", F.xxhash64("words")).dropDuplicates(["item", "phrase"])


def word_counts(docs: DataFrame, text: str, wanted: np.ndarray) -> DataFrame:
    """Occurrences in the corpus of every word that may be in the filter `wanted`: word, n."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [words(block, ALNUM).hash for block in blocks(batch.column(0))]
        word, n = np.unique(np.concatenate([h[passes(wanted, h)] for h in found]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return map_texts(docs.select(text), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rare_positions(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Item positions whose word is among the rarest of some window: item, phrase, offset, word, needed."""
    placed = items.select("item", "phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    placed = placed.join(counts, "word", "left").fillna(0, "n")
    last = F.greatest(F.lit(0), F.col("length") - WINDOW)
    starts = F.sequence(F.greatest(F.lit(0), F.col("offset") - WINDOW + 1), F.least(F.col("offset"), last))
    by_rarity = Window.partitionBy("item", "phrase", "start").orderBy("n", "offset")
    chosen = placed.withColumn("start", F.explode(starts)).withColumn("rank", F.row_number().over(by_rarity)).where(F.col("rank") <= RARE)
    return chosen.where("n > 0").select("item", "phrase", "offset", "word", F.least(F.lit(RARE), "length").alias("needed")).distinct()


def postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row per document: id, key, n_words, and the words and positions that may be in the filter `wanted`."""

    def store(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, found_words, positions = [], [], []
        for block in blocks(batch.column(1)):
            found = words(block, ALNUM)
            counts.append(np.diff(found.bounds))
            at = np.flatnonzero(passes(wanted, found.hash))
            bounds = np.searchsorted(at, found.bounds)
            found_words.append(_lists(bounds, found.hash[at].view(np.int64)))
            positions.append(_lists(bounds, (at - found.bounds[found.row[at]]).astype(np.int32)))
        columns = [batch.column(0), batch.column(2), pa.array(np.concatenate(counts)), _joined(found_words), _joined(positions)]
        return pa.RecordBatch.from_arrays(columns, ["id", "key", "n_words", "words", "positions"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_texts(docs.select("id", "text", "key"), store, f"id {kind}, key long, n_words long, words array<long>, positions array<int>")


def aligned_items(index: DataFrame, rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phrase candidates (key, item, phrase, start) and proximity matches (key, item)."""
    single = index.select("key", F.explode(F.arrays_zip("words", "positions")).alias("p")).select("key", F.col("p.words").alias("word"), F.col("p.positions").alias("position"))
    placed = single.join(rare, "word").withColumn("start", F.col("position") - F.col("offset"))
    starts = placed.groupBy("key", "item", "phrase", "start").agg(
        F.count_distinct("offset").alias("agreeing"), F.min("needed").alias("needed"), F.min("offset").alias("low"), F.max("offset").alias("high")
    )
    previous = Window.partitionBy("key", "item", "phrase").orderBy("start")
    close = F.col("start") - F.lag("start").over(previous) <= SLACK
    other = ~((F.col("low") == F.lag("low").over(previous)) & (F.col("high") == F.lag("high").over(previous)))
    starts = saved(starts.withColumn("near", F.coalesce(close & other, F.lit(False)) | (F.col("agreeing") >= F.col("needed"))).where("near"))
    return starts.where("agreeing >= needed").select("key", "item", "phrase", "start"), starts.select("key", "item").distinct()


def phrase_hits(docs: DataFrame, candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compare candidates word by word: key, n_hit, items; only documents with a window are returned."""

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_hit, hit_items = [], []
        for block in blocks(batch.column(1)):
            found = words(block, ALNUM)
            for row in range(block.rows):
                own = found.hash[found.bounds[row] : found.bounds[row + 1]].view(np.int64)
                covered, listed = np.zeros(len(own) + 1, np.int64), set()
                for candidate in batch.column(2)[block.first + row].as_py():
                    phrase, start = np.array(candidate["words"]), candidate["start"]
                    length = min(WINDOW, len(phrase))
                    first, last = max(0, -start), min(len(phrase), len(own) - start)
                    if last - first < length:
                        continue
                    equal = np.concatenate([[0], np.cumsum(phrase[first:last] == own[start + first : start + last])])
                    whole = np.flatnonzero(equal[length:] - equal[:-length] == length) + start + first
                    if len(whole):
                        np.add.at(covered, whole, 1)
                        np.add.at(covered, whole + length, -1)
                        listed.add(candidate["item"])
                n_hit.append(int((np.cumsum(covered[:-1]) > 0).sum()))
                hit_items.append(sorted(x for x in listed if x is not None))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_hit, pa.int64()), pa.array(hit_items, pa.list_(pa.string()))], ["key", "n_hit", "items"])

    same = items.withColumnsRenamed({"item": "own", "phrase": "own_phrase"})
    found = candidates.join(same, (F.col("phrase") == F.col("own_phrase")) & F.col("item").eqNullSafe(F.col("own")))
    found = found.groupBy("key").agg(F.collect_list(F.struct("item", "start", "words")).alias("candidates"))
    keys = small_or_shuffled(candidates.select("key").distinct(), BROADCAST_ROWS)
    texts = docs.select("key", "text").join(keys, "key", "left_semi").dropDuplicates(["key"])
    read = texts.join(found, "key").select("key", "text", "candidates")
    return map_texts(read, verify, "key long, n_hit long, items array<string>").where("n_hit > 0")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Benchmark phrases in every document.

    Returns id, n_words, n_hit (words inside a window of an item), items (sorted ids of items with a
    window there) and near_items (items of which only rare words stand nearly in place, or more).
    """
    items = saved(item_words(benchmark, item, item_text))
    counts = word_counts(docs, text, hash_filter(items.select(F.explode("words").alias("word"))))
    rare = saved(rare_positions(items, counts))
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id, text).alias("key"))
    index = saved(postings(read, hash_filter(rare.select("word"))))
    candidates, near = aligned_items(index, rare)
    hits = phrase_hits(read, candidates, items)
    near = near.groupBy("key").agg(F.count("*").alias("near_items"))
    found = index.select("id", "key", "n_words").join(hits, "key", "left").join(near, "key", "left")
    return found.select(
        F.col("id").alias(id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("near_items", F.lit(0)).alias("near_items"),
    )
