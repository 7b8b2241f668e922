"""Removal of lines that an earlier document holds, kept in levelled runs of line hashes.

A line's key is the line without white space at its ends and with A-Z in lower case. Of the lines with one
key, only those in the document with the smallest id stay; lines with keys of under ten characters always do.

Documents arrive in batches, in the order of their ids. `LineRuns` remembers each key with the first document
that holds it, in sorted runs: every batch is merged against the runs there are, and what none of them holds
becomes a run of its own. When as many runs of one level have come together as `FAN_IN` says, they are merged
into one run of the next level, so that a batch meets few runs however many came before. All runs are cut into
the same buckets by key, so neither merging nor looking up moves a stored key between machines.

Rows that share an id count as one document. Rows without an id stay whole, and their lines are not remembered.
Null texts count as one empty line.
"""

from __future__ import annotations

import string
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import shared_folder

SPACE = " \t\n\x0b\x0c\r"
SHORTEST = 10
#: Two hashes of a key; together they tell all keys apart.
KEY = ["hash", "check"]
FAN_IN = 3
BATCHES = 6


def keyed_lines(docs: DataFrame) -> DataFrame:
    """Document, hash of its text, place and key of every line whose key is long enough."""
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(folded, "\n")).alias("place", "line"))
    key = F.btrim("line", F.lit(SPACE))
    return lines.where(F.char_length(key) >= SHORTEST).select(
        "doc_id", "text_hash", "place", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check"))


class LineRuns:
    """Keys of all lines seen so far, as bucketed tables `<name>_<first batch>_<last batch>` of the catalog.

    A run that was merged into a larger one is no longer read, so a stop at any point leaves the runs whole.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self.spark, self.name = spark, name
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def spans(self) -> list[tuple[int, int]]:
        """First and last batch of every current run, oldest first."""
        names = (table.name for table in self.spark.catalog.listTables(pattern=f"{self.name}_*"))
        found = sorted((int(first), -int(last)) for first, last in (name.split("_")[-2:] for name in names))
        current: list[tuple[int, int]] = []
        for first, last in found:
            if not current or -last > current[-1][1]:
                current.append((first, -last))
        return current

    def run(self, span: tuple[int, int]) -> DataFrame:
        return self.spark.table(f"{self.name}_{span[0]}_{span[1]}")

    def write(self, keys: DataFrame, span: tuple[int, int]) -> None:
        table = f"{self.name}_{span[0]}_{span[1]}"
        path = f"{shared_folder(self.spark)}/{table}-{uuid4().hex}"
        keys.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(table)

    def compact(self) -> None:
        """Merge the newest runs while there are FAN_IN of one size."""
        while len(newest := self.spans()[-FAN_IN:]) == FAN_IN and len({last - first for first, last in newest}) == 1:
            merged = reduce(DataFrame.unionByName, map(self.run, newest)).repartition(self.buckets, *KEY)
            self.write(merged, (newest[0][0], newest[-1][1]))

    def add(self, docs: DataFrame) -> DataFrame:
        """Remember the keys that no earlier batch holds, and return them with their first documents."""
        self.compact()
        spans = self.spans()
        keys = keyed_lines(docs).groupBy(*KEY).agg(F.min("doc_id").alias("owner"))
        for span in spans:
            keys = keys.join(self.run(span), KEY, "left_anti")
        batch = spans[-1][1] + 1 if spans else 0
        self.write(keys, (batch, batch))
        return self.run((batch, batch))

    def owners(self) -> DataFrame:
        """Every key seen so far with the first document that holds it."""
        return reduce(DataFrame.unionByName, map(self.run, self.spans()))


def without_repeats(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Number of lines, number of dropped ones and remaining text of every document.

    A line stays if `owners` names its document for its key. Matching key and document together spreads
    even a line that most documents share over all tasks.
    """
    owned = owners.select(*KEY, F.col("owner").alias("doc_id"))
    dropped = keyed_lines(docs).join(owned, [*KEY, "doc_id"], "left_anti")
    places = F.sort_array(F.collect_set("place"))
    # Runs of false up to each dropped place, then true: marks that stand beside the text's lines.
    gaps = F.transform("places", lambda place, i: F.when(i == 0, place).otherwise(place - F.get("places", i - 1) - 1))
    marks = F.flatten(F.transform(gaps, lambda gap: F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))))
    marked = dropped.groupBy("doc_id", "text_hash").agg(places.alias("places")).select(
        "doc_id", "text_hash", F.size("places").alias("n_dropped"), marks.alias("marks"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    lines = F.split("text", "\n")
    kept = F.zip_with(lines, "marks", lambda line, mark: F.when(F.coalesce(mark, F.lit(False)), None).otherwise(line))
    return texts.join(marked, ["doc_id", "text_hash"], "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document of a table without lines that a document with a smaller id holds."""
    runs = LineRuns(docs.sparkSession, f"lines_{uuid4().hex}")
    cuts = docs.select(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        runs.add(docs.where(above if high is None else above & (F.col("doc_id") <= high)))
    return without_repeats(docs, runs.owners())
