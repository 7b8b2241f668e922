"""From raw documents to packed training sequences, one written stage after another.

Each stage takes (spark, docs, sf_dir) and returns what the next one reads; all but the last return the
columns of `documents` and, last, a row number. A stage works on everything that the one before kept.

The first stage numbers the rows, in `row_key` or, where documents have such a column, under a longer name. Once
written, these numbers stay, so later stages can drop single rows even where ids repeat or are missing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import decontaminate
from marketlens.llm.frames import all_columns, shared_folder
from marketlens.llm.packing import pack
from marketlens.llm.quality_rules import quality_rules
from marketlens.llm.queries import table, trusted_ids
from marketlens.llm.secret_scan import find_secrets, redacted
from marketlens.llm.similarity_join import similar_documents
from marketlens.llm.tokens import tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and read like trusted ones, and number them."""
    judged = quality_rules(docs, trusted_ids(table(spark, sf_dir, "labels")), carry=True)
    key, taken = "row_key", {name.lower() for name in docs.columns}
    while key in taken:
        key += "_"
    return judged.where("kept").select("document.*", F.monotonically_increasing_id().alias(key))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies, in order of ids; rows without one come last."""
    key = docs.columns[-1]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    groups = similar_documents(docs.select(place.alias("place"), "text"), "place")
    copies = groups.where("place != component_id").select(f"place.{key}")
    return docs.join(copies, key, "left_anti").select(all_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    key = docs.columns[-1]
    hit = decontaminate(docs, table(spark, sf_dir, "benchmark"), key).where("n_hit > 0").select(key)
    return docs.join(hit, key, "left_anti").select(all_columns(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; no document goes."""
    masked = find_secrets(docs.select(F.struct(*all_columns(docs)).alias("document"), "text"))
    masked = masked.withColumn("text", redacted(F.col("text"), F.col("spans")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written to the shared folder."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
