"""Corpus queries: each applies one text operator to the tables of a folder and digests its output.

Every function takes (spark, sf_dir), where sf_dir holds documents, labels and benchmark as Parquet.
Learned operators split the documents by a checksum of their ids, so that the same rows are held out
in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import decontaminate
from marketlens.llm.language_id import identify_languages
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.line_dedup import remove_repeated_lines
from marketlens.llm.packing import pack
from marketlens.llm.quality_ranking import rank_quality
from marketlens.llm.quality_rules import quality_rules
from marketlens.llm.secret_scan import find_secrets
from marketlens.llm.similarity_join import similar_documents
from marketlens.llm.suffix_dedup import remove_repeats
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.tokens import tokenizer_path

TOKEN_LIMIT = 512


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def sha256_list(values: Column) -> Column:
    """Lowercase hex digest of comma-joined strings."""
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents that people marked as good and harmless."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def remainder(id: str, divisor: int) -> Column:
    """Checksum of an id's text, by which rows are held out."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base figures, n-gram score and verdict of every document."""
    return quality_rules(table(spark, sf_dir, "documents"), trusted_ids(table(spark, sf_dir, "labels")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of a benchmark item."""
    found = decontaminate(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        sha256_list(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), F.col("near_items").cast("long"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    pieces = pack(table(spark, sf_dir, "documents"), tokenizer_path())
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans."""
    found = find_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.sha2(span_list(F.col("base_spans")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", number("assign"), number("access"), number("hex"), base, span_list(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token count of every document, and how much of it fits the limit."""
    return count_tokens(table(spark, sf_dir, "documents"), tokenizer_path(), TOKEN_LIMIT)


def similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return similar_documents(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    found = identify_languages(docs, docs.where(remainder("doc_id", 3) != 1))
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    labels = table(spark, sf_dir, "labels").where(remainder("doc_id", 5) != 0)
    found = rank_quality(table(spark, sf_dir, "documents"), labels)
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document mentions or carries."""
    found = scan_licenses(table(spark, sf_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    found = remove_repeats(table(spark, sf_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier document holds."""
    found = remove_repeated_lines(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
