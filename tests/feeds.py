"""Small hand-built feeds for edge-case tests (rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.feeds import RawFeeds
from marketlens.sources.schemas import FEED_NAMES, RAW_SCHEMAS


def frame(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[feed]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def feeds(spark: SparkSession, **rows: list[dict]) -> RawFeeds:
    """Raw feeds from row dicts; feeds not given are empty."""
    return RawFeeds.of(**{name: frame(spark, name, rows.get(name, [])) for name in FEED_NAMES})
