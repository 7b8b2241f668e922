"""Reading the seven raw feeds of one load into DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.csv_options import CSV_READ_OPTIONS
from marketlens.sources.schemas import FEED_NAMES, RAW_SCHEMAS

# Default file stem of each feed in a folder of Parquet tables.
PARQUET_FILE_STEMS: dict[str, str] = {
    "users": "users",
    "dealers": "dealers",
    "listings": "listings",
    "searches": "searches",
    "contacts": "contacts",
    "sales": "car_sales",
    "revenue": "revenue",
}


class RawFeeds:
    """The seven raw feeds of one load, as untyped (text-date) DataFrames.

    Feeds are read on first use, so a job that needs two feeds never lists or
    analyses the other five.
    """

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]):
        missing = set(FEED_NAMES) - set(loaders)
        if missing:
            raise ValueError(f"missing feeds: {sorted(missing)}")
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **frames: DataFrame) -> "RawFeeds":
        """Wrap already-built DataFrames, one per feed name."""
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    users = property(lambda self: self._get("users"))
    dealers = property(lambda self: self._get("dealers"))
    listings = property(lambda self: self._get("listings"))
    searches = property(lambda self: self._get("searches"))
    contacts = property(lambda self: self._get("contacts"))
    sales = property(lambda self: self._get("sales"))
    revenue = property(lambda self: self._get("revenue"))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in FEED_NAMES}


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed with its declared schema (no inference)."""
    reader = spark.read.schema(RAW_SCHEMAS[feed])
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def read_feeds(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    file_stems: Mapping[str, str] | None = None,
) -> RawFeeds:
    """Read ``<folder>/<stem>.<fmt>`` for each of the seven feeds."""
    stems = dict(PARQUET_FILE_STEMS if fmt == "parquet" else {n: n for n in FEED_NAMES})
    stems.update(file_stems or {})
    base = folder.rstrip("/")
    return RawFeeds({
        name: (lambda name=name: read_feed(spark, f"{base}/{stems[name]}.{fmt}", name, fmt))
        for name in FEED_NAMES
    })


def is_date_like(name: str) -> bool:
    """Column names that hold dates or times: date, timestamp, *_date, *_dt, *_timestamp, *_ts."""
    n = name.lower()
    return n in ("date", "timestamp") or n.endswith(("_date", "_dt", "_timestamp", "_ts"))


def dates_to_strings(df: DataFrame) -> DataFrame:
    """Cast every date-like column to text, so a raw table keeps dates as the feed's text.

    Only needed for feeds read with inferred types; the declared feed schemas
    already read dates as text.
    """
    cols = {c: df[c].cast("string") for c in df.columns if is_date_like(c)}
    return df.withColumns(cols) if cols else df
