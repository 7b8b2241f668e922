"""Sources and sinks: raw feed schemas, feed readers, CSV ingestion and exports."""

from marketlens.sources.feeds import RawFeeds, read_feed, read_feeds
from marketlens.sources.schemas import FEED_KEYS, FEED_NAMES, RAW_SCHEMAS

__all__ = ["FEED_KEYS", "FEED_NAMES", "RAW_SCHEMAS", "RawFeeds", "read_feed", "read_feeds"]
