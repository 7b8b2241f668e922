"""Column expressions shared by the operators: date parsing, ratios, buckets, labels."""

from marketlens.functions.buckets import (
    PHOTO_BUCKETS,
    PRICE_POSITION_BUCKETS,
    photo_bucket,
    price_position_bucket,
)
from marketlens.functions.dates import (
    date_key,
    month_key,
    month_start_of_key,
    parse_date,
    parse_utc_timestamp,
)
from marketlens.functions.labels import count_label, money_label, rate_label
from marketlens.functions.metrics import exact_money_sum, pct_change, safe_ratio

__all__ = [
    "PHOTO_BUCKETS",
    "PRICE_POSITION_BUCKETS",
    "count_label",
    "date_key",
    "exact_money_sum",
    "money_label",
    "month_key",
    "month_start_of_key",
    "parse_date",
    "parse_utc_timestamp",
    "pct_change",
    "photo_bucket",
    "price_position_bucket",
    "rate_label",
    "safe_ratio",
]
