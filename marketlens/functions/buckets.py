"""Listing-quality buckets used by the listing mart and its reports.

NULL photo counts fall into '20+' and NULL price positions into 'above_market';
exactly -0.05 is 'below_market' and exactly 0.05 is 'slightly_above'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions._col import as_column

# Photo-count buckets and price-position buckets, in natural order.
PHOTO_BUCKETS = ("0-4", "5-9", "10-19", "20+")
PRICE_POSITION_BUCKETS = ("below_market", "at_market", "slightly_above", "above_market")


def photo_bucket(photo_count: Column | str) -> Column:
    c = as_column(photo_count)
    return (
        F.when(c < 5, "0-4")
        .when(c < 10, "5-9")
        .when(c < 20, "10-19")
        .otherwise("20+")
    )


def price_position_bucket(price_position: Column | str) -> Column:
    c = as_column(price_position)
    return (
        F.when(c <= -0.05, "below_market")
        .when(c < 0.05, "at_market")
        .when(c < 0.15, "slightly_above")
        .otherwise("above_market")
    )
