"""Report scope: an inclusive month range plus per-column value selections.

Scopes are plain filters on a mart, so Catalyst pushes them into the mart's scan
when the mart is stored (months are compared as 'yyyy-MM' text).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns each report family lets a user select values of.
FUNNEL_FILTERS = ("geo", "device", "user_type", "seller_type", "dealer_tier")
LISTING_FILTERS = ("make", "seller_type", "is_featured", "price_position_bucket", "photo_bucket")
DEALER_FILTERS = ("dealer_tier", "dealer_geo", "is_subscribed")
PRICING_FILTERS = ("price_position_bucket",)


@dataclass(frozen=True)
class Scope:
    """Month range (either bound empty: no month filter) and value selections.

    Selections map a column to the allowed values, compared as text; an empty list
    means no filter, and NULL never matches a list.
    """

    start_month: str = ""
    end_month: str = ""
    selections: Mapping[str, Sequence[object]] = field(default_factory=dict)


ALL = Scope()


def month_filter(df: DataFrame, start_month: str, end_month: str, column: str = "month_key") -> DataFrame:
    """Inclusive text range; no-op when a bound is empty or the column is missing."""
    if not start_month or not end_month or column not in df.columns:
        return df
    return df.where(F.col(column).between(F.lit(start_month), F.lit(end_month)))


def segment_filter(
    df: DataFrame, selections: Mapping[str, Sequence[object]], allowed: Sequence[str] | None = None
) -> DataFrame:
    """AND of IN-lists compared as text; string columns are compared without a cast."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for column, values in selections.items():
        if not values:
            continue
        if allowed is not None and column not in allowed:
            raise ValueError(f"{column!r} is not selectable here; choose from {list(allowed)}")
        c = F.col(column)
        if not isinstance(types[column], T.StringType):
            c = c.cast("string")
        df = df.where(c.isin([str(v) for v in values]))
    return df


def apply_scope(df: DataFrame, scope: Scope, allowed: Sequence[str] | None = None) -> DataFrame:
    return segment_filter(month_filter(df, scope.start_month, scope.end_month), scope.selections, allowed)
