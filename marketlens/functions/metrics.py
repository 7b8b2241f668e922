"""Ratio, growth and money-sum expressions used by every mart and report.

Every ratio is a ratio of sums, never an average of ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions._col import as_column

# Money is summed exactly in units of 1/10000 EUR (amounts are whole cents), so a
# total never depends on how the rows were partitioned or ordered.
MONEY_SCALE = 10000


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as DOUBLE; 0.0 when the denominator is 0 or NULL."""
    n, d = as_column(numerator), as_column(denominator)
    return F.when(d != 0, n.cast("double") / d).otherwise(F.lit(0.0))


def pct_change(value: Column | str, prior: Column | str) -> Column:
    """(value - prior) / prior as a fraction; NULL when prior is NULL or 0."""
    v, p = as_column(value), as_column(prior)
    return F.when(p != 0, (v - p) / p)


def money_units(amount: Column | str) -> Column:
    """An EUR amount in whole units of 1/10000 EUR, for exact sums and comparisons."""
    return F.round(as_column(amount) * MONEY_SCALE).try_cast("decimal(28,0)")


def exact_money_sum(amount: Column | str) -> Column:
    """Exact, order-independent sum of EUR amounts, returned as DOUBLE.

    NULL amounts are ignored, and so are non-finite ones (NaN, infinity), which
    have no exact value; the sum is NULL only when no amount is usable.
    """
    return F.sum(money_units(amount)).cast("double") / F.lit(float(MONEY_SCALE))
