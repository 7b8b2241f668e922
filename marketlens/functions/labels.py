"""Display strings for headline figures.

Counts read as grouped integers ('1,234,567'), rates as one-decimal percentages
('12.3%') and money as whole grouped euros ('€1,234,568', '€-12'). Rounding is
half to even on the exact double value (``format_number``); NULL reads '—'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions._col import as_column

MISSING_LABEL = "—"


def count_label(value: Column | str) -> Column:
    return F.coalesce(F.format_number(as_column(value).cast("double"), 0), F.lit(MISSING_LABEL))


def rate_label(value: Column | str) -> Column:
    pct = F.format_number(as_column(value).cast("double") * 100, 1)
    return F.coalesce(F.concat(F.regexp_replace(pct, ",", ""), F.lit("%")), F.lit(MISSING_LABEL))


def money_label(value: Column | str) -> Column:
    eur = F.format_number(as_column(value).cast("double"), 0)
    return F.coalesce(F.concat(F.lit("€"), eur), F.lit(MISSING_LABEL))
