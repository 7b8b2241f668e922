"""Dashboard questions as Spark queries over the reporting marts.

Every report is ``scope -> filter -> aggregate`` on a mart. Totals always return
exactly one row (zeros for an empty scope); grouped reports leave NULL group keys
out. Rates are ratios of sums, 0 when the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    PHOTO_BUCKETS,
    PRICE_POSITION_BUCKETS,
    count_label,
    exact_money_sum,
    money_label,
    rate_label,
    safe_ratio,
)
from marketlens.operators.scope import (
    ALL,
    DEALER_FILTERS,
    FUNNEL_FILTERS,
    LISTING_FILTERS,
    PRICING_FILTERS,
    Scope,
    apply_scope,
    month_filter,
)

COUNT_MEASURES = ("searches", "contacts", "sales", "active_listings")
MONEY_MEASURES = ("revenue_eur",)
# Ratio metrics: name -> (numerator, denominator).
RATIO_METRICS: dict[str, tuple[str, str]] = {
    "search_to_contact_rate": ("contacts", "searches"),
    "contact_to_sale_rate": ("sales", "contacts"),
    "search_to_sale_rate": ("sales", "searches"),
    "revenue_per_listing_eur": ("revenue_eur", "active_listings"),
    "revenue_per_lead_eur": ("revenue_eur", "contacts"),
}


def _sum(measure: str) -> Column:
    if measure in MONEY_MEASURES:
        return F.coalesce(exact_money_sum(measure), F.lit(0.0)).alias(measure)
    return F.coalesce(F.sum(measure), F.lit(0).cast("long")).alias(measure)


def metric_query(
    mart: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    scope: Scope = ALL,
    allowed: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate sum and ratio metrics on any mart at any grain within a scope.

    Sums are re-aggregated from the mart's base measures and ratios are recomputed
    from those sums, never averaged. A ratio whose base measure the mart lacks is
    rejected (the dealer mart has no searches, so no search-based rate).
    """
    needed: list[str] = []
    for m in metrics:
        parts = RATIO_METRICS.get(m, (m,))
        for p in parts:
            if p not in COUNT_MEASURES + MONEY_MEASURES:
                raise ValueError(f"unknown metric {m!r}")
            if p not in mart.columns:
                raise ValueError(f"metric {m!r} needs {p!r}, which this mart does not have")
            if p not in needed:
                needed.append(p)
    scoped = apply_scope(mart, scope, allowed)
    keyed = scoped.where(_all_not_null(by)) if by else scoped
    sums = (keyed.groupBy(*by) if by else keyed.groupBy()).agg(*[_sum(p) for p in needed])
    out: list[Column] = [F.col(c) for c in by]
    for m in metrics:
        if m in RATIO_METRICS:
            n, d = RATIO_METRICS[m]
            out.append(safe_ratio(n, d).alias(m))
        else:
            out.append(F.col(m))
    result = sums.select(*out)
    return result.orderBy(*by) if by else result


def _all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


# Funnel page ------------------------------------------------------------------

FUNNEL_METRICS = ("searches", "contacts", "sales", "search_to_contact_rate",
                  "contact_to_sale_rate", "search_to_sale_rate")


def funnel_totals(funnel: DataFrame, scope: Scope = ALL) -> DataFrame:
    return metric_query(funnel, [], FUNNEL_METRICS, scope, FUNNEL_FILTERS)


def funnel_trend(funnel: DataFrame, scope: Scope = ALL) -> DataFrame:
    return metric_query(funnel, ["month_key"], ["searches", "contacts", "sales"], scope, FUNNEL_FILTERS)


def funnel_geo_tier(funnel: DataFrame, scope: Scope = ALL) -> DataFrame:
    return metric_query(
        funnel, ["geo", "dealer_tier"],
        ["searches", "contacts", "sales", "search_to_contact_rate", "contact_to_sale_rate"],
        scope, FUNNEL_FILTERS,
    )


# Listing-quality page ---------------------------------------------------------

LISTING_METRICS = ("searches", "contacts", "sales", "revenue_eur", "search_to_contact_rate",
                   "contact_to_sale_rate", "revenue_per_lead_eur")


def listing_totals(listing: DataFrame, scope: Scope = ALL) -> DataFrame:
    return metric_query(listing, [], LISTING_METRICS, scope, LISTING_FILTERS)


def featured_impact(listing: DataFrame, scope: Scope = ALL) -> DataFrame:
    return metric_query(listing, ["is_featured"], LISTING_METRICS, scope, LISTING_FILTERS)


def _in_natural_order(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    position = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    return df.orderBy(position, column)


def photo_effect(listing: DataFrame, scope: Scope = ALL, natural_order: bool = False) -> DataFrame:
    """By photo bucket, ordered as text ('0-4', '10-19', '20+', '5-9') or, with
    ``natural_order``, by photo count ('0-4', '5-9', '10-19', '20+')."""
    out = metric_query(
        listing, ["photo_bucket"], ["searches", "contacts", "search_to_contact_rate"],
        scope, LISTING_FILTERS,
    )
    return _in_natural_order(out, "photo_bucket", PHOTO_BUCKETS) if natural_order else out


def price_effect(listing: DataFrame, scope: Scope = ALL, natural_order: bool = False) -> DataFrame:
    """By price-position bucket, ordered as text or, with ``natural_order``, from
    below market to above market."""
    out = metric_query(
        listing, ["price_position_bucket"], ["contacts", "sales", "contact_to_sale_rate"],
        scope, LISTING_FILTERS,
    )
    return _in_natural_order(out, "price_position_bucket", PRICE_POSITION_BUCKETS) if natural_order else out


def vehicle_age_effect(listing: DataFrame, scope: Scope = ALL) -> DataFrame:
    return metric_query(
        listing, ["vehicle_age_years"],
        ["searches", "contacts", "sales", "search_to_contact_rate", "contact_to_sale_rate"],
        scope, LISTING_FILTERS,
    )


def kpi_labels(totals: DataFrame) -> DataFrame:
    """Display strings for the one-row listing totals."""
    return totals.select(
        count_label("searches").alias("searches_label"),
        count_label("contacts").alias("contacts_label"),
        count_label("sales").alias("sales_label"),
        money_label("revenue_eur").alias("revenue_eur_label"),
        rate_label("search_to_contact_rate").alias("search_to_contact_rate_label"),
        rate_label("contact_to_sale_rate").alias("contact_to_sale_rate_label"),
        money_label("revenue_per_lead_eur").alias("revenue_per_lead_eur_label"),
    )


# Dealer page ------------------------------------------------------------------

def dealer_totals(dealer: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Headline dealer figures; active_listings summed over months are listing-months."""
    return metric_query(
        dealer, [],
        ["active_listings", "contacts", "sales", "revenue_eur", "contact_to_sale_rate",
         "revenue_per_listing_eur"],
        scope, DEALER_FILTERS,
    )


def dealer_tier_summary(dealer: DataFrame, scope: Scope = ALL) -> DataFrame:
    scoped = apply_scope(dealer, scope, DEALER_FILTERS).where(F.col("dealer_tier").isNotNull())
    sums = scoped.groupBy("dealer_tier").agg(
        F.countDistinct("dealer_id").alias("dealers"),
        *[_sum(m) for m in ("active_listings", "contacts", "sales", "revenue_eur")],
    )
    return sums.select(
        "dealer_tier", "dealers", "active_listings", "contacts", "sales", "revenue_eur",
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
        safe_ratio("revenue_eur", "active_listings").alias("revenue_per_listing_eur"),
        safe_ratio("revenue_eur", "contacts").alias("revenue_per_lead_eur"),
    ).orderBy("dealer_tier")


def top_dealers(dealer: DataFrame, scope: Scope = ALL, k: int = 30) -> DataFrame:
    """The k dealers with the most revenue; ties broken by dealer id.

    ``orderBy().limit(k)`` plans a bounded top-k (each task keeps k rows), so the
    ranking window below only ever sees k rows.
    """
    keys = ["dealer_id", "dealer_tier", "is_subscribed"]
    scoped = apply_scope(dealer, scope, DEALER_FILTERS).where(_all_not_null(keys))
    sums = scoped.groupBy(*keys).agg(
        *[_sum(m) for m in ("revenue_eur", "sales", "contacts", "active_listings")]
    )
    top = sums.orderBy(F.desc("revenue_eur"), F.asc("dealer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue_eur"), F.asc("dealer_id")))
    return top.select(
        rank.cast("int").alias("rank"), *keys, "revenue_eur", "sales", "contacts", "active_listings",
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
    ).orderBy("rank")


# Pricing page -----------------------------------------------------------------

def dealer_tier_lookup(df: DataFrame, dealers: DataFrame | None = None) -> DataFrame:
    """Attach each row's dealer tier; without a dealer table every tier is 'unknown'."""
    if dealers is None:
        return df.withColumn("dealer_tier", F.lit("unknown"))
    return df.join(dealers.select("dealer_id", "dealer_tier"), "dealer_id", "left")


def pricing_elasticity(listing: DataFrame, dealers: DataFrame | None, scope: Scope = ALL) -> DataFrame:
    """Contact-to-sale conversion by dealer tier and price bucket (a proxy; no regression).

    Listings without a known dealer and tier are left out. Where there is no dealer table at all, every
    listing's tier is 'unknown'.
    """
    scoped = apply_scope(listing, scope, PRICING_FILTERS)
    measures = ["contacts", "sales", "contact_to_sale_rate"]
    if dealers is None:
        return metric_query(dealer_tier_lookup(scoped), ["dealer_tier", "price_position_bucket"], measures)
    # Aggregate to the dealer before the join so each dealer reaches it once per bucket.
    per_dealer = scoped.where(F.col("dealer_id").isNotNull()).groupBy(
        "dealer_id", "price_position_bucket"
    ).agg(_sum("contacts"), _sum("sales"))
    tiered = per_dealer.join(dealers.select("dealer_id", "dealer_tier"), "dealer_id")
    return metric_query(
        tiered, ["dealer_tier", "price_position_bucket"], measures)


# Revenue page -----------------------------------------------------------------

def revenue_total(streams: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Revenue over the month range; with an empty bound every row counts, NULL months too."""
    return apply_scope(streams, scope, ()).agg(_sum("revenue_eur"))


def pivot_column_names(values: Sequence[str]) -> list[str]:
    """Column names for pivoted text values: blank text reads '(blank)', and values
    that differ only in case (Spark resolves names case-insensitively) get a ' #n'
    suffix, so every column stays addressable."""
    names: list[str] = []
    seen: dict[str, int] = {}
    for v in values:
        name = v if v.strip() else "(blank)"
        n = seen.get(name.lower(), 0)
        seen[name.lower()] = n + 1
        names.append(name if n == 0 else f"{name} #{n + 1}")
    return names


MOST_STREAMS = 1000


def revenue_pivot(streams: DataFrame, scope: Scope = ALL, streams_order: Sequence[str] | None = None) -> DataFrame:
    """Month x stream matrix of revenue, gaps 0.0, in month order.

    NULL months and NULL streams are left out. Columns follow ``streams_order``
    or, by default, the sorted distinct stream values. These are gathered first, as
    ``pivot`` does; more than ``MOST_STREAMS`` raise an error, as a table can't have
    a column for each.
    """
    scoped = apply_scope(streams, scope, ()).where(
        F.col("month_key").isNotNull() & F.col("revenue_stream").isNotNull()
    )
    if streams_order is None:
        found = scoped.select("revenue_stream").distinct().orderBy("revenue_stream").limit(MOST_STREAMS + 1).collect()
        if len(found) > MOST_STREAMS:
            raise ValueError(f"more than {MOST_STREAMS} revenue streams; choose some with streams_order")
        streams_order = [r[0] for r in found]
    names = pivot_column_names(streams_order)
    cells = [
        F.coalesce(exact_money_sum(F.when(F.col("revenue_stream") == v, F.col("revenue_eur"))), F.lit(0.0)).alias(n)
        for v, n in zip(streams_order, names)
    ]
    return scoped.groupBy("month_key").agg(*cells).orderBy("month_key")


def filter_options(df: DataFrame, columns: Sequence[str] = FUNNEL_FILTERS) -> DataFrame:
    """Distinct non-NULL values of each filter column as text, in column then code-point order."""
    order = {c: i for i, c in enumerate(columns)}
    long = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(order[c]).alias("i"), F.lit(c).alias("column_name"),
                         F.col(c).cast("string").alias("value"))
                for c in columns
            ])
        ).alias("o")
    ).select("o.*")
    return (
        long.where(F.col("value").isNotNull())
        .distinct()
        .orderBy("i", "value")
        .select("column_name", "value")
    )


def default_month_range(mart: DataFrame, n: int = 13) -> DataFrame:
    """First and last of the latest n distinct months ('' and '' when there are none)."""
    latest = (
        mart.select("month_key").where(F.col("month_key").isNotNull()).distinct()
        .orderBy(F.desc("month_key")).limit(n)
    )
    return latest.agg(
        F.coalesce(F.min("month_key"), F.lit("")).alias("start_month"),
        F.coalesce(F.max("month_key"), F.lit("")).alias("end_month"),
    )


def kpi_growth_report(kpi_growth: DataFrame, start_month: str = "", end_month: str = "") -> DataFrame:
    """Growth rows in the month range, changes kept from full history."""
    return month_filter(kpi_growth, start_month, end_month).orderBy("kpi_name", "month_key")


def unit_economics_month(dim_date_month: DataFrame, kpis: DataFrame, dealer: DataFrame) -> DataFrame:
    """Revenue per active dealer listing and per lead, for every calendar month."""
    kpi = kpis.where(F.col("kpi_name").isin("revenue_eur", "contacts")).groupBy("month_key").agg(
        F.max(F.when(F.col("kpi_name") == "revenue_eur", F.col("kpi_value"))).alias("revenue_eur"),
        F.max(F.when(F.col("kpi_name") == "contacts", F.col("kpi_value"))).alias("contacts"),
    )
    listings = dealer.groupBy("month_key").agg(F.sum("active_listings").alias("active_listings"))
    joined = (
        dim_date_month.select("month_key")
        .join(kpi, "month_key", "left")
        .join(listings, "month_key", "left")
    )
    filled = joined.select(
        "month_key",
        F.coalesce("revenue_eur", F.lit(0.0)).alias("revenue_eur"),
        F.coalesce("contacts", F.lit(0.0)).alias("contacts"),
        F.coalesce("active_listings", F.lit(0).cast("long")).alias("active_listings"),
    )
    return filled.select(
        "*",
        safe_ratio("revenue_eur", "active_listings").alias("revenue_per_listing_eur"),
        safe_ratio("revenue_eur", "contacts").alias("revenue_per_lead_eur"),
    ).orderBy("month_key")


def unique_on(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key: the smallest attribute tuple, so joins never multiply measures."""
    pick = F.min(F.struct(*attributes)).alias("_a")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(pick).select(key, "_a.*")


def related_metrics(
    mart: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, Sequence[str]]],
    by: Sequence[str],
    metrics: Sequence[str],
    scope: Scope = ALL,
) -> DataFrame:
    """Slice a mart's measures by attributes of related dimensions.

    ``dimensions`` maps a mart join key to (dimension, attributes). The mart is
    first aggregated to its join keys and each dimension reduced to one row per
    key, so every measure is counted once however the dimensions repeat.
    """
    keys = list(dimensions)
    needed = []
    for m in metrics:
        for p in RATIO_METRICS.get(m, (m,)):
            if p not in needed:
                needed.append(p)
    scoped = apply_scope(mart, scope)
    base = scoped.groupBy(*keys).agg(*[_sum(p) for p in needed])
    for key, (dim, attrs) in dimensions.items():
        base = base.join(unique_on(dim, key, attrs), key, "left")
    return metric_query(base, by, metrics)
