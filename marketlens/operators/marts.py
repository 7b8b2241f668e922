"""Monthly reporting marts: funnel, listing, dealer and revenue stream.

Plan shape, chosen for large inputs:

* Each mart unions its stage-tagged facts and aggregates once, instead of joining
  fact to fact, so facts never multiply each other.
* Facts of the listing and dealer marts are aggregated to their join keys *before*
  joining a dimension, so a hot listing arrives at the join as one row per month.
  The funnel has few cells and joins its events first; AQE splits hot keys there.
  Dimension joins are shuffle joins that AQE may turn into broadcasts when the
  measured side is small.
* Month calendars are expanded with ``explode(sequence(...))`` over scalar
  subqueries of the calendar bounds, so no cross or range join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    exact_money_sum,
    month_key,
    photo_bucket,
    price_position_bucket,
    safe_ratio,
)

FUNNEL_KEYS = ("month_key", "geo", "device", "user_type", "seller_type", "dealer_tier")
UNKNOWN_TIER = "unknown"


def _stage(df: DataFrame, date_col: str, keys: list[str], **measures: Column) -> DataFrame:
    """Project a fact to (month_key, keys..., measures...) for a stage-tagged union."""
    return df.select(
        month_key(date_col).alias("month_key"),
        *keys,
        *[expr.alias(name) for name, expr in measures.items()],
    )


def _one(name: str, stage: str) -> Column:
    return F.lit(1 if name == stage else 0).cast("long")


def _stage_counts(stage: str) -> dict[str, Column]:
    return {m: _one(m, stage) for m in ("searches", "contacts", "sales")}


def funnel_events(fact_search: DataFrame, fact_contact: DataFrame, fact_sale: DataFrame) -> DataFrame:
    """Search, contact and sale rows, tagged by stage, with month, user and listing."""
    keys = ["user_id", "listing_id"]
    return (
        _stage(fact_search, "search_date", keys, **_stage_counts("searches"))
        .unionByName(_stage(fact_contact, "contact_date", keys, **_stage_counts("contacts")))
        .unionByName(_stage(fact_sale, "sale_date", keys, **_stage_counts("sales")))
    )


def _sum_stages(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("searches").alias("searches"),
        F.sum("contacts").alias("contacts"),
        F.sum("sales").alias("sales"),
    )


def listing_segments(dim_listing: DataFrame, dim_dealer: DataFrame) -> DataFrame:
    """Per listing row: seller type and the tier of its dealer ('unknown' when absent)."""
    dealers = dim_dealer.select("dealer_id", "dealer_tier")
    return (
        dim_listing.select("listing_id", "seller_type", "dealer_id")
        .join(dealers, "dealer_id", "left")
        .select("listing_id", "seller_type", "dealer_tier")
    )


def agg_funnel_month(
    fact_search: DataFrame,
    fact_contact: DataFrame,
    fact_sale: DataFrame,
    dim_user: DataFrame,
    dim_listing: DataFrame,
    dim_dealer: DataFrame,
    *,
    keep_unanchored: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Monthly Search -> Contact -> Sale funnel by geo, device, user type, seller type and tier.

    Segments come from the dimensions (a user row repeated k times counts an event
    k times). A cell exists only when it has a search; contacts and sales count
    only in cells whose six keys are all non-NULL, so a NULL-keyed cell keeps its
    searches and shows 0 later stages. Each stage counts in its own month, so
    rates may exceed 1. ``keep_unanchored`` keeps cells without searches and
    ``null_safe`` keeps later stages in NULL-keyed cells.
    """
    # Events are joined row by row and counted once, by cell. There are few cells, so no task has to hold many groups;
    # events of one listing and segment in a month are too few to be worth merging first. Adaptive execution splits a
    # user or listing with very many events. Users and listings are hashed, not sorted: a task keeps its share of them in
    # memory and lets the events, which are many more, pass.
    users = dim_user.select("user_id", "geo", "device", "user_type").hint("shuffle_hash")
    with_user = funnel_events(fact_search, fact_contact, fact_sale).join(users, "user_id", "left")
    with_listing = with_user.join(
        listing_segments(dim_listing, dim_dealer).hint("shuffle_hash"), "listing_id", "left"
    ).withColumn("dealer_tier", F.coalesce("dealer_tier", F.lit(UNKNOWN_TIER)))
    cells = _sum_stages(with_listing, list(FUNNEL_KEYS))

    keys_filled = F.lit(True)
    if not null_safe:
        for k in FUNNEL_KEYS:
            keys_filled = keys_filled & F.col(k).isNotNull()
    contacts = F.when(keys_filled, F.col("contacts")).otherwise(F.lit(0).cast("long"))
    sales = F.when(keys_filled, F.col("sales")).otherwise(F.lit(0).cast("long"))
    if not keep_unanchored:
        cells = cells.where(F.col("searches") > 0)
    return cells.select(
        *FUNNEL_KEYS,
        F.col("searches"),
        contacts.alias("contacts"),
        sales.alias("sales"),
    ).select(
        *FUNNEL_KEYS,
        "searches",
        "contacts",
        "sales",
        safe_ratio("contacts", "searches").alias("search_to_contact_rate"),
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
        safe_ratio("sales", "searches").alias("search_to_sale_rate"),
    )


def agg_listing_month(
    fact_search: DataFrame,
    fact_contact: DataFrame,
    fact_sale: DataFrame,
    fact_revenue: DataFrame,
    dim_listing: DataFrame,
) -> DataFrame:
    """Monthly performance of each searched listing.

    Cells are (month, searched listing id) with at least one search. Contacts,
    sales and revenue join a cell only on a non-NULL month and listing id. Each
    cell yields one row per dimension row with that id, or one row with NULL
    listing id and attributes when the id is unknown. Revenue per listing is the
    cell's revenue.
    """
    zero = F.lit(0).cast("long")
    no_money = F.lit(None).cast("double")
    keys = ["listing_id"]
    events = (
        _stage(fact_search, "search_date", keys, searches=F.lit(1).cast("long"),
               contacts=zero, sales=zero, amount_eur=no_money)
        .unionByName(_stage(fact_contact, "contact_date", keys, searches=zero,
                            contacts=F.lit(1).cast("long"), sales=zero, amount_eur=no_money))
        .unionByName(_stage(fact_sale, "sale_date", keys, searches=zero, contacts=zero,
                            sales=F.lit(1).cast("long"), amount_eur=no_money))
        .unionByName(_stage(fact_revenue, "revenue_date", keys, searches=zero, contacts=zero,
                            sales=zero, amount_eur=F.col("amount_eur")))
    )
    cells = (
        events.groupBy("month_key", "listing_id")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum("contacts").alias("contacts"),
            F.sum("sales").alias("sales"),
            exact_money_sum("amount_eur").alias("revenue_eur"),
        )
        .where(F.col("searches") > 0)
    )
    joinable = F.col("month_key").isNotNull() & F.col("listing_id").isNotNull()
    cells = cells.select(
        "month_key",
        F.col("listing_id").alias("cell_listing_id"),
        "searches",
        F.when(joinable, F.col("contacts")).otherwise(zero).alias("contacts"),
        F.when(joinable, F.col("sales")).otherwise(zero).alias("sales"),
        F.when(joinable, F.coalesce("revenue_eur", F.lit(0.0))).otherwise(F.lit(0.0)).alias("revenue_eur"),
    )
    listings = dim_listing.select(
        "listing_id", "dealer_id", "seller_type", "make", "vehicle_age_years",
        "is_featured", "photo_count", "price_position_vs_market",
    )
    joined = cells.join(listings, cells["cell_listing_id"] == listings["listing_id"], "left")
    return joined.select(
        "month_key",
        "listing_id",
        "dealer_id",
        "seller_type",
        "make",
        "vehicle_age_years",
        "is_featured",
        photo_bucket("photo_count").alias("photo_bucket"),
        price_position_bucket("price_position_vs_market").alias("price_position_bucket"),
        "searches",
        "contacts",
        "sales",
        "revenue_eur",
        F.col("revenue_eur").alias("revenue_per_listing_eur"),
        safe_ratio("revenue_eur", "contacts").alias("revenue_per_lead_eur"),
        safe_ratio("contacts", "searches").alias("search_to_contact_rate"),
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
    )


def agg_revenue_stream_month(fact_revenue: DataFrame) -> DataFrame:
    """Revenue by month and stream over every charge, refunds included.

    Streams are compared exactly as stored; NULL months (unparseable dates) are kept.
    """
    return (
        fact_revenue.select(month_key("revenue_date").alias("month_key"), "revenue_stream", "amount_eur")
        .groupBy("month_key", "revenue_stream")
        .agg(exact_money_sum("amount_eur").alias("revenue_eur"))
    )


def calendar_span(dim_date_month: DataFrame) -> tuple[Column, Column]:
    """First and last month start of the calendar, from one scalar subquery.

    Every use plans the same subquery, so Spark evaluates it once per query.
    """
    span = dim_date_month.select(
        F.struct(F.min("month_start_date").alias("first"), F.max("month_start_date").alias("last"))
    ).scalar()
    return span.getField("first"), span.getField("last")


def calendar_months(dim_date_month: DataFrame) -> Column:
    """Array of every month start of the calendar."""
    first, last = calendar_span(dim_date_month)
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def active_listings_month(dim_listing: DataFrame, dim_date_month: DataFrame) -> DataFrame:
    """Dealer listings live in each calendar month, per listing dealer id.

    A listing counts in every month from its created month to its delisted month
    (or the calendar's end), clamped to the calendar. Each listing is expanded to
    its own months and partially aggregated in the same task, so a dealer owning
    many listings never concentrates rows in one place.
    """
    first, last = calendar_span(dim_date_month)
    lo = F.greatest(F.trunc("listing_created_date", "month"), first)
    hi = F.least(F.coalesce(F.trunc("listing_delisted_date", "month"), last), last)
    lifetimes = dim_listing.where(
        (F.col("seller_type") == "dealer")
        & F.col("dealer_id").isNotNull()
        & F.col("listing_created_date").isNotNull()
    ).select("dealer_id", lo.alias("lo"), hi.alias("hi"))
    months = lifetimes.select(
        "dealer_id",
        F.explode(
            F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
        ).alias("month_start"),
    )
    return (
        months.groupBy(month_key("month_start").alias("month_key"), "dealer_id")
        .agg(F.count(F.lit(1)).alias("active_listings"))
    )


def dealer_searches_month(fact_search: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Searches credited to the dealer of the viewed listing, per month.

    Searches are first counted per (month, listing) so the hot listing reaches the
    join as one row per month.
    """
    per_listing = fact_search.groupBy(
        month_key("search_date").alias("month_key"), "listing_id"
    ).agg(F.count(F.lit(1)).alias("searches"))
    owners = dim_listing.where(F.col("dealer_id").isNotNull()).select("listing_id", "dealer_id")
    return (
        per_listing.join(owners, "listing_id")
        .groupBy("month_key", "dealer_id")
        .agg(F.sum("searches").alias("searches"))
    )


def dealer_month_grid(dim_dealer: DataFrame, dim_date_month: DataFrame) -> DataFrame:
    """Every dealer row in every calendar month, so idle dealers still get rows.

    The months are generated on each dealer row from the calendar bounds (a
    scalar subquery), which plans as a projection rather than a cross join.
    """
    return dim_dealer.select(
        "dealer_id", "dealer_tier", "dealer_geo", "is_subscribed",
        F.explode(calendar_months(dim_date_month)).alias("month_start"),
    ).withColumn("month_key", month_key("month_start"))


def agg_dealer_month(
    dim_dealer: DataFrame,
    dim_listing: DataFrame,
    dim_date_month: DataFrame,
    fact_search: DataFrame,
    fact_contact: DataFrame,
    fact_sale: DataFrame,
    fact_revenue: DataFrame,
) -> DataFrame:
    """Every dealer in every calendar month, idle dealers included as zeros.

    Contacts, sales and revenue follow the fact's own dealer id; searches follow
    the viewed listing's dealer. All measures are unioned and aggregated once per
    (month, dealer), then left-joined to the dealer x month grid, which is
    generated per dealer row rather than by a cross join.
    """
    zero = F.lit(0).cast("long")
    no_money = F.lit(None).cast("double")

    def measures(df: DataFrame, month: Column, **cols: Column) -> DataFrame:
        """Project one source to (month_key, dealer_id) plus every measure, 0 where absent."""
        base = {"active_listings": zero, "searches": zero, "contacts": zero,
                "sales": zero, "amount_eur": no_money}
        base.update(cols)
        return df.select(month.alias("month_key"), "dealer_id", *[c.alias(n) for n, c in base.items()])

    one = F.lit(1).cast("long")
    active = active_listings_month(dim_listing, dim_date_month)
    searched = dealer_searches_month(fact_search, dim_listing)
    parts = (
        measures(active, F.col("month_key"), active_listings=F.col("active_listings"))
        .unionByName(measures(searched, F.col("month_key"), searches=F.col("searches")))
        .unionByName(measures(fact_contact, month_key("contact_date"), contacts=one))
        .unionByName(measures(fact_sale, month_key("sale_date"), sales=one))
        .unionByName(measures(fact_revenue, month_key("revenue_date"), amount_eur=F.col("amount_eur")))
    )
    totals = (
        parts.where(F.col("month_key").isNotNull() & F.col("dealer_id").isNotNull())
        .groupBy("month_key", "dealer_id")
        .agg(
            F.sum("active_listings").alias("active_listings"),
            F.sum("searches").alias("searches"),
            F.sum("contacts").alias("contacts"),
            F.sum("sales").alias("sales"),
            exact_money_sum("amount_eur").alias("revenue_eur"),
        )
    )
    grid = dealer_month_grid(dim_dealer, dim_date_month)
    joined = grid.join(totals, ["month_key", "dealer_id"], "left")
    filled = joined.select(
        "month_key", "dealer_id", "dealer_tier", "dealer_geo", "is_subscribed",
        *[F.coalesce(c, zero).alias(c) for c in ("active_listings", "searches", "contacts", "sales")],
        F.coalesce("revenue_eur", F.lit(0.0)).alias("revenue_eur"),
    )
    return filled.select(
        "month_key", "dealer_id", "dealer_tier", "dealer_geo", "is_subscribed",
        "active_listings", "contacts", "sales", "revenue_eur",
        safe_ratio("revenue_eur", "active_listings").alias("revenue_per_listing_eur"),
        safe_ratio("revenue_eur", "contacts").alias("revenue_per_lead_eur"),
        safe_ratio("contacts", "searches").alias("search_to_contact_rate"),
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
    )
