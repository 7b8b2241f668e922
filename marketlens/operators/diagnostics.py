"""Diagnostics over the marts and KPI tables: trends, alerts, concentration, leakage, drivers.

The inputs are aggregates (KPIs x months, segments x months, dealers), so windows
partition by KPI, series, stream or month. Where a whole-table quantity is needed
(overall rates, totals) it enters as a scalar subquery, never as a cross join.
Value concentration ranks dealers with a distributed running sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import exact_money_sum, month_key, month_start_of_key, pct_change, safe_ratio
from marketlens.functions.metrics import MONEY_SCALE, money_units
from marketlens.operators.scope import ALL, DEALER_FILTERS, FUNNEL_FILTERS, Scope, apply_scope
from marketlens.session import reliable_checkpoint


def _kpi_value(name: str, column: str = "kpi_value") -> Column:
    return F.max(F.when(F.col("kpi_name") == name, F.col(column)))


def trend_diagnosis(kpi_growth: DataFrame, flat: float = 0.01) -> DataFrame:
    """Label months: conversion issue, monetisation leakage, or pricing / fee change.

    A comparison with a NULL change makes its flag false.
    """
    per_month = (
        kpi_growth.where(F.col("kpi_name").isin("searches", "sales", "revenue_eur"))
        .groupBy("month_key")
        .agg(
            _kpi_value("searches", "mom_pct_change").alias("searches_mom"),
            _kpi_value("sales", "mom_pct_change").alias("sales_mom"),
            _kpi_value("revenue_eur", "mom_pct_change").alias("revenue_mom"),
        )
    )
    s, x, r = F.col("searches_mom"), F.col("sales_mom"), F.col("revenue_mom")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return per_month.select(
        "month_key", "searches_mom", "sales_mom", "revenue_mom",
        flag((s > flat) & (x < -flat)).alias("conversion_issue"),
        flag((x > flat) & (r < -flat)).alias("monetization_leakage"),
        flag((r > flat) & (x >= -flat) & (x <= flat)).alias("pricing_or_fee_change"),
    ).orderBy("month_key")


def kpi_alerts(kpis: DataFrame, drop: float = 0.10, c2s_points: float = 0.05) -> DataFrame:
    """Alerts when sales or revenue per lead fall by more than ``drop``, or the
    contact-to-sale rate falls by more than ``c2s_points`` (absolute).

    Each month is compared with the previous month present in the same series.
    """
    per_month = kpis.groupBy("month_key").agg(
        _kpi_value("sales").alias("sales"),
        _kpi_value("contact_to_sale_rate").alias("c2s"),
        _kpi_value("revenue_eur").alias("revenue_eur"),
        _kpi_value("contacts").alias("contacts"),
    )
    rev_per_lead = F.when(
        F.col("revenue_eur").isNotNull() & F.col("contacts").isNotNull(),
        safe_ratio("revenue_eur", "contacts"),
    )
    series = per_month.select(
        "month_key",
        F.explode(F.array(
            F.struct(F.lit("sales_drop").alias("alert"), F.col("sales").alias("value")),
            F.struct(F.lit("revenue_per_lead_drop").alias("alert"), rev_per_lead.alias("value")),
            F.struct(F.lit("c2s_drop").alias("alert"), F.col("c2s").alias("value")),
        )).alias("s"),
    ).select("month_key", "s.*").where(F.col("value").isNotNull())
    w = Window.partitionBy("alert").orderBy("month_key")
    with_prior = series.withColumn("prior_value", F.lag("value").over(w))
    relative = pct_change("value", "prior_value")  # NULL when the prior is 0
    absolute = F.col("value") - F.col("prior_value")
    is_rate = F.col("alert") == "c2s_drop"
    change = F.when(is_rate, absolute).otherwise(relative)
    raised = F.when(is_rate, absolute < -c2s_points).otherwise(relative < -drop)
    return (
        with_prior.where(F.col("prior_value").isNotNull() & F.coalesce(raised, F.lit(False)))
        .select("month_key", "alert", "value", "prior_value", change.alias("change"))
        .orderBy("month_key", "alert")
    )


def distributed_rank(df: DataFrame, order: Sequence[Column], value: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Rank rows in ``order`` (1, 2, ...), with a running sum of ``value`` if given.

    Rows are range-partitioned on the ranking order, each range is ranked (and
    summed) locally, and ranges are offset by the counts and sums of the ranges
    before them. The offsets table has one row per range, so no task ever holds
    more than its own range, unlike a window over the whole table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    summed = F.col(value) if value else F.lit(0.0)
    # Checkpointing pins the range bounds, so both uses below see the same bands.
    ranged = reliable_checkpoint(df.repartitionByRange(n, *order)).withColumn("_band", F.spark_partition_id())
    w = Window.partitionBy("_band").orderBy(*order)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_local_rank"),
        F.sum(summed).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_cum"),
    )
    bands = ranged.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"), F.sum(summed).alias("_s"))
    before = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bands.select(
        "_band",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_offset"),
    )
    # The offsets table has one row per range (bounded by the partition count).
    return local.join(F.broadcast(offsets), "_band").select(
        *df.columns,
        (F.col("_local_rank") + F.col("_rank_offset")).cast("long").alias("rank"),
        (F.col("_local_cum") + F.col("_sum_offset")).alias("cumulative"),
    )


def ranked_running_sum(df: DataFrame, value: str, tie_breaker: str, partitions: int | None = None) -> DataFrame:
    """Rank rows by ``value`` descending (ties by ``tie_breaker``) with a running sum."""
    return distributed_rank(df, [F.desc(value), F.asc(tie_breaker)], value, partitions)


def _top_share(revenue: DataFrame, key: str, share: float) -> DataFrame:
    """The largest rows up to the first that brings the running revenue to ``share`` of all.

    Sums and the comparison are exact, in whole money units, so a row on the boundary is never missed.
    """
    ranked = distributed_rank(revenue.withColumn("_units", money_units("revenue_eur")),
                              [F.desc("revenue_eur"), F.asc(key)], "_units")
    total = ranked.select(F.sum("_units")).scalar()
    reached = ranked.where(F.col("cumulative") >= total * F.lit(Decimal(str(share)))).select(F.min("rank")).scalar()
    return (
        ranked.where((total > 0) & (F.col("rank") <= reached))
        .select(
            "rank", key, "revenue_eur",
            (F.col("cumulative").cast("double") / MONEY_SCALE).alias("cumulative_revenue_eur"),
            (F.col("cumulative").cast("double") / total.cast("double")).alias("cumulative_share"),
        )
        .orderBy("rank")
    )


def value_concentration(dealer: DataFrame, scope: Scope = ALL, share: float = 0.8) -> DataFrame:
    """The top dealers that together make up ``share`` of revenue in the scope."""
    per_dealer = apply_scope(dealer, scope, DEALER_FILTERS).groupBy("dealer_id").agg(
        exact_money_sum("revenue_eur").alias("revenue_eur"))
    return _top_share(per_dealer, "dealer_id", share)


def funnel_leakage(funnel: DataFrame, by: str = "geo", scope: Scope = ALL) -> DataFrame:
    """Segments ranked by contacts and sales lost against the overall rates of the scope."""
    if by not in FUNNEL_FILTERS:
        raise ValueError(f"by must be one of {FUNNEL_FILTERS}")
    scoped = apply_scope(funnel, scope, FUNNEL_FILTERS)
    totals = scoped.agg(F.sum("searches").alias("s"), F.sum("contacts").alias("c"), F.sum("sales").alias("x"))
    overall = totals.select(F.struct(safe_ratio("c", "s").alias("s2c"), safe_ratio("x", "c").alias("c2s"))).scalar()
    s2c, c2s = overall.getField("s2c"), overall.getField("c2s")
    segments = scoped.where(F.col(by).isNotNull()).groupBy(F.col(by).cast("string").alias("segment")).agg(
        F.sum("searches").alias("searches"), F.sum("contacts").alias("contacts"), F.sum("sales").alias("sales"))
    leak = segments.select(
        "segment", "searches", "contacts", "sales",
        (F.col("searches") * s2c - F.col("contacts")).alias("lost_contacts"),
        (F.col("contacts") * c2s - F.col("sales")).alias("lost_sales"),
    )
    ranked = distributed_rank(leak, [F.desc("lost_sales"), F.desc("lost_contacts"), F.asc("segment")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), *leak.columns).orderBy("rank")


def dealer_opportunities(dealer: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Dealers with more leads than the average dealer but conversion below the pooled rate."""
    scoped = apply_scope(dealer, scope, DEALER_FILTERS)
    per_dealer = scoped.groupBy("dealer_id").agg(
        F.max("dealer_tier").alias("dealer_tier"),
        F.sum("contacts").alias("contacts"),
        F.sum("sales").alias("sales"),
    ).withColumn("contact_to_sale_rate", safe_ratio("sales", "contacts"))
    bench = per_dealer.agg(
        F.sum("contacts").alias("c"), F.sum("sales").alias("x"), F.count(F.lit(1)).alias("n"))
    benchmarks = bench.select(F.struct(safe_ratio("c", "n").alias("mean"), safe_ratio("x", "c").alias("pooled"))).scalar()
    mean_contacts, pooled = benchmarks.getField("mean"), benchmarks.getField("pooled")
    return (
        per_dealer.where((F.col("contacts") > mean_contacts) & (F.col("contact_to_sale_rate") < pooled))
        .select("dealer_id", "dealer_tier", "contacts", "sales", "contact_to_sale_rate",
                mean_contacts.alias("mean_contacts"), pooled.alias("pooled_c2s"))
        .orderBy(F.desc("contacts"), F.asc("dealer_id"))
    )


def volume_vs_conversion(kpis: DataFrame) -> DataFrame:
    """Split each month's change in sales into a search-volume and a conversion effect.

    volume_effect + conversion_effect = delta_sales.
    """
    monthly = kpis.groupBy("month_key").agg(
        _kpi_value("searches").alias("searches"), _kpi_value("sales").alias("sales"),
    ).where(F.col("searches").isNotNull() & F.col("sales").isNotNull())
    w = Window.orderBy("month_key")
    s2s = safe_ratio("sales", "searches")
    with_prior = monthly.select(
        "month_key", "searches", "sales", s2s.alias("s2s"),
        F.lag("searches").over(w).alias("p_searches"), F.lag("sales").over(w).alias("p_sales"),
        F.lag(s2s).over(w).alias("p_s2s"),
    )
    return with_prior.where(F.col("p_searches").isNotNull()).select(
        "month_key", "searches", "sales",
        (F.col("sales") - F.col("p_sales")).alias("delta_sales"),
        ((F.col("searches") - F.col("p_searches")) * F.col("p_s2s")).alias("volume_effect"),
        (F.col("searches") * (F.col("s2s") - F.col("p_s2s"))).alias("conversion_effect"),
    ).orderBy("month_key")


def _grid(df: DataFrame, month_col: str, col_key: str, measure: str) -> DataFrame:
    """Every distinct month x every distinct ``col_key`` value, the measure summed, 0 where absent.

    The month list (bounded by the calendar span) is gathered by a scalar subquery
    and exploded onto each distinct value, which stays distributed, so no cross
    join is planned and no data-sized list passes through one place. The sums are
    stored first, so that the mart is computed once, however often the grid is read.
    """
    cells = reliable_checkpoint(df.groupBy(month_col, col_key).agg(F.sum(measure).alias(measure)))
    months = cells.select(F.sort_array(F.collect_set(month_col))).scalar()
    values = cells.select(col_key).distinct()
    grid = values.select(F.explode(months).alias(month_col), col_key)
    return grid.join(cells, [month_col, col_key], "left").withColumn(
        measure, F.coalesce(F.col(measure), F.lit(0)))


def change_contribution(streams: DataFrame) -> DataFrame:
    """Each stream's share of the month-over-month change in total revenue."""
    clean = streams.where(F.col("month_key").isNotNull() & F.col("revenue_stream").isNotNull())
    grid = _grid(clean, "month_key", "revenue_stream", "revenue_eur").withColumn(
        "revenue_eur", F.col("revenue_eur").cast("double"))
    by_stream = Window.partitionBy("revenue_stream").orderBy("month_key")
    with_prior = grid.withColumn("prior_revenue_eur", F.lag("revenue_eur").over(by_stream)).where(
        F.col("prior_revenue_eur").isNotNull())
    # Whole money units, so that changes which cancel out add up to exactly 0.
    change = (money_units("revenue_eur") - money_units("prior_revenue_eur")).cast("decimal(38,0)")
    with_change = with_prior.withColumn("_change", change).withColumn(
        "_total", F.sum("_change").over(Window.partitionBy("month_key")))
    change, total = F.col("_change").cast("double"), F.col("_total").cast("double")
    return with_change.select(
        "month_key", "revenue_stream", "revenue_eur", "prior_revenue_eur",
        (change / MONEY_SCALE).alias("change"), (total / MONEY_SCALE).alias("total_change"),
        F.when(total != 0, change / total).alias("share_of_change"),
    ).orderBy("month_key", "revenue_stream")


def sales_yoy_drivers(funnel: DataFrame) -> DataFrame:
    """Each user geo's share of the year-over-year change in funnel sales."""
    clean = funnel.where(F.col("month_key").isNotNull() & F.col("geo").isNotNull())
    grid = _grid(clean, "month_key", "geo", "sales").withColumn("sales", F.col("sales").cast("long"))
    prior = grid.select(
        F.date_format(F.add_months(month_start_of_key("month_key"), 12), "yyyy-MM").alias("month_key"),
        "geo", F.col("sales").alias("prior_year_sales"),
    )
    joined = grid.join(prior, ["month_key", "geo"])
    with_change = joined.withColumn("yoy_change", F.col("sales") - F.col("prior_year_sales")).withColumn(
        "total_yoy_change", F.sum("yoy_change").over(Window.partitionBy("month_key")))
    return with_change.select(
        "month_key", "geo", "sales", "prior_year_sales", "yoy_change", "total_yoy_change",
        F.when(F.col("total_yoy_change") != 0,
               F.col("yoy_change") / F.col("total_yoy_change")).alias("share_of_change"),
    ).orderBy("month_key", "geo")


__all__: Sequence[str] = (
    "change_contribution", "dealer_opportunities", "funnel_leakage",
    "kpi_alerts", "ranked_running_sum", "sales_yoy_drivers", "trend_diagnosis", "value_concentration",
    "volume_vs_conversion",
)


def listing_value_concentration(listing: DataFrame, scope: Scope = ALL, share: float = 0.8) -> DataFrame:
    """The top listings that together make up ``share`` of searched-listing revenue.

    A listing id repeated in the listing dimension repeats its cells in the mart,
    so each (month, listing) cell is counted once; unknown listings are left out.
    """
    from marketlens.operators.scope import LISTING_FILTERS

    scoped = apply_scope(listing, scope, LISTING_FILTERS).where(F.col("listing_id").isNotNull())
    cells = scoped.groupBy("month_key", "listing_id").agg(F.max("revenue_eur").alias("revenue_eur"))
    per_listing = cells.groupBy("listing_id").agg(exact_money_sum("revenue_eur").alias("revenue_eur"))
    return _top_share(per_listing, "listing_id", share)


# Response-time bands of a lead, in natural order: band label and upper bound in hours.
RESPONSE_BANDS = (("<1h", 1.0), ("1-4h", 4.0), ("4-24h", 24.0), ("24h+", None))
NO_RESPONSE_TIME = "unknown"


def response_band(hours: Column) -> tuple[Column, Column]:
    label = F.when(hours.isNull(), F.lit(NO_RESPONSE_TIME))
    order = F.when(hours.isNull(), F.lit(len(RESPONSE_BANDS) + 1))
    for i, (name, upper) in enumerate(RESPONSE_BANDS, start=1):
        cond = hours < upper if upper is not None else F.lit(True)
        label = label.when(cond, F.lit(name))
        order = order.when(cond, F.lit(i))
    return label, order


def response_time_effect(fact_contact: DataFrame, fact_sale: DataFrame) -> DataFrame:
    """Contact-to-sale conversion by the dealer's response time on each lead.

    Leads are distinct contact ids (repeated rows of one contact are copies); a
    lead is sold when at least one sale names its contact id. Sales are counted
    per contact id before the join, so a contact id shared by many sales (such
    as '') reaches the join once.
    """
    leads = fact_contact.groupBy("contact_id").agg(
        F.max("dealer_response_time_hours").alias("hours"))
    sold = fact_sale.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("sales"))
    joined = leads.join(sold, "contact_id", "left")
    label, order = response_band(F.col("hours"))
    banded = joined.select(label.alias("response_band"), order.alias("band_order"),
                           F.col("sales").isNotNull().alias("is_sold"))
    sums = banded.groupBy("response_band", "band_order").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("is_sold").alias("sold_leads"))
    return sums.select(
        "response_band", "leads", "sold_leads", safe_ratio("sold_leads", "leads").alias("contact_to_sale_rate"),
        "band_order",
    ).orderBy("band_order").drop("band_order")


LEAD_CHANNELS = ("phone", "email", "chat", "form", "callback")


def lead_channel_effect(contacts: DataFrame, sales: DataFrame) -> DataFrame:
    """Contact-to-sale conversion by the channel through which a lead came.

    Repeated rows of a contact count once, leads without a channel not at all, and any text
    that names no channel, such as a tracking string, as 'other'. Sales are counted per
    contact id before the join, so an id that many sales share reaches it once.
    """
    leads = contacts.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.max("lead_channel").alias("channel"))
    leads = leads.where(F.col("channel").isNotNull()).withColumn(
        "channel", F.when(F.col("channel").isin(*LEAD_CHANNELS), F.col("channel")).otherwise("other"))
    sold = sales.where(F.col("contact_id") != "").groupBy("contact_id").agg(F.count(F.lit(1)).alias("n"))
    sums = leads.join(sold, "contact_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("contacts"), F.coalesce(F.sum("n"), F.lit(0)).alias("sales"))
    return sums.withColumn("contact_to_sale_rate", safe_ratio("sales", "contacts")).orderBy("channel")


def _tiers(dealers: DataFrame) -> DataFrame:
    return dealers.select("dealer_id", F.coalesce("dealer_tier", F.lit("unknown")).alias("dealer_tier"))


def monetisation_per_listing_month(dealers: DataFrame, revenue: DataFrame, active_listings: DataFrame) -> DataFrame:
    """Revenue per active listing by month, dealer tier and revenue stream.

    Only charges of known dealers with a date count. The listings are those of every dealer of the
    tier, charged or not, so they are the same for each stream. ``active_listings`` has one row per
    month and dealer. Charges are summed per dealer before the join, so a heavy dealer reaches it
    as a few rows.
    """
    charged = (
        revenue.where(F.col("revenue_date").isNotNull() & F.col("dealer_id").isNotNull())
        .groupBy(month_key("revenue_date").alias("month_key"), "dealer_id", "revenue_stream")
        .agg(exact_money_sum("amount_eur").alias("amount_eur"))
    )
    by_stream = charged.join(_tiers(dealers), "dealer_id").groupBy("month_key", "dealer_tier", "revenue_stream").agg(
        F.round(F.coalesce(exact_money_sum("amount_eur"), F.lit(0.0)), 2).alias("revenue_eur"))
    listings = active_listings.join(_tiers(dealers), "dealer_id").groupBy("month_key", "dealer_tier").agg(
        F.sum("active_listings").alias("active_listings"))
    return (
        by_stream.join(listings, ["month_key", "dealer_tier"], "left")
        .withColumn("active_listings", F.coalesce("active_listings", F.lit(0)))
        .withColumn("revenue_per_listing_eur", safe_ratio("revenue_eur", "active_listings"))
        .select("month_key", "dealer_tier", "revenue_stream", "revenue_eur", "active_listings", "revenue_per_listing_eur")
        .orderBy("month_key", "dealer_tier", "revenue_stream")
    )


def dealer_value_risk(dealers: DataFrame, revenue: DataFrame, end_month: str) -> DataFrame:
    """Rank every dealer by value (revenue of the twelve months up to ``end_month``) and by risk
    (revenue lost against the twelve months before).

    Dealers without revenue are ranked too. Changes are taken between whole cents, so ties are
    exact; they go by dealer id.
    """
    end = month_start_of_key(F.lit(end_month))

    def year_cents(first: int) -> Column:
        """Revenue in cents of the twelve months that start ``first`` months after the end month."""
        inside = (F.col("revenue_date") >= F.add_months(end, first)) & (F.col("revenue_date") < F.add_months(end, first + 12))
        return F.round(exact_money_sum(F.when(inside, F.col("amount_eur"))) * 100).cast("long")

    years = revenue.where(F.col("dealer_id").isNotNull()).groupBy("dealer_id").agg(
        year_cents(-11).alias("current"), year_cents(-23).alias("prior"))
    cents = dealers.select("dealer_id", "dealer_tier").join(years, "dealer_id", "left").fillna(0, ["current", "prior"])
    compared = cents.select(
        "dealer_id", "dealer_tier",
        (F.col("current") / 100).alias("revenue_eur"),
        (F.col("prior") / 100).alias("prior_revenue_eur"),
        ((F.col("current") - F.col("prior")) / 100).alias("yoy_abs_change"),
        F.when(F.col("prior") != 0, (F.col("current") - F.col("prior")) / F.col("prior")).alias("yoy_pct_change"),
    )
    valued = distributed_rank(compared, [F.desc("revenue_eur"), F.asc("dealer_id")]).drop("cumulative")
    valued = valued.withColumnRenamed("rank", "value_rank")
    at_risk = distributed_rank(valued, [F.asc("yoy_abs_change"), F.asc("dealer_id")]).drop("cumulative")
    return at_risk.withColumnRenamed("rank", "risk_rank").orderBy("value_rank")
