"""Ready-to-run jobs over a folder of raw feeds.

Each function takes a SparkSession and the folder holding the seven raw feed
tables (Parquet, ``<feed>.parquet``; the sales feed is ``car_sales.parquet``) and
returns the job's result as a lazy DataFrame. Every job reads the whole feeds;
nothing is sampled or capped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import diagnostics, drivers, growth, lifecycle, marts, quality, reports, stock, typed
from marketlens.operators.reporting import ReportingLayer, reporting_layer
from marketlens.operators.typed import TypedLayer, typed_layer
from marketlens.plans import layers
from marketlens.plans.tables import TableStore, new_run_id, working_root
from marketlens.sources import exports
from marketlens.sources.feeds import RawFeeds, read_feeds

# Run date of the registered jobs: the last day of the month after the feeds end.
# It fixes vehicle age, the active flag and freshness so results are reproducible.
RUN_DATE = dt.date(2025, 1, 31)


def raw_feeds(spark: SparkSession, feeds_dir: str) -> RawFeeds:
    return read_feeds(spark, feeds_dir)


def typed_tables(spark: SparkSession, feeds_dir: str, as_of: dt.date = RUN_DATE) -> TypedLayer:
    return typed_layer(raw_feeds(spark, feeds_dir), as_of)


def reporting_tables(spark: SparkSession, feeds_dir: str, as_of: dt.date = RUN_DATE) -> ReportingLayer:
    return reporting_layer(typed_tables(spark, feeds_dir, as_of))


# Typed layer ------------------------------------------------------------------

def date_bounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed.date_bounds(raw_feeds(spark, feeds_dir))


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).dim_date


def dim_user(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).dim_user


def dim_dealer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).dim_dealer


def dim_listing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).dim_listing


def fact_search(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).fact_search


def fact_contact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).fact_contact


def fact_sale(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).fact_sale


def fact_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return typed_tables(spark, feeds_dir).fact_revenue


# Reporting layer --------------------------------------------------------------

def dim_date_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).dim_date_month


def dim_geo(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).dim_geo


def dim_make(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).dim_make


def agg_funnel_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).agg_funnel_month


def agg_listing_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).agg_listing_month


def agg_dealer_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).agg_dealer_month


def agg_revenue_stream_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).agg_revenue_stream_month


def kpi_long(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).kpi_long


def kpi_growth_drivers_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reporting_tables(spark, feeds_dir).kpi_growth_drivers_month


def active_listings_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return marts.active_listings_month(t.dim_listing, typed.dim_date_month(t.dim_date))


def dealer_searches_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return marts.dealer_searches_month(t.fact_search, t.dim_listing)


# Reports ----------------------------------------------------------------------
# The registered reports use the whole history and no selections (the default
# scope); the operators in ``marketlens.operators.reports`` take any Scope.

def funnel_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.funnel_totals(agg_funnel_month(spark, feeds_dir))


def funnel_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.funnel_trend(agg_funnel_month(spark, feeds_dir))


def funnel_geo_tier(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.funnel_geo_tier(agg_funnel_month(spark, feeds_dir))


def listing_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.listing_totals(agg_listing_month(spark, feeds_dir))


def featured_impact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.featured_impact(agg_listing_month(spark, feeds_dir))


def photo_effect(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.photo_effect(agg_listing_month(spark, feeds_dir))


def price_effect(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.price_effect(agg_listing_month(spark, feeds_dir))


def vehicle_age_effect(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.vehicle_age_effect(agg_listing_month(spark, feeds_dir))


def kpi_labels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.kpi_labels(listing_totals(spark, feeds_dir))


def dealer_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.dealer_totals(agg_dealer_month(spark, feeds_dir))


def dealer_tier_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.dealer_tier_summary(agg_dealer_month(spark, feeds_dir))


def top_dealers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.top_dealers(agg_dealer_month(spark, feeds_dir), k=30)


def pricing_elasticity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    r = reporting_tables(spark, feeds_dir)
    return reports.pricing_elasticity(r.agg_listing_month, r.dim_dealer)


def revenue_total(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.revenue_total(agg_revenue_stream_month(spark, feeds_dir))


def revenue_pivot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.revenue_pivot(agg_revenue_stream_month(spark, feeds_dir))


def filter_options(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.filter_options(agg_funnel_month(spark, feeds_dir))


def default_month_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.default_month_range(agg_funnel_month(spark, feeds_dir), n=13)


def kpi_growth_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.kpi_growth_report(kpi_growth_drivers_month(spark, feeds_dir))


def unit_economics_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    r = reporting_tables(spark, feeds_dir)
    return reports.unit_economics_month(r.dim_date_month, r.kpi_long, r.agg_dealer_month)


def metric_query(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Funnel metrics by month and dealer tier, recomputed from sums."""
    return reports.metric_query(
        agg_funnel_month(spark, feeds_dir), ["month_key", "dealer_tier"], reports.FUNNEL_METRICS
    )


def related_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Listing-mart measures by calendar year (month dimension) and the tier of the
    listing's dealer (dealer dimension)."""
    r = reporting_tables(spark, feeds_dir)
    return reports.related_metrics(
        r.agg_listing_month,
        {
            "month_key": (r.dim_date_month, ["year"]),
            "dealer_id": (r.dim_dealer, ["dealer_tier"]),
        },
        ["year", "dealer_tier"],
        ["searches", "contacts", "sales", "revenue_eur", "search_to_contact_rate",
         "contact_to_sale_rate", "revenue_per_lead_eur"],
    )


# Data quality -----------------------------------------------------------------

def orphan_contacts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    raw = raw_feeds(spark, feeds_dir)
    return quality.orphan_contacts(raw.contacts, raw.searches)


def orphan_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    raw = raw_feeds(spark, feeds_dir)
    return quality.orphan_sales(raw.sales, raw.contacts)


def blank_revenue_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.blank_revenue_stream(raw_feeds(spark, feeds_dir).revenue)


def validate_funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.validate_funnel(agg_funnel_month(spark, feeds_dir))


def validate_listings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.validate_listings(agg_listing_month(spark, feeds_dir))


def validate_dealers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.validate_dealers(agg_dealer_month(spark, feeds_dir))


def reconcile_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    r = reporting_tables(spark, feeds_dir)
    return quality.reconcile_revenue(r.typed.fact_revenue, r.agg_revenue_stream_month,
                                     growth.revenue_kpi(r.agg_revenue_stream_month))


def completeness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return quality.facts_completeness({
        "fact_search": t.fact_search, "fact_contact": t.fact_contact,
        "fact_sale": t.fact_sale, "fact_revenue": t.fact_revenue,
    })


def freshness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return quality.freshness({
        "fact_search": (t.fact_search, "search_date"),
        "fact_contact": (t.fact_contact, "contact_date"),
        "fact_sale": (t.fact_sale, "sale_date"),
        "fact_revenue": (t.fact_revenue, "revenue_date"),
    }, as_of=RUN_DATE, max_lag_days=2)


def key_uniqueness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.key_uniqueness(raw_feeds(spark, feeds_dir))


def quality_rules(raw: RawFeeds, r: ReportingLayer, t: TypedLayer) -> DataFrame:
    """Every rule the publication gate weighs, as one (rule, rows_checked, violations) table."""
    return quality.publish_gate(
        [
            quality.orphan_contacts(raw.contacts, raw.searches),
            quality.orphan_sales(raw.sales, raw.contacts),
            quality.blank_revenue_stream(raw.revenue),
            quality.validate_funnel(r.agg_funnel_month),
            quality.validate_listings(r.agg_listing_month),
            quality.validate_dealers(r.agg_dealer_month),
        ],
        quality.reconcile_revenue(t.fact_revenue, r.agg_revenue_stream_month,
                                  growth.revenue_kpi(r.agg_revenue_stream_month)),
    )


def publish_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    raw = raw_feeds(spark, feeds_dir)
    t = typed_layer(raw, RUN_DATE)
    return quality_rules(raw, reporting_layer(t), t)


# Diagnostics ------------------------------------------------------------------

def trend_diagnosis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.trend_diagnosis(kpi_growth_drivers_month(spark, feeds_dir), flat=0.01)


def kpi_alerts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.kpi_alerts(kpi_long(spark, feeds_dir))


def value_concentration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.value_concentration(agg_dealer_month(spark, feeds_dir), share=0.8)


def funnel_leakage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.funnel_leakage(agg_funnel_month(spark, feeds_dir), by="geo")


def dealer_opportunities(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.dealer_opportunities(agg_dealer_month(spark, feeds_dir))


def volume_vs_conversion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.volume_vs_conversion(kpi_long(spark, feeds_dir))


def change_contribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.change_contribution(agg_revenue_stream_month(spark, feeds_dir))


def sales_yoy_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.sales_yoy_drivers(agg_funnel_month(spark, feeds_dir))


# Stored layers and exports ----------------------------------------------------
# These jobs write versioned tables or files under a fresh folder of the
# cluster's shared checkpoint location and return their status tables.

def silver_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store = TableStore(spark, working_root(spark, "typed"))
    return layers.silver_build(spark, raw_feeds(spark, feeds_dir), store, new_run_id(), RUN_DATE)


def gold_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store = TableStore(spark, working_root(spark, "reporting"))
    return layers.gold_build(spark, typed_tables(spark, feeds_dir), store, new_run_id())


def gold_export(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return export_reporting_tables(spark, feeds_dir, working_root(spark, "exports"))


def export_reporting_tables(spark: SparkSession, feeds_dir: str, folder: str) -> DataFrame:
    """Export the ten reporting tables into ``folder``.

    The funnel, a small table made from all events, is kept while it is exported, as the KPIs are made from it too.
    """
    r = reporting_tables(spark, feeds_dir)
    funnel = r.agg_funnel_month.persist()
    try:
        return exports.gold_export(spark, r.tables(), folder)
    finally:
        funnel.unpersist()


def listing_value_concentration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return diagnostics.listing_value_concentration(agg_listing_month(spark, feeds_dir), share=0.8)


def response_time_effect(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return diagnostics.response_time_effect(t.fact_contact, t.fact_sale)


def lead_channel_effect(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return diagnostics.lead_channel_effect(t.fact_contact, t.fact_sale)


def monetisation_per_listing_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    active = marts.active_listings_month(t.dim_listing, typed.dim_date_month(t.dim_date))
    return diagnostics.monetisation_per_listing_month(t.dim_dealer, t.fact_revenue, active)


def dealer_value_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return diagnostics.dealer_value_risk(t.dim_dealer, t.fact_revenue, end_month="2024-12")


def lifecycle_cohorts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return lifecycle.lifecycle_cohorts(t.fact_search, t.fact_contact, t.fact_sale, t.fact_revenue)


def billing_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return lifecycle.billing_gaps(t.fact_contact, t.fact_sale, t.fact_revenue)


def conversion_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    r = reporting_tables(spark, feeds_dir)
    return drivers.conversion_drivers(r.agg_funnel_month, r.agg_listing_month)


def growth_leakage_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Changes of funnel volumes by user, seller and tier, and of revenue by stream, dealer and listing segment."""
    r = reporting_tables(spark, feeds_dir)
    revenue = ["revenue_eur"]
    return (
        drivers.change_drivers(r.agg_funnel_month, ["searches", "contacts", "sales"], drivers.FUNNEL_DRIVERS)
        .unionByName(drivers.change_drivers(r.agg_revenue_stream_month, revenue, ["revenue_stream"]))
        .unionByName(drivers.change_drivers(r.agg_dealer_month, revenue, ["dealer_tier", "dealer_geo"]))
        .unionByName(drivers.change_drivers(r.agg_listing_month, revenue, ["make", "price_position_bucket"]))
    )


def supply_demand_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    r = reporting_tables(spark, feeds_dir)
    return stock.supply_demand_month(r.dim_listing, r.agg_listing_month)


def listing_actions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    t = typed_tables(spark, feeds_dir)
    return stock.listing_actions(t.dim_listing, t.fact_search, t.fact_contact)
