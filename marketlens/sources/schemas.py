"""Declared schemas of the seven raw feeds and the typed tables.

Raw feeds keep every date and id as text, exactly as an inbound load receives
them; only numbers are typed. Typing dates is the typed layer's work.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("user_id", S), ("first_seen_date", S), ("geo", S), ("device", S), ("user_type", S),
        ("propensity_score", D), ("is_marketing_opt_in", I),
    ),
    "dealers": _struct(
        ("dealer_id", S), ("dealer_tier", S), ("dealer_geo", S), ("is_subscribed", I),
        ("avg_response_time_hours", D), ("dealer_close_skill", D), ("price_elasticity_index", D),
    ),
    "listings": _struct(
        ("listing_id", S), ("seller_type", S), ("dealer_id", S), ("make", S), ("fuel_type", S),
        ("transmission", S), ("vehicle_year", I), ("mileage_km", I), ("listed_price_eur", D),
        ("base_market_price_eur", D), ("price_position_vs_market", D), ("photo_count", I),
        ("description_length", I), ("is_featured", I), ("listing_created_date", S),
        ("listing_delisted_date", S),
    ),
    "searches": _struct(
        ("search_id", S), ("search_date", S), ("user_id", S), ("user_geo", S), ("user_device", S),
        ("user_type", S), ("user_propensity_score", D), ("search_intent", S),
        ("primary_viewed_listing_id", S),
    ),
    "contacts": _struct(
        ("contact_id", S), ("contact_date", S), ("contact_ts", S), ("search_id", S), ("user_id", S),
        ("listing_id", S), ("seller_type", S), ("dealer_id", S), ("dealer_tier", S),
        ("listed_price_eur", D), ("is_featured", I), ("photo_count", I),
        ("price_position_vs_market", D), ("dealer_response_time_hours", D), ("lead_channel", S),
    ),
    "sales": _struct(
        ("sale_id", S), ("sale_date", S), ("contact_id", S), ("search_id", S), ("user_id", S),
        ("listing_id", S), ("seller_type", S), ("dealer_id", S), ("sale_price_eur", D),
        ("listed_price_eur", D), ("discount_pct", D), ("is_marketplace_facilitated", I),
    ),
    "revenue": _struct(
        ("revenue_id", S), ("revenue_date", S), ("revenue_stream", S), ("dealer_id", S),
        ("listing_id", S), ("contact_id", S), ("sale_id", S), ("amount_eur", D),
    ),
}

FEED_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The key of each feed is its first column.
FEED_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}


# Reporting tables as exported for dashboards, in column order.
REPORTING_DDL: dict[str, str] = {
    "dim_date_month": "month_key string, month_start_date date, month_end_date date, year int, "
                      "quarter int, month int",
    "dim_geo": "geo string",
    "dim_make": "make string",
    "dim_dealer": "dealer_id string, dealer_tier string, dealer_geo string, is_subscribed int, "
                  "avg_response_time_hours double, dealer_close_skill double, price_elasticity_index double",
    "dim_listing": "listing_id string, seller_type string, dealer_id string, make string, fuel_type string, "
                   "transmission string, vehicle_year int, vehicle_age_years int, mileage_km int, "
                   "listed_price_eur double, base_market_price_eur double, price_position_vs_market double, "
                   "photo_count int, description_length int, is_featured int, listing_created_date date, "
                   "listing_delisted_date date, is_active int",
    "agg_funnel_month": "month_key string, geo string, device string, user_type string, seller_type string, "
                        "dealer_tier string, searches bigint, contacts bigint, sales bigint, "
                        "search_to_contact_rate double, contact_to_sale_rate double, search_to_sale_rate double",
    "agg_listing_month": "month_key string, listing_id string, dealer_id string, seller_type string, "
                         "make string, vehicle_age_years int, is_featured int, photo_bucket string, "
                         "price_position_bucket string, searches bigint, contacts bigint, sales bigint, "
                         "revenue_eur double, revenue_per_listing_eur double, revenue_per_lead_eur double, "
                         "search_to_contact_rate double, contact_to_sale_rate double",
    "agg_dealer_month": "month_key string, dealer_id string, dealer_tier string, dealer_geo string, "
                        "is_subscribed int, active_listings bigint, contacts bigint, sales bigint, "
                        "revenue_eur double, revenue_per_listing_eur double, revenue_per_lead_eur double, "
                        "search_to_contact_rate double, contact_to_sale_rate double",
    "agg_revenue_stream_month": "month_key string, revenue_stream string, revenue_eur double",
    "kpi_growth_drivers_month": "kpi_name string, month_key string, kpi_value double, mom_abs_change double, "
                                "mom_pct_change double, yoy_abs_change double, yoy_pct_change double",
}
