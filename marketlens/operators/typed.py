"""Typed layer: four dimensions, four event facts and the day calendar.

Each table has exactly one row per raw row, repeats included: nothing is
deduplicated here, because repeated keys are data-quality findings (see
``quality.key_uniqueness``), not something to hide. All work is row-wise
projection, so these operators never shuffle; only the calendar aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import date_key, month_key, parse_date, parse_utc_timestamp
from marketlens.sources.feeds import RawFeeds


def _empty_to_null(name: str) -> Column:
    c = F.col(name)
    return F.when(c != "", c).alias(name)


def _as_of_literal(as_of: dt.date | str | None) -> Column:
    """The run date as a literal; today (UTC) when not given."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def dim_user(users: DataFrame) -> DataFrame:
    """Users with the first-seen date parsed; text copied unchanged."""
    return users.select(
        "user_id",
        parse_date("first_seen_date").alias("first_seen_date"),
        "geo",
        "device",
        "user_type",
        F.col("propensity_score").cast("double").alias("propensity_score"),
        F.col("is_marketing_opt_in").cast("int").alias("is_marketing_opt_in"),
    )


def dim_dealer(dealers: DataFrame) -> DataFrame:
    """Dealers, every value unchanged."""
    return dealers.select(
        "dealer_id",
        "dealer_tier",
        "dealer_geo",
        F.col("is_subscribed").cast("int").alias("is_subscribed"),
        F.col("avg_response_time_hours").cast("double").alias("avg_response_time_hours"),
        F.col("dealer_close_skill").cast("double").alias("dealer_close_skill"),
        F.col("price_elasticity_index").cast("double").alias("price_elasticity_index"),
    )


def dim_listing(listings: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Listings with parsed lifetime dates, vehicle age and an active flag at ``as_of``.

    A delisted text that is NULL or '' means still listed; a malformed one parses
    to NULL but does not make the listing active.
    """
    run_date = _as_of_literal(as_of)
    delisted_text = F.col("listing_delisted_date")
    delisted = F.when(delisted_text != "", parse_date(delisted_text))
    still_listed = delisted_text.isNull() | (delisted_text == "")
    return listings.select(
        "listing_id",
        "seller_type",
        _empty_to_null("dealer_id"),
        "make",
        "fuel_type",
        "transmission",
        F.col("vehicle_year").cast("int").alias("vehicle_year"),
        (F.year(run_date) - F.col("vehicle_year")).cast("int").alias("vehicle_age_years"),
        F.col("mileage_km").cast("int").alias("mileage_km"),
        F.col("listed_price_eur").cast("double").alias("listed_price_eur"),
        F.col("base_market_price_eur").cast("double").alias("base_market_price_eur"),
        F.col("price_position_vs_market").cast("double").alias("price_position_vs_market"),
        F.col("photo_count").cast("int").alias("photo_count"),
        F.col("description_length").cast("int").alias("description_length"),
        F.col("is_featured").cast("int").alias("is_featured"),
        parse_date("listing_created_date").alias("listing_created_date"),
        delisted.alias("listing_delisted_date"),
        F.when(still_listed | (delisted >= run_date), 1).otherwise(0).alias("is_active"),
    )


def fact_search(searches: DataFrame) -> DataFrame:
    """Searches with the parsed date, its day key and the viewed listing as listing_id."""
    day = parse_date("search_date")
    return searches.select(
        "search_id",
        day.alias("search_date"),
        date_key(day).alias("date_key"),
        "user_id",
        F.col("primary_viewed_listing_id").alias("listing_id"),
        "search_intent",
        "user_geo",
        "user_device",
        "user_type",
        F.col("user_propensity_score").cast("double").alias("user_propensity_score"),
    )


def fact_contact(contacts: DataFrame) -> DataFrame:
    """Leads with the parsed date and UTC timestamp; listing attributes copied at lead time are dropped."""
    day = parse_date("contact_date")
    return contacts.select(
        "contact_id",
        day.alias("contact_date"),
        parse_utc_timestamp("contact_ts").alias("contact_ts"),
        date_key(day).alias("date_key"),
        "search_id",
        "user_id",
        "listing_id",
        "seller_type",
        _empty_to_null("dealer_id"),
        "lead_channel",
        F.col("dealer_response_time_hours").cast("double").alias("dealer_response_time_hours"),
    )


def fact_sale(sales: DataFrame) -> DataFrame:
    """Sales with the parsed date and day key."""
    day = parse_date("sale_date")
    return sales.select(
        "sale_id",
        day.alias("sale_date"),
        date_key(day).alias("date_key"),
        "contact_id",
        "search_id",
        "user_id",
        "listing_id",
        "seller_type",
        _empty_to_null("dealer_id"),
        F.col("sale_price_eur").cast("double").alias("sale_price_eur"),
        F.col("listed_price_eur").cast("double").alias("listed_price_eur"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("is_marketplace_facilitated").cast("int").alias("is_marketplace_facilitated"),
    )


def fact_revenue(revenue: DataFrame) -> DataFrame:
    """Charges (refunds included) with the parsed date, day key and '' foreign ids as NULL."""
    day = parse_date("revenue_date")
    return revenue.select(
        "revenue_id",
        day.alias("revenue_date"),
        date_key(day).alias("date_key"),
        "revenue_stream",
        _empty_to_null("dealer_id"),
        _empty_to_null("listing_id"),
        _empty_to_null("contact_id"),
        _empty_to_null("sale_id"),
        F.col("amount_eur").cast("double").alias("amount_eur"),
    )


def event_dates(raw: RawFeeds) -> DataFrame:
    """One parsed date per row of every dated feed (delisted dates excluded)."""
    sources = [
        (raw.users, "first_seen_date"),
        (raw.listings, "listing_created_date"),
        (raw.searches, "search_date"),
        (raw.contacts, "contact_date"),
        (raw.sales, "sale_date"),
        (raw.revenue, "revenue_date"),
    ]
    parts = [df.select(parse_date(col).alias("event_date")) for df, col in sources]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def date_bounds(raw: RawFeeds) -> DataFrame:
    """One row: the earliest and latest parsed event date over all feeds.

    Each union branch is partially aggregated inside its scan tasks, so only one
    row per task is shuffled.
    """
    return event_dates(raw).agg(
        F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date")
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day between the bounds, inclusive, with keys and calendar parts.

    The calendar's size is set by the date span, not by the data volume.
    """
    days = bounds.select(
        F.explode(
            F.when(
                F.col("min_date") <= F.col("max_date"),
                F.sequence(F.col("min_date"), F.col("max_date")),
            )
        ).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        month_key(d).alias("month_key"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
    )


def dim_date_month(calendar: DataFrame) -> DataFrame:
    """One row per month of the day calendar, with the calendar month's first and last day."""
    return calendar.groupBy("month_key").agg(
        F.min("month_start_date").alias("month_start_date"),
        F.min("month_end_date").alias("month_end_date"),
        F.min("year").alias("year"),
        F.min("quarter").alias("quarter"),
        F.min("month").alias("month"),
    )


def calendar_lookup(fact: DataFrame, date_col: str, calendar: DataFrame,
                    attributes: tuple[str, ...] = ("date_key", "month_key")) -> DataFrame:
    """Attach calendar attributes to a fact by its parsed date (left join).

    The calendar has one row per day of the date span, so it stays small; the
    join is left to adaptive execution, which broadcasts it when measured small.
    Keys that are pure functions of the date (``date_key``, ``month_key``) are
    cheaper to compute directly with ``functions.date_key`` and ``month_key``.
    """
    days = calendar.select(F.col("date").alias(date_col), *[c for c in attributes if c != "date"])
    existing = [c for c in attributes if c in fact.columns]
    return fact.drop(*existing).join(days, date_col, "left")


def distinct_filled(df: DataFrame, column: str) -> DataFrame:
    """Distinct values that are neither NULL nor blank after trimming spaces; kept as stored."""
    c = F.col(column)
    return df.select(column).where(c.isNotNull() & (F.trim(c) != "")).distinct()


def dim_geo(users: DataFrame) -> DataFrame:
    """Distinct user geos offered to report filters."""
    return distinct_filled(users, "geo")


def dim_make(listings: DataFrame) -> DataFrame:
    """Distinct listing makes offered to report filters."""
    return distinct_filled(listings, "make")


TYPED_TABLES = ("dim_date", "dim_user", "dim_dealer", "dim_listing",
                "fact_search", "fact_contact", "fact_sale", "fact_revenue")


class TypedLayer:
    """The typed tables built from one load of raw feeds.

    Tables are built on first use and kept, so a job pays only for the plans it
    reads. ``TypedLayer.of(...)`` wraps tables that are already stored.
    """

    def __init__(self, raw: RawFeeds | None, as_of: dt.date | str | None, **tables: DataFrame):
        self._raw, self._as_of = raw, as_of
        self._tables: dict[str, DataFrame] = dict(tables)

    @classmethod
    def of(cls, **tables: DataFrame) -> "TypedLayer":
        return cls(None, None, **tables)

    def _build(self, name: str) -> DataFrame:
        raw = self._raw
        if raw is None:
            raise KeyError(f"typed table {name!r} was not provided")
        if name == "dim_date":
            return dim_date(date_bounds(raw))
        if name == "dim_user":
            return dim_user(raw.users)
        if name == "dim_dealer":
            return dim_dealer(raw.dealers)
        if name == "dim_listing":
            return dim_listing(raw.listings, self._as_of)
        if name == "fact_search":
            return fact_search(raw.searches)
        if name == "fact_contact":
            return fact_contact(raw.contacts)
        if name == "fact_sale":
            return fact_sale(raw.sales)
        return fact_revenue(raw.revenue)

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    dim_date = property(lambda self: self._get("dim_date"))
    dim_user = property(lambda self: self._get("dim_user"))
    dim_dealer = property(lambda self: self._get("dim_dealer"))
    dim_listing = property(lambda self: self._get("dim_listing"))
    fact_search = property(lambda self: self._get("fact_search"))
    fact_contact = property(lambda self: self._get("fact_contact"))
    fact_sale = property(lambda self: self._get("fact_sale"))
    fact_revenue = property(lambda self: self._get("fact_revenue"))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in TYPED_TABLES}


def typed_layer(raw: RawFeeds, as_of: dt.date | str | None = None) -> TypedLayer:
    """Lazily type every raw feed; nothing is planned until a table is used."""
    return TypedLayer(raw, as_of)
