"""Hand-computed cases for the rules that are easy to get wrong (rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions import exact_money_sum, parse_date, parse_utc_timestamp, photo_bucket, price_position_bucket
from marketlens.operators import diagnostics, growth, marts, reports, typed
from marketlens.operators.reporting import reporting_layer
from marketlens.operators.scope import Scope
from marketlens.operators.typed import typed_layer
from tests.feeds import feeds

AS_OF = dt.date(2025, 1, 31)
USER = {"user_id": "u1", "first_seen_date": "2024-01-01", "geo": "XA", "device": "mobile", "user_type": "private"}
DEALER = {"dealer_id": "d1", "dealer_tier": "small", "dealer_geo": "XA", "is_subscribed": 1}
LISTING = {"listing_id": "l1", "seller_type": "dealer", "dealer_id": "d1", "make": "M", "vehicle_year": 2020,
           "photo_count": 12, "price_position_vs_market": 0.0, "is_featured": 0,
           "listing_created_date": "2023-06-01", "listing_delisted_date": ""}


def search(i, date, user="u1", listing="l1"):
    return {"search_id": f"s{i}", "search_date": date, "user_id": user, "primary_viewed_listing_id": listing}


def contact(i, date, user="u1", listing="l1", dealer="d1", hours=2.0):
    return {"contact_id": f"c{i}", "contact_date": date, "search_id": f"s{i}", "user_id": user,
            "listing_id": listing, "dealer_id": dealer, "dealer_response_time_hours": hours}


def sale(i, date, user="u1", listing="l1", dealer="d1", contact_id=None):
    return {"sale_id": f"x{i}", "sale_date": date, "contact_id": contact_id or f"c{i}", "user_id": user,
            "listing_id": listing, "dealer_id": dealer}


def funnel(spark, **rows):
    r = reporting_layer(typed_layer(feeds(spark, **rows), AS_OF))
    return r.agg_funnel_month


def test_strict_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-30",), ("20230618",), ("2023/05/07",), ("",),
                                (None,), ("n/a",), ("2024-1-05",)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_lead_timestamps_are_utc_instants(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02T03:04:05.250Z",), ("2024-01-02T03:04:05Z",),
                                ("2024-02-30 00:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5, 250000)
    assert got[2] is None and got[3] is None


def test_unanchored_sale_is_dropped(spark):
    rows = funnel(spark, users=[USER], dealers=[DEALER], listings=[LISTING],
                  searches=[search(1, "2024-01-10")], contacts=[contact(1, "2024-01-11")],
                  sales=[sale(1, "2024-02-03")]).collect()
    assert [(r.month_key, r.searches, r.contacts, r.sales) for r in rows] == [("2024-01", 1, 1, 0)]


def test_null_key_cell_keeps_searches_only(spark):
    user = dict(USER, geo=None)
    rows = funnel(spark, users=[user], dealers=[DEALER], listings=[LISTING],
                  searches=[search(1, "2024-01-10")], contacts=[contact(1, "2024-01-11")]).collect()
    assert [(r.searches, r.contacts) for r in rows] == [(1, 0)]


def test_rates_can_exceed_one_and_zero_denominators(spark):
    rows = funnel(spark, users=[USER], dealers=[DEALER], listings=[LISTING],
                  searches=[search(1, "2024-01-10")],
                  contacts=[contact(1, "2024-01-11"), contact(2, "2024-01-12")]).collect()
    assert rows[0].search_to_contact_rate == 2.0 and rows[0].contact_to_sale_rate == 0.0


def test_segments_come_from_dimensions_and_repeat(spark):
    # The search row logs desktop; the user row says mobile; the user appears twice.
    s = dict(search(1, "2024-01-10"), user_device="desktop")
    rows = funnel(spark, users=[USER, USER], dealers=[DEALER], listings=[LISTING], searches=[s]).collect()
    assert [(r.device, r.searches) for r in rows] == [("mobile", 2)]


def test_unknown_tier(spark):
    private = dict(LISTING, listing_id="l2", seller_type="private", dealer_id="")
    rows = funnel(spark, users=[USER], dealers=[DEALER], listings=[private],
                  searches=[search(1, "2024-01-10", listing="l2")]).collect()
    assert rows[0].dealer_tier == "unknown" and rows[0].seller_type == "private"


def test_buckets(spark):
    photos = spark.createDataFrame([(4,), (5,), (9,), (10,), (19,), (20,), (None,)], "p int")
    assert [r[0] for r in photos.select(photo_bucket("p")).collect()] == \
        ["0-4", "5-9", "5-9", "10-19", "10-19", "20+", "20+"]
    prices = spark.createDataFrame([(-0.05,), (0.0,), (0.05,), (0.15,), (None,)], "p double")
    assert [r[0] for r in prices.select(price_position_bucket("p")).collect()] == \
        ["below_market", "at_market", "slightly_above", "above_market", "above_market"]


def test_unknown_listings_give_null_rows_each(spark):
    t = typed_layer(feeds(spark, listings=[LISTING],
                          searches=[search(1, "2024-01-10", listing="zz1"), search(2, "2024-01-11", listing="zz2")]),
                    AS_OF)
    rows = reporting_layer(t).agg_listing_month.collect()
    assert sorted((r.listing_id, r.searches) for r in rows) == [(None, 1), (None, 1)]


def test_listing_revenue_per_listing_is_revenue(spark):
    charges = [{"revenue_id": f"r{i}", "revenue_date": "2024-01-15", "revenue_stream": "lead_fee",
                "listing_id": "l1", "amount_eur": a} for i, a in enumerate([10.0, 5.0])]
    t = typed_layer(feeds(spark, listings=[LISTING], searches=[search(1, "2024-01-10")], revenue=charges), AS_OF)
    row = reporting_layer(t).agg_listing_month.collect()[0]
    assert row.revenue_eur == 15.0 and row.revenue_per_listing_eur == 15.0


def test_dealer_attribution_and_idle_dealers(spark):
    dealers = [DEALER, dict(DEALER, dealer_id="d2"), dict(DEALER, dealer_id="d3")]
    # A lead names dealer d2 on dealer d1's listing; d3 is idle.
    t = typed_layer(feeds(spark, users=[USER], dealers=dealers, listings=[LISTING],
                          searches=[search(1, "2024-01-10")], contacts=[contact(1, "2024-01-11", dealer="d2")]),
                    AS_OF)
    r = reporting_layer(t)
    jan = {row.dealer_id: row for row in r.agg_dealer_month.where(F.col("month_key") == "2024-01").collect()}
    assert jan["d2"].contacts == 1 and jan["d1"].contacts == 0
    assert jan["d1"].search_to_contact_rate == 0.0
    assert jan["d3"].contacts == 0 and jan["d3"].revenue_eur == 0.0
    months = r.dim_date_month.count()
    assert r.agg_dealer_month.count() == 3 * months


def test_active_flag(spark):
    listings = [dict(LISTING, listing_id="a", listing_delisted_date="2025-01-30"),
                dict(LISTING, listing_id="b", listing_delisted_date="2025-01-31"),
                dict(LISTING, listing_id="c", listing_delisted_date=""),
                dict(LISTING, listing_id="d", listing_delisted_date="bad")]
    rows = typed.dim_listing(feeds(spark, listings=listings).listings, AS_OF).orderBy("listing_id").collect()
    assert [r.is_active for r in rows] == [0, 1, 1, 0]
    assert rows[0].vehicle_age_years == 5


def test_calendar_months_start_on_the_first(spark):
    raw = feeds(spark, searches=[search(1, "2024-02-28"), search(2, "2024-03-01")])
    cal = typed.dim_date(typed.date_bounds(raw))
    assert cal.count() == 3
    months = typed.dim_date_month(cal).orderBy("month_key").collect()
    assert [(m.month_key, m.month_start_date) for m in months] == \
        [("2024-02", dt.date(2024, 2, 1)), ("2024-03", dt.date(2024, 3, 1))]


@pytest.mark.parametrize("delisted,expected", [
    ("2024-05-01", ["2024-03", "2024-04", "2024-05"]),
    ("2024-03-05", ["2024-03"]),
    ("2024-01-05", []),
])
def test_active_listing_lifetimes(spark, delisted, expected):
    listing = dict(LISTING, listing_created_date="2024-03-20", listing_delisted_date=delisted)
    raw = feeds(spark, listings=[listing], searches=[search(1, "2024-01-01"), search(2, "2024-06-30")])
    t = typed_layer(raw, AS_OF)
    months = typed.dim_date_month(t.dim_date)
    got = sorted(r.month_key for r in marts.active_listings_month(t.dim_listing, months).collect())
    assert got == expected


def test_listing_months_sum_over_months(spark):
    listing = dict(LISTING, listing_created_date="2024-01-05", listing_delisted_date="2024-03-10")
    charges = [{"revenue_id": "r1", "revenue_date": "2024-02-01", "revenue_stream": "dealer_subscription",
                "dealer_id": "d1", "amount_eur": 30.0}]
    raw = feeds(spark, dealers=[DEALER], listings=[listing], revenue=charges,
                searches=[search(1, "2024-01-05"), search(2, "2024-03-30")])
    r = reporting_layer(typed_layer(raw, AS_OF))
    totals = reports.dealer_totals(r.agg_dealer_month).collect()[0]
    assert totals.active_listings == 3 and totals.revenue_per_listing_eur == 10.0


def test_money_sums_are_exact_under_any_partitioning(spark):
    df = spark.createDataFrame([(0.10,)] * 10, "a double")
    for n in (1, 3, 10):
        assert df.repartition(n).agg(exact_money_sum("a")).collect()[0][0] == 1.0


def test_growth_zero_prior_and_row_lags(spark):
    kpis = spark.createDataFrame([("k", "2024-01", 0.0), ("k", "2024-02", 5.0)], "kpi_name string, month_key string, kpi_value double")
    rows = growth.kpi_growth_drivers_month(kpis).orderBy("month_key").collect()
    assert rows[1].mom_abs_change == 5.0 and rows[1].mom_pct_change is None
    gap = spark.createDataFrame([("k", "2024-01", 10.0), ("k", "2024-02", 20.0), ("k", "2024-04", 40.0)],
                                "kpi_name string, month_key string, kpi_value double")
    by_row = growth.kpi_growth_drivers_month(gap).where("month_key = '2024-04'").collect()[0]
    by_month = growth.kpi_growth_drivers_month(gap, calendar=True).where("month_key = '2024-04'").collect()[0]
    assert by_row.mom_abs_change == 20.0 and by_month.mom_abs_change is None


def test_private_listings_drop_out_of_pricing(spark):
    listing = spark.createDataFrame(
        [("2024-01", "l1", None, "at_market", 3, 1), ("2024-01", "l2", "d1", "at_market", 2, 1)],
        "month_key string, listing_id string, dealer_id string, price_position_bucket string, contacts long, sales long")
    dealers = spark.createDataFrame([("d1", "small")], "dealer_id string, dealer_tier string")
    rows = reports.pricing_elasticity(listing, dealers).collect()
    assert [(r.dealer_tier, r.contacts, r.sales) for r in rows] == [("small", 2, 1)]


def test_empty_scope_totals_and_grouped(spark):
    f = funnel(spark, users=[USER], dealers=[DEALER], listings=[LISTING], searches=[search(1, "2024-01-10")])
    none = Scope("2030-01", "2030-12")
    totals = reports.funnel_totals(f, none).collect()
    assert [tuple(r) for r in totals] == [(0, 0, 0, 0.0, 0.0, 0.0)]
    assert reports.funnel_geo_tier(f, none).count() == 0


def test_bucket_order_is_text_order(spark):
    listing = spark.createDataFrame([("2024-01", b, 1, 0) for b in ("0-4", "5-9", "10-19", "20+")],
                                    "month_key string, photo_bucket string, searches long, contacts long")
    assert [r.photo_bucket for r in reports.photo_effect(listing).collect()] == ["0-4", "10-19", "20+", "5-9"]
    natural = reports.photo_effect(listing, natural_order=True).collect()
    assert [r.photo_bucket for r in natural] == ["0-4", "5-9", "10-19", "20+"]


def test_top_dealers_ties_and_default_range(spark):
    dealer = spark.createDataFrame(
        [("2024-01", f"d{i:02d}", "small", 1, 10.0, 1, 2, 3) for i in range(31)],
        "month_key string, dealer_id string, dealer_tier string, is_subscribed int, revenue_eur double, "
        "sales long, contacts long, active_listings long")
    top = reports.top_dealers(dealer, k=30).collect()
    assert [r.dealer_id for r in top] == [f"d{i:02d}" for i in range(30)] and top[0].rank == 1
    months = spark.createDataFrame([(f"2023-{m:02d}",) for m in range(1, 13)] + [("2024-01",), ("2024-02",)],
                                   "month_key string")
    rng = reports.default_month_range(months).collect()[0]
    assert (rng.start_month, rng.end_month) == ("2023-02", "2024-02")
    empty = spark.createDataFrame([], "month_key string")
    assert tuple(reports.default_month_range(empty).collect()[0]) == ("", "")


def test_sales_alert_threshold(spark):
    kpis = spark.createDataFrame(
        [("sales", "2024-01", 100.0), ("sales", "2024-02", 90.0), ("sales", "2024-03", 100.0),
         ("sales", "2024-04", 89.0)], "kpi_name string, month_key string, kpi_value double")
    alerts = diagnostics.kpi_alerts(kpis).collect()
    assert [(a.month_key, a.alert) for a in alerts] == [("2024-04", "sales_drop")]


def test_labels(spark):
    row = spark.createDataFrame([(1234567, 0, None, 1234567.5, 0.12345, 0.125, -12.3)],
                                "searches long, contacts long, sales long, revenue_eur double, "
                                "search_to_contact_rate double, contact_to_sale_rate double, "
                                "revenue_per_lead_eur double")
    got = reports.kpi_labels(row).collect()[0]
    assert got.searches_label == "1,234,567" and got.contacts_label == "0" and got.sales_label == "—"
    assert got.revenue_eur_label == "€1,234,568" and got.search_to_contact_rate_label == "12.3%"
    assert got.revenue_per_lead_eur_label == "€-12"


def test_value_concentration_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [("2024-01", f"d{i:03d}", float(rng.choice([0, 5, 5, 10, 50, 200]))) for i in range(200)]
    dealer = spark.createDataFrame(rows, "month_key string, dealer_id string, revenue_eur double")
    got = diagnostics.value_concentration(dealer, share=0.8).collect()
    ordered = sorted(rows, key=lambda r: (-r[2], r[1]))
    total, cum, expected = sum(r[2] for r in rows), 0.0, []
    for i, r in enumerate(ordered, start=1):
        cum += r[2]
        expected.append((i, r[1]))
        if cum >= 0.8 * total:
            break
    assert [(r.rank, r.dealer_id) for r in got] == expected


def test_money_sum_ignores_non_finite_amounts(spark):
    df = spark.createDataFrame([(1.25,), (float("nan"),), (None,), (float("inf"),)], "a double")
    assert df.agg(exact_money_sum("a")).collect()[0][0] == 1.25


def test_alerts_with_zero_prior_do_not_fail(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    kpis = spark.createDataFrame(
        [("sales", "2024-01", 0.0), ("sales", "2024-02", 5.0), ("sales", "2024-03", 1.0),
         ("revenue_eur", "2024-01", 10.0), ("contacts", "2024-01", 0.0),
         ("revenue_eur", "2024-02", 10.0), ("contacts", "2024-02", 4.0)],
        "kpi_name string, month_key string, kpi_value double")
    alerts = [(a.month_key, a.alert) for a in diagnostics.kpi_alerts(kpis).collect()]
    assert alerts == [("2024-03", "sales_drop")]


def test_related_metrics_never_duplicate_measures(spark):
    mart = spark.createDataFrame(
        [("2024-01", "l1", 10, 2, 1, 30.0), ("2024-02", "l1", 5, 1, 0, 10.0), ("2024-01", "l2", 4, 0, 0, 0.0)],
        "month_key string, listing_id string, searches long, contacts long, sales long, revenue_eur double")
    # l1 appears twice in the listing dimension with different makes.
    listings = spark.createDataFrame([("l1", "A"), ("l1", "B"), ("l2", "B")], "listing_id string, make string")
    months = spark.createDataFrame([("2024-01", 2024), ("2024-02", 2024)], "month_key string, year int")
    out = reports.related_metrics(
        mart, {"month_key": (months, ["year"]), "listing_id": (listings, ["make"])}, ["year"],
        ["searches", "contacts", "revenue_eur", "search_to_contact_rate"]).collect()
    assert [(r.year, r.searches, r.contacts, r.revenue_eur) for r in out] == [(2024, 19, 3, 40.0)]
    by_make = {r.make: r.searches for r in reports.related_metrics(
        mart, {"listing_id": (listings, ["make"])}, ["make"], ["searches"]).collect()}
    assert sum(by_make.values()) == 19


def test_metric_query_ratios_of_sums_and_rejects_missing_base(spark):
    dealer = spark.createDataFrame(
        [("2024-01", "d1", 10, 1, 100.0, 2), ("2024-02", "d1", 0, 0, 0.0, 2)],
        "month_key string, dealer_id string, contacts long, sales long, revenue_eur double, active_listings long")
    row = reports.metric_query(dealer, ["dealer_id"], ["contact_to_sale_rate", "revenue_per_listing_eur"]).collect()[0]
    assert (row.contact_to_sale_rate, row.revenue_per_listing_eur) == (0.1, 25.0)
    with pytest.raises(ValueError):
        reports.metric_query(dealer, ["dealer_id"], ["search_to_contact_rate"])


def test_trend_flags_boundaries_and_nulls(spark):
    rows = [("searches", "2024-02", 0.05), ("sales", "2024-02", -0.05), ("revenue_eur", "2024-02", 0.0),
            ("sales", "2024-03", 0.02), ("revenue_eur", "2024-03", -0.02),
            ("sales", "2024-04", 0.01), ("revenue_eur", "2024-04", 0.03),
            ("searches", "2024-05", None)]
    growth = spark.createDataFrame(rows, "kpi_name string, month_key string, mom_pct_change double")
    got = {r.month_key: (r.conversion_issue, r.monetization_leakage, r.pricing_or_fee_change)
           for r in diagnostics.trend_diagnosis(growth, flat=0.01).collect()}
    assert got == {"2024-02": (True, False, False), "2024-03": (False, True, False),
                   "2024-04": (False, False, True), "2024-05": (False, False, False)}


def test_value_concentration_empty_without_positive_revenue(spark):
    dealer = spark.createDataFrame([("2024-01", "d1", 5.0), ("2024-01", "d2", -5.0)],
                                   "month_key string, dealer_id string, revenue_eur double")
    assert diagnostics.value_concentration(dealer).count() == 0
