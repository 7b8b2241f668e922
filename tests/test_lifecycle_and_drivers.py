"""Reports that follow events by id, and those on drivers and stock, on small feeds (all rows are made up)."""

import datetime as dt

import pytest

from marketlens.operators import drivers, stock
from marketlens.operators.reporting import reporting_layer
from marketlens.operators.typed import typed_layer
from tests.feeds import feeds

AS_OF = dt.date(2025, 1, 31)


def typed(spark, **rows):
    return typed_layer(feeds(spark, **rows), AS_OF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def search(id, date="2024-01-05", listing="l1", user="u1"):
    return {"search_id": id, "search_date": date, "user_id": user, "primary_viewed_listing_id": listing}


def lead(id, search="", date="2024-02-01", dealer="d1", listing="l1", user="u1"):
    return {"contact_id": id, "search_id": search, "contact_date": date, "dealer_id": dealer, "listing_id": listing, "user_id": user}


def sale(id, lead="", date="2024-03-01", arranged=1):
    return {"sale_id": id, "contact_id": lead, "sale_date": date, "is_marketplace_facilitated": arranged}


def charge(id, amount, lead="", sale="", date="2024-04-01"):
    return {"revenue_id": id, "amount_eur": amount, "contact_id": lead, "sale_id": sale, "revenue_date": date}


def marts(spark, funnel, listing):
    names = "geo device user_type seller_type dealer_tier".split()
    f = spark.createDataFrame([(*[r.get(n) for n in names], *r["n"]) for r in funnel], ", ".join(f"{n} string" for n in names) + ", searches long, contacts long, sales long")
    l = spark.createDataFrame([(r.get("make"), r.get("age"), None, None, None, *r["n"]) for r in listing],
                              "make string, vehicle_age_years int, is_featured int, photo_bucket string, price_position_bucket string, searches long, contacts long, sales long")
    return f, l


def test_attributes_are_ranked_by_how_much_conversion_differs(spark):
    f, l = marts(
        spark,
        [{"geo": "XA", "device": "mobile", "n": (100, 30, 0)}, {"geo": "XB", "device": "mobile", "n": (60, 5, 0)},
         {"geo": "XB", "device": "desktop", "n": (40, 5, 0)}, {"geo": None, "device": "desktop", "n": (60, 10, 0)}],
        [{"make": "m", "age": 3, "n": (10, 10, 1)}, {"make": "k", "age": 4, "n": (0, 0, 0)}])
    found = {(r.stage, r.driver): r for r in drivers.conversion_drivers(f, l).collect()}
    geo, device = found["search_to_contact", "geo"], found["search_to_contact", "device"]
    # geo: rates 0.3 and 0.1 of 100 each around 0.2, so (100 * 0.01 * 2 / 0.16 - 1) / 200
    assert (geo.value_count, geo.rank) == (2, 1) and geo.overall_rate == pytest.approx(0.2) and geo.strength == pytest.approx(0.0575)
    # device: 35 of 160 and 15 of 100 around 50 of 260
    p = 50 / 260
    spread = (160 * (35 / 160 - p) ** 2 + 100 * (0.15 - p) ** 2) / (p * (1 - p))
    assert device.strength == pytest.approx((spread - 1) / 260)
    make = found["search_to_contact", "make"]  # everything converts: no strength; makes without searches are left out
    assert (make.value_count, make.overall_rate, make.strength) == (1, 1.0, 0.0)
    assert found["contact_to_sale", "geo"].strength == 0.0 and ("contact_to_sale", "user_type") not in found


def test_changes_of_segments_add_up(spark):
    mart = spark.createDataFrame(
        [("2024-01", "a", 10, 1.1), ("2024-01", None, 5, None), ("2024-02", "a", 4, 1.4), ("2024-02", "b", 9, 2.0), ("2024-04", "b", 9, 2.0), (None, "a", 99, 9.0)],
        "month_key string, tier string, sales long, revenue_eur double")
    found = drivers.change_drivers(mart, ["sales", "revenue_eur"], ["tier"], {"mom": 1, "two": 2})
    assert rows(found.where("comparison = 'mom' and measure = 'sales' and month_key = '2024-02'").drop("comparison", "measure", "month_key", "dimension").orderBy("rank")) == [
        ("b", 9.0, 0.0, 9.0, -2.0, -4.5, 1), ("a", 4.0, 10.0, -6.0, -2.0, 3.0, 2), (None, 0.0, 5.0, -5.0, -2.0, 2.5, 3)]
    money = {r.segment: (r.change, r.total_change) for r in found.where("measure = 'revenue_eur' and comparison = 'two'").collect()}
    assert money == {"a": (-1.1, 0.9), "b": (2.0, 0.9), None: (0.0, 0.9)}
    assert found.where("month_key = '2024-01'").count() == 0


def listing(id, created="2023-12-05", delisted="", make="m", **more):
    return {"listing_id": id, "make": make, "listing_created_date": created, "listing_delisted_date": delisted, "dealer_id": "d1", **more}


def test_stock_is_counted_from_starts_and_ends(spark):
    t = typed(
        spark,
        listings=[listing("l1"), listing("l2", "2024-01-31", "2024-02-01"), listing("l2", "2024-01-31", "2024-02-01"), listing("l3", "2024-03-01", "2024-01-01"),
                  listing("l4", "n/a"), listing("l5", make=" "), listing("l6", "2024-03-09", make="k")],
        searches=[search("s1"), search("s2", "2024-02-02"), search("s3", "2024-03-02", "l6"), search("s4", "2024-01-02", "l6"), search("s5", "n/a")],
        contacts=[lead("c1", "s1", "2024-01-09"), lead("c2", "s1", "2024-01-09")])
    r = reporting_layer(t)
    assert rows(stock.supply_demand_month(r.dim_listing, r.agg_listing_month)) == [
        ("2024-01", "k", 0, 1, 0, None, None), ("2024-01", "m", 3, 1, 2, 1 / 3, 2 / 3),
        ("2024-02", "m", 3, 1, 0, 1 / 3, 0.0),
        ("2024-03", "k", 1, 1, 0, 1.0, 0.0), ("2024-03", "m", 1, 0, 0, 0.0, 0.0)]


def test_live_listings_that_lose_leads_get_actions(spark):
    fine = {"photo_count": 9, "price_position_vs_market": 0.0, "is_featured": 1}
    t = typed(
        spark,
        listings=[listing("l1", **fine | {"photo_count": 4}), listing("l2", **fine | {"price_position_vs_market": 0.15, "is_featured": 0}), listing("l3", **fine),
                  listing("l4"), listing("l5", delisted="2024-02-01", photo_count=0), listing("l6", **fine | {"is_featured": 0})],
        searches=[search(f"s{i}", listing=f"l{i % 5 + 1}") for i in range(50)] + [search("e", listing="")],
        contacts=[lead("c1", listing="l2"), lead("c2", listing="l3"), lead("c3", listing="l3"), lead("c4", listing="l3"), lead("c5", listing="l6"), lead("c6", listing="")])
    found = rows(stock.listing_actions(t.dim_listing, t.fact_search, t.fact_contact))
    # 5 leads on 40 searches of live listings: 1.25 leads are due for each listing's 10 searches
    assert found == [("l1", "d1", 10, 0, 1.25, True, False, False), ("l2", "d1", 10, 1, 0.25, False, True, True)]
