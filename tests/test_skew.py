"""Marts stay exact when one user and one listing hold a third of all events, with
adaptive skew handling at very low thresholds and with it off (rows are made up for
the test)."""

import datetime as dt

from marketlens.operators.reporting import reporting_layer
from marketlens.operators.typed import typed_layer
from tests.feeds import feeds

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def skewed_feeds(spark):
    users = [{"user_id": f"u{i}", "geo": f"X{i % 3}", "device": "mobile", "user_type": "private"} for i in range(60)]
    listings = [{"listing_id": f"l{i}", "seller_type": "dealer", "dealer_id": "d0"} for i in range(60)]
    searches = []
    for i in range(3000):
        user = "u0" if i % 3 == 0 else f"u{i % 60}"
        listing = "l7" if i % 3 == 1 else f"l{(i * 7) % 60}"
        searches.append({"search_id": f"s{i}", "search_date": f"2024-0{1 + i % 3}-1{i % 9}", "user_id": user,
                         "primary_viewed_listing_id": listing})
    contacts = [{"contact_id": f"c{i}", "contact_date": s["search_date"], "user_id": s["user_id"],
                 "listing_id": s["primary_viewed_listing_id"]} for i, s in enumerate(searches[::5])]
    return feeds(spark, users=users, listings=listings, dealers=[{"dealer_id": "d0", "dealer_tier": "mid"}],
                 searches=searches, contacts=contacts)


def funnel_rows(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = reporting_layer(typed_layer(skewed_feeds(spark), dt.date(2025, 1, 31))).agg_funnel_month
        rows = sorted(map(tuple, df.collect()), key=str)
        plan = df._jdf.queryExecution().executedPlan().toString()
        return rows, plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_funnel_exact_under_skew_splitting(spark):
    split_rows, plan = funnel_rows(spark, SKEW_SETTINGS)
    plain_rows, _ = funnel_rows(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"})
    assert split_rows == plain_rows
    assert sum(r[6] for r in split_rows) == 3000


def test_funnel_does_not_sort_its_events(spark):
    _, plan = funnel_rows(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    assert "ShuffledHashJoin [user_id" in plan and "ShuffledHashJoin [listing_id" in plan
