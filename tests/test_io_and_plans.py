"""Files, stored tables, snapshots, archives and streams on small hand-built inputs
(all rows and files are made up for the tests)."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.tables import TableStore
from marketlens.sources import exports
from marketlens.streaming import funnel as funnel_stream
from marketlens.streaming import incremental
from tests.feeds import frame

DEALER_HEADER = "dealer_id,dealer_tier,dealer_geo,is_subscribed,avg_response_time_hours,dealer_close_skill," \
                "price_elasticity_index"


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_export_single_file_header_only_and_no_replacement(spark, scratch):
    empty = spark.createDataFrame([], "month_key string, revenue_eur double")
    assert exports.csv_export(empty, scratch, "t_empty") == 0
    with open(f"{scratch}/t_empty.csv") as f:
        assert f.read() == "month_key,revenue_eur\n"
    df = spark.range(100).select(F.col("id").cast("string").alias("k")).repartition(7)
    assert exports.csv_export(df, scratch, "t") == 100
    assert [n for n in os.listdir(scratch) if n.startswith("t.")] == ["t.csv"]
    with pytest.raises(FileExistsError):
        exports.csv_export(df, scratch, "t")
    failing = df.withColumn("k", F.raise_error(F.lit("made-up failure")).cast("string"))
    report = exports.gold_export(spark, {"bad": failing, "ok": df}, scratch).collect()
    assert [(r.table_name, r.status) for r in report] == [("bad", "failed"), ("ok", "exported")]
    assert not os.path.exists(f"{scratch}/bad.csv")
    assert not [n for n in os.listdir(scratch) if n.startswith("_staging")]


def test_table_store_versions(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(3), "t", "001")
    store.write(spark.range(5), "t", "002")
    assert store.read("t").count() == 5 and store.read("t", "001").count() == 3
    store.write(spark.range(9), "t", "002")
    assert store.read("t").count() == 5 and store.versions("t") == ["001", "002"]
    os.makedirs(f"{scratch}/t/version=003/attempt=x")  # an interrupted attempt stays invisible
    assert store.read("t").count() == 5


def test_export_computes_the_funnel_once(spark, sf0001, scratch, monkeypatch):
    plans = {}

    def planned(_, tables, folder):
        plans.update({name: tables[name]._jdf.queryExecution().executedPlan().toString() for name in ("agg_funnel_month", "kpi_growth_drivers_month")})

    monkeypatch.setattr(jobs.exports, "gold_export", planned)
    jobs.export_reporting_tables(spark, sf0001, scratch)
    assert all("InMemoryTableScan" in plan for plan in plans.values())


def test_fold_sums_is_idempotent_per_batch(spark, scratch):
    store = TableStore(spark, scratch)
    delta = spark.createDataFrame([("a", 1), (None, 2)], "k string, n long")
    incremental.fold_sums(store, "t", delta, ["k"], ["n"], 0)
    incremental.fold_sums(store, "t", delta, ["k"], ["n"], 1)
    incremental.fold_sums(store, "t", delta, ["k"], ["n"], 1)
    assert sorted(store.read("t").collect(), key=str) == sorted([("a", 2), (None, 4)], key=str)


def test_streaming_funnel_counts_early_contact_once_search_arrives(spark, scratch):
    users = frame(spark, "users", [{"user_id": "u1", "geo": "XA", "device": "mobile", "user_type": "private"}])
    dealers = frame(spark, "dealers", [{"dealer_id": "d1", "dealer_tier": "small"}])
    listings = frame(spark, "listings", [{"listing_id": "l1", "seller_type": "dealer", "dealer_id": "d1"}])
    dirs = {f: f"{scratch}/in/{f}" for f in ("searches", "contacts", "sales")}
    for d in dirs.values():
        os.makedirs(d)
    store = TableStore(spark, f"{scratch}/state")

    def land(feed, name, rows):
        frame(spark, feed, rows).coalesce(1).write.parquet(f"{scratch}/stage/{name}")
        part = [p for p in os.listdir(f"{scratch}/stage/{name}") if p.startswith("part-")][0]
        os.rename(f"{scratch}/stage/{name}/{part}", f"{dirs[feed]}/{name}.parquet")

    def run():
        funnel_stream.run_funnel_stream(spark, dirs["searches"], dirs["contacts"], dirs["sales"], users, listings,
                                        dealers, store, f"{scratch}/ckpt", "2025-01-31").awaitTermination()

    land("contacts", "c1", [{"contact_id": "c1", "contact_date": "2024-01-05", "user_id": "u1", "listing_id": "l1"}])
    run()
    assert funnel_stream.current_funnel(store).count() == 0
    land("searches", "s1", [{"search_id": "s1", "search_date": "2024-01-03", "user_id": "u1",
                             "primary_viewed_listing_id": "l1"}])
    run()
    run()
    rows = funnel_stream.current_funnel(store).collect()
    assert [(r.month_key, r.searches, r.contacts, r.dealer_tier) for r in rows] == [("2024-01", 1, 1, "small")]


def test_bootstrap_creates_25_empty_tables_once(spark, scratch):
    from marketlens.plans.bootstrap import layer_bootstrap

    first = layer_bootstrap(spark, scratch).collect()
    assert len(first) == 25 and all(r.created for r in first)
    assert not any(r.created for r in layer_bootstrap(spark, scratch).collect())
    funnel_cols = TableStore(spark, f"{scratch}/reporting").read("agg_funnel_month").columns
    assert funnel_cols[:2] == ["month_key", "geo"] and "search_to_sale_rate" in funnel_cols


def test_dates_to_strings_and_calendar_lookup(spark):
    import datetime as dt

    from marketlens.operators import typed
    from marketlens.sources.feeds import dates_to_strings

    df = spark.createDataFrame([(dt.date(2024, 1, 2), dt.date(2024, 1, 3), 1)], "event_date date, Sale_DT date, n int")
    assert dict(dates_to_strings(df).dtypes) == {"event_date": "string", "Sale_DT": "string", "n": "int"}
    cal = typed.dim_date(spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
                                               "min_date date, max_date date"))
    fact = spark.createDataFrame([(dt.date(2024, 1, 2),), (None,)], "d date")
    rows = typed.calendar_lookup(fact, "d", cal).orderBy("date_key").collect()
    assert [(r.date_key, r.month_key) for r in rows] == [(None, None), (20240102, "2024-01")]


def _clean_inbound(spark, folder, searches=2):
    """A tiny consistent load (made up for the test) that passes every quality rule."""
    feeds = {
        "users": [{"user_id": "u1", "first_seen_date": "2024-01-02", "geo": "XA", "device": "mobile",
                   "user_type": "private"}],
        "dealers": [{"dealer_id": "d1", "dealer_tier": "small", "dealer_geo": "XA", "is_subscribed": 1}],
        "listings": [{"listing_id": "l1", "seller_type": "dealer", "dealer_id": "d1", "make": "M",
                      "photo_count": 8, "price_position_vs_market": 0.0, "is_featured": 0,
                      "listing_created_date": "2024-01-01", "listing_delisted_date": ""}],
        "searches": [{"search_id": f"s{i}", "search_date": "2024-01-10", "user_id": "u1",
                      "primary_viewed_listing_id": "l1"} for i in range(1, searches + 1)],
        "contacts": [{"contact_id": "c1", "contact_date": "2024-01-11", "search_id": "s1", "user_id": "u1",
                      "listing_id": "l1", "dealer_id": "d1"}],
        "sales": [{"sale_id": "x1", "sale_date": "2024-01-20", "contact_id": "c1", "search_id": "s1",
                   "user_id": "u1", "listing_id": "l1", "dealer_id": "d1"}],
        "revenue": [{"revenue_id": "r1", "revenue_date": "2024-01-11", "revenue_stream": "lead_fee",
                     "dealer_id": "d1", "listing_id": "l1", "contact_id": "c1", "sale_id": "", "amount_eur": 4.25}],
    }
    for feed, rows in feeds.items():
        exports.csv_export(frame(spark, feed, rows), folder, feed)


def test_daily_refresh_publishes_once_and_resumes(spark, scratch):
    import datetime as dt

    from marketlens.plans.refresh import daily_refresh

    inbound = f"{scratch}/in"
    _clean_inbound(spark, inbound)
    root = f"{scratch}/wh"
    first = [tuple(r) for r in daily_refresh(spark, inbound, root, dt.date(2025, 1, 31), "r1").collect()]
    assert first == [("ingest", 1, "done"), ("silver", 2, "done"), ("gold", 3, "done"),
                     ("validate", 4, "passed"), ("export", 5, "done")]
    again = [tuple(r) for r in daily_refresh(spark, inbound, root, dt.date(2025, 1, 31), "r1").collect()]
    assert again == first
    assert TableStore(spark, f"{root}/reporting").versions("agg_funnel_month") == ["r1"]
    exported = sorted(os.listdir(f"{root}/exports/run=r1"))
    assert len([n for n in exported if n.endswith(".csv")]) == 10
    funnel = exports.read_export(spark, f"{root}/exports/run=r1", "agg_funnel_month").collect()
    assert [(r.searches, r.contacts, r.sales) for r in funnel] == [(2, 1, 1)]


def test_audited_write_and_warn_only_rules(spark, scratch):
    from marketlens.operators import quality
    from marketlens.plans.tables import audited_write

    store = TableStore(spark, scratch)
    assert audited_write(store, spark.range(7), "t", "v1") == (7, 7)
    assert audited_write(store, spark.range(7), "t", "v1") == (7, 7)
    rules = spark.createDataFrame([("a", 10, 0), ("b", 10, 3)], "rule string, rows_checked long, violations long")
    strict = {r.rule: r.violations for r in quality.publish_gate([rules]).collect()}
    lenient = {r.rule: r.violations for r in quality.publish_gate([rules], warn_only=["b"]).collect()}
    assert strict["publish"] == 1 and lenient["publish"] == 0 and lenient["b"] == 3


def test_multi_part_export_reads_back(spark, scratch):
    df = spark.range(1000).select(F.col("id").cast("string").alias("month_key"),
                                  (F.col("id") * 0.25).alias("revenue_eur")).repartition(4)
    assert exports.csv_export(df, scratch, "big", single_file=False) == 1000
    parts = [n for n in os.listdir(f"{scratch}/big.csv") if n.startswith("part-")]
    assert len(parts) > 1
    back = spark.read.schema("month_key string, revenue_eur double").option("header", True).csv(f"{scratch}/big.csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_revenue_stream_late_refund_updates_its_month(spark, scratch):
    from marketlens.streaming import revenue as revenue_stream

    inbound = f"{scratch}/in"
    os.makedirs(inbound)
    store = TableStore(spark, f"{scratch}/state")

    def land(name, rows):
        frame(spark, "revenue", rows).coalesce(1).write.parquet(f"{scratch}/stage/{name}")
        part = [p for p in os.listdir(f"{scratch}/stage/{name}") if p.startswith("part-")][0]
        os.rename(f"{scratch}/stage/{name}/{part}", f"{inbound}/{name}.parquet")

    def run():
        revenue_stream.run_revenue_stream(spark, inbound, store, f"{scratch}/ckpt").awaitTermination()

    land("a", [{"revenue_id": "r1", "revenue_date": "2024-01-10", "revenue_stream": "lead_fee", "amount_eur": 4.25},
               {"revenue_id": "r2", "revenue_date": "2024-02-03", "revenue_stream": "lead_fee", "amount_eur": 4.25}])
    run()
    # A late January charge and a refund of the first one arrive after February's.
    land("b", [{"revenue_id": "r3", "revenue_date": "2024-01-20", "revenue_stream": "lead_fee", "amount_eur": 0.10},
               {"revenue_id": "r4", "revenue_date": "2024-01-25", "revenue_stream": "lead_fee", "amount_eur": -4.25},
               {"revenue_id": "r5", "revenue_date": "bad", "revenue_stream": None, "amount_eur": None}])
    run()
    run()
    got = {(r.month_key, r.revenue_stream): r.revenue_eur for r in revenue_stream.current_revenue(store).collect()}
    assert got == {("2024-01", "lead_fee"): 0.10, ("2024-02", "lead_fee"): 4.25, (None, None): None}
