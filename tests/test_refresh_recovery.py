"""Stopped, repeated and incomplete refreshes (all rows and files are made up for the tests)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.operators import growth, quality
from marketlens.plans.refresh import daily_refresh, publish
from marketlens.plans.tables import TableStore
from marketlens.sources import exports
from tests.feeds import frame
from tests.test_io_and_plans import _clean_inbound, write

AS_OF = dt.date(2025, 1, 31)


def statuses(df):
    return [r.status for r in df.orderBy("stage_order").collect()]


def test_missing_feed_blocks_until_it_arrives(spark, scratch):
    inbound, root = f"{scratch}/in", f"{scratch}/wh"
    _clean_inbound(spark, inbound)
    os.rename(f"{inbound}/revenue.csv", f"{scratch}/late.csv")
    assert statuses(daily_refresh(spark, inbound, root, AS_OF, "r1")) == ["incomplete"] + ["blocked"] * 4
    assert not os.path.exists(f"{root}/exports")
    os.rename(f"{scratch}/late.csv", f"{inbound}/revenue.csv")
    assert statuses(daily_refresh(spark, inbound, root, AS_OF, "r1")) == ["done", "done", "done", "passed", "done"]


def test_failed_export_publishes_nothing_and_is_retried(spark, scratch):
    ok = spark.range(2).select(F.col("id").cast("string").alias("k"))
    bad = ok.withColumn("k", F.raise_error(F.lit("made-up failure")).cast("string"))
    assert publish(spark, {"a": ok, "b": bad}, scratch, "r1") == "failed"
    assert not os.path.exists(f"{scratch}/run=r1")
    assert publish(spark, {"a": ok, "b": ok}, scratch, "r1") == "done"
    assert {n for n in os.listdir(f"{scratch}/run=r1") if n.endswith(".csv") and n[0] != "."} == {"a.csv", "b.csv"}
    assert publish(spark, {"a": ok, "b": ok}, scratch, "r1") == "done"


def test_large_month_is_written_by_several_tasks(spark, scratch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 100 == 0, "2024-02").otherwise("2024-01").alias("month_key"),
            F.sha2(F.col("id").cast("string"), 256).alias("v"))
        store = TableStore(spark, scratch)
        path = store.write(rows, "mart", "v1", ["month_key"]).removeprefix("file:")
    finally:
        spark.conf.set(key, old)
    parts = [n for n in os.listdir(f"{path}/month_key=2024-01") if n.startswith("part-")]
    assert len(parts) > 1
    assert store.read("mart").where("month_key = '2024-02'").count() == 2000


def test_reconciliation_finds_a_wrong_kpi_table(spark):
    charges = frame(spark, "revenue", [{"revenue_date": "2024-01-11", "amount_eur": 4.25}]).select(
        F.to_date("revenue_date").alias("revenue_date"), "amount_eur")
    streams = spark.createDataFrame([("2024-01", "lead_fee", 4.25)],
                                    "month_key string, revenue_stream string, revenue_eur double")
    right = growth.revenue_kpi(streams)
    wrong = right.withColumn("kpi_value", F.lit(5.0))
    assert [quality.reconcile_revenue(charges, streams, k).first().matched for k in (right, wrong)] == [True, False]
