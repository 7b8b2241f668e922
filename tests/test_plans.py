"""Plan shape and invariants that matter on large inputs."""

import inspect
import os
import re

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import reports
from marketlens.operators.scope import Scope
from marketlens.plans.tables import TableStore

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
LAZY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "feeds_dir"]
    and name not in ("raw_feeds", "silver_build", "gold_build", "gold_export",
                     "value_concentration", "listing_value_concentration", "revenue_pivot")
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_joins_or_python(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = physical(jobs.agg_revenue_stream_month(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", jobs.agg_revenue_stream_month(spark, sf0001)
                         ._jdf.queryExecution().explainString(
                             spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas == ["revenue_date:string,revenue_stream:string,amount_eur:double"], (plan, schemas)


def test_scope_filters_reach_a_stored_mart(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    mart = jobs.agg_funnel_month(spark, sf0001)
    store.write(mart, "agg_funnel_month", "v1", partition_by=["month_key"])
    stored = store.read("agg_funnel_month")
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in mart.schema]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)
    scoped = reports.funnel_totals(stored, Scope("2023-01", "2023-06", {"geo": ["XA"]}))
    text = scoped._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert re.search(r"PartitionFilters: \[[^\]]*month_key", text)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and "geo" in pushed[0]


def test_stored_tables_are_compressed_well(spark, scratch):
    store = TableStore(spark, scratch)
    written = store.write(spark.range(10), "plain", "v1")
    checked = store.write_checked(spark.range(10), "checked", "v1", accept=lambda: True)
    for path in (written, checked):
        parts = [name for name in os.listdir(path) if name.startswith("part-")]
        assert parts and all(name.endswith(".zstd.parquet") for name in parts)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = jobs.raw_feeds(spark, sf0001)
    from marketlens.operators.reporting import reporting_layer
    from marketlens.operators.typed import typed_layer
    from marketlens.sources.feeds import RawFeeds

    shuffled = RawFeeds.of(**{k: v.repartition(5) for k, v in raw.as_dict().items()})
    a = reporting_layer(typed_layer(raw, jobs.RUN_DATE))
    b = reporting_layer(typed_layer(shuffled, jobs.RUN_DATE))
    for name in ("agg_funnel_month", "agg_listing_month", "agg_dealer_month", "agg_revenue_stream_month"):
        assert sorted(map(tuple, getattr(a, name).collect()), key=str) == \
            sorted(map(tuple, getattr(b, name).collect()), key=str)


def test_revenue_conservation_and_grid_size(spark, sf0001):
    r = jobs.reporting_tables(spark, sf0001)
    streams = r.agg_revenue_stream_month.agg(F.sum("revenue_eur")).collect()[0][0]
    facts = r.typed.fact_revenue.agg(F.sum("amount_eur")).collect()[0][0]
    assert abs(streams - facts) < 0.005
    assert r.agg_dealer_month.count() == r.dim_date_month.count() * r.dim_dealer.count()


def test_unanchored_funnel_conserves_events(spark, sf0001):
    from marketlens.operators import marts

    t = jobs.typed_tables(spark, sf0001)
    cells = marts.agg_funnel_month(t.fact_search, t.fact_contact, t.fact_sale,
                                   t.dim_user.dropDuplicates(["user_id"]), t.dim_listing.dropDuplicates(["listing_id"]),
                                   t.dim_dealer, keep_unanchored=True, null_safe=True)
    sums = cells.agg(F.sum("searches"), F.sum("contacts"), F.sum("sales")).collect()[0]
    assert tuple(sums) == (t.fact_search.count(), t.fact_contact.count(), t.fact_sale.count())


def test_sized_settings_scale_with_input():
    from marketlens.session import sized_settings

    small = sized_settings(10 * 1024 ** 2, 8)
    huge = sized_settings(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(huge["spark.sql.shuffle.partitions"]) == 204_801
    assert huge["spark.sql.adaptive.enabled"] == "true"


@pytest.fixture()
def no_broadcasts(spark):
    """Plans as for tables that are too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, old)


def test_funnel_aggregates_by_cell_only(spark, sf0001, no_broadcasts):
    """Groups by listing would fill a task's memory in proportion to the events it reads."""
    aggregates = [line for line in physical(jobs.agg_funnel_month(spark, sf0001)).split("\n") if "HashAggregate" in line]
    assert aggregates and not [line for line in aggregates if re.search(r"keys=\[[^\]]*(listing_id|user_id)", line)]


def test_key_uniqueness_shuffles_no_text(spark, sf0001, no_broadcasts):
    plan = physical(jobs.key_uniqueness(spark, sf0001))
    assert "Join" not in plan and "Exchange" in plan
    assert not [line for line in plan.split("\n") if "Exchange" in line and "search_intent" in line]
    aggregates = [line for line in plan.split("\n") if "HashAggregate" in line]
    assert aggregates and not [line for line in aggregates if re.search(r"keys=\[[^\]]*(search_intent|lead_channel)", line)]
