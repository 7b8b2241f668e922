"""Feed files with line breaks in values, wrong headers and malformed rows; lasting totals of streams (all made up)."""

import os
import random

import pytest

from marketlens.operators import marts
from marketlens.plans.tables import TableStore
from marketlens.sources import  exports
from marketlens.streaming import revenue
from tests.feeds import frame
from tests.test_io_and_plans import write


@pytest.fixture()
def small_parts(spark):
    """Let tasks start every few bytes, in the middle of records."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "97")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def dealers(spark, count=60):
    draw = random.Random(1)
    odd = ["a\nb", 'say "hi"\n\n"', "\n", "x,y\r\nz", "", None, "plain", '""', "long\n" * 30]
    return frame(spark, "dealers", [{"dealer_id": f"{i:03}", "dealer_tier": draw.choice(odd), "dealer_geo": draw.choice(odd), "is_subscribed": 1} for i in range(count)])


def rows(df):
    return sorted(df.collect(), key=str)


def test_large_amounts_keep_their_value(spark, scratch):
    charges = frame(spark, "revenue", [{"revenue_date": "2024-01-01", "revenue_stream": "s", "amount_eur": x} for x in (2e15, 3e15, -1e15, None, float("nan"))])
    dated = charges.withColumn("revenue_date", charges.revenue_date.cast("date"))
    assert [tuple(r) for r in marts.agg_revenue_stream_month(dated).collect()] == [("2024-01", "s", 4e15)]
    charges.write.parquet(f"{scratch}/in")
    store = TableStore(spark, f"{scratch}/state")
    revenue.run_revenue_stream(spark, f"{scratch}/in", store, f"{scratch}/ckpt").awaitTermination()
    assert [tuple(r) for r in revenue.current_revenue(store).collect()] == [("2024-01", "s", 4e15)]
    revenue.run_revenue_stream(spark, f"{scratch}/in", store, f"{scratch}/ckpt").awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        revenue.run_revenue_stream(spark, f"{scratch}/in", store, f"{scratch}/new")
