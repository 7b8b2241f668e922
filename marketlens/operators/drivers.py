"""What conversion depends on, and which segments drive growth and leakage.

Each mart is read once: a row is written out for every attribute that is looked at, and summed per value
within its task, so what is shuffled is as small as the attributes' values are few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.metrics import MONEY_SCALE, money_units
from marketlens.session import reliable_checkpoint

FUNNEL_DRIVERS = ("geo", "device", "user_type", "seller_type", "dealer_tier")
LISTING_DRIVERS = ("make", "vehicle_age_years", "is_featured", "photo_bucket", "price_position_bucket")
# Conversion stages: what is converted, and into what.
STAGES = {"search_to_contact": ("searches", "contacts"), "contact_to_sale": ("contacts", "sales")}


def _by_value(mart: DataFrame, dimensions: Sequence[str], keys: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """Sums per dimension and value (as text) from one pass over a mart."""
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dimensions]))
    rows = mart.select(*keys, *[value.alias(name) for name, value in sums.items()], values.alias("of"))
    return rows.groupBy(*keys, F.col("of.dimension").alias("dimension"), F.col("of.segment").alias("segment")).agg(
        *[F.sum(name).alias(name) for name in sums])


def conversion_drivers(funnel: DataFrame, listing: DataFrame) -> DataFrame:
    """Rank user, listing and dealer attributes by how strongly conversion differs between their values.

    An attribute's strength is the part of conversion's variance that its values explain, less what as many values would
    explain by chance. It is about 0, or a little below, where an attribute says nothing, so attributes with many and with
    few values compare fairly.
    """
    counts = {name: F.col(name) for name in ("searches", "contacts", "sales")}
    sums = _by_value(funnel, FUNNEL_DRIVERS, [], counts).unionByName(_by_value(listing, LISTING_DRIVERS, [], counts))
    stages = F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(base).alias("base"), F.col(outcome).alias("outcome")) for stage, (base, outcome) in STAGES.items()]))
    values = sums.where("segment is not null").select(F.col("dimension").alias("driver"), stages.alias("s")).select("driver", "s.*").where("base > 0")
    driver = Window.partitionBy("stage", "driver")
    total = F.sum("base").over(driver)
    rated = values.withColumn("total", total).withColumn("overall_rate", F.sum("outcome").over(driver) / total)
    overall = F.col("overall_rate")
    distance = F.col("outcome") / F.col("base") - overall
    strengths = rated.groupBy("stage", "driver", "overall_rate", "total").agg(
        F.count(F.lit(1)).alias("value_count"), F.sum(F.col("base") * distance * distance).alias("squares"))
    varies = (overall > 0) & (overall < 1)
    explained = (F.col("squares") / (overall * (1 - overall)) - (F.col("value_count") - 1)) / F.col("total")
    found = strengths.select("stage", "driver", "value_count", "overall_rate", F.when(varies, explained).otherwise(0.0).alias("strength"))
    rank = F.row_number().over(Window.partitionBy("stage").orderBy(F.desc("strength"), "driver"))
    return found.withColumn("rank", rank).orderBy("stage", "rank")


# Steps back to the month that a month is compared with, counted in the mart's own months.
COMPARISONS = {"mom": 1, "yoy": 12}


def change_drivers(mart: DataFrame, measures: Sequence[str], dimensions: Sequence[str], comparisons: Mapping[str, int] = COMPARISONS) -> DataFrame:
    """Each segment's part in the change of measures between months of a mart.

    A segment is any value of a dimension, NULL included, so that a month's changes add up to the whole. Cells that the mart
    lacks count as 0, months without an earlier one to compare with have no row. Measures named `..._eur` are compared in
    whole cents. Segments are ranked by the size of their change.
    """
    dated = mart.where("month_key is not null")
    money = {name for name in measures if name.endswith("_eur")}
    # Stored, so that the mart is computed once for the sums and the calendar.
    sums = reliable_checkpoint(_by_value(dated, dimensions, ["month_key"], {name: money_units(name) if name in money else F.col(name) for name in measures}))
    # The calendar is short: its months fit into one value, which every segment is laid out over.
    months = sums.select(F.sort_array(F.collect_set("month_key"))).scalar()
    amounts = F.map_from_entries(F.collect_list(F.struct("month_key", F.struct(*measures))))
    segments = sums.groupBy("dimension", "segment").agg(amounts.alias("cells")).withColumn("months", months)

    def cell(month: Column, name: str) -> Column:
        value = F.coalesce(F.col("cells")[month][name], F.lit(0))
        return (F.round(value / (MONEY_SCALE // 100)) if name in money else value).cast("decimal(38,0)")

    steps = F.array(*[F.struct(F.lit(name).alias("comparison"), F.lit(back).alias("back")) for name, back in comparisons.items()])
    pairs = segments.select("*", F.posexplode("months").alias("at", "month_key")).select("*", F.explode(steps).alias("step")).where("at >= step.back")
    prior = F.get("months", F.col("at") - F.col("step.back"))
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.lit(100 if name in money else 1).alias("unit"), cell(F.col("month_key"), name).alias("now"), cell(prior, name).alias("before"))
        for name in measures]))
    cells = pairs.select("step.comparison", "month_key", "dimension", "segment", values.alias("v")).select(
        "comparison", "month_key", "v.measure", "dimension", "segment", "v.unit", "v.now", "v.before", (F.col("v.now") - F.col("v.before")).alias("moved"))
    whole = Window.partitionBy("comparison", "month_key", "measure", "dimension")
    largest_first = whole.orderBy(F.desc(F.abs("moved")), F.asc_nulls_last("segment"))

    def amount(name: str) -> Column:
        return F.col(name).cast("double") / F.col("unit")

    return cells.withColumns({"total": F.sum("moved").over(whole), "rank": F.row_number().over(largest_first).cast("long")}).select(
        "comparison", "month_key", "measure", "dimension", "segment", amount("now").alias("value"), amount("before").alias("prior_value"),
        amount("moved").alias("change"), amount("total").alias("total_change"),
        F.when(F.col("total") != 0, F.col("moved").cast("double") / F.col("total").cast("double")).alias("share_of_change"), "rank")
