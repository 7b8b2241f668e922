"""Monthly KPI series and their month-over-month and year-over-year growth.

The KPI table is tiny (KPIs x months), so its windows partition by KPI and
never hold more than one KPI's history in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import exact_money_sum, pct_change, safe_ratio

FUNNEL_KPIS = ("searches", "contacts", "sales", "search_to_contact_rate", "contact_to_sale_rate")
REVENUE_KPI = "revenue_eur"
KPI_NAMES = FUNNEL_KPIS + (REVENUE_KPI,)


def funnel_month_totals(funnel: DataFrame) -> DataFrame:
    """Funnel volumes and rates per non-NULL month (one aggregate over the mart)."""
    sums = (
        funnel.where(F.col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum("contacts").alias("contacts"),
            F.sum("sales").alias("sales"),
        )
    )
    return sums.select(
        "month_key",
        "searches",
        "contacts",
        "sales",
        safe_ratio("contacts", "searches").alias("search_to_contact_rate"),
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
    )


def revenue_month_totals(streams: DataFrame) -> DataFrame:
    """Revenue per non-NULL month, summed over streams."""
    return (
        streams.where(F.col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(exact_money_sum("revenue_eur").alias(REVENUE_KPI))
    )


def revenue_kpi(streams: DataFrame) -> DataFrame:
    """The revenue series of ``kpi_long``, which needs no funnel."""
    return revenue_month_totals(streams).select(
        F.lit(REVENUE_KPI).alias("kpi_name"), "month_key", F.col(REVENUE_KPI).alias("kpi_value")
    )


def kpi_long(funnel: DataFrame, streams: DataFrame) -> DataFrame:
    """KPI series in long form: (kpi_name, month_key, kpi_value).

    One aggregate of the funnel mart is unpivoted into five series instead of
    scanning the mart once per KPI; each KPI keeps only its own source's months.
    """
    funnel_totals = funnel_month_totals(funnel).select(
        "month_key", *[F.col(k).cast("double").alias(k) for k in FUNNEL_KPIS]
    )
    funnel_long = funnel_totals.unpivot(
        ["month_key"], list(FUNNEL_KPIS), "kpi_name", "kpi_value"
    )
    return funnel_long.select("kpi_name", "month_key", "kpi_value").unionByName(revenue_kpi(streams))


def kpi_growth_drivers_month(kpis: DataFrame, *, calendar: bool = False) -> DataFrame:
    """Absolute and relative change against the prior month and the prior year, per KPI.

    By default the prior month is the previous row of the KPI and the prior year
    twelve rows back, so a missing month shifts both. With ``calendar=True`` the
    priors are the calendar months one and twelve months earlier (NULL if absent).
    """
    if calendar:
        idx = (F.year(F.to_date(F.concat("month_key", F.lit("-01")))) * 12
               + F.month(F.to_date(F.concat("month_key", F.lit("-01")))))
        base = kpis.withColumn("_month_index", idx)
        w = Window.partitionBy("kpi_name").orderBy("_month_index")
        prior_month = F.max("kpi_value").over(w.rangeBetween(-1, -1))
        prior_year = F.max("kpi_value").over(w.rangeBetween(-12, -12))
    else:
        base = kpis
        w = Window.partitionBy("kpi_name").orderBy("month_key")
        prior_month = F.lag("kpi_value", 1).over(w)
        prior_year = F.lag("kpi_value", 12).over(w)
    with_priors = base.select(
        "kpi_name", "month_key", "kpi_value",
        prior_month.alias("_prior_month"), prior_year.alias("_prior_year"),
    )
    return with_priors.select(
        "kpi_name",
        "month_key",
        "kpi_value",
        (F.col("kpi_value") - F.col("_prior_month")).alias("mom_abs_change"),
        pct_change("kpi_value", "_prior_month").alias("mom_pct_change"),
        (F.col("kpi_value") - F.col("_prior_year")).alias("yoy_abs_change"),
        pct_change("kpi_value", "_prior_year").alias("yoy_pct_change"),
    )
