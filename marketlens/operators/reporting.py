"""The reporting layer: month calendar, conformed dimensions, four marts and KPI growth."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from marketlens.operators import growth, marts, typed
from marketlens.operators.typed import TypedLayer

REPORTING_TABLES = (
    "dim_date_month", "dim_geo", "dim_make", "dim_dealer", "dim_listing", "agg_funnel_month",
    "agg_listing_month", "agg_dealer_month", "agg_revenue_stream_month", "kpi_growth_drivers_month",
)


class ReportingLayer:
    """The ten reporting tables (plus the KPI series they derive from).

    Each table is planned on first use from the typed layer and kept, so reading
    one mart never plans the others.
    """

    def __init__(self, t: TypedLayer):
        self.typed = t

    @cached_property
    def dim_date_month(self) -> DataFrame:
        return typed.dim_date_month(self.typed.dim_date)

    @cached_property
    def dim_geo(self) -> DataFrame:
        return typed.dim_geo(self.typed.dim_user)

    @cached_property
    def dim_make(self) -> DataFrame:
        return typed.dim_make(self.typed.dim_listing)

    @cached_property
    def dim_dealer(self) -> DataFrame:
        return self.typed.dim_dealer

    @cached_property
    def dim_listing(self) -> DataFrame:
        return self.typed.dim_listing

    @cached_property
    def agg_funnel_month(self) -> DataFrame:
        t = self.typed
        return marts.agg_funnel_month(
            t.fact_search, t.fact_contact, t.fact_sale, t.dim_user, t.dim_listing, t.dim_dealer
        )

    @cached_property
    def agg_listing_month(self) -> DataFrame:
        t = self.typed
        return marts.agg_listing_month(
            t.fact_search, t.fact_contact, t.fact_sale, t.fact_revenue, t.dim_listing
        )

    @cached_property
    def agg_dealer_month(self) -> DataFrame:
        t = self.typed
        return marts.agg_dealer_month(
            t.dim_dealer, t.dim_listing, self.dim_date_month, t.fact_search, t.fact_contact,
            t.fact_sale, t.fact_revenue,
        )

    @cached_property
    def agg_revenue_stream_month(self) -> DataFrame:
        return marts.agg_revenue_stream_month(self.typed.fact_revenue)

    @cached_property
    def kpi_long(self) -> DataFrame:
        return growth.kpi_long(self.agg_funnel_month, self.agg_revenue_stream_month)

    @cached_property
    def kpi_growth_drivers_month(self) -> DataFrame:
        return growth.kpi_growth_drivers_month(self.kpi_long)

    def tables(self) -> dict[str, DataFrame]:
        """The ten published tables, in build order."""
        return {name: getattr(self, name) for name in REPORTING_TABLES}


def reporting_layer(t: TypedLayer) -> ReportingLayer:
    return ReportingLayer(t)
