"""Exports of reporting tables as single header CSV files, and loading them back.

An export is written into a staging folder and renamed to its final name only
when complete, so a failed export never leaves a partial file under the final
name. Existing exports are never replaced: each run exports into its own folder.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import side_by_side
from marketlens.sources import fs
from marketlens.sources.csv_options import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from marketlens.sources.schemas import REPORTING_DDL

log = logging.getLogger(__name__)

# Exports the dashboards need, and exports they use when present.
REQUIRED_EXPORTS = ("agg_funnel_month", "agg_listing_month", "agg_dealer_month",
                    "agg_revenue_stream_month", "kpi_growth_drivers_month")
OPTIONAL_EXPORTS = ("dim_date_month", "dim_dealer", "dim_listing")

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])

HEALTH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("required", T.BooleanType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("error", T.BooleanType()),
])


def export_path(folder: str, table_name: str, compression: str = "none") -> str:
    return f"{folder.rstrip('/')}/{table_name}.csv{'.gz' if compression == 'gzip' else ''}"


def csv_export(df: DataFrame, folder: str, table_name: str, single_file: bool = True, compression: str = "none") -> int:
    """Write ``<folder>/<table_name>.csv`` with a header and return its data rows.

    ``single_file`` gathers the rows into one file, as dashboards expect; otherwise the
    export is a folder of part files written in parallel. For one file, the rows are
    first stored as a compressed table by the tasks that make them, and one task copies
    that: much less than shuffling whole rows to it. An empty table gives a header-only file.
    Parts may be compressed (``gzip``); a compressed single file is named ``<table_name>.csv.gz``.
    """
    folder = folder.rstrip("/")
    target = export_path(folder, table_name, compression if single_file else "none")
    if fs.exists(spark := df.sparkSession, target):
        raise FileExistsError(f"{target} already exists; exports are never replaced")
    staging = f"{folder}/_staging_{table_name}_{uuid.uuid4().hex}"
    obs = Observation(f"export_{table_name}_{uuid.uuid4().hex[:6]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    made = f"{staging}_rows"
    try:
        if single_file:
            out.write.mode("errorifexists").parquet(made, compression="zstd")
            out = spark.read.schema(df.schema).parquet(made).coalesce(1)
        out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(staging, compression=compression)
        rows = int(obs.get["rows"])
        if single_file:
            parts = [p for p in fs.list_files(spark, staging) if fs.base_name(p).startswith("part-")]
            if not parts and compression == "none":
                header_only = f"{staging}/part-header.csv"
                fs.write_text(spark, header_only, ",".join(df.columns) + "\n")
                parts = [header_only]
            if len(parts) != 1:
                raise RuntimeError(f"expected one part file for {table_name}, found {len(parts)}")
            if not fs.rename(spark, parts[0], target):
                raise OSError(f"could not publish {target}")
        elif not fs.rename(spark, staging, target):
            raise OSError(f"could not publish {target}")
        return rows
    finally:
        for folder_made in (staging, made):
            if fs.exists(spark, folder_made):
                fs.delete_own(spark, folder_made)


def gold_export(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str,
                single_file: bool = True, resume: bool = False, compression: str = "none") -> DataFrame:
    """Export every table; one failure does not stop the rest.

    With ``resume``, tables that an earlier, stopped call exported into ``folder``
    are kept and count as exported: a file has its final name only when complete.
    """

    def export(name: str) -> tuple[str, str, int | None]:
        try:
            if resume and fs.exists(spark, export_path(folder, name, compression if single_file else "none")):
                return name, "exported", tables[name].count()
            return name, "exported", csv_export(tables[name], folder, name, single_file, compression)
        except Exception as exc:
            log.error("export of %s failed: %s", name, exc)
            return name, "failed", None

    return spark.createDataFrame(side_by_side(export, tables), EXPORT_SCHEMA)


def read_export(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one exported table with its declared schema."""
    return (
        spark.read.schema(REPORTING_DDL[table_name])
        .options(**CSV_READ_OPTIONS).option("mode", "FAILFAST")
        .csv(f"{folder.rstrip('/')}/{table_name}.csv")
    )


def gold_load(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the dashboard exports: a missing required table is reported and given as an
    empty frame; a missing optional table is skipped."""
    loaded: dict[str, DataFrame] = {}
    for name in REQUIRED_EXPORTS + OPTIONAL_EXPORTS:
        if fs.exists(spark, f"{folder.rstrip('/')}/{name}.csv"):
            loaded[name] = read_export(spark, folder, name)
        elif name in REQUIRED_EXPORTS:
            log.error("required export %s is missing from %s", name, folder)
            loaded[name] = spark.createDataFrame([], REPORTING_DDL[name])
        else:
            log.warning("optional export %s is missing from %s; reports do without it", name, folder)
    return loaded


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: its type, the table's rows, how many are filled, and the sum of its numbers.

    Every table is read once, by one aggregate over all of its columns.
    """
    parts = []
    for name, table in tables.items():
        fields = table.schema.fields
        numbers = {f.name for f in fields if isinstance(f.dataType, T.NumericType)}
        counted = table.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(f.name).alias(f"filled_{i}") for i, f in enumerate(fields)],
            *[F.sum(f.name).cast("double").alias(f"total_{i}") for i, f in enumerate(fields) if f.name in numbers])
        columns = F.explode(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows"),
                F.col(f"filled_{i}").alias("filled"),
                (F.col(f"total_{i}") if f.name in numbers else F.lit(None).cast("double")).alias("total"))
            for i, f in enumerate(fields)]))
        parts.append(counted.select(F.lit(name).alias("table_name"), columns.alias("c")).select("table_name", "c.*"))
    return reduce(DataFrame.unionByName, parts)


def table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Each expected export as 'ok' (has rows), 'empty' (header only) or 'missing'."""
    report = []
    for name in REQUIRED_EXPORTS + OPTIONAL_EXPORTS:
        required = name in REQUIRED_EXPORTS
        if not fs.exists(spark, f"{folder.rstrip('/')}/{name}.csv"):
            report.append((name, required, "missing", None, required))
            continue
        rows = read_export(spark, folder, name).count()
        report.append((name, required, "ok" if rows > 0 else "empty", rows, False))
    return spark.createDataFrame(report, HEALTH_SCHEMA)
