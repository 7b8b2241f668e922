"""The daily full refresh: ingest, typed layer, reporting layer, validation gate, export.

Every stage writes versioned tables tagged with the run id, reads only that run's
versions, and records its outcome in the run log only after its tables are
committed. Starting a stopped run again with the same run id skips the stages it
finished, reuses committed table versions, and redoes only unfinished work, so it
ends with the same tables and exports as one uninterrupted run, whatever other
runs did in between. Exports are published together, and only when all feeds were
loaded and the gate passes. Only final outcomes are recorded: a run that lacks a
feed or failed an export takes up from there when it is started again.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import quality
from marketlens.operators.typed import TypedLayer
from marketlens.plans.layers import (
    gold_build,
    raw_from_store,
    reporting_from_store,
    silver_build,
    typed_from_store,
)
from marketlens.plans.tables import TableStore
from marketlens.sources import fs
from marketlens.sources.csv_feeds import bronze_ingest
from marketlens.sources.exports import gold_export
from marketlens.sources.feeds import RawFeeds

log = logging.getLogger(__name__)

STAGES = ("ingest", "silver", "gold", "validate", "export")

STAGE_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("stage_order", T.IntegerType()),
    T.StructField("status", T.StringType()),
])


class RunLog:
    """Per-run stage outcomes as small marker files under ``<root>/_runs/run=<id>/``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark, self.folder = spark, f"{root.rstrip('/')}/_runs/run={run_id}"

    def status(self, stage: str) -> str | None:
        path = f"{self.folder}/{stage}.json"
        if not fs.exists(self.spark, path):
            return None
        return json.loads(fs.read_text(self.spark, path))["status"]

    def record(self, stage: str, status: str) -> None:
        payload = {"stage": stage, "status": status,
                   "at": dt.datetime.now(dt.timezone.utc).isoformat()}
        fs.write_text(self.spark, f"{self.folder}/{stage}.json", json.dumps(payload))


def gate_rules(raw_store: TableStore, typed_store: TableStore, gold_store: TableStore, version: str,
               warn_only: tuple[str, ...] = ()) -> DataFrame:
    """Every data-quality rule over one version of the stored tables, plus the 'publish' verdict row."""
    return gate_over(raw_from_store(raw_store, version), typed_from_store(typed_store, version),
                     reporting_from_store(gold_store, version), warn_only)


def gate_over(raw: RawFeeds, t: TypedLayer, g: Mapping[str, DataFrame], warn_only: tuple[str, ...] = ()) -> DataFrame:
    """Every data-quality rule over built tables, plus the 'publish' verdict row."""
    return quality.publish_gate(
        [
            quality.orphan_contacts(raw.contacts, raw.searches),
            quality.orphan_sales(raw.sales, raw.contacts),
            quality.blank_revenue_stream(raw.revenue),
            quality.validate_funnel(g["agg_funnel_month"]),
            quality.validate_listings(g["agg_listing_month"]),
            quality.validate_dealers(g["agg_dealer_month"]),
        ],
        quality.reconcile_revenue(t.fact_revenue, g["agg_revenue_stream_month"], g["kpi_growth_drivers_month"]),
        warn_only=warn_only,
    )


def daily_refresh(spark: SparkSession, inbound_dir: str, root: str, as_of: dt.date, run_id: str,
                  warn_only: tuple[str, ...] = ()) -> DataFrame:
    """Run (or resume) the refresh ``run_id``; one status row per stage.

    Every violated rule blocks publication unless it is named in ``warn_only``. While
    a feed is missing or quarantined, ingest is 'incomplete' and all later stages are
    'blocked'; when its file has arrived, the same run goes on.
    """
    root = root.rstrip("/")
    statuses = build_and_validate(spark, inbound_dir, root, as_of, run_id, warn_only)
    if "validate" not in statuses:
        return _report(spark, statuses)
    runs = RunLog(spark, root, run_id)
    export = runs.status("export")
    if export is None:
        if statuses["validate"] == "passed":
            tables = reporting_from_store(TableStore(spark, f"{root}/reporting"), run_id)
            export = publish(spark, tables, f"{root}/exports", run_id)
        else:
            export = "blocked"
        if export != "failed":
            runs.record("export", export)
    statuses["export"] = export
    return _report(spark, statuses)


def build_and_validate(spark: SparkSession, inbound_dir: str, root: str, as_of: dt.date, run_id: str,
                       warn_only: tuple[str, ...] = ()) -> dict[str, str]:
    """All stages of a run up to the validation gate; each stage's status as far as the run got."""
    raw_store, typed_store, gold_store = (TableStore(spark, f"{root}/{layer}")
                                          for layer in ("raw", "typed", "reporting"))
    runs = RunLog(spark, root, run_id)
    statuses: dict[str, str] = {}

    if runs.status("ingest") is None:
        loads = bronze_ingest(spark, inbound_dir, raw_store, run_id)
        absent = [r["feed"] for r in loads.collect() if r["status"] != "loaded"]
        if absent:
            log.error("refresh %s waits for feeds: %s; nothing is published", run_id, ", ".join(absent))
            return {"ingest": "incomplete"}
        runs.record("ingest", "done")
    statuses["ingest"] = "done"

    if runs.status("silver") is None:
        silver_build(spark, raw_from_store(raw_store, run_id), typed_store, run_id, as_of)
        runs.record("silver", "done")
    statuses["silver"] = "done"

    if runs.status("gold") is None:
        gold_build(spark, typed_from_store(typed_store, run_id), gold_store, run_id)
        runs.record("gold", "done")
    statuses["gold"] = "done"

    verdict = runs.status("validate")
    if verdict is None:
        gate = gate_rules(raw_store, typed_store, gold_store, run_id, warn_only)
        gate_store = TableStore(spark, f"{root}/quality")
        gate_store.write(gate, "publish_gate", run_id)
        stored = gate_store.read("publish_gate", run_id)
        verdict = "passed" if quality.publication_allowed(stored) else "failed"
        if verdict == "failed":
            log.error("RED FLAG: refresh %s failed the validation gate; nothing is published", run_id)
        runs.record("validate", verdict)
    statuses["validate"] = verdict
    return statuses


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], exports_dir: str, run_id: str) -> str:
    """Export all tables and show them together as ``<exports_dir>/run=<run_id>``.

    'done' when every table is there; 'failed' when one could not be exported, in
    which case nothing appears and a later call exports only what is missing.
    """
    published, staged = f"{exports_dir}/run={run_id}", f"{exports_dir}/_unpublished/run={run_id}"
    if fs.exists(spark, published):
        return "done"
    report = gold_export(spark, tables, staged, resume=True)
    if report.where(F.col("status") == "failed").count():
        return "failed"
    if not fs.rename(spark, staged, published):
        raise OSError(f"could not publish {published}")
    return "done"


def _report(spark: SparkSession, statuses: Mapping[str, str]) -> DataFrame:
    """One row per stage; stages that were not reached are 'blocked'."""
    return spark.createDataFrame(
        [(s, i + 1, statuses.get(s, "blocked")) for i, s in enumerate(STAGES)], STAGE_SCHEMA)
