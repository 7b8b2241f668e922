"""Recommended session settings for running the jobs.

The jobs set no session options themselves; these are the settings they are
planned for. Adaptive execution re-plans joins from measured sizes (a side is
broadcast only when it is measured to be small) and splits skewed join
partitions; UTC keeps month keys independent of the cluster's zone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

# Tables that a job works on at the same time, so that small ones don't leave the cluster idle.
TABLES_AT_ONCE = 4

RECOMMENDED_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def sized_settings(input_bytes: int, executor_cores: int) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``executor_cores`` task slots.

    The jobs pre-aggregate before they shuffle, so a shuffle carries a fraction of
    the input; one initial shuffle partition per 512 MB of input (at least two
    waves of tasks) keeps every partition well inside a task's
    memory, and adaptive execution then merges partitions toward 128 MB and splits
    skewed ones. Scan splits of 256 MB keep file tasks large enough to amortise
    their start-up on object stores.
    """
    partitions = max(2 * executor_cores, input_bytes // (512 * 1024 * 1024) + 1)
    settings = dict(RECOMMENDED_SETTINGS)
    settings.update({
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    })
    return settings


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a session whose executors run on
    the driver's machine may leave it unset; the warehouse location then serves.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(base)
    return base


def reliable_checkpoint(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(work: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """``work`` done for independent items, a few at a time; results in the items' order."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(work, items))
