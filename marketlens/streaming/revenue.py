"""Revenue by month and stream maintained incrementally as charges and refunds arrive.

Charges are read as a file stream. Each micro-batch is summed per (month, stream)
exactly (in 1/10000 EUR) and folded into stored totals named after the batch id,
so a restart never adds a charge twice and a late charge updates its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import month_key, parse_date
from marketlens.functions.metrics import MONEY_SCALE, money_units
from marketlens.plans.tables import TableStore
from marketlens.sources.csv_options import CSV_READ_OPTIONS
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming.incremental import fold_sums, refuse_new_checkpoint

TOTALS = "revenue_stream_totals"
KEYS = ("month_key", "revenue_stream")


def revenue_deltas(charges: DataFrame) -> DataFrame:
    """Per (month, stream): scaled amount sum and number of non-NULL amounts."""
    return charges.select(
        month_key(parse_date("revenue_date")).alias("month_key"), "revenue_stream",
        money_units("amount_eur").alias("scaled"),
    ).groupBy(*KEYS).agg(F.sum("scaled").alias("scaled"), F.count("scaled").alias("amounts"))


def revenue_mart(totals: DataFrame) -> DataFrame:
    """The revenue-stream mart from stored totals (NULL revenue when no amount was present)."""
    return totals.select(
        *KEYS,
        F.when(F.col("amounts") > 0, F.col("scaled").cast("double") / F.lit(float(MONEY_SCALE))).alias("revenue_eur"),
    )


def run_revenue_stream(spark: SparkSession, charges_dir: str, store: TableStore, checkpoint_dir: str,
                       fmt: str = "parquet", files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start (or resume from ``checkpoint_dir``) the incremental revenue mart; returns the query."""
    refuse_new_checkpoint(store, TOTALS, checkpoint_dir)
    reader = spark.readStream.schema(RAW_SCHEMAS["revenue"]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    charges = reader.load(charges_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_sums(store, TOTALS, revenue_deltas(batch), KEYS, ("scaled", "amounts"), batch_id)

    writer = charges.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_revenue(store: TableStore) -> DataFrame:
    return revenue_mart(store.read(TOTALS))
