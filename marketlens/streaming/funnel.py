"""The monthly funnel mart kept current while searches, contacts and sales arrive.

The three event feeds are read as file streams; users, listings and dealers are
static. Each micro-batch is reduced to funnel cell counts by the batch operator's
own plan and folded into stored
cell totals that include cells without searches, so a contact or sale that
arrives before its cell's first search counts once that search arrives. The
mart is the stored totals with the funnel's anchoring and NULL-key rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import safe_ratio
from marketlens.operators import marts, typed
from marketlens.plans.tables import TableStore
from marketlens.sources.csv_options import CSV_READ_OPTIONS
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming.incremental import fold_sums, refuse_new_checkpoint

CELLS = "funnel_cells"
MEASURES = ("searches", "contacts", "sales")


def funnel_cells(searches: DataFrame, contacts: DataFrame, sales: DataFrame, users: DataFrame,
                 listings: DataFrame, dealers: DataFrame, as_of) -> DataFrame:
    """Raw cell counts (no anchoring, no NULL-key rule) for a batch of events."""
    return marts.agg_funnel_month(
        typed.fact_search(searches), typed.fact_contact(contacts), typed.fact_sale(sales),
        typed.dim_user(users), typed.dim_listing(listings, as_of), typed.dim_dealer(dealers),
        keep_unanchored=True, null_safe=True,
    ).select(*marts.FUNNEL_KEYS, *MEASURES)


def funnel_mart(cells: DataFrame) -> DataFrame:
    """Anchored funnel mart from cell totals: the batch mart's rows, counts and rates."""
    filled = F.lit(True)
    for k in marts.FUNNEL_KEYS:
        filled = filled & F.col(k).isNotNull()
    zero = F.lit(0).cast("long")
    return cells.where(F.col("searches") > 0).select(
        *marts.FUNNEL_KEYS,
        F.col("searches").cast("long").alias("searches"),
        F.when(filled, F.col("contacts")).otherwise(zero).cast("long").alias("contacts"),
        F.when(filled, F.col("sales")).otherwise(zero).cast("long").alias("sales"),
    ).select(
        "*",
        safe_ratio("contacts", "searches").alias("search_to_contact_rate"),
        safe_ratio("sales", "contacts").alias("contact_to_sale_rate"),
        safe_ratio("sales", "searches").alias("search_to_sale_rate"),
    )


def _stream(spark: SparkSession, folder: str, feed: str, fmt: str, files_per_trigger: int | None):
    reader = spark.readStream.schema(RAW_SCHEMAS[feed]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def run_funnel_stream(
    spark: SparkSession,
    searches_dir: str,
    contacts_dir: str,
    sales_dir: str,
    users: DataFrame,
    listings: DataFrame,
    dealers: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    as_of,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from ``checkpoint_dir``) the incremental funnel; returns the query."""
    refuse_new_checkpoint(store, CELLS, checkpoint_dir)
    tag = F.lit
    events = (
        _stream(spark, searches_dir, "searches", fmt, files_per_trigger)
        .select(tag("search").alias("stage"), F.col("search_date").alias("event_date"), "user_id",
                F.col("primary_viewed_listing_id").alias("listing_id"))
        .unionByName(_stream(spark, contacts_dir, "contacts", fmt, files_per_trigger)
                     .select(tag("contact").alias("stage"), F.col("contact_date").alias("event_date"),
                             "user_id", "listing_id"))
        .unionByName(_stream(spark, sales_dir, "sales", fmt, files_per_trigger)
                     .select(tag("sale").alias("stage"), F.col("sale_date").alias("event_date"),
                             "user_id", "listing_id"))
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The batch is read five times below (three stages, two key sets); keep it
        # for the duration of this fold instead of re-reading its files.
        batch = batch.persist()
        try:
            _fold(batch, batch_id)
        finally:
            batch.unpersist()

    def _fold(batch: DataFrame, batch_id: int) -> None:
        def stage(name: str, date_col: str, id_col: str) -> DataFrame:
            return batch.where(F.col("stage") == name).select(
                F.col("event_date").alias(date_col), "user_id", F.col("listing_id").alias(id_col))

        searches = stage("search", "search_date", "primary_viewed_listing_id")
        contacts = stage("contact", "contact_date", "listing_id")
        sales = stage("sale", "sale_date", "listing_id")
        # Narrow the large dimensions to this batch's keys first: the key sets are
        # batch-sized, so the semi joins can broadcast them and no dimension is shuffled.
        batch_users = users.join(batch.select("user_id").distinct(), "user_id", "left_semi")
        batch_listings = listings.join(batch.select("listing_id").distinct(), "listing_id", "left_semi")
        delta = funnel_cells(_pad(searches, "searches"), _pad(contacts, "contacts"), _pad(sales, "sales"),
                             batch_users, batch_listings, dealers, as_of)
        fold_sums(store, CELLS, delta, marts.FUNNEL_KEYS, MEASURES, batch_id)

    writer = events.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _pad(df: DataFrame, feed: str) -> DataFrame:
    """Give a projected event batch the full raw column set (absent columns NULL)."""
    cols = []
    for field in RAW_SCHEMAS[feed].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def current_funnel(store: TableStore) -> DataFrame:
    """The funnel mart as of the last committed micro-batch."""
    return funnel_mart(store.read(CELLS))
