"""Reports on the stock of listings: supply against demand, and live listings that need work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import month_key, safe_ratio
from marketlens.operators.typed import dim_make


def supply_demand_month(dim_listing: DataFrame, listing: DataFrame) -> DataFrame:
    """Searches and leads per live listing by make and month, to show where stock is short or idle.

    A listing adds one to its make's stock in the month of its start and takes it away after the month of its end. The running
    sum of these changes is the number of live listings, so a long-lived listing costs two rows, not one for every month.
    Months are those of the listing mart; ratios are NULL where a searched make has no live listing.
    """
    makes = dim_make(dim_listing)
    known = dim_listing.join(makes, "make", "left_semi")
    start, end = F.trunc("listing_created_date", "month"), F.trunc("listing_delisted_date", "month")
    changes = known.where(start.isNotNull() & (end.isNull() | (end >= start))).select(
        "make", F.explode(F.array(F.struct(month_key(start).alias("month_key"), F.lit(1).alias("change")),
                                  F.struct(month_key(F.add_months(end, 1)).alias("month_key"), F.lit(-1).alias("change")))).alias("c"),
    ).select("make", "c.*").where("month_key is not null")
    months = listing.where("month_key is not null").select(F.collect_set("month_key")).scalar()
    reported = makes.select("make", F.explode(months).alias("month_key"), F.lit(True).alias("reported"))
    demand = listing.join(makes, "make", "left_semi").select("make", "month_key", "searches", "contacts")
    rows = changes.unionByName(reported, True).unionByName(demand, True)
    sums = rows.groupBy("make", "month_key").agg(
        F.max("reported").alias("reported"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("change", "searches", "contacts")])
    so_far = Window.partitionBy("make").orderBy("month_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = sums.withColumn("live_listings", F.sum("change").over(so_far)).where("reported and (live_listings > 0 or searches > 0)")
    live = F.when(F.col("live_listings") > 0, F.col("live_listings"))
    return stock.select(
        "month_key", "make", "live_listings", "searches", "contacts",
        (F.col("searches") / live).alias("searches_per_listing"), (F.col("contacts") / live).alias("contacts_per_listing"),
    ).orderBy("month_key", "make")


FEW_PHOTOS, FAR_ABOVE_MARKET = 5, 0.15


def listing_actions(dim_listing: DataFrame, fact_search: DataFrame, fact_contact: DataFrame) -> DataFrame:
    """Live listings that lose leads and what to do about each: add photos, lower the price, feature it.

    A listing loses the leads that its searches would have brought at the rate of all live listings. Events are counted per
    listing before the join, so a listing that very many people view reaches it as one row.
    """
    one, none = F.lit(1), F.lit(0)
    events = fact_search.select("listing_id", one.alias("searches"), none.alias("contacts")).unionByName(
        fact_contact.select("listing_id", none.alias("searches"), one.alias("contacts")))
    counts = events.where("listing_id != ''").groupBy("listing_id").agg(F.sum("searches").alias("searches"), F.sum("contacts").alias("contacts"))
    live = dim_listing.where("is_active = 1").join(counts, "listing_id", "left").fillna(0, ["searches", "contacts"])
    overall_rate = live.agg(safe_ratio(F.sum("contacts"), F.sum("searches"))).scalar()
    needs = {
        "add_photos": F.col("photo_count") < FEW_PHOTOS,
        "adjust_price": F.col("price_position_vs_market") >= FAR_ABOVE_MARKET,
        "feature": F.col("is_featured") == 0,
    }
    return live.select(
        "listing_id", "dealer_id", "searches", "contacts", (F.col("searches") * overall_rate - F.col("contacts")).alias("lost_contacts"),
        *[F.coalesce(need, F.lit(False)).alias(name) for name, need in needs.items()],
    ).where("lost_contacts > 0 and (add_photos or adjust_price or feature)").orderBy(F.desc("lost_contacts"), "listing_id")
