"""Data-quality rules and the publication gate.

Every rule returns rows of (rule, rows_checked, violations) so results union into
one table. Each rule is a single aggregate: keyed checks (orphans, repeated keys)
pre-aggregate per key with map-side partial aggregation, so a key held by a large
share of rows (an empty id, a hot listing) costs one row per task, not a hot
partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import exact_money_sum, month_key
from marketlens.functions.buckets import PRICE_POSITION_BUCKETS
from marketlens.sources.feeds import RawFeeds
from marketlens.sources.schemas import FEED_KEYS

RULE_COLUMNS = ("rule", "rows_checked", "violations")

# Rules that the publication gate weighs.
GATE_RULES = (
    "orphan_contacts", "orphan_sales", "blank_revenue_stream", "funnel_stage_order", "funnel_s2c_range", "funnel_c2s_range",
    "listing_revenue_nonnegative", "listing_photo_bucket_present", "listing_price_bucket_allowed",
    "dealer_listings_cover_sales", "dealer_rev_per_listing_nonnegative", "reconcile_revenue",
)


def rule_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One aggregate over ``df`` counting each rule's violating rows, as long rows."""
    names = list(rules)
    counted = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}") for i, cond in enumerate(rules.values())],
    )
    return counted.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("rule"), F.col("_rows").alias("rows_checked"),
                         F.col(f"_v{i}").alias("violations"))
                for i, n in enumerate(names)
            ])
        ).alias("r")
    ).select("r.*")


def _orphans(rule: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no ``parent`` row (NULL and '' keys included).

    Child and parent keys are tagged, unioned and aggregated once per key, which
    replaces an anti join and never multiplies on repeated parent keys.
    """
    tagged = child.select(key, F.lit(1).cast("long").alias("n"), F.lit(0).alias("found")).unionByName(
        parent.select(key, F.lit(0).cast("long").alias("n"), F.lit(1).alias("found"))
    )
    per_key = tagged.groupBy(key).agg(F.sum("n").alias("n"), F.max("found").alias("found"))
    return per_key.agg(
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("rows_checked"),
        F.coalesce(
            F.sum(F.when((F.col("found") == 0) | F.col(key).isNull() | (F.col(key) == ""), F.col("n"))), F.lit(0).cast("long")
        ).alias("violations"),
    )


def orphan_contacts(contacts: DataFrame, searches: DataFrame) -> DataFrame:
    """Leads whose search_id equals no search id ('' and NULL included)."""
    return _orphans("orphan_contacts", contacts, searches, "search_id")


def orphan_sales(sales: DataFrame, contacts: DataFrame) -> DataFrame:
    """Sales whose contact_id equals no contact id ('' and NULL included)."""
    return _orphans("orphan_sales", sales, contacts, "contact_id")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def blank_revenue_stream(revenue: DataFrame) -> DataFrame:
    return rule_rows(revenue, {"blank_revenue_stream": _blank(F.col("revenue_stream"))})


def validate_funnel(funnel: DataFrame) -> DataFrame:
    s2c, c2s = F.col("search_to_contact_rate"), F.col("contact_to_sale_rate")
    return rule_rows(funnel, {
        "funnel_stage_order": ~((F.col("searches") >= F.col("contacts")) & (F.col("contacts") >= F.col("sales"))),
        "funnel_s2c_range": (s2c < 0) | (s2c > 1),
        "funnel_c2s_range": (c2s < 0) | (c2s > 1),
    })


def validate_listings(listing: DataFrame) -> DataFrame:
    bucket = F.col("price_position_bucket")
    return rule_rows(listing, {
        "listing_revenue_nonnegative": F.col("revenue_eur") < 0,
        "listing_photo_bucket_present": F.col("photo_bucket").isNull(),
        "listing_price_bucket_allowed": bucket.isNull() | ~bucket.isin(*PRICE_POSITION_BUCKETS),
    })


def validate_dealers(dealer: DataFrame) -> DataFrame:
    return rule_rows(dealer, {
        "dealer_listings_cover_sales": F.col("active_listings") < F.col("sales"),
        "dealer_rev_per_listing_nonnegative": F.col("revenue_per_listing_eur") < 0,
    })


def reconcile_revenue(fact_revenue: DataFrame, streams: DataFrame, kpis: DataFrame,
                      tolerance: float = 0.005) -> DataFrame:
    """Monthly revenue from the charge fact, the stream mart and the KPI table, side by side."""
    fact = fact_revenue.select(month_key("revenue_date").alias("month_key"),
                               F.lit("fact").alias("src"), F.col("amount_eur").alias("v"))
    stream = streams.select("month_key", F.lit("stream").alias("src"), F.col("revenue_eur").alias("v"))
    kpi = kpis.where(F.col("kpi_name") == "revenue_eur").select(
        "month_key", F.lit("kpi").alias("src"), F.col("kpi_value").alias("v"))
    per_month = (
        fact.unionByName(stream).unionByName(kpi)
        .where(F.col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(*[exact_money_sum(F.when(F.col("src") == s, F.col("v"))).alias(f"{s}_revenue_eur")
               for s in ("fact", "stream", "kpi")])
    )
    f, s, k = F.col("fact_revenue_eur"), F.col("stream_revenue_eur"), F.col("kpi_revenue_eur")
    close = ((F.abs(f - s) <= tolerance) & (F.abs(f - k) <= tolerance) & (F.abs(s - k) <= tolerance))
    matched = F.coalesce(f.isNotNull() & s.isNotNull() & k.isNotNull() & close, F.lit(False))
    return per_month.select("month_key", "fact_revenue_eur", "stream_revenue_eur", "kpi_revenue_eur",
                            matched.alias("matched"))


# Required fields of each typed fact.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "fact_search": ("search_id", "search_date", "user_id", "listing_id"),
    "fact_contact": ("contact_id", "contact_date", "search_id", "user_id", "listing_id"),
    "fact_sale": ("sale_id", "sale_date", "contact_id", "listing_id"),
    "fact_revenue": ("revenue_id", "revenue_date", "revenue_stream", "amount_eur"),
}


def completeness(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """Rows where each required field is NULL or blank text; a missing field raises."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required fields {missing}")
    types = dict(df.dtypes)
    rules = {}
    for c in required:
        col = F.col(c)
        rules[f"required:{table}.{c}"] = _blank(col) if types[c] == "string" else col.isNull()
    return rule_rows(df, rules)


def facts_completeness(facts: Mapping[str, DataFrame]) -> DataFrame:
    parts = [completeness(facts[t], t, cols) for t, cols in REQUIRED_FIELDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness(facts: Mapping[str, tuple[DataFrame, str]], as_of: dt.date, max_lag_days: int = 2) -> DataFrame:
    """Latest event date of each fact against the run date."""
    parts = []
    for name, (df, date_col) in facts.items():
        parts.append(df.agg(F.lit(name).alias("fact"), F.max(date_col).alias("latest_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    behind = F.datediff(F.lit(as_of), F.col("latest_date"))
    return out.select(
        "fact", "latest_date", behind.cast("int").alias("days_behind"),
        (F.col("latest_date").isNull() | (behind > max_lag_days)).alias("stale"),
    )


def key_counts(df: DataFrame, key: str, table: str) -> DataFrame:
    """Repeated-key profile of one table (see ``key_uniqueness``).

    Rows are compared by two hashes that together tell all versions apart, so free text is never shuffled. Copies
    of one row are merged before the shuffle, and so are the versions of one key.
    """
    absent = [F.col(c).isNull() for c in df.columns]
    digest = [F.xxhash64(F.lit(seed), *df.columns, *absent).alias(f"_digest{seed}") for seed in (1, 2)]
    versions = df.select(F.col(key).alias("_key"), *digest).groupBy("_key", "_digest1", "_digest2").agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy("_key").agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("n"))
    extra = F.sum(F.col("n") - F.col("versions"))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra_rows"),
        F.coalesce(extra, F.lit(0)).alias("identical_extra_rows"),
        F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
    )


def key_uniqueness(raw: RawFeeds) -> DataFrame:
    """Repeated first-column keys per feed, split into identical re-sends and conflicting versions."""
    feed_tables = {"users": "users", "dealers": "dealers", "listings": "listings", "searches": "searches",
                   "contacts": "contacts", "sales": "car_sales", "revenue": "revenue"}
    parts = [key_counts(getattr(raw, feed), FEED_KEYS[feed], table) for feed, table in feed_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_gate(rule_results: Sequence[DataFrame], reconciliation: DataFrame | None = None,
                 warn_only: Sequence[str] = ()) -> DataFrame:
    """All rule rows plus a final 'publish' row counting rules with violations.

    Publication is allowed only when the 'publish' row has 0 violations. Rules
    named in ``warn_only`` are still reported but do not block (for example the
    funnel range rules, which valid data can break because each stage counts in
    its own month); by default every rule blocks.
    """
    rows = list(rule_results)
    if reconciliation is not None:
        rows.append(rule_rows(reconciliation, {"reconcile_revenue": ~F.col("matched")}))
    out = rows[0].select(*RULE_COLUMNS)
    for r in rows[1:]:
        out = out.unionByName(r.select(*RULE_COLUMNS))
    blocking = (F.col("violations") > 0) & ~F.col("rule").isin(*warn_only) if warn_only \
        else F.col("violations") > 0
    verdict = out.agg(
        F.lit("publish").alias("rule"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(blocking).alias("violations"),
    )
    return out.unionByName(verdict)


def publication_allowed(gate: DataFrame) -> bool:
    """Evaluate the gate (one small action) and say whether publishing may go ahead."""
    row = gate.where(F.col("rule") == "publish").select("violations").first()
    return row is not None and row["violations"] == 0
