"""Creating the three layers as empty typed tables, idempotently.

Schemas are not written out by hand: each layer's empty tables are planned by
the same operators that fill them, from empty raw feeds, so the bootstrap and
the builds can never disagree on a column or a type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.operators.reporting import REPORTING_TABLES, reporting_layer
from marketlens.operators.typed import TYPED_TABLES, typed_layer
from marketlens.plans.tables import TableStore
from marketlens.sources.feeds import RawFeeds
from marketlens.sources.schemas import FEED_NAMES, RAW_SCHEMAS

BOOTSTRAP_VERSION = "000000000000"


def empty_feeds(spark: SparkSession) -> RawFeeds:
    return RawFeeds.of(**{name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in FEED_NAMES})


def layer_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Create every raw, typed and reporting table that does not exist yet, empty.

    Tables that already have a committed version are left alone, so running it
    again changes nothing. Returns (layer, table_name, created).
    """
    root = root.rstrip("/")
    raw = empty_feeds(spark)
    t = typed_layer(raw, dt.date(1970, 1, 1))
    r = reporting_layer(t)
    layers = {
        "raw": {name: raw.as_dict()[name] for name in FEED_NAMES},
        "typed": {name: getattr(t, name) for name in TYPED_TABLES},
        "reporting": {name: spark.createDataFrame([], getattr(r, name).schema) for name in REPORTING_TABLES},
    }
    report = []
    for layer, tables in layers.items():
        store = TableStore(spark, f"{root}/{layer}")
        for name, df in tables.items():
            created = not store.exists(name)
            if created:
                store.write(spark.createDataFrame([], df.schema), name, BOOTSTRAP_VERSION)
            report.append((layer, name, created))
    schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("created", T.BooleanType())])
    return spark.createDataFrame(report, schema)
