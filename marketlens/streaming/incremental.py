"""Exactly-once incremental aggregates for Structured Streaming micro-batches.

Each micro-batch is aggregated to per-key deltas (map-side partial aggregation,
so a hot key costs one row per task) and folded into the stored totals as a new
table version named after the batch id. A batch that is replayed after a stop
finds its version committed and is skipped, so no row is counted twice; no
watermark is used, so late rows always update their own month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.tables import TableStore
from marketlens.sources import fs


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def fold_sums(store: TableStore, name: str, delta: DataFrame, keys: Sequence[str],
              measures: Sequence[str], batch_id: int) -> None:
    """Store totals(batch_id) = totals(previous) + delta, summed per key (NULL keys included).

    A checkpoint and its totals belong together: batch numbers start again with a new checkpoint, so its
    batches would look like repeats of those that are stored. `refuse_new_checkpoint` guards against that.
    """
    version = batch_version(batch_id)
    if store.is_committed(name, version):
        return
    earlier = [v for v in store.versions(name) if v < version]
    combined = delta.select(*keys, *measures)
    if earlier:
        combined = store.read(name, earlier[-1]).select(*keys, *measures).unionByName(combined)
    totals = combined.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    store.write(totals, name, version)


def refuse_new_checkpoint(store: TableStore, name: str, checkpoint_dir: str) -> None:
    """Raise if totals are stored but the checkpoint that goes with them has no finished batch."""
    if store.exists(name) and not fs.glob(store.spark, f"{checkpoint_dir.rstrip('/')}/offsets/*"):
        raise ValueError(f"{store.root} already holds {name!r} of another checkpoint than {checkpoint_dir}; "
                         "start a new stream with an empty store")


def latest(store: TableStore, name: str) -> DataFrame:
    return store.read(name)
