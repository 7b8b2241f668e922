"""Small helpers that the text operators share: column-wise passes over texts and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def all_columns(frame: DataFrame) -> list[Column]:
    """Every column of a frame, whatever characters its name holds."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in frame.columns]


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply `work` to each Arrow batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return docs.mapInArrow(run, schema)


def small_or_shuffled(side: DataFrame, most_rows: int) -> DataFrame:
    """Hint a broadcast of `side` if it has at most `most_rows` rows; otherwise leave the join to shuffles."""
    return F.broadcast(side) if side.limit(most_rows + 1).count() <= most_rows else side


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share: spark.checkpoint.dir.

    Only a session that runs in one process may leave it unset; the warehouse folder then serves.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return folder


def saved(frame: DataFrame) -> DataFrame:
    """Write a result that is read more than once to the shared folder, so that lost executors cost no recomputation."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like `saved`, but as a compressed table, for large results."""
    path = f"{shared_folder(frame.sparkSession)}/table-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


#: Bits of a hash filter: 512 KB, however many values it holds.
FILTER_BITS = 22


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A fixed-size filter over a column of 64-bit hashes, to send to every task.

    It only saves work: `passes` lets every listed hash through and, as the list grows, more and more
    others, so an exact join always follows.
    """
    top = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - FILTER_BITS).cast("int")
    table = np.zeros(1 << FILTER_BITS, bool)
    table[hashes.select(top.alias("bit")).distinct().toArrow().column(0).drop_null().to_numpy()] = True
    return np.packbits(table)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes may be in the filter's list."""
    top = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[top >> np.uint64(3)] >> (7 - (top & np.uint64(7))).astype(np.uint8)) & 1 > 0


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches whose rows are sorted by `keys` into one table for each key, which may span batches."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        table = pa.Table.from_batches([batch])
        for start, stop in zip(cuts, cuts[1:]):
            key = tuple(column[start] for column in columns)
            if waiting and key != last:
                yield pa.concat_tables(waiting).combine_chunks()
                waiting = []
            waiting.append(table.slice(start, stop - start))
            last = key
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join batches whose rows are sorted by `key` into tables of about `rows` rows that cut no group."""
    waiting: list[pa.Table] = []
    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]))
        if sum(table.num_rows for table in waiting) >= rows:
            table = pa.concat_tables(waiting)
            values = table.column(key).to_numpy()
            cut = int(np.flatnonzero(values == values[-1])[0])
            if cut:
                yield table.slice(0, cut)
            waiting = [table.slice(cut)]
    if sum(table.num_rows for table in waiting):
        yield pa.concat_tables(waiting)
