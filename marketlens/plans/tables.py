"""Versioned tables: every write is a new immutable version, committed last.

A table lives under ``<root>/<name>/version=<v>/attempt=<id>/``. A write goes to a
fresh attempt folder and becomes visible only when its ``_COMMITTED`` marker is
written after Spark's job commit. Readers take the highest committed version.
Nothing is ever overwritten or deleted, so a job may read a table while writing
its next version, an interrupted write is simply an uncommitted attempt, and a
rerun of the same version finds the committed attempt and skips the work.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from marketlens.session import checkpoint_base
from marketlens.sources import fs

log = logging.getLogger(__name__)

MARKER = "_COMMITTED"


def new_run_id() -> str:
    """A sortable run id from the UTC clock."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def working_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when it is set; otherwise sets it to a folder
    under the session's warehouse location first.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/marketlens/{purpose}/{new_run_id()}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    def _version_dir(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def committed_path(self, name: str, version: str | None = None) -> str | None:
        """Folder of the committed attempt of ``version`` (default: the latest version)."""
        pattern = (f"{self._version_dir(name, version)}/attempt=*/{MARKER}" if version
                   else f"{self.root}/{name}/version=*/attempt=*/{MARKER}")
        markers = fs.glob(self.spark, pattern)
        if not markers:
            return None

        def version_of(marker: str) -> str:
            m = re.search(r"/version=([^/]+)/attempt=", marker)
            return m.group(1) if m else ""

        return max(markers, key=version_of).rsplit("/", 1)[0]

    def versions(self, name: str) -> list[str]:
        markers = fs.glob(self.spark, f"{self.root}/{name}/version=*/attempt=*/{MARKER}")
        return sorted({re.search(r"/version=([^/]+)/", m).group(1) for m in markers})

    def is_committed(self, name: str, version: str) -> bool:
        return self.committed_path(name, version) is not None

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Every version of a table stays on disk, so Parquet files are compressed well."""
        writer = df.write.format(self.fmt).mode("errorifexists")
        return writer.option("compression", "zstd") if self.fmt == "parquet" else writer

    def write(self, df: DataFrame, name: str, version: str, partition_by: list[str] | None = None,
              observe: tuple | None = None) -> str:
        """Write ``df`` as ``version`` of ``name`` unless that version is already committed.

        With ``partition_by`` (e.g. ``["month_key"]``) the table is stored in one folder
        per value, so filters on it prune whole folders. Rows are rebalanced on those
        columns first: small values share a task, and adaptive execution splits a
        value too large for one task over several.
        """
        done = self.committed_path(name, version)
        if done:
            return done
        path = f"{self._version_dir(name, version)}/attempt={uuid.uuid4().hex}"
        out = df
        if partition_by:
            out = df.hint("rebalance", *partition_by)
        if observe is not None:
            observation, *exprs = observe
            out = out.observe(observation, *exprs)
        writer = self._writer(out)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._commit(path, version, df.schema)
        return path

    def _commit(self, path: str, version: str, schema: T.StructType) -> None:
        """Record the version and the table's schema (column order included) last."""
        fs.write_text(self.spark, f"{path}/{MARKER}", json.dumps({"version": version, "schema": schema.json()}))

    def schema(self, path: str) -> T.StructType | None:
        text = fs.read_text(self.spark, f"{path}/{MARKER}")
        try:
            return T.StructType.fromJson(json.loads(json.loads(text)["schema"]))
        except (ValueError, KeyError, TypeError):
            return None

    def write_checked(self, df: DataFrame, name: str, version: str, accept) -> str | None:
        """Write like ``write`` but commit only when ``accept()`` is true after the write.

        A rejected attempt was created by this call, so it is removed again.
        """
        done = self.committed_path(name, version)
        if done:
            return done
        path = f"{self._version_dir(name, version)}/attempt={uuid.uuid4().hex}"
        self._writer(df).save(path)
        if not accept():
            fs.delete_own(self.spark, path)
            return None
        self._commit(path, version, df.schema)
        return path

    def read(self, name: str, version: str | None = None) -> DataFrame:
        path = self.committed_path(name, version)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        schema = self.schema(path)
        if schema is None:
            return self.spark.read.format(self.fmt).load(path)
        # Partition columns come back last; restore the written order and types.
        return self.spark.read.schema(schema).format(self.fmt).load(path).select(*schema.fieldNames())

    def read_all(self, name: str) -> DataFrame | None:
        """The rows of all committed versions together, in one scan; None if there are none."""
        markers = fs.glob(self.spark, f"{self.root}/{name}/version=*/attempt=*/{MARKER}")
        if not markers:
            return None
        paths = [marker.rsplit("/", 1)[0] for marker in markers]
        return self.spark.read.schema(self.schema(paths[0])).format(self.fmt).load(paths)

    def exists(self, name: str) -> bool:
        return self.committed_path(name) is not None


def audited_write(store: TableStore, df: DataFrame, name: str, version: str,
                  partition_by: list[str] | None = None) -> tuple[int, int]:
    """Write a table version while counting the rows read, then count the stored table.

    Returns (rows_read, rows_written); a mismatch is logged as a warning. The
    count during the write is an observation on the same pass, not a second scan.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    if store.is_committed(name, version):
        rows = store.read(name, version).count()
        return rows, rows
    obs = Observation(f"audit_{name}_{uuid.uuid4().hex[:8]}")
    store.write(df, name, version, partition_by, observe=(obs, F.count(F.lit(1)).alias("rows")))
    read = int(obs.get["rows"])
    written = store.read(name, version).count()
    if read != written:
        log.warning("table %s version %s: read %d rows but stored %d", name, version, read, written)
    return read, written
