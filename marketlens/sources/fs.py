"""Small file-system helpers over Hadoop's FileSystem API (any HDFS-compatible store).

Only metadata operations and tiny marker files go through here; table data is
always read and written by Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file or folder; False when the target exists or the move fails."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in statuses) if statuses is not None else []


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it already exists).

    The text is written under a temporary name first, so a stop never leaves an
    empty or partial file under ``path``.
    """
    staged = f"{path.rsplit('/', 1)[0]}/_writing_{uuid.uuid4().hex}"
    fs, p = _fs(spark, staged)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not rename(spark, staged, path):
        delete_own(spark, staged)
        raise FileExistsError(f"{path} already exists or could not be created")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark reports it in file metadata."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]
