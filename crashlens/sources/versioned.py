"""Tables that are replaced by writing a new version next to the old one.

A table root holds one folder per write, ``run=<sortable time>-<id>``. Spark writes the ``_SUCCESS`` marker
only when a write commits, so the current table is the newest run folder that has the marker: a write that
was stopped halfway is never read, a rerun simply writes a newer version, and nothing is ever deleted. Old
versions stay until a retention policy outside these jobs removes them.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import new_run_id

_PREFIX = "run="


_last_stamp = 0
_stamp_lock = threading.Lock()


def _stamp() -> str:
    """A time stamp that sorts as text and strictly increases within the process (nanosecond resolution)."""
    global _last_stamp
    with _stamp_lock:
        _last_stamp = max(time.time_ns(), _last_stamp + 1)
        stamp = _last_stamp
    seconds, nanos = divmod(stamp, 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}.{nanos:09d}"


def run_name(run_id: str | None = None) -> str:
    """The folder name of a new version; names of later writes sort after earlier ones."""
    return f"{_PREFIX}{_stamp()}-{run_id or new_run_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed versions under ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    runs = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                runs.append(name)
    return [f"{root.rstrip('/')}/{name}" for name in sorted(runs)]


def latest(spark: SparkSession, root: str) -> str | None:
    runs = committed_runs(spark, root)
    return runs[-1] if runs else None


def write_version(df: DataFrame, root: str, fmt: str = "parquet", run: str | None = None,
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new version under ``root`` and return its path."""
    path = f"{root.rstrip('/')}/{run or run_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """The newest committed version of the table under ``root``."""
    path = latest(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)
