"""Writers for results and tables that replace what a folder held before.

Nothing is deleted. The new files are written completely to a hidden folder first. Then the old ones move to another
hidden folder beside them and the new ones take their place, so that a plain read of the folder gives the new rows only.
Old files stay until a retention policy outside these jobs removes them.

A replacement that was stopped halfway is finished before the folder is replaced or merged again. The markers tell how
far it came: the folder has no ``_SUCCESS`` from the first move to the last, and the old files' folder has ``_ALL`` once
every one of them is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.versioned import run_name

# Header row, and values written as they are: Spark trims surrounding spaces unless told not to.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
DONE, ALL_OUT = "_SUCCESS", "_ALL"
NEW, OLD = "_new-", "_old-"


class _Folder:
    """File operations within one folder, on any file system that Spark reads."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = path.rstrip("/")
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, *names: str):
        return self._path("/".join([self._root, *names]))

    def names(self, *inside: str) -> list[str]:
        at = self._at(*inside)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(at)) if self._fs.exists(at) else []

    def has(self, *names: str) -> bool:
        return self._fs.exists(self._at(*names))

    def mark(self, *names: str) -> None:
        self._fs.create(self._at(*names), True).close()

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, source: tuple[str, ...], target: tuple[str, ...]) -> None:
        if not self._fs.rename(self._at(*source), self._at(*target)):
            raise OSError(f"can't move {self._at(*source)} to {self._at(*target)}")


def _swap(folder: _Folder, stamp: str) -> None:
    """Move the old files out and the new ones in, from wherever an earlier attempt stopped."""
    new, old = NEW + stamp, OLD + stamp
    folder.make(old)
    if not folder.has(old, ALL_OUT):
        # The marker leaves first.
        for name in sorted((n for n in folder.names() if n == DONE or n[0] not in "_."), key=lambda n: n != DONE):
            folder.move((name,), (old, name))
        folder.mark(old, ALL_OUT)
    for name in sorted((n for n in folder.names(new) if n == DONE or n[0] not in "_."), key=lambda n: n == DONE):
        folder.move((new, name), (name,))


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement of the folder ``path`` that was stopped while files changed places, if there is one."""
    folder = _Folder(spark, path)
    names = folder.names()
    if DONE in names:
        return
    # Only the latest can be unfinished, since this comes before any other.
    latest = max((n.removeprefix(OLD) for n in names if n.startswith(OLD)), default=None)
    if latest and folder.has(NEW + latest, DONE):
        _swap(folder, latest)


def write_folder(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Make ``df`` the content of the folder ``path``. ``df`` may read that folder itself.

    A caller that reads the folder calls :func:`finish_replacement` first, so that it never reads a half-replaced one.
    """
    spark = df.sparkSession
    stamp = run_name().partition("=")[2]
    df.write.format(fmt).options(**options).save(f"{path.rstrip('/')}/{NEW}{stamp}")
    finish_replacement(spark, path)
    _swap(_Folder(spark, path), stamp)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Make ``df`` the content of a folder of CSV parts with a header row, keeping the spaces around values."""
    write_folder(df, path, "csv", **{**CSV_WRITE_OPTIONS, **options})
