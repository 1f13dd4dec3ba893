"""Table sinks with a commit marker, and the write-once guard built on it.

A finished write leaves a ``_SUCCESS`` marker at the table root.  Freshness means exactly that
marker: a write that stopped half-way leaves files but no marker, and is rebuilt.  Marker checks
go through the Hadoop file system of the path, so they work on any store the session can write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_finished_write(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the commit marker of a finished write."""
    return path_exists(spark, path.rstrip("/") + "/" + MARKER)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (file-system metadata only, no data is read)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def overwrite_sink(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path``, by default replacing whatever was there.

    Overwrites are static, so the whole location is replaced and the commit marker lands at the
    table root even for partitioned tables.  Any format other than ``delta`` is written through
    Spark's file sources; ``delta`` is passed through for sessions that have it installed.
    """
    if partition_by:
        # Rows of one folder meet in few tasks, so there are few files; large folders are split by size.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str] = ("year",), fmt: str = "parquet") -> None:
    """Replace ``path`` with one folder per value of ``by``; NULL goes to the default folder."""
    overwrite_sink(df, path, fmt=fmt, partition_by=list(by))


def counted_write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> int:
    """Write ``df`` and return its row count, measured during the write itself (no second pass)."""
    obs = Observation("written")
    overwrite_sink(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt, partition_by, mode)
    return int(obs.get["rows"])


@dataclass(frozen=True)
class WriteOutcome:
    """What a guarded build did: ``written`` or ``skipped``, and the rows it wrote (None if skipped)."""

    path: str
    action: str
    rows: int | None


def write_once(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    *,
    force: bool = False,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> WriteOutcome:
    """Build and write a table unless ``path`` already holds a finished write.

    ``build`` is only called when a write happens, so a skipped table costs one marker lookup.
    Half-written output (files without the marker) is rebuilt whole.
    """
    if not force and has_finished_write(spark, path):
        return WriteOutcome(path, "skipped", None)
    rows = counted_write(build(), path, fmt, partition_by)
    return WriteOutcome(path, "written", rows)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the folders of a partitioned table that ``df`` has rows for; the others stay as they are."""
    rows = df.hint("rebalance", *by)
    rows.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic").partitionBy(*by).save(path)
