"""Tables and files that a job keeps in the shared working folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.tables import work_dir

_OPEN: list[list[str]] = []  # lists that ``working_tables`` keeps at the moment


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a later stage, or a task repeated after an executor is lost, reads the
    files instead of computing them again.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    for made in _OPEN:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[list[str]]:
    """Lists the folders that ``materialise`` writes inside the ``with`` block, in order."""
    made: list[str] = []
    _OPEN.append(made)
    try:
        yield made
    finally:
        _OPEN[:] = [other for other in _OPEN if other is not made]


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete working tables that ``working_tables`` listed, once nothing reads them any more."""
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def spread_work(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal few small rows that each stand for much work, such as file names, over many tasks.

    The number of tasks is stated, since adaptive execution goes by bytes and would use one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a folder and the folder's path in it; works in tasks too."""
    if "://" not in uri and ":/" in uri:  # Hadoop writes file:/folder
        uri = uri.replace(":/", ":///", 1)
    return pafs.FileSystem.from_uri(uri)
