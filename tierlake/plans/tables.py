"""Access to the landing zone and to working folders.

The landing zone is a folder of Parquet tables named ``<table>.parquet``.  Jobs that write
(formatted tables, feature tables, models, run history) write below a working root.  On a
cluster the root is taken from the session's ``spark.checkpoint.dir``, a folder every executor
can reach.  Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("income_records", "density_records", "price_records")


def read_table(spark: SparkSession, zone_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{zone_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tierlake-checkpoint-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for one run of one job (nothing is created yet)."""
    return f"{checkpoint_root(spark)}/tierlake/{purpose}/{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession, purpose: str, zone_dir: str) -> str:
    """A folder path shared by every session over the same landing zone (model registry, runs).

    Spark gives each session a checkpoint folder of its own inside the configured one; what must
    outlive the session lies beside those.
    """
    root = checkpoint_root(spark)
    stable = spark.conf.get("spark.checkpoint.dir", None) or root.rsplit("/", 1)[0]
    tag = hashlib.sha256(zone_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{stable.rstrip('/')}/tierlake/{purpose}/{tag}"


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table below the working root and read back.

    Lost executors re-read the table instead of computing it again, and every later reader sees
    the same rows in the same place.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
