"""A model registry kept as an append-only run table beside the saved models.

Models are saved first and their run rows appended afterwards, so a run row never points at a
missing model.  Versions and stages are derived from the run rows when read
(:func:`tierlake.operators.runs.model_versions`), so appending a winning training call is all
it takes to promote its winner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tierlake.operators import runs as run_ops
from tierlake.sources import readers, sinks

RUN_SCHEMA = StructType(
    [
        StructField("experiment", StringType()),
        StructField("model_name", StringType()),
        StructField("search_id", StringType()),
        StructField("run_id", StringType()),
        StructField("algorithm", StringType()),
        StructField("position", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("status", StringType()),
        StructField("fingerprint", StringType()),
        StructField("label_order", ArrayType(StringType())),
        StructField("params", MapType(StringType(), StringType())),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("model_path", StringType()),
    ]
)


class Registry:
    """Run table at ``root/runs`` and saved models under ``root/models``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs_path = f"{self.root}/runs"

    def model_path(self, search_id: str, run_id: str) -> str:
        return f"{self.root}/models/{search_id}/{run_id}"

    def save(self, model: PipelineModel, path: str) -> None:
        model.write().overwrite().save(path)

    def append(self, rows: list[tuple]) -> None:
        sinks.overwrite_sink(self.spark.createDataFrame(rows, RUN_SCHEMA), self.runs_path, mode="append")

    def runs(self) -> DataFrame:
        if not sinks.path_exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return readers.table_scan(self.spark, self.runs_path, RUN_SCHEMA)

    def versions(self) -> DataFrame:
        return run_ops.model_versions(self.runs())

    def staged_run(self, model_name: str, stage: str = run_ops.PRODUCTION) -> Row | None:
        """Version, saved path and settings of the model currently in ``stage`` (None when there is none)."""
        v = self.versions().where((F.col("model_name") == model_name) & (F.col("stage") == stage)).select("run_id", "version")
        found = v.join(self.runs().select("run_id", "model_path", "params"), "run_id")
        return found.orderBy(F.col("version").desc()).first()

    def stage_path(self, model_name: str, stage: str = run_ops.PRODUCTION) -> str | None:
        hit = self.staged_run(model_name, stage)
        return hit["model_path"] if hit else None

    def search_results(self, key: str, schema: str, search: Callable[[], list[tuple]]) -> list[tuple]:
        """Per-fold results kept under ``key``, which must name data, grids and split; else ``search`` runs."""
        path = f"{self.root}/searches/{key}"
        if not sinks.has_finished_write(self.spark, path):
            sinks.overwrite_sink(self.spark.createDataFrame(search(), schema), path)
        return [tuple(r) for r in self.spark.read.schema(schema).parquet(path).collect()]

    def load(self, model_name: str, stage: str = run_ops.PRODUCTION) -> PipelineModel:
        """Load a registered model by name and stage, not by path."""
        path = self.stage_path(model_name, stage)
        if path is None:
            raise LookupError(f"no {stage} version of model {model_name!r}")
        return PipelineModel.load(path)

    def reusable_run(self, experiment: str, fingerprint: str) -> str | None:
        """The finished run of this experiment on this data version, if one exists."""
        hit = (
            run_ops.finished_run_lookup(self.runs())
            .where((F.col("experiment") == experiment) & (F.col("fingerprint") == fingerprint))
            .where(F.col("run_id").isNotNull())
            .limit(1)
            .collect()
        )
        return hit[0]["run_id"] if hit else None
