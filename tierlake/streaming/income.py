"""Incremental income jobs on Structured Streaming.

Both jobs use file sources and file sinks with a checkpoint folder.  The source log records
which files each micro-batch took and the sink's metadata log records which files each batch
committed, so a job stopped at any point and started again with the same checkpoint handles
every input file exactly once: nothing is lost and nothing repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierlake.operators import shape
from tierlake.plans import panel
from tierlake.sources import schemas


def _start(df: DataFrame, path: str, checkpoint: str, partition_by=None, once: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def land_income_stream(
    spark: SparkSession,
    watched: str,
    landing: str,
    checkpoint: str,
    *,
    files_per_batch: int = 2,
    once: bool = True,
) -> StreamingQuery:
    """Land income CSV files as they arrive in ``watched``, each file exactly once.

    Files are read as the batch landing job reads them (by position, fixed schema, headers
    skipped).  ``_ingested_at`` is the micro-batch's time, so all rows of one file share it and
    it is never earlier than the job's start.  ``once`` processes what is there and stops;
    otherwise the job keeps polling.
    """
    src = (
        spark.readStream.schema(schemas.INCOME_CSV)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(watched)
    )
    return _start(shape.stamp_load_time(src), landing, checkpoint, once=once)


def format_income_stream(
    spark: SparkSession,
    landing: str,
    formatted: str,
    quarantine: str,
    checkpoint: str,
    *,
    files_per_batch: int = 1,
    once: bool = True,
    spec: panel.PanelSpec = panel.DEFAULT,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Format income rows as they reach the landing folder; dropped rows go to quarantine.

    Two queries over the same source, each with its own checkpoint: kept rows are appended to
    ``formatted`` by year, dropped rows with their reason to ``quarantine``.  The split is the
    batch job's own rule, so the two outputs together hold every landed row once.
    """
    def source():
        return (
            spark.readStream.schema(schemas.INCOME_LANDING)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing)
        )

    kept = panel.income_typed(source().where(panel.income_reason(spec).isNull()))
    rejected = panel.income_rejects(source(), spec)
    q1 = _start(kept, formatted, f"{checkpoint}/formatted", partition_by=["year"], once=once)
    q2 = _start(rejected, quarantine, f"{checkpoint}/quarantine", once=once)
    return q1, q2


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_stream_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file sink's committed output (read through its metadata log), columns in order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
