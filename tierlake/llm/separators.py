"""Count tokens per document in flat token files that have no index.

A flat file holds the ids of many documents one after another, each document closed by an
end-of-document id.  Files are read in blocks of equal size by many tasks.  A block finds its
separators in one vectorised comparison; documents that cross blocks are stitched by a running
maximum (the last separator before the block) and a running sum (the documents before it).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierlake.llm.storage import filesystem, materialise, spread_work
from tierlake.llm.tokens import Encoder, read_ranks
from tierlake.plans.tables import work_dir

BLOCK_TOKENS = 4_000_000
ID = np.dtype("<u2")


def write_token_files(docs: DataFrame, folder: str, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Write whole texts as unsigned 16-bit ids, one file per task, and return where each went.

    The result has the other columns with ``file`` and ``ordinal`` (place among the file's
    documents, from 0).  A repeated task writes a file of its own name; only files named in the
    result count.  Null text counts as empty: a lone separator.  An end-of-document string inside
    a text is written as ordinary text, so that it doesn't end the document.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    kept = [f for f in docs.schema if f.name not in (text_col, "file", "ordinal")]
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, n = TaskContext.get(), Encoder(ranks.value, plain=True), 0
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        files, path = filesystem(folder)
        files.create_dir(path, recursive=True)
        end = np.array([encoder.end], ID).tobytes()
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for text in batch.column(batch.num_columns - 1):
                    out.write(encoder.encode(text.as_py()).astype(ID).tobytes() + end)
                columns = [pa.array([name] * batch.num_rows), pa.array(np.arange(n, n + batch.num_rows))]
                n += batch.num_rows
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*[f.name for f in kept], "file", "ordinal"])

    return materialise(source.mapInArrow(write, StructType([*kept, StructField("file", StringType()), StructField("ordinal", LongType())])), "token-file-rows")


def scan_token_files(spark: SparkSession, folder: str, names: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``ordinal``, ``start`` and ``n_tokens`` of every document in the named files.

    ``names`` has a column ``file``.  Separators are not counted.  Tokens after a file's last
    separator belong to no document and give no row.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                size = files.get_file_info(f"{path}/{name}").size // ID.itemsize
                starts = np.arange(0, size, block_tokens)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(starts)), pa.array(starts)], ["file", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with files.open_input_file(f"{path}/{name}") as file:
                    ids = np.frombuffer(file.read_at(block_tokens * ID.itemsize, start * ID.itemsize), ID)
                ends = start + np.flatnonzero(ids == separator)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([start]), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["file", "block", "ends"])

    blocks = names.select("file").distinct().mapInArrow(split, "file string, block bigint")
    found = spread_work(blocks, "file", "block").mapInArrow(search, "file string, block bigint, ends array<bigint>")
    found = materialise(found, "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per block, so that a file's positions never meet in one task.
    earlier = materialise(found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("final")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("final").over(before), F.lit(-1)).alias("last"),
    ), "earlier-separators")
    each = found.join(earlier, ["file", "block"]).select("file", "documents", "last", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.coalesce(F.get("ends", F.col("i") - 1), F.col("last")) + 1
    return each.select("file", (F.col("documents") + F.col("i")).alias("ordinal"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every row of ``docs`` without its text, with ``file``, ``ordinal``, ``start``, ``n_tokens``."""
    spark = docs.sparkSession
    folder = work_dir(spark, "token-files")
    placed = write_token_files(docs.drop("start", "n_tokens"), folder, text_col, tokenizer_dir)
    counted = scan_token_files(spark, folder, placed, len(read_ranks(tokenizer_dir).splitlines()), block_tokens)
    return placed.join(counted, ["file", "ordinal"])
