"""Readers for source files and stored zone tables.

Sources are always read with a fixed schema: no inference pass over the data, and the types do
not drift with the content of a particular load.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

PathLike = str | Sequence[str]


def _paths(paths: PathLike) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_scan(
    spark: SparkSession,
    paths: PathLike,
    schema: StructType,
    *,
    header: bool = True,
    mode: str = "PERMISSIVE",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read one or more CSV files or globs as one table, binding fields by position.

    The header line of every file is skipped and its names are ignored, so files whose headers
    differ in order or case still line up.  In the default permissive mode a field whose text
    does not fit its type reads as NULL and the rest of the row is kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", mode)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .csv(_paths(paths))
    )


def json_array_scan(
    spark: SparkSession, paths: PathLike, schema: StructType, *, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read files that each hold one JSON array; one row per array element.

    Keys bind exactly to the schema's field names and undeclared keys are dropped.  Many tasks share
    one large file: it is cut between its elements, at the spacing usual at its beginning (alike in
    all files of a glob).  A file where that text also stands inside an element is parsed whole by one task.
    """
    whole = lambda path: spark.read.schema(schema).option("multiLine", True).option("mode", mode).json(path)
    if mode.upper() != "PERMISSIVE":
        return whole(_paths(paths))
    return reduce(DataFrame.union, [_array_elements(spark, path, schema) or whole(path) for path in _paths(paths)])


def _array_elements(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Elements of the JSON arrays at ``path``, read in pieces; None if a piece isn't made of whole objects."""
    after_brace = spark.read.option("lineSep", "}").text(path).select(F.regexp_extract("value", r"^\s*,\s*\{", 0).alias("gap"))
    gaps = Counter(r["gap"] for r in after_brace.take(1000) if r["gap"])
    if not gaps:
        return None
    gap = gaps.most_common(1)[0][0]
    piece = F.col("value")
    # The cut takes "}" and "{" away. What follows the array's own end is not read.
    array = F.concat(F.when(piece.rlike(r"^\s*\["), "").otherwise("[{"), piece, F.lit("}]"))
    parsed = spark.read.option("lineSep", "}" + gap).text(path).select(F.from_json(array, ArrayType(schema)).alias("elements"))
    return parsed.select(F.inline("elements")) if parsed.where(F.col("elements").isNull()).isEmpty() else None


def json_lines_scan(
    spark: SparkSession, paths: PathLike, schema: StructType, *, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read JSON Lines files, one (possibly nested) object per line, bound by exact key."""
    return spark.read.schema(schema).option("mode", mode).json(_paths(paths))


def scan_source(spark: SparkSession, fmt: str, paths: PathLike, schema: StructType) -> DataFrame:
    """Dispatch on a source format tag: ``csv``, ``json_array`` or ``json_lines``."""
    readers = {"csv": csv_scan, "json_array": json_array_scan, "json_lines": json_lines_scan}
    if fmt not in readers:
        raise ValueError(f"unknown source format {fmt!r}; expected one of {sorted(readers)}")
    return readers[fmt](spark, paths, schema)


def table_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored zone table, recovering partition columns from its folders.

    Partition discovery puts partition columns last; given the table's schema, the columns come
    back in the schema's order and an empty table (only a commit marker) can still be read.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df if schema is None else df.select(*schema.fieldNames())


def stored_formats(spark: SparkSession, path: str) -> list[str]:
    """Formats of the data files at or below ``path``, by the endings Spark gives them; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return sorted(r[0] for r in files.select(F.lower(F.regexp_extract("path", r"\.(\w+)$", 1))).distinct().collect())


def range_scan(
    spark: SparkSession,
    path: str,
    column: str,
    low,
    high,
    columns: Sequence[str],
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read chosen columns of a stored table for an inclusive range of one column.

    On a table partitioned by ``column`` the range becomes a partition filter, so folders
    outside it are never listed or read.
    """
    return table_scan(spark, path, schema, fmt).where(F.col(column).between(low, high)).select(*columns)
