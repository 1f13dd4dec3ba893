"""Physical plans: filters and column choices reach the scan, and no Python runs per row."""

import re
from tierlake.plans import queries


def plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_range_scan_prunes_year_folders(spark, zone):
    text = plan(spark, queries.range_scan(spark, zone))
    assert "PartitionFilters: [isnotnull(year" in text and "2013" in text and "2017" in text


def test_formatting_reads_only_needed_columns(spark, zone):
    text = plan(spark, queries.typed_projection(spark, zone))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "rfd_raw" in schema_line and "poblacio" not in schema_line and "_ingested_at" not in schema_line


def test_filters_are_pushed_to_the_scan(spark, zone):
    text = plan(spark, queries.drop_sentinel(spark, zone))
    assert "PushedFilters: [IsNotNull(Codi_Barri)" in text


def test_no_python_in_the_feature_table(spark, zone):
    text = plan(spark, queries.feature_table(spark, zone))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_run_history_grows_by_every_call(spark, zone):
    from tierlake.plans import tables

    path = tables.shared_dir(spark, "run_history", zone)
    rows = queries.run_table(spark, zone).count()
    before = spark.read.parquet(path).count()
    queries.run_table(spark, zone)
    assert spark.read.parquet(path).count() == before + rows
