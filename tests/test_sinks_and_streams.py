"""Write-once guard, commit markers, and exactly-once streams over small invented rows."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tierlake.operators import profile
from tierlake.plans import comparison, panel, tables, zones
from tierlake.sources import readers, schemas, sinks
from tierlake.streaming import income as streams

T1 = dt.datetime(2020, 1, 1)
T2 = dt.datetime(2020, 2, 1)

# Invented landing rows: good, padded, placeholder, comma, sentinel, code-less, repeated.
ROWS = [
    (2013, 1, "D", 1, "Alder", 10, "60.0", T1),
    (2013, 1, "D", 2, "Birch", 10, " 70.5 ", T1),
    (2013, 1, "D", 3, "Cedar", 10, "-", T1),
    (2013, 1, "D", 4, "Elm", 10, "93,4", T1),
    (2013, 99, "X", 99, "Sense ubicar", 10, "50.0", T1),
    (None, None, None, None, None, None, None, T1),
    (2014, 1, "D", 1, "Alder", 10, "61.0", T2),
    (2014, 1, "D", 1, "Alder", 10, "61.0", T2),
    (2014, 1, "D", 2, "Birch", 10, None, T2),
]


def landing(spark, rows=ROWS):
    return spark.createDataFrame(rows, schemas.INCOME_LANDING)


def test_write_once_and_half_written_output(spark, tmp_path):
    path = str(tmp_path / "t")
    df = landing(spark)
    first = sinks.write_once(spark, lambda: df, path)
    assert (first.action, first.rows) == ("written", len(ROWS))
    assert sinks.write_once(spark, lambda: df.limit(1), path).action == "skipped"
    (tmp_path / "t" / "_SUCCESS").unlink()  # as if the write had stopped half-way
    again = sinks.write_once(spark, lambda: df.limit(2), path)
    assert again.action == "written" and readers.table_scan(spark, path).count() == 2
    assert sinks.has_finished_write(spark, path)


def test_partitioned_sink_keeps_schema_order(spark, tmp_path):
    path = str(tmp_path / "p")
    formatted = panel.format_income(landing(spark))
    sinks.partitioned_sink(formatted, path, ["year"])
    back = readers.table_scan(spark, path, schemas.INCOME_FORMATTED)
    assert back.columns == schemas.INCOME_FORMATTED.fieldNames()
    a, b = comparison.difference(back.collect(), formatted.collect())
    assert not a and not b
    assert sorted(sinks.list_folders(spark, path)) == ["year=2013", "year=2014"]


def test_format_stream_survives_restart(spark, tmp_path):
    land, out, quarantine, cp = (str(tmp_path / n) for n in ("land", "out", "q", "cp"))
    df = landing(spark)
    df.where(F.col("_ingested_at") == T1).coalesce(1).write.parquet(land)
    streams.run_to_end(*streams.format_income_stream(spark, land, out, quarantine, cp))
    df.where(F.col("_ingested_at") == T2).coalesce(1).write.mode("append").parquet(land)
    streams.run_to_end(*streams.format_income_stream(spark, land, out, quarantine, cp))
    got = streams.read_stream_output(spark, out, schemas.INCOME_FORMATTED).collect()
    a, b = comparison.difference(got, panel.format_income(df).collect())
    assert not a and not b
    rejected = spark.read.parquet(quarantine).select("reason").collect()
    assert sorted(r.reason for r in rejected) == ["bad_index", "bad_index", "bad_index", "null_code", "sentinel"]


def test_schema_fingerprint_matches_hashlib(spark):
    df = landing(spark)
    got = profile.schema_fingerprint(df).first().fingerprint
    want = hashlib.sha256(f"{len(ROWS)}|{df.schema.simpleString()}".encode()).hexdigest()[:16]
    assert got == want


def test_content_fingerprint_laws(spark):
    base = profile.content_fingerprint(landing(spark)).first()
    shuffled = profile.content_fingerprint(landing(spark, list(reversed(ROWS))).repartition(3)).first()
    assert base == shuffled
    one_less = profile.content_fingerprint(landing(spark, ROWS[:-2] + ROWS[-1:])).first()
    changed = profile.content_fingerprint(landing(spark, [(*ROWS[0][:6], "60.1", T1)] + ROWS[1:])).first()
    nulls_moved = profile.content_fingerprint(landing(spark, ROWS[:5] + [(None, None, None, None, None, 10, None, T1)] + ROWS[6:])).first()
    assert len({base.fingerprint, one_less.fingerprint, changed.fingerprint, nulls_moved.fingerprint}) == 4


def test_few_files_per_folder_from_many_tasks(spark, tmp_path):
    rows = spark.range(2000).selectExpr("cast(id % 4 as int) AS year", "id").repartition(40)
    sinks.partitioned_sink(rows, str(tmp_path / "t"))
    for year in range(4):
        assert len(list((tmp_path / "t" / f"year={year}").glob("part-*.parquet"))) <= 2
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2000


def test_quarantine_survives_a_stop_between_the_two_writes(spark, zone, monkeypatch):
    landing = tables.read_table(spark, zone, "income_records")
    expected = panel.income_rejects(landing).count()
    for stopped_at in ("write_once", "overwrite_sink"):
        root = tables.work_dir(spark, "stopped")
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(sinks, stopped_at, lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
            zones.format_source(spark, "income", landing, root)
        assert zones.format_source(spark, "income", landing, root).action == "written"
        assert spark.read.parquet(f"{root}/income_rejects").count() == expected
    assert zones.format_source(spark, "income", landing, root).action == "skipped"
