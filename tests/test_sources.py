"""Readers and landing jobs on small files written by the test, odd rows included.

All names and numbers in these files are made up for the test.
"""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierlake.plans import zones
from tierlake.sources import readers, schemas, sinks

T = dt.datetime(2020, 1, 1)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_binds_by_position_and_keeps_odd_fields(spark, tmp_path):
    write(tmp_path / "in" / "a.csv",
          'Any,Codi_Districte,Nom_Districte,Codi_Barri,Nom_Barri,Població,Índex\n'
          '2013,1,"Nucli, Antic",1,"l\'Àlber",100,"60.5"\n'
          '2013,1,"Nucli, Antic",2,"Bedoll",abc," 61.0 "\n')
    # The second file's header is in another order and case; only positions count.
    write(tmp_path / "in" / "b.csv",
          'INDEX,POBLACIO,NOM_BARRI,CODI_BARRI,NOM_DISTRICTE,CODI_DISTRICTE,ANY\n'
          '2014,2,"Sud",3,"Càmfora",,"-"\n')
    rows = readers.csv_scan(spark, str(tmp_path / "in" / "*.csv"), schemas.INCOME_CSV).orderBy("Codi_Barri").collect()
    assert [tuple(r) for r in rows] == [
        (2013, 1, "Nucli, Antic", 1, "l'Àlber", 100, "60.5"),
        (2013, 1, "Nucli, Antic", 2, "Bedoll", None, " 61.0 "),
        (2014, 2, "Sud", 3, "Càmfora", None, "-"),
    ]


def test_json_array_binds_exact_keys(spark, tmp_path):
    objects = [
        {"Any": 2013, "Codi_Barri": 1, "Població": 10, "Superfície (ha)": 1.5, "Densitat (hab/ha)": 6.0,
         "Densitat neta (hab/ha)": 9.0, "Superfície Residencial (ha)": 1.0},
        {"Any": 2013, "Codi_Barri": 2, "Poblacio": 99},
        {"Superfície Residencial (ha)": 2.0},
    ]
    path = write(tmp_path / "density.json", json.dumps(objects, ensure_ascii=False, indent=1))
    df = readers.json_array_scan(spark, path, schemas.DENSITY_JSON)
    rows = df.collect()
    assert len(rows) == 3
    assert rows[0]["Població"] == 10 and rows[0]["Superfície (ha)"] == 1.5
    assert rows[1]["Població"] is None and rows[1]["Codi_Barri"] == 2
    assert all(v is None for v in rows[2].asDict().values())


@pytest.mark.parametrize("layout", [{"separators": (",", ":")}, {"indent": 1}])
def test_one_json_array_is_read_by_many_tasks(spark, tmp_path, layout):
    objects = [{"Any": n, "Nom_Barri": "},{ }" if n % 7 == 0 and "indent" in layout else f"b{n}", "x": [n]} for n in range(3000)]
    objects[5]["Any"] = "no year"
    path = write(tmp_path / "density.json", json.dumps(objects, **layout))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1009")
    try:
        df = readers.json_array_scan(spark, path, schemas.DENSITY_JSON)
        rows = df.select("Any", "Nom_Barri", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r[2] for r in rows}) > 20
    assert Counter((r[0], r[1]) for r in rows) == Counter((None if n == 5 else n, o["Nom_Barri"]) for n, o in enumerate(objects))


@pytest.mark.parametrize("first", [{"Any": 1, "x": [{"a": 1}, {"a": 2}]}, {"Any": 1, "Nom_Barri": "a},{b"}])
def test_json_array_with_cuts_inside_elements_keeps_every_row(spark, tmp_path, first):
    path = write(tmp_path / "density.json", json.dumps([{"Any": 0}, first, {"Any": 2}], separators=(",", ":")))
    rows = readers.json_array_scan(spark, path, schemas.DENSITY_JSON).collect()
    assert [(r["Any"], r["Nom_Barri"]) for r in rows] == [(0, None), (1, first.get("Nom_Barri")), (2, None)]


def test_json_lines_keeps_arrays_and_the_spaced_key(spark, tmp_path):
    lines = [
        {"_id": 7, "neigh_name ": "  Alber ", "info": [{"year": 2013, "PerMeter": 2000.5}, None, {"year": None}]},
        {"_id": 8, "neigh_name": "not the declared key", "info": []},
        {"_id": 9, "neigh_name ": "Bedoll"},
    ]
    text = "\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n{broken line\n"
    path = write(tmp_path / "price.jsonl", text)
    rows = readers.json_lines_scan(spark, path, schemas.PRICE_JSON).collect()
    by_id = {r["_id"]: r for r in rows}
    assert by_id[7]["neigh_name "] == "  Alber "
    assert [None if e is None else (e.year, e.PerMeter) for e in by_id[7]["info"]] == [(2013, 2000.5), None, (None, None)]
    assert by_id[8]["neigh_name "] is None and by_id[8]["info"] == []
    assert by_id[9]["info"] is None
    assert sum(1 for r in rows if all(v is None for v in r.asDict().values())) == 1


def test_land_and_format_jobs(spark, tmp_path):
    csv = write(tmp_path / "raw" / "2013.csv",
                'h1,h2,h3,h4,h5,h6,h7\n2013,1,"D",1,"Alber",10,"60.0"\n2013,99,"X",99,"Sense ubicar",1,"5.0"\n'
                '2013,1,"D",2,"Bedoll",10,"n.d."\n')
    source = zones.income_source([csv])
    landing = str(tmp_path / "landing" / "income")
    first = zones.land_source(spark, source, landing, load_time=T)
    assert (first.action, first.rows) == ("written", 3)
    assert zones.land_source(spark, source, landing, load_time=T).action == "skipped"
    landed = readers.table_scan(spark, landing, schemas.INCOME_LANDING)
    assert landed.where(F.col("_ingested_at") == F.lit(T)).count() == 3
    out = zones.format_source(spark, "income", landed, str(tmp_path / "formatted"))
    assert out.rows == 1 and sinks.has_finished_write(spark, str(tmp_path / "formatted" / "income"))
    rejects = spark.read.parquet(str(tmp_path / "formatted" / "income_rejects")).select("reason").collect()
    assert sorted(r.reason for r in rejects) == ["bad_index", "sentinel"]
