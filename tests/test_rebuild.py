"""Rebuilds that change all or nothing, training that is looked up first, and zones in any storage format."""

import datetime as dt

import pytest
from tierlake.learn import training as tr
from tierlake.operators import runs
from tierlake.plans import comparison, loads, tables, zones
from tierlake.sources import readers, schemas

STAGES = ["format_income", "format_density", "format_price", "publish_feature_table", "train_and_select"]
SETUP = tr.TrainingSetup(validation=0.5, folds=2)
SPECS = [tr.ModelSpec("logistic_regression", tr.logistic_regression_spec().make, ({"regParam": 0.1, "elasticNetParam": 0.0},), {"maxIter": 50})]


def many_areas(spark, years=(2013, 2014), areas=30, extra_price=()):
    """Invented areas that pass every check: distinct names, one price each, nothing missing."""
    at, codes = dt.datetime(2020, 1, 1), range(1, areas + 1)
    income = [(y, 1, "D1", c, f"Area {c}", 10, f"{50 + c}.0", at) for y in years for c in codes]
    density = [(y, 1, "D1", c, f"Area {c}", 100 + c, 1.0 + c, 2.0, 3.0, at) for y in years for c in codes]
    price = [(c, f"area {c}", 1, "D1", [(y, 1000.0 * c) for y in years], at) for c in codes]
    price += [(*line, at) for line in extra_price]
    rows = {"income": (income, schemas.INCOME_LANDING), "density": (density, schemas.DENSITY_LANDING), "price": (price, schemas.PRICE_LANDING)}
    return {name: spark.createDataFrame(*made) for name, made in rows.items()}


def test_tables_are_the_same_in_every_format(spark, odd_zone):
    landing, root = loads.read_landing(spark, odd_zone), tables.work_dir(spark, "zones")
    reports = {fmt: loads.store_zones(spark, landing, f"{root}/{fmt}", fmt).collect() for fmt in ("parquet", "orc")}
    assert len(reports["orc"]) == 7 and {r.stored_format for r in reports["orc"]} == {"orc"}
    assert readers.stored_formats(spark, f"{root}/orc") == ["orc"] and readers.stored_formats(spark, f"{root}/parquet") == ["parquet"]
    for row in reports["orc"]:
        a, b = (readers.table_scan(spark, f"{root}/{fmt}/{row.zone}/{row.table_name}", fmt=fmt) for fmt in ("parquet", "orc"))
        assert a.schema.simpleString() == b.schema.simpleString() and row.rows == a.count()
        only_a, only_b = comparison.difference(a.collect(), b.collect())
        assert not only_a and not only_b
