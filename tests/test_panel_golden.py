"""The invented golden panel: resolution, tiers, ranks and the failure cases of publishing."""

import datetime as dt

import pytest

from tierlake.operators import resolve
from tierlake.plans import panel, zones
from tierlake.sources import schemas

T = dt.datetime(2020, 1, 1)

# Invented neighbourhoods for the test.
INCOME = [
    (2012, 1, "D1", 1, "Alder", 10, "59.0"),
    (2013, 1, "D1", 1, "Alder", 10, "60.0"),
    (2013, 1, "D1", 2, "Birch, Upper", 10, "80.0"),
    (2013, 1, "D1", 3, "Cèdre", 10, "80.0"),
    (2013, 2, "D2", 4, "l'Orme", 10, "120.0"),
    (2013, 2, "D2", 5, "Fir", 10, "-"),
    (2013, 99, "X", 99, "Unknown", 10, "50.0"),
    (2014, 1, "D1", 1, "Alder", 10, "61.0"),
    (2014, 1, "D1", 2, "Birch, Upper", 10, "81.0"),
]
PRICE = [
    (9, " ALDER ", 1, "D1", [(2012, 1500.0), (2013, 2000.0), (2014, 2100.0)]),
    (1, "Birch, Upper", 1, "D1", [(2013, 3000.0), (2014, None)]),
    (2, "CÈDRE", 1, "D1", [(2013, 3000.0)]),
    (3, "l'orme", 2, "D2", [(2013, 5000.0)]),
    (4, "Nowhere", 2, "D2", []),
    (5, "Old Town", 2, "D2", [(2012, 900.0)]),
]


def density_rows(extra=()):
    rows = [(y, 1, "D", c, "n", 100, 1.0, 2.0, 3.0, T) for y in (2012, 2013, 2014) for c in (1, 2, 3, 4, 5)]
    return rows + list(extra)


def frames(spark, income=INCOME, price=PRICE, density=None):
    inc = spark.createDataFrame([(*r, T) for r in income], schemas.INCOME_LANDING)
    den = spark.createDataFrame(density or density_rows(), schemas.DENSITY_LANDING)
    pri = spark.createDataFrame([(*r, T) for r in price], schemas.PRICE_LANDING)
    return panel.format_income(inc), panel.format_density(den), panel.format_price(pri)


def test_golden_feature_table(spark):
    ft = panel.feature_table(*frames(spark))
    got = sorted((r.Codi_Barri, r.year, round(r.income_rank, 6), r.price_tier) for r in ft.collect())
    assert got == [(1, 2013, 0.0, "low"), (1, 2014, 0.0, "low"), (2, 2013, round(1 / 3, 6), "low"),
                   (3, 2013, round(1 / 3, 6), "mid"), (4, 2013, 1.0, "high")]
    assert ft.columns == schemas.FEATURE_CONTRACT


def checks(spark, inc, den, pri, tmp_path):
    report = zones.publish_feature_table(spark, inc, den, pri, str(tmp_path / "ft"), force=True)
    return {r.check: r.passed for r in report.checks.collect()}, report


def test_publish_passes_and_writes(spark, tmp_path):
    result, report = checks(spark, *frames(spark), tmp_path)
    assert all(result.values()) and report.action == "written" and report.rows == 5
    assert report.class_balance == {"low": 3, "mid": 1, "high": 1}


@pytest.mark.parametrize("name", ["Cedre", "Fir", None])
def test_unresolved_name_fails(spark, tmp_path, name):
    price = PRICE + [(7, name, 1, "D1", [(2013, 100.0)])]
    result, report = checks(spark, *frames(spark, price=price), tmp_path)
    assert result["unresolved_names"] is False and report.action == "failed"


def test_repeated_density_row_fails_unique_key(spark, tmp_path):
    density = density_rows([(2013, 1, "D", 1, "n", 100, 1.0, 2.0, 3.0, T)])
    result, _ = checks(spark, *frames(spark, density=density), tmp_path)
    assert result["unique_key"] is False


def test_null_surface_fails_no_nulls(spark, tmp_path):
    density = [r if (r[0], r[3]) != (2013, 1) else (*r[:6], None, *r[7:]) for r in density_rows()]
    result, _ = checks(spark, *frames(spark, density=density), tmp_path)
    assert result["no_nulls"] is False


def test_ambiguous_name_is_found(spark):
    income = INCOME + [(2013, 1, "D1", 6, "alder", 10, "70.0")]
    inc, _, _ = frames(spark, income=income)
    amb = resolve.ambiguous_names(panel.name_dimension(inc), "Codi_Barri").collect()
    assert [(r.name_key, r.codes, r.code_list) for r in amb] == [("alder", 2, [1, 6])]


def test_year_range_without_rows_fails_not_empty(spark, tmp_path):
    inc, den, pri = frames(spark)
    spec = panel.PanelSpec(years=(2016, 2017))
    report = zones.publish_feature_table(spark, inc, den, pri, str(tmp_path / "ft"), spec=spec, force=True)
    result = {r.check: r.passed for r in report.checks.collect()}
    assert result["not_empty"] is False and result["min_classes"] is False
