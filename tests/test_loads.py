"""Several loads of the sources: settled rows, refreshed years, history and misspelt names."""

import datetime as dt
import glob
import os
import re
import unicodedata

import pytest
from tierlake.plans import comparison, loads, panel, tables
from tierlake.sources import schemas

T1, T2, T3 = (dt.datetime(2020, month, 1) for month in (1, 2, 3))


def test_copies_of_rows_change_nothing(spark, zone):
    landing = loads.read_landing(spark, zone)
    twice = loads.Landing(*[df.unionByName(df.sample(0.5, 3)) for df in (landing.income, landing.density, landing.price)])
    a, b = comparison.difference(loads.settled_features(landing).collect(), loads.settled_features(twice).collect())
    assert not a and not b


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/year=*/*.parquet")}


def test_refresh_rewrites_changed_years_only(spark, zone):
    path = tables.work_dir(spark, "features").removeprefix("file:")
    loads.publish_settled(spark, loads.read_landing(spark, zone, ["price_records"]), path)
    before, landing = files(path), loads.read_landing(spark, zone)
    report = loads.refresh_features(spark, landing, path).collect()
    after, rewritten = files(path), {r.year for r in report if r.rewritten}
    year = lambda f: int(re.search(r"year=(\d+)", f)[1])
    assert rewritten and rewritten != {r.year for r in report}
    assert {f for f in before if year(f) not in rewritten} == set(before) & set(after) and all(before[f] == after[f] for f in set(before) & set(after))
    a, b = comparison.difference(loads.stored_features(spark, path).collect(), loads.settled_features(landing).collect())
    assert not a and not b
    assert not any(r.rewritten for r in loads.refresh_features(spark, landing, path).collect()) and files(path) == after


def test_refresh_empties_years_without_rows(spark, zone):
    path = tables.work_dir(spark, "features").removeprefix("file:")
    landing = loads.read_landing(spark, zone)
    loads.publish_settled(spark, landing, path)
    fewer = loads.Landing(landing.income.where("`Any` <> 2014"), landing.density, landing.price)
    report = {r.year: r for r in loads.refresh_features(spark, fewer, path).collect()}
    assert report[2014].rows_after == 0 and report[2014].changed_rows == report[2014].rows_before > 0
    assert {r.year for r in loads.stored_features(spark, path).select("year").distinct().collect()} == {2013, 2015, 2016, 2017}


def test_every_load_can_be_read_back(spark):
    # Invented prices; the second load is recorded twice, as after a stop.
    snapshots = {T1: [("a", 1.0), (None, 2.0), ("b", 3.0)], T2: [("a", 1.5), (None, 2.0), (None, 2.0)], T3: [("a", 1.0), (None, 2.0)]}
    path = tables.work_dir(spark, "history")
    for at in (T1, T2, T2, T3):
        loads.record_load(spark, spark.createDataFrame(snapshots[at], "name string, price double"), at, path)
        history = loads.read_history(spark, path).collect()
        for then in (t for t in snapshots if t <= at):
            held = [(r.name, r.price) for r in history if r.valid_from <= then and (r.valid_to is None or r.valid_to > then)]
            assert sorted(held, key=str) == sorted(set(snapshots[then]), key=str)
    assert sorted((r.valid_from, r.valid_to) for r in history if (r.name, r.price) == ("a", 1.0)) == [(T1, T2), (T3, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def clean(name):
    return re.sub(r"[^\S\x1c-\x1f]+", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")


def expected_codes(names, known):
    rows = set()
    for name in {n for n in names if n is not None}:
        near = [(edits(clean(name), clean(k)), code) for code, k in known if k is not None and abs(len(clean(name)) - len(clean(k))) <= 2]
        least = min([d for d, _ in near if d <= 2], default=None)
        rows |= {(name, code, d) for d, code in near if d == least} or {(name, None, None)}
    return rows


def test_nearest_codes_match_brute_force(spark, zone):
    landing = loads.read_landing(spark, zone)
    known = panel.in_years(panel.format_income(landing.income)).select("Codi_Barri", "Nom_Barri").distinct().collect()
    names = [r.neigh_name for r in loads.unresolved_price_names(landing).collect()]
    got = [tuple(r) for r in loads.suggest_area_codes(spark, zone).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_codes(names, known)


def test_kept_columns_travel_with_formatted_rows(spark, zone):
    landing = loads.read_landing(spark, zone)
    for rows, plain in ((panel.format_income(landing.income, keep=["_ingested_at"]), panel.format_income(landing.income)), (panel.format_price(landing.price, keep=["_ingested_at"]), panel.format_price(landing.price))):
        assert set(rows.columns) - set(plain.columns) == {schemas.LOAD_TIME} and rows.count() == plain.count()
