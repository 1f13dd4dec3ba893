"""Queries without reference SQL, checked against plain-Python versions of the same rules."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tierlake.learn import training as tr
from tierlake.plans import learning, queries, tables

TIERS = ("low", "mid", "high")


def python_metrics(rows):
    """Per run: accuracy, weighted P/R/F1 and per-class recall and precision, by hand."""
    by_run = defaultdict(list)
    for r in rows:
        by_run[r.run_id].append((r.price_tier, r.predicted_tier))
    out = {}
    for run, pairs in by_run.items():
        n = len(pairs)
        m = {"accuracy": sum(a == p for a, p in pairs) / n}
        wp = wr = wf = 0.0
        for c in set(a for a, _ in pairs):
            support = sum(a == c for a, _ in pairs)
            predicted = sum(p == c for _, p in pairs)
            hits = sum(a == c and p == c for a, p in pairs)
            prec = hits / predicted if predicted else 0.0
            rec = hits / support
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            wp, wr, wf = wp + support * prec, wr + support * rec, wf + support * f1
        m.update(weightedPrecision=wp / n, weightedRecall=wr / n, f1=wf / n)
        for c in TIERS:
            support = sum(a == c for a, _ in pairs)
            predicted = sum(p == c for _, p in pairs)
            hits = sum(a == c and p == c for a, p in pairs)
            m[f"recall_{c}"] = hits / support if support else 0.0
            m[f"precision_{c}"] = hits / predicted if predicted else 0.0
        out[run] = m
    return out


def test_run_table_metrics_by_hand(spark, zone):
    want = python_metrics(tables.read_table(spark, zone, "scored_rows").collect())
    got = {r.run_id: r.metrics for r in queries.run_table(spark, zone).collect()}
    assert set(got) == set(want)
    for run, m in want.items():
        assert set(got[run]) == set(m)
        for k, v in m.items():
            assert got[run][k] == pytest.approx(v, abs=1e-12)


def test_one_hot_by_hand(spark, zone):
    ft = queries.feature_table(spark, zone).collect()
    fitting = Counter(str(r.Codi_Districte) for r in ft if 2013 <= r.year <= 2016 and r.Codi_Districte is not None)
    order = sorted(fitting, key=lambda c: (-fitting[c], c))
    index = {c: i for i, c in enumerate(order)}
    rows = learning.one_hot(spark, zone).collect()
    assert len(rows) == len(ft)
    for r in rows:
        assert r.width == len(order)
        key = None if r.Codi_Districte is None else str(r.Codi_Districte)
        assert r.slot == index.get(key)


def test_assembled_vectors_are_the_raw_columns(spark, zone):
    ft = queries.feature_table(spark, zone)
    cols = list(tr.TrainingSetup().numeric)
    got = learning.assemble_features(spark, zone)
    want = tr.usable_rows(ft, tr.TrainingSetup()).select(
        "Codi_Barri", "year", F.array(*[F.col(c).cast("double") for c in cols]).alias("features")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cross_validation_laws(spark, zone):
    setup = tr.TrainingSetup()
    prep = tr.prepare(queries.feature_table(spark, zone), setup)
    lr = tr.logistic_regression_spec()
    small = tr.ModelSpec(lr.algorithm, lr.make, lr.grid[:2], lr.fixed)
    rows = tr.cross_validate(tr.cached(prep.train), [small], setup)
    m = prep.train.count()
    assert len(rows) == 2 * setup.folds
    for setting in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == setting]
        assert sorted(r[2] for r in mine) == [0, 1, 2] and sum(r[4] for r in mine) == m
        assert all(0.0 <= r[3] <= 1.0 for r in mine)
    summary = {r.setting: r for r in tr.grid_summary(spark, rows, [small]).collect()}
    for setting, s in summary.items():
        accs = [r[3] for r in rows if r[1] == setting]
        assert s.mean_accuracy == pytest.approx(sum(accs) / len(accs))
    assert sum(s.chosen for s in summary.values()) == 1
