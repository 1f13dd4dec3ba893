"""Splits, folds, encoders and models on the sf0.001 feature table: laws, not exact scores."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tierlake.learn import features as feat
from tierlake.learn import training as tr
from tierlake.plans import learning


@pytest.fixture(scope="module")
def features(spark, zone):
    return learning.panel_features(spark, zone).persist()


def test_split_share_and_stability(spark, features):
    rows = tr.usable_rows(features, tr.TrainingSetup())
    a = feat.seeded_split(rows, 42, 0.2, keys=rows.columns)
    b = feat.seeded_split(rows.repartition(7).orderBy(F.rand(1)), 42, 0.2, keys=rows.columns)
    n = a.count()
    v = a.where("split = 'validation'").count()
    assert abs(v - 0.2 * n) <= 3 * math.sqrt(0.16 * n)
    key = rows.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = feat.seeded_split(rows, 7, 0.2, keys=rows.columns)
    assert a.exceptAll(c).count() > 0


def test_folds_cover_training_rows(spark, zone):
    folds = learning.fold_assignment(spark, zone)
    m = folds.count()
    counts = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    assert all(abs(c - m / 3) <= 3 * math.sqrt(2 * m / 9) for c in counts.values())


def test_label_index_order(spark, zone):
    rows = sorted(learning.label_index(spark, zone).collect(), key=lambda r: r.label_index)
    assert [r.label_index for r in rows] == [0, 1, 2]
    assert all((a.rows, b.price_tier) >= (b.rows, a.price_tier) or a.rows > b.rows for a, b in zip(rows, rows[1:]))


def test_one_hot_slots(spark, zone):
    rows = learning.one_hot(spark, zone).collect()
    widths = {r.width for r in rows}
    assert len(widths) == 1
    w = widths.pop()
    assert all(r.slot is None or 0 <= r.slot < w for r in rows)


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest"])
def test_models_beat_majority(spark, zone, name):
    scored = getattr(learning, name)(spark, zone).collect()
    n = len(scored)
    majority = max(sum(1 for r in scored if r.price_tier == t) for t in ("low", "mid", "high")) / n
    acc = sum(1 for r in scored if r.price_tier == r.predicted_tier) / n
    assert acc >= majority + 0.1
    assert {r.predicted_tier for r in scored} <= {"low", "mid", "high"}


def test_train_reload_and_batch_laws(spark, zone):
    results = {r.algorithm: r for r in learning.train_and_select(spark, zone).collect()}
    assert set(results) == {"logistic_regression", "random_forest"}
    assert sum(r.is_best for r in results.values()) == 1
    for r in results.values():
        assert r.weighted_recall == pytest.approx(r.accuracy)
    best = next(r for r in results.values() if r.is_best)
    assert best.accuracy >= max(r.accuracy for r in results.values())
    assert best.fingerprint == learning.queries.data_fingerprint(spark, zone).first().fingerprint

    prep = tr.prepare(learning.panel_features(spark, zone), tr.TrainingSetup())
    validation = prep.validation.collect()
    majority = max(sum(1 for r in validation if r.price_tier == t) for t in ("low", "mid", "high")) / len(validation)
    assert best.accuracy >= majority + 0.1

    reload = learning.reload_and_score(spark, zone).first()
    assert reload.identical_predictions and reload.accuracy_before == reload.accuracy_after
    assert reload.rows == len(validation) and reload.accuracy_after == pytest.approx(best.accuracy)

    scored = learning.batch_score(spark, zone).collect()
    assert all(abs(sum(r.probability) - 1) < 1e-6 and all(0 <= p <= 1 for p in r.probability) for r in scored)
    model = learning.registry(spark, zone).load(learning.MODEL_NAME)
    labels = list(model.stages[0].labels)
    assert all(labels[max(range(len(labels)), key=lambda i: r.probability[i])] == r.predicted_tier for r in scored)


def test_split_and_folds_on_odd_rows(spark, odd_zone):
    rows = tr.usable_rows(learning.panel_features(spark, odd_zone), tr.TrainingSetup())
    a = feat.seeded_split(rows, 42, 0.2, keys=rows.columns)
    n = a.count()
    v = a.where("split = 'validation'").count()
    assert abs(v - 0.2 * n) <= 3 * math.sqrt(0.16 * n)
    b = feat.seeded_split(rows.repartition(5), 42, 0.2, keys=rows.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    folds = learning.fold_assignment(spark, odd_zone)
    m = folds.count()
    counts = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(counts) == 3 and all(abs(c - m / 3) <= 3 * math.sqrt(2 * m / 9) for c in counts)


def test_one_hot_vectors_are_read_without_filling_them(spark):
    wide = 2_000_000_000  # a full array of this width wouldn't fit in memory
    rows = spark.createDataFrame([(Vectors.sparse(wide, [7], [1.0]),), (Vectors.sparse(wide, [], []),)], ["v"])
    assert [tuple(r) for r in rows.select(*feat.slot_and_width("v")).collect()] == [(7, wide), (None, wide)]


def test_grid_search_scores_settings_fitted_on_the_other_folds(spark):
    setup = tr.TrainingSetup(label="tier", numeric=("x",), folds=2)
    rows = [(f"{'low' if x < 10 else 'high'}", float(x), x % 2) for x in range(20)]
    spec = tr.ModelSpec("random_forest", tr.random_forest_spec().make, ({"numTrees": 3, "maxDepth": 2}, {"numTrees": 5, "maxDepth": 2}))
    table = spark.createDataFrame(rows, "tier string, x double, fold int")
    found = tr.cross_validate(table, [spec], setup)
    assert [(r[1], r[2], r[4]) for r in found] == [(tr.setting_text(p), f, 10) for p in spec.grid for f in (0, 1)]
    for (_, _, f, accuracy, _), params in zip(found, [p for p in spec.grid for _ in (0, 1)], strict=True):
        model = tr.fit_chain(spec, params, table.where(F.col("fold") != f), setup)
        assert accuracy == tr.fold_accuracy(model, table.where(F.col("fold") == f))[0]


def test_model_chain_fits_on_stored_rows(spark, zone):
    scored = learning.model_chain(spark, zone)
    assert all("/usable-rows/" in f for f in scored.inputFiles())
    rows = scored.collect()
    assert rows and all(abs(sum(r.probability) - 1) < 1e-6 and r.predicted_tier in ("low", "mid", "high") for r in rows)


def test_stored_features_lie_in_equal_shares(spark, zone):
    shares = [r["count"] for r in learning._stored_features(spark, zone).groupBy(F.input_file_name()).count().collect()]
    assert len(shares) == spark.sparkContext.defaultParallelism and max(shares) <= min(shares) * 1.5


def test_stored_training_rows_lie_in_feature_order(spark, zone):
    stored = learning._stored_features(spark, zone)
    numeric = learning.SETUP.numeric
    parts = {}
    for name, *values in stored.select(F.input_file_name(), *numeric).collect():
        parts.setdefault(name, []).append([(v is not None, v) for v in values])  # a null comes first
    assert all(part == sorted(part) for part in parts.values())
    assert stored.count() == learning.panel_features(spark, zone).count()
