"""Scores for neighbourhoods without a price, and validation on three kinds of split."""

import pytest
from pyspark.sql import functions as F

from tierlake.plans import learning, loads


def in_equal_shares(spark, stored) -> bool:
    shares = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    return len(shares) == spark.sparkContext.defaultParallelism and max(shares) <= min(shares) * 1.5


def test_unpriced_areas_get_probabilities_by_tier(spark, zone):
    scored = learning.score_unpriced_areas(spark, zone).collect()
    landing = loads.read_landing(spark, zone)
    key = lambda df: {(r.Codi_Barri, r.year) for r in df.select("Codi_Barri", "year").collect()}
    known = key(loads.settled_income(landing)) & key(loads.settled_density(landing))
    assert scored and len(scored) == len({(r.Codi_Barri, r.year) for r in scored})
    assert {(r.Codi_Barri, r.year) for r in scored} == known - key(loads.priced_rows(landing))
    for r in scored:
        chances = {"low": r.p_low, "mid": r.p_mid, "high": r.p_high}
        assert sum(chances.values()) == pytest.approx(1, abs=1e-6) and chances[r.predicted_tier] == max(chances.values())
    assert sorted(scored) == sorted(learning.score_unpriced_areas(spark, zone).collect())  # the saved model scores again


def test_splits_keep_areas_and_years_apart(spark, zone):
    rows = {(r.split, r.algorithm): r for r in learning.compare_validation_splits(spark, zone).collect()}
    assert set(rows) == {(s, a) for s in ("random", "by_area", "by_time") for a in ("logistic_regression", "random_forest")}
    features = loads.settled_features(loads.read_landing(spark, zone))
    total, last = features.count(), features.where("year = 2017").count()
    assert all(r.train_rows + r.validation_rows == total and 0 <= r.accuracy <= 1 for r in rows.values())
    assert rows["by_area", "random_forest"].shared_areas == 0 < rows["random", "random_forest"].shared_areas
    assert rows["by_time", "random_forest"].validation_rows == last


def test_model_for_unpriced_areas_learns_from_equal_shares(spark, zone, monkeypatch):
    class Reached(Exception):
        pass

    def stop(spark, zone, ft, name):
        raise Reached(ft)

    monkeypatch.setattr(learning, "_current_model", stop)
    with pytest.raises(Reached) as reached:
        learning.score_unpriced_areas(spark, zone)
    assert in_equal_shares(spark, reached.value.args[0])


def test_splits_are_compared_on_equal_shares(spark, zone, monkeypatch):
    monkeypatch.setattr(learning, "compare_splits", lambda rows, *_: rows)
    assert in_equal_shares(spark, learning.compare_validation_splits(spark, zone))
