"""The run-table registry: versions and stages derived from appended runs."""

import datetime as dt

from tierlake.learn.registry import Registry


def run_row(search, run, algorithm, position, started, accuracy, status="FINISHED"):
    # Invented run history for the test: ids, times and scores are made up.
    metrics = None if accuracy is None else {"accuracy": accuracy}
    return ("exp", "model", search, run, algorithm, position, started, status, "f" * 16, ["high", "low", "mid"],
            {"seed": "42"}, metrics, f"/models/{search}/{run}")


def test_versions_follow_calls_not_scores(spark, tmp_path):
    reg = Registry(spark, str(tmp_path / "registry"))
    t0 = dt.datetime(2020, 1, 1)
    reg.append([run_row("s1", "a1", "logistic_regression", 0, t0, 0.9), run_row("s1", "b1", "random_forest", 1, t0, 0.8)])
    reg.append([run_row("s2", "a2", "logistic_regression", 0, t0 + dt.timedelta(days=1), 0.7),
                run_row("s2", "b2", "random_forest", 1, t0 + dt.timedelta(days=1), 0.7)])
    reg.append([run_row("s3", "a3", "logistic_regression", 0, t0 + dt.timedelta(days=2), None, "FAILED"),
                run_row("s3", "b3", "random_forest", 1, t0 + dt.timedelta(days=2), 0.99)])
    versions = {r.version: r for r in reg.versions().collect()}
    assert sorted(versions) == [1, 2]
    assert (versions[1].search_id, versions[1].run_id, versions[1].stage) == ("s1", "a1", "Archived")
    # A tie goes to the first listed algorithm, and the latest complete call is Production.
    assert (versions[2].search_id, versions[2].run_id, versions[2].stage) == ("s2", "a2", "Production")
    assert reg.stage_path("model") == "/models/s2/a2"
    assert reg.reusable_run("exp", "f" * 16) == "b3"
    assert reg.reusable_run("exp", "0" * 16) is None
