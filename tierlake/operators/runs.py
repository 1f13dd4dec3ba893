"""Run history as a table: leaderboards, registry versions and reuse lookups.

A run table holds one row per tuned model: experiment, registered model name, ``search_id``
(the runs that competed in one training call), algorithm and its ``position`` in the call's
list, start time, status, data fingerprint, label order, params and metrics maps, and the
saved model's path.  The table is append-only; the registry (versions and stages) is derived
from it when read, so there is no second store to keep consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.operators import metrics

FINISHED = "FINISHED"
PRODUCTION = "Production"
ARCHIVED = "Archived"
RECIPE = "recipe"  # setting that names the data and all settings a run was trained with


def _accuracy():
    return F.col("metrics").getItem("accuracy")


def model_leaderboard(runs: DataFrame) -> DataFrame:
    """Finished runs with an accuracy, ranked per training call.

    Rank 1, 2, ... by accuracy descending, then list position, then run id; rank 1 is best,
    so the first listed algorithm wins a tie.
    """
    done = runs.where((F.col("status") == FINISHED) & _accuracy().isNotNull())
    w = Window.partitionBy("search_id").orderBy(_accuracy().desc(), F.col("position").asc(), F.col("run_id").asc())
    ranked = done.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "run_id", "search_id", "algorithm", _accuracy().alias("accuracy"), "rank", (F.col("rank") == 1).alias("is_best")
    )


def metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and metric entry; runs without metrics give no row."""
    return runs.select("run_id", "algorithm", F.explode("metrics").alias("metric", "score"))


def finished_run_lookup(runs: DataFrame) -> DataFrame:
    """Per (experiment, fingerprint): the latest finished run to reuse, or NULLs if none.

    Latest means greatest start time, then greatest run id.
    """
    finished = F.col("status") == FINISHED
    order = F.when(finished, F.struct("started_at", "run_id"))
    best = F.max_by(F.struct("run_id", "started_at"), order)
    found = runs.groupBy("experiment", "fingerprint").agg(best.alias("b"))
    return found.select("experiment", "fingerprint", F.col("b.run_id").alias("run_id"), F.col("b.started_at").alias("started_at"))


def runs_of_recipe(runs: DataFrame, recipe: str) -> DataFrame:
    return runs.where(F.col("params").getItem(RECIPE) == recipe)


def latest_finished_call(runs: DataFrame, algorithms: int) -> str | None:
    """The latest training call with a finished run of each of its ``algorithms``, if there is one."""
    done = runs.where(F.col("status") == FINISHED).groupBy("search_id").agg(
        F.count_distinct("algorithm").alias("n"), F.max("started_at").alias("started_at")
    )
    latest = done.where(F.col("n") == algorithms).orderBy(F.desc("started_at"), F.desc("search_id")).first()
    return latest["search_id"] if latest else None


def run_settings(runs: DataFrame) -> DataFrame:
    """Each run's recorded settings with their types: split, search, features and the chosen hyperparameters."""
    setting = F.col("params").getItem
    names = lambda key: F.array_remove(F.split(setting(key), ","), "")
    return runs.select(
        "algorithm",
        "run_id",
        setting("seed").cast("bigint").alias("seed"),
        setting("train_fraction").cast("double").alias("train_fraction"),
        setting("num_folds").cast("int").alias("cv_folds"),
        setting("grid_size").cast("int").alias("grid_size"),
        names("numeric_features").alias("numeric_features"),
        names("categorical_features").alias("categorical_features"),
        F.map_filter("params", lambda name, _: F.array_contains(names("tuned_settings"), name)).alias("hyperparameters"),
    )


def model_versions(runs: DataFrame) -> DataFrame:
    """Registry versions derived from the run history.

    A training call yields a version when all its runs finished with an accuracy; its winner
    is the leaderboard's rank 1.  Versions of a model name count 1, 2, ... by the call's
    earliest start time (then search id); the highest is Production, the rest Archived, what
    ever their accuracy.
    """
    complete = runs.groupBy("model_name", "search_id").agg(
        F.bool_and((F.col("status") == FINISHED) & _accuracy().isNotNull()).alias("ok"),
        F.min("started_at").alias("opened"),
    ).where("ok")
    winners = model_leaderboard(runs).where("is_best").select("search_id", "run_id", "algorithm")
    calls = complete.join(winners, "search_id")
    w = Window.partitionBy("model_name").orderBy("opened", "search_id")
    versioned = calls.withColumn("version", F.row_number().over(w)).withColumn(
        "latest", F.max("version").over(Window.partitionBy("model_name"))
    )
    stage = F.when(F.col("version") == F.col("latest"), F.lit(PRODUCTION)).otherwise(F.lit(ARCHIVED))
    return versioned.select("model_name", F.col("version").cast("int"), "search_id", "run_id", "algorithm", stage.alias("stage"))


def run_metrics(scored: DataFrame, labels, run: str = "run_id", actual: str = "price_tier", predicted: str = "predicted_tier") -> DataFrame:
    """Per run, a metrics map recomputed from its scored rows.

    Keys: accuracy, weightedPrecision, weightedRecall, f1, and recall_<class> and
    precision_<class> for every listed class.
    """
    overall = metrics.classification_metrics(scored, run, actual, predicted)
    per = metrics.per_class_metrics(scored, run, actual, predicted, labels, "cls")
    per_entries = per.select(
        run,
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("recall_"), F.col("cls")).alias("k"), F.col("recall").alias("v")),
                F.struct(F.concat(F.lit("precision_"), F.col("cls")).alias("k"), F.col("precision").alias("v")),
            )
        ).alias("e"),
    ).groupBy(run).agg(F.collect_list("e").alias("per"))
    base = F.array(
        F.struct(F.lit("accuracy").alias("k"), F.col("accuracy").alias("v")),
        F.struct(F.lit("weightedPrecision").alias("k"), F.col("weighted_precision").alias("v")),
        F.struct(F.lit("weightedRecall").alias("k"), F.col("weighted_recall").alias("v")),
        F.struct(F.lit("f1").alias("k"), F.col("f1").alias("v")),
    )
    joined = overall.join(per_entries, run)
    return joined.select(run, F.map_from_entries(F.concat(base, F.col("per"))).alias("metrics"))


def run_table(scored: DataFrame, runs: DataFrame, labels) -> DataFrame:
    """One run-history row per scored run: recorded attributes and recomputed metrics."""
    attrs = runs.select("run_id", "algorithm", "search_id", "fingerprint", "label_order", "params")
    return attrs.join(run_metrics(scored, labels), "run_id").select(
        "run_id", "algorithm", "search_id", "fingerprint", "label_order", "params", "metrics"
    )
