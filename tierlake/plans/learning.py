"""Named queries of the training side over a landing zone folder.

The feature table is built from the landing tables exactly as :mod:`tierlake.plans.queries`
builds it; models and run history are kept beside the sessions' checkpoint folders, in a
registry shared by all sessions over the same landing zone.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.learn import features as feat
from tierlake.learn import training as tr
from tierlake.learn.registry import Registry
from tierlake.learn import select
from tierlake.learn.select import train_and_select as train_job
from tierlake.learn.validation import compare_splits, validation_draw
from tierlake.operators import profile, runs
from tierlake.plans import loads, queries, tables

SETUP = tr.TrainingSetup()
MODEL_NAME = "price_tier_model"
SETTLED_MODEL = "settled_price_tier_model"  # learns from all loads
EXPERIMENT = "price_tier_panel"


def panel_features(spark: SparkSession, zone: str) -> DataFrame:
    """The labelled feature table the models learn from."""
    return queries.feature_table(spark, zone)


_features = panel_features


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once, since training reads them many times, in equal shares for all cores."""
    shares = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return tables.materialized(tr.in_feature_order(shares, SETUP), purpose)


def _stored_features(spark: SparkSession, zone: str) -> DataFrame:
    return _stored(_features(spark, zone), "features")


def _prepared(spark: SparkSession, zone: str) -> tr.Prepared:
    return tr.prepare(_features(spark, zone), SETUP)


def seeded_split(spark: SparkSession, zone: str) -> DataFrame:
    """Usable feature rows tagged train or validation (about 80/20, seed 42)."""
    ft = _features(spark, zone)
    split = feat.seeded_split(tr.usable_rows(ft, SETUP), SETUP.seed, SETUP.validation, keys=ft.columns)
    return split.select("Codi_Barri", "year", "split")


def fold_assignment(spark: SparkSession, zone: str) -> DataFrame:
    """Training rows with their cross-validation fold (0 to 2)."""
    return _prepared(spark, zone).train.select("Codi_Barri", "year", "fold")


def label_index(spark: SparkSession, zone: str) -> DataFrame:
    """Tier names with their fitting-row counts and the index the label indexer gives them."""
    rows = _features(spark, zone).where(F.col("price_tier").isNotNull())
    labels = feat.label_indexer("price_tier").fit(rows).labels
    order = spark.createDataFrame([(n, i) for i, n in enumerate(labels)], "price_tier string, label_index int")
    counts = rows.groupBy("price_tier").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(order, "price_tier").select("price_tier", "rows", "label_index")


def one_hot(spark: SparkSession, zone: str) -> DataFrame:
    """District code one-hot encoded, categories indexed on the 2013 to 2016 rows."""
    ft = _features(spark, zone).withColumn("district_text", F.col("Codi_Districte").cast("string"))
    stages, vecs = feat.category_stages(["district_text"])
    indexer, encoder = stages
    fitting = ft.where(F.col("year").between(2013, 2016))
    idx_model = indexer.fit(fitting)
    enc_model = encoder.fit(idx_model.transform(fitting))
    encoded = enc_model.transform(idx_model.transform(ft))
    return encoded.select("Codi_Barri", "year", "Codi_Districte", *feat.slot_and_width(vecs[0]))


def assemble_features(spark: SparkSession, zone: str) -> DataFrame:
    """Usable feature rows with their unscaled feature vector as an array."""
    rows = tr.usable_rows(_features(spark, zone), SETUP)
    vec = feat.assembler(SETUP.numeric).transform(rows)
    return vec.select("Codi_Barri", "year", vector_to_array(feat.FEATURES).alias("features"))


def _fit_and_score(spark: SparkSession, zone: str, spec: tr.ModelSpec, params: dict, setup=SETUP) -> DataFrame:
    """Fit one setting on the training rows and score the validation rows.

    The usable feature rows are written once to the checkpoint folder, so the fit and the
    scoring read them instead of each rebuilding the feature table, and no cache outlives the
    call.
    """
    rows = tables.materialized(tr.usable_rows(_features(spark, zone), setup), "usable-rows")
    prep = tr.prepare(rows, setup)
    model = tr.fit_chain(spec, params, prep.train.drop("fold"), setup)
    return tr.score(model, prep.validation, ["Codi_Barri", "year", "price_tier"]).drop(tr.PROBABILITY)


def logistic_regression(spark: SparkSession, zone: str) -> DataFrame:
    """Validation rows scored by logistic regression (50 iterations, regParam 0.01)."""
    return _fit_and_score(spark, zone, tr.logistic_regression_spec(), {"regParam": 0.01, "elasticNetParam": 0.0})


def random_forest(spark: SparkSession, zone: str) -> DataFrame:
    """Validation rows scored by a seeded random forest (50 trees, depth 5)."""
    return _fit_and_score(spark, zone, tr.random_forest_spec(SETUP.seed), {"numTrees": 50, "maxDepth": 5})


def model_chain(spark: SparkSession, zone: str) -> DataFrame:
    """The full chain with the district as a categorical feature, fitted on training rows only.

    Validation rows come back with their predicted tier and class probabilities.
    """
    setup = tr.TrainingSetup(categorical=("district_text",))
    ft = _features(spark, zone).withColumn("district_text", F.col("Codi_Districte").cast("string"))
    prep = tr.prepare(tables.materialized(tr.usable_rows(ft, setup), "usable-rows"), setup)
    spec = tr.logistic_regression_spec()
    model = tr.fit_chain(spec, {"regParam": 0.01, "elasticNetParam": 0.0}, prep.train.drop("fold"), setup)
    return tr.score(model, prep.validation, ["Codi_Barri", "year", "price_tier"])


def _content(ft: DataFrame) -> str:
    """Digest of every value of the feature table, so that any change in the data shows."""
    digest = profile.content_fingerprint(ft).first()
    return f"{digest['rows']}-{digest['fingerprint']}"


def _cv(spark: SparkSession, zone: str, ft: DataFrame):
    """Per-fold accuracies of both grids, looked up in the registry by data and settings."""
    prep = tr.prepare(ft, SETUP)
    specs = tr.default_specs(SETUP.seed)

    def search() -> list[tuple]:
        train = tr.cached(prep.train)
        try:
            return tr.cross_validate(train, specs, SETUP)
        finally:
            train.unpersist()

    settings = f"{_content(ft)} {SETUP} {[(s.algorithm, s.grid, s.fixed) for s in specs]}"
    key = hashlib.sha256(settings.encode()).hexdigest()[:24]
    return prep, specs, registry(spark, zone).search_results(key, tr.CV_SCHEMA, search)


def cv_results(spark: SparkSession, zone: str) -> DataFrame:
    """Per-fold validation accuracy of every setting in both grids."""
    _, _, rows = _cv(spark, zone, _stored_features(spark, zone))
    return spark.createDataFrame(rows, tr.CV_SCHEMA)


def grid_search_cv(spark: SparkSession, zone: str) -> DataFrame:
    """Mean three-fold accuracy per setting; the chosen setting is refitted on all rows."""
    prep, specs, rows = _cv(spark, zone, _stored_features(spark, zone))
    summary = tr.grid_summary(spark, rows, specs)
    chosen = summary.collect()
    for spec in specs:
        tr.fit_chain(spec, tr.chosen_params(spec, chosen), prep.train.drop("fold"), SETUP)
    return summary


def registry(spark: SparkSession, zone: str) -> Registry:
    return Registry(spark, tables.shared_dir(spark, "registry", zone))


def _train_on(spark: SparkSession, zone: str, ft: DataFrame, model_name: str):
    """Run the training job; only a search of the same data and settings is looked up."""
    _, specs, cv_rows = _cv(spark, zone, ft)
    return train_job(
        spark, ft, registry(spark, zone), experiment=EXPERIMENT, model_name=model_name, specs=specs, setup=SETUP,
        cv_rows=cv_rows, about={"content": _content(ft)},
    )


def _train(spark: SparkSession, zone: str):
    return _train_on(spark, zone, _stored_features(spark, zone), MODEL_NAME)


def train_and_select(spark: SparkSession, zone: str) -> DataFrame:
    """Tune both algorithms, save and record both, promote and reload the winner."""
    return _train(spark, zone).results


def train_unless_recorded(spark: SparkSession, zone: str) -> DataFrame:
    """Two calls of the guarded training job on one new run history: the second finds the runs of the first.

    One row per call and algorithm with the run's recorded settings.  The grid search alone is looked up
    where the same data and settings were searched before; the models are fitted in the first call.
    """
    ft = _stored_features(spark, zone)
    history = Registry(spark, tables.work_dir(spark, "run-history"))
    calls = []
    for call in (1, 2):
        found, trained = select.train_unless_recorded(
            spark, ft, history, setup=SETUP, search=lambda: _cv(spark, zone, ft)[2], experiment=EXPERIMENT, model_name=MODEL_NAME
        )
        settings = runs.run_settings(found)
        calls.append(settings.select(F.lit(call).alias("call"), "algorithm", "run_id", F.lit(trained).alias("trained"), *settings.columns[2:]))
    return calls[0].unionByName(calls[1])


def reload_and_score(spark: SparkSession, zone: str) -> DataFrame:
    """Train, then reload the promoted model by name and stage and rescore its validation rows."""
    return _train(spark, zone).reload


def _current_model(spark: SparkSession, zone: str, ft: DataFrame, model_name: str):
    """The Production model of a name; trains if that model learned from other data than ``ft``, a stored table."""
    reg = registry(spark, zone)
    run = reg.staged_run(model_name)
    if run is None or run["params"].get("content") != _content(ft):
        _train_on(spark, zone, ft, model_name)
    return reg.load(model_name)


def promoted_model(spark: SparkSession, zone: str):
    """The Production model and the feature table; trains if that model learned from other data."""
    ft = _stored_features(spark, zone)
    return _current_model(spark, zone, ft, MODEL_NAME), ft


def batch_score(spark: SparkSession, zone: str) -> DataFrame:
    """Every usable feature row scored by the promoted model."""
    model, ft = promoted_model(spark, zone)
    return tr.score(model, tr.usable_rows(ft, SETUP), ["Codi_Barri", "year", "price_tier"])


def score_unpriced_areas(spark: SparkSession, zone: str) -> DataFrame:
    """Predicted price tier of neighbourhoods with income and density but no price in a year.

    The model learns from the settled feature table of all loads.  Probabilities are named by tier,
    whatever the order of the model's classes.
    """
    landing = loads.read_landing(spark, zone)
    model = _current_model(spark, zone, _stored(loads.settled_features(landing), "settled-features"), SETTLED_MODEL)
    known = loads.settled_income(landing).join(loads.settled_density(landing), loads.KEY)
    unpriced = known.join(loads.priced_rows(landing).select(*loads.KEY).distinct(), loads.KEY, "left_anti")
    order = feat.fitted_labels(model)
    chance = lambda tier: F.get(tr.PROBABILITY, F.lit(order.index(tier))) if tier in order else F.lit(0.0)
    return tr.score(model, unpriced, [*loads.KEY, *SETUP.numeric]).select(
        *loads.KEY, *SETUP.numeric, tr.PREDICTED, *[chance(tier).alias(f"p_{tier}") for tier in queries.TIERS]
    )


def compare_validation_splits(spark: SparkSession, zone: str) -> DataFrame:
    """Both algorithms validated on random rows, on unseen neighbourhoods and on the last year."""
    ft = loads.settled_features(loads.read_landing(spark, zone))
    rows = _stored(tr.usable_rows(ft, SETUP), "usable-rows")
    splits = {
        "random": validation_draw(SETUP, ft.columns), "by_area": validation_draw(SETUP, ["Codi_Barri"]),
        "by_time": F.col("year") == loads.panel.DEFAULT.years[1],
    }
    models = [
        (tr.logistic_regression_spec(), {"regParam": 0.01, "elasticNetParam": 0.0}),
        (tr.random_forest_spec(SETUP.seed), {"numTrees": 100, "maxDepth": 10}),
    ]
    return compare_splits(rows, splits, models, SETUP, "Codi_Barri")
