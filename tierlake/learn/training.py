"""Tuning, selection, saving, registering, reloading and scoring of tier classifiers.

Tuning is a K-fold grid search by mean accuracy on training rows, then a refit of each
algorithm's best setting on all training rows.  Every fit is a distributed Spark ML job; fits
run a few at a time from threads of Spark's driver, as ``CrossValidator(parallelism=...)`` does.
Accuracy of a fit on a fold is one aggregate over its predictions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.learn import features as feat
from tierlake.operators import profile

PREDICTED = "predicted_tier"
PROBABILITY = "probability"


def setting_text(params: dict) -> str:
    """``name=value`` pairs joined by commas, numbers in their shortest form."""
    return ",".join(f"{k}={v:g}" if isinstance(v, (int, float)) else f"{k}={v}" for k, v in params.items())


@dataclass(frozen=True)
class ModelSpec:
    """An algorithm to tune: a factory for its estimator and its settings grid, in order."""

    algorithm: str
    make: Callable[[dict], object]
    grid: tuple[dict, ...]
    fixed: dict = field(default_factory=dict)


def _grid(**axes) -> tuple[dict, ...]:
    out = [{}]
    for name, values in axes.items():
        out = [{**d, name: v} for d in out for v in values]
    return tuple(out)


def logistic_regression_spec(max_iter: int = 50) -> ModelSpec:
    """Multiclass logistic regression; standardised features and an intercept (the defaults)."""
    return ModelSpec(
        "logistic_regression",
        lambda p: LogisticRegression(maxIter=max_iter, regParam=p["regParam"], elasticNetParam=p["elasticNetParam"]),
        _grid(regParam=[0.01, 0.1, 0.5], elasticNetParam=[0.0, 0.5]),
        {"maxIter": max_iter},
    )


def random_forest_spec(seed: int = 42) -> ModelSpec:
    """Seeded random forest: Gini impurity and bootstrap samples (the defaults).

    Each row's node is remembered from level to level, which gives the same trees sooner.
    """
    return ModelSpec(
        "random_forest",
        lambda p: RandomForestClassifier(numTrees=p["numTrees"], maxDepth=p["maxDepth"], seed=seed, cacheNodeIds=True),
        _grid(numTrees=[50, 100], maxDepth=[5, 10]),
        {"seed": seed},
    )


def default_specs(seed: int = 42) -> list[ModelSpec]:
    return [logistic_regression_spec(), random_forest_spec(seed)]


@dataclass(frozen=True)
class TrainingSetup:
    label: str = "price_tier"
    numeric: tuple[str, ...] = ("rfd_index", "population", "density_gross", "density_net", "surface")
    categorical: tuple[str, ...] = ()
    seed: int = 42
    validation: float = 0.2
    folds: int = 3
    parallelism: int = 8


def usable_rows(df: DataFrame, setup: TrainingSetup) -> DataFrame:
    """Rows with a label and every feature present."""
    cond = F.col(setup.label).isNotNull()
    for c in [*setup.numeric, *setup.categorical]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def in_feature_order(rows: DataFrame, setup: TrainingSetup) -> DataFrame:
    """The same rows with those of alike features beside each other in every part.

    Neighbours then fall into the same nodes of a forest's trees, whose counts stay in the processor's
    cache: large tables are fitted and scored much sooner.
    """
    return rows.sortWithinPartitions(*setup.numeric, *setup.categorical, setup.label)


def fit_chain(spec: ModelSpec, params: dict, rows: DataFrame, setup: TrainingSetup) -> PipelineModel:
    """Fit the chain with one setting and append the index-to-name stage for predictions."""
    chain = feat.model_chain(setup.label, setup.numeric, setup.categorical, spec.make(params))
    model = chain.fit(rows)
    names = IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=feat.fitted_labels(model))
    return PipelineModel(stages=[*model.stages, names])


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Predicted class names and class probabilities (in the model's label order)."""
    scored = model.transform(rows)
    keep = list(keep) if keep is not None else rows.columns
    return scored.select(*keep, PREDICTED, vector_to_array(PROBABILITY).alias(PROBABILITY))


def fold_accuracy(model: Model, rows: DataFrame) -> tuple[float, int]:
    r = model.transform(rows).agg(
        F.avg((F.col("prediction") == F.col(feat.LABEL)).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")
    ).first()
    return float(r["a"] if r["a"] is not None else 0.0), int(r["n"])


def cross_validate(
    train: DataFrame, specs: Sequence[ModelSpec], setup: TrainingSetup, fold_col: str = "fold"
) -> list[tuple]:
    """(algorithm, setting, fold, accuracy, rows) for every setting and fold.

    Each fold is scored by the setting fitted on the other folds.  Encoders are fitted on those once per
    fold, and all settings of the fold read the same prepared vectors.
    """
    jobs = [(s, p) for s in specs for p in s.grid]
    found = {}
    for f in range(setup.folds):
        others, held = train.where(F.col(fold_col) != f), train.where(F.col(fold_col) == f)
        encoders = feat.model_chain(setup.label, setup.numeric, setup.categorical, None).fit(others)
        others, held = (cached(encoders.transform(rows).select(feat.FEATURES, feat.LABEL)) for rows in (others, held))

        def run(job, others=others, held=held):
            spec, params = job
            model = spec.make(params).setFeaturesCol(feat.FEATURES).setLabelCol(feat.LABEL).fit(others)
            return fold_accuracy(model, held)

        try:
            with ThreadPoolExecutor(max_workers=fits_at_once(others, setup)) as pool:
                for (spec, params), scored in zip(jobs, pool.map(run, jobs), strict=True):
                    found[spec.algorithm, setting_text(params), f] = scored
        finally:
            others.unpersist(), held.unpersist()
    return [(s.algorithm, setting_text(p), f, *found[s.algorithm, setting_text(p), f]) for s, p in jobs for f in range(setup.folds)]


def fits_at_once(rows: DataFrame, setup: TrainingSetup) -> int:
    """How many fits on ``rows`` run side by side: up to ``parallelism`` while one leaves cores idle, else two.

    A forest keeps a count per row and tree while it grows, so fits on large tables would crowd each other out.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(setup.parallelism, max(2, cores // max(1, rows.rdd.getNumPartitions()))))


CV_SCHEMA = "algorithm string, setting string, fold int, accuracy double, rows bigint"


def grid_summary(spark: SparkSession, cv_rows: Sequence[tuple], specs: Sequence[ModelSpec]) -> DataFrame:
    """Mean accuracy per setting; ``chosen`` marks the best per algorithm, earliest on ties."""
    rows = []
    for spec in specs:
        scored = []
        for params in spec.grid:
            name = setting_text(params)
            accs = [r[3] for r in cv_rows if r[0] == spec.algorithm and r[1] == name]
            scored.append((name, sum(accs) / len(accs) if accs else 0.0))
        best = max(range(len(scored)), key=lambda i: (scored[i][1], -i))
        rows += [(spec.algorithm, n, m, i == best) for i, (n, m) in enumerate(scored)]
    return spark.createDataFrame(rows, "algorithm string, setting string, mean_accuracy double, chosen boolean")


def chosen_params(spec: ModelSpec, summary_rows: Sequence) -> dict:
    name = next(r["setting"] for r in summary_rows if r["algorithm"] == spec.algorithm and r["chosen"])
    return next(p for p in spec.grid if setting_text(p) == name)


@dataclass
class Prepared:
    """Usable rows split into training (with folds) and validation, and the source table."""

    features: DataFrame
    train: DataFrame
    validation: DataFrame

    @property
    def fingerprint(self) -> str:
        """The data version: the fingerprint of the whole feature table (one aggregate)."""
        return profile.schema_fingerprint(self.features).first()["fingerprint"]


def prepare(features: DataFrame, setup: TrainingSetup) -> Prepared:
    rows = usable_rows(features, setup)
    split = feat.seeded_split(rows, setup.seed, setup.validation, keys=features.columns)
    train = feat.assign_folds(split.where(F.col("split") == "train"), setup.folds, setup.seed, keys=features.columns)
    validation = split.where(F.col("split") == "validation")
    return Prepared(features, train.drop("split"), validation.drop("split"))


def cached(df: DataFrame) -> DataFrame:
    """Persist ``df`` and fill the cache once, before concurrent fits read it."""
    df = df.persist()
    df.count()
    return df


def tune(prep: Prepared, specs: Sequence[ModelSpec], setup: TrainingSetup, cv_rows: Sequence[tuple] | None = None):
    """Cross-validate every setting, then refit each algorithm's chosen setting on all rows.

    ``cv_rows`` may carry a cross-validation already run on the same rows, specs and setup.
    Returns (per-fold rows, summary DataFrame, {algorithm: (params, fitted model)}).
    """
    spark = prep.train.sparkSession
    train = cached(in_feature_order(prep.train, setup))
    try:
        if cv_rows is None:
            cv_rows = cross_validate(train, specs, setup)
        summary = grid_summary(spark, cv_rows, specs)
        chosen_rows = summary.collect()
        fitted = {}
        for spec in specs:
            params = chosen_params(spec, chosen_rows)
            fitted[spec.algorithm] = (params, fit_chain(spec, params, train.drop("fold"), setup))
        return cv_rows, summary, fitted
    finally:
        train.unpersist()


def new_id() -> str:
    return uuid.uuid4().hex


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
