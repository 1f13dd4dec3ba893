"""Reproducible splits and folds, and the feature-preparation chain.

Splits and folds are drawn from a hash of the seed and each row's key columns, not from
``randomSplit``, whose draw depends on the partition layout.  The same seed therefore gives the
same assignment whatever the row order or partitioning, and the draw needs no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label"
FEATURES = "features"


def uniform(seed: int, salt: str, columns: Sequence[str]) -> Column:
    """A number in [0, 1) from the first 8 hex digits of MD5 over seed, salt and the row's keys.

    Each key is written with a NULL marker, so NULLs and empty strings hash differently.
    """
    parts = [F.lit(f"{seed}:{salt}")]
    for c in columns:
        v = F.col(f"`{c}`").cast("string")
        parts.append(F.when(v.isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("="), v)))
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_split(
    df: DataFrame, seed: int = 42, validation: float = 0.2, keys: Sequence[str] | None = None, out: str = "split"
) -> DataFrame:
    """Tag each row ``train`` or ``validation`` (about ``validation`` of them).

    ``keys`` default to every column, so rows equal in every column land alike; pass an entity
    key to keep all rows of one entity on one side.
    """
    keys = list(keys) if keys is not None else df.columns
    u = uniform(seed, "split", keys)
    return df.withColumn(out, F.when(u < validation, F.lit("validation")).otherwise(F.lit("train")))


def assign_folds(
    df: DataFrame, k: int = 3, seed: int = 42, keys: Sequence[str] | None = None, out: str = "fold"
) -> DataFrame:
    """Tag each row with a fold 0..k-1, drawn independently of the split (another salt)."""
    keys = list(keys) if keys is not None else [c for c in df.columns if c != "split"]
    u = uniform(seed, "fold", keys)
    return df.withColumn(out, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def label_indexer(label: str, out: str = LABEL) -> StringIndexer:
    """Label to index, most frequent first, ties alphabetical; unseen labels are an error."""
    return StringIndexer(inputCol=label, outputCol=out, handleInvalid="error", stringOrderType="frequencyDesc")


def category_stages(categorical: Sequence[str]) -> tuple[list, list[str]]:
    """Indexer and one-hot encoder per categorical column; unseen or NULL values encode as zeros.

    With ``handleInvalid="keep"`` unseen values get the extra last index, which the encoder's
    ``dropLast`` turns into the all-zero vector, so each seen category has exactly one slot.
    """
    stages, outs = [], []
    for c in categorical:
        idx, vec = f"{c}__idx", f"{c}__vec"
        stages.append(StringIndexer(inputCol=c, outputCol=idx, handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=idx, outputCol=vec, dropLast=True))
        outs.append(vec)
    return stages, outs


def slot_and_width(one_hot: str) -> list[Column]:
    """Where a one-hot vector holds its 1 (NULL if nowhere) and its width.

    The vector is read as it is stored: a full array would be as wide as there are categories, in every row.
    """
    vector = F.unwrap_udt(one_hot)
    return [F.get(vector["indices"], F.lit(0)).alias("slot"), vector["size"].alias("width")]


def assembler(numeric: Sequence[str], categorical_vectors: Sequence[str] = ()) -> VectorAssembler:
    """Numeric columns in order, then one-hot blocks; no scaling, no imputation."""
    return VectorAssembler(inputCols=[*numeric, *categorical_vectors], outputCol=FEATURES, handleInvalid="error")


def model_chain(label: str, numeric: Sequence[str], categorical: Sequence[str], classifier) -> Pipeline:
    """Label indexing, categorical encoding, assembly and a classifier as one estimator.

    Fitting the chain fits every encoder on the fitting rows only, so validation rows never
    leak into the encodings.
    """
    cat_stages, cat_vecs = category_stages(categorical)
    stages = [label_indexer(label), *cat_stages, assembler(numeric, cat_vecs)]
    if classifier is not None:
        stages.append(classifier.setFeaturesCol(FEATURES).setLabelCol(LABEL))
    return Pipeline(stages=stages)


def fitted_labels(model) -> list[str]:
    """Class names in index order, from a fitted chain's label indexer."""
    return list(model.stages[0].labels)
