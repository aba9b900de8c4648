"""Scoring: batch transforms and SQL-callable model functions.

A fitted MLlib model cannot travel inside a Python function, so the SQL
functions carry the model's parameters instead: the tree ensemble's node
arrays, or the text model's weights. They are read once
when the function is registered (they are model-sized, not data-sized) and
shipped to executors with the function; every Arrow batch is then scored
with vectorised NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .features import slots_sql
from .models import with_slots


def _stage(model: PipelineModel, kind):
    return next(s for s in model.stages if isinstance(s, kind))


def score_tabular(model: PipelineModel, df: DataFrame, inputs: dict[str, str], keep: list[str]) -> DataFrame:
    """Apply a tree pipeline to ``df``; ``inputs`` maps model columns to ``df`` columns.

    Rows with a null input get null outputs (they are not sent to the model).
    Outputs: probability of the positive class, raw margin as ``score``,
    and ``prediction`` = probability > 0.5.
    """
    renamed = df.select(*keep, *[F.col(src).cast("double").alias(dst) for dst, src in inputs.items()])
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    scored = (model.transform(renamed.filter(complete))
              .select(*keep, vector_to_array("probability")[1].alias("probability"),
                      vector_to_array("rawPrediction")[1].alias("score")))
    missing = renamed.filter(~complete).select(
        *keep, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("score"))
    return scored.unionByName(missing).withColumn("prediction", F.col("probability") > 0.5)


def tree_arrays(spark: SparkSession, model_path: str, model: PipelineModel):
    """Node arrays of a saved boosted-tree stage: (feature, threshold, left, right, value, weights)."""
    gbt = _stage(model, GBTClassificationModel)
    stage_dir = f"{model_path}/stages/{model.stages.index(gbt)}_{gbt.uid}"
    nodes = (spark.read.parquet(f"{stage_dir}/data")
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
                     "nodeData.rightChild", "nodeData.split.featureIndex",
                     F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"))
             .toPandas())
    weights = np.asarray(gbt.treeWeights, dtype=float)
    n_trees = len(weights)
    width = int(nodes["id"].max()) + 1
    feat = np.zeros((n_trees, width), dtype=np.int64)
    thr = np.zeros((n_trees, width))
    left = np.tile(np.arange(width), (n_trees, 1))
    right = left.copy()
    value = np.zeros((n_trees, width))
    t, i = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
    value[t, i] = nodes["prediction"].to_numpy()
    inner = nodes["leftChild"].to_numpy() >= 0
    feat[t[inner], i[inner]] = nodes["featureIndex"].to_numpy()[inner]
    thr[t[inner], i[inner]] = nodes["threshold"].to_numpy()[inner]
    left[t[inner], i[inner]] = nodes["leftChild"].to_numpy()[inner]
    right[t[inner], i[inner]] = nodes["rightChild"].to_numpy()[inner]
    depth = int(gbt.getMaxDepth())
    return feat, thr, left, right, value, weights, depth


def ensemble_margin(x: np.ndarray, arrays) -> np.ndarray:
    """Weighted sum of leaf values for each row of ``x`` (rows x features)."""
    feat, thr, left, right, value, weights, depth = arrays
    rows = np.arange(x.shape[0])
    margin = np.zeros(x.shape[0])
    for t in range(len(weights)):
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(depth):
            go_left = x[rows, feat[t, node]] <= thr[t, node]
            node = np.where(go_left, left[t, node], right[t, node])
        margin += weights[t] * value[t, node]
    return margin


def register_model_function(spark: SparkSession, model_path: str, name: str = "MLudf",
                            model: PipelineModel | None = None):
    """Register SQL function ``name(f1, f2, ...) -> boolean`` for a saved tree pipeline.

    The model is loaded once here; the function returns the model's
    prediction (probability > 0.5), null when any argument is null.
    """
    model = model or PipelineModel.load(model_path)
    arrays = tree_arrays(spark, model_path, model)

    @F.pandas_udf("boolean")
    def predict(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.astype("float64").to_numpy() for c in cols])
        missing = np.isnan(x).any(axis=1)
        margin = ensemble_margin(np.nan_to_num(x), arrays)
        out = pd.Series(margin > 0.0, dtype="boolean")
        out[missing] = pd.NA
        return out

    spark.udf.register(name, predict)
    return predict


def text_margins(slots: pa.ListArray, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Margin of each text from its hashed n-grams: one sparse product for the whole batch."""
    lengths = slots.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(slots)), lengths)
    cells, counts = np.unique(rows * len(weights) + slots.flatten().to_numpy(), return_counts=True)
    rows, slot = np.divmod(cells, len(weights))
    norm = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, len(slots)))
    return np.bincount(rows, weights[slot] * counts, len(slots)) / np.where(norm > 0, norm, 1.0) + intercept


def register_text_function(spark: SparkSession, model: PipelineModel, name: str = "positive_review"):
    """Register SQL function ``name(text) -> boolean`` for a fitted text pipeline.

    True when the model's probability of the positive class exceeds 0.5. Spark cuts
    and hashes the n-grams; only their slot numbers go to the scorer, a batch at a time.
    """
    fitted = _stage(model, LogisticRegressionModel)
    weights, intercept = np.asarray(fitted.coefficients.toArray()), float(fitted.intercept)

    @F.arrow_udf("boolean")
    def positive(slots: pa.Array) -> pa.Array:
        return pa.array(text_margins(slots, weights, intercept) > 0.0)

    spark.udf.register(f"{name}_slots", positive)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(review STRING) RETURNS BOOLEAN "
              f"RETURN {name}_slots({slots_sql('review', len(weights))})")


def score_texts(model: PipelineModel, df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Apply a fitted text pipeline to ``df[text]``: probability and positive flag."""
    scored = model.transform(with_slots(df.select(*keep, text), text))
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias("probability"), (prob > 0.5).alias("positive"))
