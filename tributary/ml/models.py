"""Fitting, saving and loading models."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .features import SLOTS, slots_sql


def boosted_trees_pipeline(features, label: str = "label", max_iter: int = 100, max_depth: int = 4,
                           step: float = 0.1, seed: int = 42) -> Pipeline:
    """Feature vector (unscaled, in ``features`` order) then a boosted tree classifier."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                      stepSize=step, minInstancesPerNode=10, seed=seed),
    ])


def text_classifier_pipeline(label: str = "label", slots: int = SLOTS, reg: float = 0.02,
                             max_iter: int = 500) -> Pipeline:
    """Counts of hashed n-grams (a ``slots`` column, see :func:`with_slots`), L2-normalised,
    then logistic regression.
    """
    # The slot numbers are the vocabulary: known beforehand, and the same for any corpus.
    counts = CountVectorizerModel.from_vocabulary([str(i) for i in range(slots)], inputCol="slots", outputCol="counts")
    return Pipeline(stages=[
        counts,
        Normalizer(inputCol="counts", outputCol="features", p=2.0),
        LogisticRegression(labelCol=label, featuresCol="features", regParam=reg, maxIter=max_iter),
    ])


def with_slots(df: DataFrame, text: str, slots: int = SLOTS) -> DataFrame:
    """Add the ``slots`` column that the text pipeline reads."""
    return df.withColumn("slots", F.expr(slots_sql(f"`{text}`", slots)).cast("array<string>"))


def kmeans(features_df: DataFrame, k: int = 3, tol: float = 1e-6, max_iter: int = 300, seed: int = 42):
    """K-means on a ``features`` vector column (all rows, no split)."""
    return KMeans(k=k, tol=tol, maxIter=max_iter, seed=seed, featuresCol="features").fit(features_df)


def save_model(model: PipelineModel, path: str, input_schema) -> None:
    """Save a fitted pipeline, and the schema of the columns it expects, to a new folder."""
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(input_schema.json(),)], "schema string").coalesce(1).write.text(
        f"{path}/input_schema")


def publish_model(model: PipelineModel, home: str, input_schema) -> str:
    """Save a new version of a model under ``home`` and record it in ``home/_index``.

    Versions are never overwritten or removed; :func:`latest_model` loads the
    most recently recorded one. Returns the version's folder.
    """
    import time
    import uuid
    spark = SparkSession.getActiveSession()
    stamp = time.time_ns()
    path = f"{home}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    save_model(model, path, input_schema)
    spark.createDataFrame([(stamp, path)], "saved_ns long, path string").coalesce(1).write.mode(
        "append").parquet(f"{home}/_index")
    return path


def latest_model(home: str):
    """(path, model) of the newest version recorded under ``home``, or (None, None)."""
    spark = SparkSession.getActiveSession()
    try:
        row = spark.read.parquet(f"{home}/_index").orderBy(F.desc("saved_ns")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    if row is None:
        return None, None
    return row.path, PipelineModel.load(row.path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_input_schema(spark: SparkSession, path: str):
    from pyspark.sql.types import StructType
    return StructType.fromJson(json.loads(spark.read.text(f"{path}/input_schema").first()[0]))
