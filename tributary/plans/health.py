"""Heart-record jobs: features, quarantine, summaries, fixed-centre clustering and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import heart as h
from ..operators import metrics as m
from ..sources.tables import read_table


def _records(spark, data_dir):
    return read_table(spark, data_dir, "heart_records")


def heart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-feature vector and boolean label per usable record."""
    return h.heart_features(_records(spark, data_dir))


def heart_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records training must reject, with the reason."""
    return h.quarantine(_records(spark, data_dir))


def mean_cholesterol_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean cholesterol for each age."""
    return h.group_mean(_records(spark, data_dir), "Age", "Cholesterol", "mean_cholesterol")


def positive_heart_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records labelled as having heart disease."""
    return h.positive_count(_records(spark, data_dir))


def heart_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 20% hold-out flag per patient."""
    return h.train_test_assignment(_records(spark, data_dir))


def _fixed(spark, data_dir, keep=("patient_id",)):
    return h.assign_clusters(_records(spark, data_dir), h.FIXED_CENTRES, keep=keep)


def assign_to_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of three fixed centres per record, with all distances."""
    return _fixed(spark, data_dir).select("patient_id", "cluster_id", "distances")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each fixed cluster, zero for an empty one."""
    return h.cluster_sizes(_fixed(spark, data_dir), len(h.FIXED_CENTRES))


def fixed_centre_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average squared distance and Davies-Bouldin index of the fixed clustering."""
    return h.clustering_metrics(_fixed(spark, data_dir), h.FIXED_CENTRES)


def cluster_coordinates(spark: SparkSession, data_dir: str, x: int = 0, y: int = 1) -> DataFrame:
    """Plot coordinates per record: distances to two centres."""
    return _fixed(spark, data_dir).select(
        "patient_id", F.col("Age").cast("double").alias("Age"),
        F.col("Cholesterol").cast("double").alias("Cholesterol"), "cluster_id",
        F.col("distances")[x].alias("x"), F.col("distances")[y].alias("y"))


def cluster_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of heart-disease cases in each fixed cluster."""
    assigned = _fixed(spark, data_dir, keep=("patient_id", h.LABEL))
    return h.cluster_positive_rate(assigned, len(h.FIXED_CENTRES))


def rule_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1, precision and recall of the stand-in scores."""
    return m.classification_metrics(h.rule_scores(_records(spark, data_dir)))


def rule_curve_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas of the stand-in scores."""
    return m.curve_metrics(h.rule_scores(_records(spark, data_dir)))


def rule_log_loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss in bits and its reduction, for the stand-in scores."""
    return m.log_loss_metrics(h.rule_scores(_records(spark, data_dir)))
