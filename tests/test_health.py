"""Heart-record jobs against plain SQL, plus metric edge cases."""

import pytest

from tributary.operators import metrics as m

HEALTH = ["heart_features", "heart_records_quarantine", "mean_cholesterol_by_age",
          "positive_heart_count", "heart_train_test_split", "assign_to_fixed_centres",
          "cluster_sizes", "fixed_centre_cluster_metrics", "cluster_coordinates",
          "cluster_positive_rate", "rule_classification_metrics", "rule_curve_metrics",
          "rule_log_loss_metrics"]


def test_curve_metrics_ties_and_single_class(spark):
    rows = [(True, 0.9, 0.9, True), (False, 0.9, 0.9, True), (True, 0.5, 0.5, True),
            (False, 0.1, 0.1, False)]
    df = spark.createDataFrame(rows, "label boolean, score double, probability double, prediction boolean")
    got = m.curve_metrics(df, parts=3).first()
    # ROC points: (0,0) -> (0.5,0.5) -> (0.5,1) -> (1,1): area 0.125 + 0 + 0.5
    assert got.auc_roc == pytest.approx(0.625)
    # PR points: (0,0.5) -> (0.5,0.5) -> (1,2/3): 0.25 + 0.5 * (0.5 + 2/3) / 2
    assert got.auc_pr == pytest.approx(0.25 + 0.5 * (0.5 + 2 / 3) / 2)
    one = spark.createDataFrame(rows[:1], df.schema)
    assert m.curve_metrics(one).first().auc_roc is None
    loss = m.log_loss_metrics(one).first()
    assert loss.log_loss_reduction is None


def test_classification_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(False, 0.0, 0.5, False)],
                               "label boolean, score double, probability double, prediction boolean")
    got = m.classification_metrics(df).first()
    assert got.accuracy == 1.0 and got.positive_precision is None and got.f1 is None
