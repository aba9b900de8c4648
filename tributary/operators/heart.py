"""Heart-record features, quarantine, summaries and centre assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import in_test_split

# Feature columns of the tree model and the clustering, in vector order.
FEATURES = ("Age", "Cholesterol", "RestingBP", "FastingBS")
LABEL = "HeartDisease"

# Fixed centres over (Age, Cholesterol, RestingBP, FastingBS), clusters 1-3.
FIXED_CENTRES = ((45.0, 230.0, 125.0, 0.0), (60.0, 270.0, 145.0, 1.0), (55.0, 0.0, 135.0, 0.0))

# Reasons a row is rejected, by the first null column in this order.
QUARANTINE_REASONS = (("Age", "null_age"), ("Cholesterol", "null_cholesterol"),
                      ("RestingBP", "null_restingbp"), ("FastingBS", "null_fastingbs"),
                      ("HeartDisease", "null_label"))


def features_present(features=FEATURES) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_array(features=FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def heart_features(records: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with every feature present: patient_id, feature array, boolean label."""
    return (records.filter(features_present(features))
            .select("patient_id", feature_array(features).alias("features"),
                    (F.col(label) == 1).alias("label")))


def quarantine(records: DataFrame, reasons=QUARANTINE_REASONS) -> DataFrame:
    """Rows training must reject, with the first null column as the reason."""
    reason = F.lit(None).cast("string")
    for col_name, why in reversed(reasons):
        reason = F.when(F.col(col_name).isNull(), F.lit(why)).otherwise(reason)
    return records.select("patient_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def training_rows(records: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows usable for training: features and label all present."""
    return records.filter(features_present(features) & F.col(label).isNotNull())


def group_mean(df: DataFrame, key: str, value: str, mean_name: str) -> DataFrame:
    """Rows and mean of non-null ``value`` per ``key`` (null key is a group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                               F.avg(F.col(value).cast("double")).alias(mean_name))


def positive_count(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: rows whose label equals 1."""
    return df.agg(F.count_if(F.col(label) == 1).cast("long").alias("positives"))


def train_test_assignment(records: DataFrame, key: str = "patient_id", seed: int = 42,
                          test_fraction: float = 0.2) -> DataFrame:
    """One row per distinct key with its hold-out flag."""
    return (records.select(key).distinct()
            .select(key, in_test_split(F.col(key), seed, test_fraction).alias("is_test")))


def squared_distances(centres, features=FEATURES) -> Column:
    """Array of squared Euclidean distances from the row's features to each centre."""
    out = []
    for centre in centres:
        d = None
        for c, v in zip(features, centre):
            term = F.pow(F.col(c).cast("double") - F.lit(float(v)), 2)
            d = term if d is None else d + term
        out.append(d)
    return F.array(*out)


def assign_clusters(df: DataFrame, centres, features=FEATURES, keep=("patient_id",)) -> DataFrame:
    """Nearest centre (ids from 1, lowest id on ties) and every squared distance."""
    dist = squared_distances(centres, features)
    return (df.filter(features_present(features))
            .select(*keep, *features, dist.alias("distances"))
            .withColumn("cluster_id",
                        F.array_position("distances", F.array_min("distances")).cast("int")))


def _per_cluster(assigned: DataFrame, k: int, aggs) -> DataFrame:
    """One aggregate pass producing ``aggs(i)`` for clusters 1..k, then one row per cluster."""
    cols = []
    for i in range(1, k + 1):
        cols.append(F.struct(F.lit(i).alias("cluster_id"), *aggs(i)).alias(f"c{i}"))
    wide = assigned.agg(*cols)
    return wide.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(1, k + 1)])).alias("c")).select("c.*")


def cluster_sizes(assigned: DataFrame, k: int) -> DataFrame:
    """Members of clusters 1..k, 0 for an empty cluster."""
    return _per_cluster(assigned, k, lambda i: [
        F.count_if(F.col("cluster_id") == i).cast("long").alias("size")])


def cluster_positive_rate(assigned: DataFrame, k: int, label: str = LABEL) -> DataFrame:
    """Size, positives and share of positives among labelled members, per cluster."""
    def aggs(i):
        mine = F.col("cluster_id") == i
        pos = F.count_if(mine & (F.col(label) == 1)).cast("long")
        labelled = F.count_if(mine & F.col(label).isNotNull())
        return [F.count_if(mine).cast("long").alias("size"), pos.alias("positives"),
                F.when(labelled > 0, pos / labelled).alias("positive_rate")]
    return _per_cluster(assigned, k, aggs)


def clustering_metrics(assigned: DataFrame, centres) -> DataFrame:
    """Mean squared distance to the own centre and the Davies-Bouldin index.

    Per-cluster mean Euclidean distances come from one aggregate pass; the
    index then combines them with the centre-to-centre distances, which are
    constants of the fitted model (k x k, independent of the data size).
    """
    k = len(centres)
    own = F.element_at("distances", F.col("cluster_id"))
    aggs = [F.avg(own).alias("average_distance")]
    for i in range(1, k + 1):
        mine = F.col("cluster_id") == i
        aggs.append(F.avg(F.when(mine, F.sqrt(own))).alias(f"s{i}"))
    wide = assigned.agg(*aggs)
    ratios = []
    for i in range(1, k + 1):
        terms = []
        for j in range(1, k + 1):
            if i == j:
                continue
            dij = math.dist(centres[i - 1], centres[j - 1])
            terms.append(F.when(F.col(f"s{j}").isNotNull() & F.lit(dij > 0),
                                (F.col(f"s{i}") + F.col(f"s{j}")) / F.lit(dij if dij > 0 else 1.0)))
        worst = F.greatest(*terms) if len(terms) > 1 else terms[0]
        ratios.append(F.when(F.col(f"s{i}").isNotNull(), worst))
    non_empty = sum((F.col(f"s{i}").isNotNull().cast("int") for i in range(1, k + 1)), F.lit(0))
    total = sum((F.coalesce(r, F.lit(0.0)) for r in ratios), F.lit(0.0))
    return wide.select("average_distance",
                       F.when(non_empty >= 2, total / non_empty).alias("davies_bouldin"))


def rule_scores(records: DataFrame, label: str = LABEL) -> DataFrame:
    """Stand-in scores for evaluating the metrics on evaluated rows.

    score = (Age - 50) / 10 + (Cholesterol - 200) / 100 + FastingBS - 0.5,
    probability = sigmoid(score), predicted positive when score > 0.
    """
    score = ((F.col("Age") - 50) / 10.0 + (F.col("Cholesterol") - 200) / 100.0
             + F.col("FastingBS") - 0.5)
    return (training_rows(records, label=label)
            .select((F.col(label) == 1).alias("label"), score.alias("score"))
            .select("label", "score", (1.0 / (1.0 + F.exp(-F.col("score")))).alias("probability"),
                    (F.col("score") > 0).alias("prediction")))
