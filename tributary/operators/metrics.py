"""Binary-classifier evaluation as distributed aggregates.

Inputs are scored rows with a boolean ``label``, a numeric ``score``, a
``probability`` of the positive class and a boolean ``prediction``. Every
metric is one or two aggregate passes; the curve areas use cumulative sums
computed partition by partition, so no step funnels all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .ordering import in_ranges


def _ratio(num, den):
    return F.when(den > 0, num / den)


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, F1, and precision and recall of each class; null on 0/0."""
    lab, pred = F.col("label"), F.col("prediction")
    c = scored.agg(F.count_if(lab & pred).alias("tp"), F.count_if(~lab & pred).alias("fp"),
                   F.count_if(~lab & ~pred).alias("tn"), F.count_if(lab & ~pred).alias("fn"))
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    pp, pr = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _ratio(2 * pp * pr, pp + pr).alias("f1"),
        pp.alias("positive_precision"), pr.alias("positive_recall"),
        _ratio(tn, tn + fn).alias("negative_precision"), _ratio(tn, tn + fp).alias("negative_recall"))


def cumulative_by_descending(df: DataFrame, order: str, sums: list[str], parts: int) -> DataFrame:
    """Running totals of ``sums`` in descending ``order``, computed in parallel.

    Rows are range-partitioned on ``order`` (partition 0 holds the largest
    values); each partition's totals (one row per partition) give the offset
    added to the running sums inside the partition.
    """
    ranged = in_ranges(df, parts, F.desc(order))
    totals = ranged.groupBy("_part").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}")
                                       for s in sums])
    inside = Window.partitionBy("_part").orderBy(F.desc(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("*", *[F.sum(s).over(inside).alias(f"_r_{s}") for s in sums])
    out = running.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, *[(F.col(f"_r_{s}") + F.col(f"_o_{s}")).alias(f"cum_{s}") for s in sums])


def curve_metrics(scored: DataFrame, parts: int | None = None) -> DataFrame:
    """Trapezoidal areas under the ROC and precision-recall curves.

    Thresholds are the distinct scores from high to low; tied rows enter
    together. The PR curve starts at (0, precision at the first threshold).
    Both areas are null when a class is absent.
    """
    spark = scored.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_score = scored.groupBy("score").agg(F.count_if("label").alias("pos"),
                                           F.count_if(~F.col("label")).alias("neg"))
    cum = cumulative_by_descending(by_score, "score", ["pos", "neg"], parts)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prev_prec = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(prec)
    parts_df = cum.agg(
        F.sum(F.col("neg") * (tp + tp0) / 2.0).alias("roc"),
        F.sum(F.col("pos") * (prec + prev_prec) / 2.0).alias("pr"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return parts_df.select(
        F.when(both, F.col("roc") / (F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(both, F.col("pr") / F.col("P")).alias("auc_pr"))


def log_loss_metrics(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    """Mean log-loss in bits and its reduction over the label prior's entropy."""
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    p_true = F.when(F.col("label"), p).otherwise(1 - p)
    agg = scored.agg(F.avg(-F.log2(p_true)).alias("log_loss"),
                     F.avg(F.col("label").cast("double")).alias("q"))
    q = F.col("q")
    h = -(F.when(q > 0, q * F.log2(q)).otherwise(0.0)
          + F.when(q < 1, (1 - q) * F.log2(1 - q)).otherwise(0.0))
    return agg.select("log_loss", F.when(h > 0, 1 - F.col("log_loss") / h).alias("log_loss_reduction"))
