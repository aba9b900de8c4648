"""How far the distribution of new rows has moved from that of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import running_totals


def feature_drift(before: DataFrame, now: DataFrame, features: list[str], parts: int) -> DataFrame:
    """One row per feature: values, nulls and means on both sides, and the drift between them.

    ``drift`` is the largest gap between the two shares of values at or below any number
    (the Kolmogorov-Smirnov distance), null where a side has no values. Rows are first counted by
    value; only these counts are ordered, in ranges that all tasks share.
    """
    def counted(df, side):
        wide = df.select(*[F.col(c).cast("double").alias(c) for c in features])
        return wide.unpivot([], features, "feature", "value").groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))

    sides = ["before", "now"]
    counts = counted(before, "before").unionByName(counted(now, "now"), allowMissingColumns=True)
    counts = counts.groupBy("feature", "value").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides]).persist()
    try:
        present = F.col("value").isNotNull()
        totals = counts.groupBy("feature").agg(
            *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in sides],
            F.coalesce(F.sum(F.when(~present, F.col("now"))), F.lit(0)).alias("now_nulls"),
            *[F.try_divide(F.sum(F.when(F.col(s) > 0, F.col("value") * F.col(s))),
                           F.sum(F.when(present, F.col(s)))).alias(f"{s}_mean") for s in sides])
        cumulative = running_totals(counts.where(present), [F.asc("feature"), F.asc("value")], parts, sides, ("feature",))
    finally:
        counts.unpersist()
    gap = F.abs(F.col("cum_before") / F.col("before_values") - F.col("cum_now") / F.col("now_values"))
    both = totals.where("before_values > 0 and now_values > 0")
    drift = cumulative.join(both, "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
    named = before.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return named.join(totals, "feature", "left").join(drift, "feature", "left").fillna(0, ["before_values", "now_values", "now_nulls"])
