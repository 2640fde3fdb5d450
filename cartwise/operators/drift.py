"""How far the values of features differ between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scan import running_sums
from ..session import materialize


def feature_drift(train: DataFrame, predict: DataFrame, features: Sequence[str]) -> DataFrame:
    """train_mean, predict_mean and drift of each feature.

    drift is the largest difference, over all values x, between the shares of
    rows with at most x (the two-sample Kolmogorov-Smirnov statistic). Nulls
    are left out of their feature. What needs a side without values is null.

    Rows are counted per distinct value first, so the running totals run over
    values, not rows.
    """
    def long(rows: DataFrame, train: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        return rows.select(F.explode(values).alias("v"), F.lit(train).alias("t")).select(
            "v.*", F.col("t").cast("long").alias("train"), (1 - F.col("t")).cast("long").alias("predict"))

    counts = materialize(long(train, 1).union(long(predict, 0)).where("value is not null").groupBy("feature", "value")
                         .agg(F.sum("train").alias("train"), F.sum("predict").alias("predict")), "feature-values", keep_dealt=True)
    sides = ("train", "predict")
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides])
    share = {s: F.try_divide(F.col(f"{s}_cum"), F.col(f"{s}_rows")) for s in sides}
    apart = (running_sums(counts, ["value"], list(sides), ["feature"]).join(totals, "feature")
             .groupBy("feature").agg(F.max(F.abs(share["train"] - share["predict"])).alias("drift")))
    names = train.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(totals, "feature", "left").join(apart, "feature", "left").select(
        "feature", "train_mean", "predict_mean", "drift")
