"""Ranking, threshold and calibration metrics over scored label pairs.

A scored frame has customerId, productId, score (double) and label (boolean).
Average precision treats tied scores as one step, so the result never depends
on row order: rows are first reduced to one row per distinct score (per
customer, or overall), and a distributed running total in descending score
order gives the positives and rows scored at or above each step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..functions.scan import running_sums
from ..session import materialize

KEYS = ["customerId", "productId"]
METRIC_ORDER = ["mAP", "avg_precision", "precision", "recall", "f1", "accuracy", "roc_auc"]


def _label_int(label: str = "label") -> Column:
    return F.col(label).cast("int")


def score_steps(scored: DataFrame, group_cols: Sequence[str] = (), score: str = "score",
                label: str = "label") -> DataFrame:
    """One row per (group, distinct score) with rows n, positives pos and the
    running totals n_cum / pos_cum over scores >= this one."""
    steps = scored.groupBy(*group_cols, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_label_int(label)).cast("long").alias("pos"))
    return _with_running_totals(steps, group_cols, score)


def _with_running_totals(steps: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    """Adds n_cum and pos_cum. One customer's scores fit a plain window; larger groups are split into ranges."""
    if "customerId" in group_cols:
        above = Window.partitionBy(*group_cols).orderBy(F.col(score).desc())
        return steps.withColumns({f"{c}_cum": F.sum(c).over(above) for c in ("n", "pos")})
    return running_sums(steps.withColumn("_neg", -F.col(score)), ["_neg"], ["n", "pos"],
                        partition_cols=list(group_cols)).drop("_neg")


def _precision_of_steps(steps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """rows, positives and ap per group of score steps with running totals."""
    agg = steps.groupBy(*group_cols).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum(F.col("pos") * F.col("pos_cum") / F.col("n_cum")).alias("_num"))
    return agg.select(*group_cols, "rows", "positives",
                      F.try_divide(F.col("_num"), F.col("positives").cast("double")).alias("ap"))


def average_precision(scored: DataFrame, group_cols: Sequence[str] = ("customerId",),
                      score: str = "score", label: str = "label") -> DataFrame:
    """rows, positives and ap per group; ap is null for a group with no positive.

    AP = sum over distinct scores t (highest first) of
    (positives at t / all positives) * (positives >= t / rows >= t).
    """
    return _precision_of_steps(score_steps(scored, group_cols, score, label), group_cols)


def customer_average_precision(scored: DataFrame, score: str = "score",
                               label: str = "label") -> DataFrame:
    """AP of every customer with at least one positive (others are excluded)."""
    return (average_precision(scored, ["customerId"], score, label)
            .filter(F.col("positives") > 0))


def mean_average_precision(scored: DataFrame, group_cols: Sequence[str] = (),
                           score: str = "score", label: str = "label") -> DataFrame:
    """Plain mean of customer AP, optionally per extra grouping (e.g. split)."""
    per = (average_precision(scored, [*group_cols, "customerId"], score, label)
           .filter(F.col("positives") > 0))
    return per.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("customers"),
                                        F.avg("ap").alias("map"))


def global_average_precision(scored: DataFrame, score: str = "score",
                             label: str = "label") -> DataFrame:
    """AP of all rows taken as one ranking: one row of rows, positives, ap."""
    ap = average_precision(scored, (), score, label)
    return ap.select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                     F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "ap")


def confusion_counts(scored: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = (),
                     score: str = "score", label: str = "label") -> DataFrame:
    """tp, fp, tn, fn of predicting positive when score > threshold."""
    pred = F.col(score) > F.lit(threshold)
    y = F.col(label)
    return scored.groupBy(*group_cols).agg(
        F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
        F.count_if(~y & ~pred).alias("tn"), F.count_if(y & ~pred).alias("fn"))


def threshold_metrics_from_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """precision, recall and f1 (0 when undefined), accuracy and the AUC of the
    hard predictions (null when a class is missing)."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))

    def zero_div(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    return counts.select(
        *group_cols,
        zero_div(tp, tp + fp).alias("precision"),
        zero_div(tp, tp + fn).alias("recall"),
        zero_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ((F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2).alias("roc_auc_at_threshold"))


def threshold_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                      label: str = "label") -> DataFrame:
    return threshold_metrics_from_counts(confusion_counts(scored, threshold, (), score, label))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                     label: str = "label") -> DataFrame:
    """Exactly four rows (actual, predicted, count); empty cells count 0."""
    counts = confusion_counts(scored, threshold, (), score, label)
    return counts.select(F.explode(F.array(
        F.struct(F.lit(True).alias("actual"), F.lit(True).alias("predicted"), F.col("tp").alias("count")),
        F.struct(F.lit(True).alias("actual"), F.lit(False).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(False).alias("actual"), F.lit(True).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(False).alias("actual"), F.lit(False).alias("predicted"), F.col("tn").alias("count")),
    )).alias("cell")).select("cell.*")


def metric_report(scored: DataFrame, groups: Sequence[str] = ("split",), splits: DataFrame | None = None,
                  score: str = "score", label: str = "label") -> DataFrame:
    """Seven metrics for each combination of groups, in long form (*groups, metric, value).

    Rows are reduced once to their number by group, customer and score; that
    table is written, and all metrics come from it. `splits` lists the groups to
    report, with or without rows; by default those of scored.
    """
    groups = list(groups)
    steps = materialize(scored.groupBy(*groups, "customerId", score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_label_int(label)).cast("long").alias("pos")), "score-steps")
    own = [*groups, "customerId"]
    maps = (_precision_of_steps(_with_running_totals(steps, own, score), own).where("positives > 0")
            .groupBy(*groups).agg(F.avg("ap").alias("map")))
    levels = steps.groupBy(*groups, score).agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    whole = _precision_of_steps(_with_running_totals(levels, groups, score), groups).select(
        *groups, F.col("ap").alias("avg_precision"))
    hit, negatives = F.col(score) > 0.5, F.col("n") - F.col("pos")
    counts = steps.groupBy(*groups).agg(
        F.sum(F.when(hit, F.col("pos"))).alias("tp"), F.sum(F.when(hit, negatives)).alias("fp"),
        F.sum(F.when(~hit, negatives)).alias("tn"), F.sum(F.when(~hit, F.col("pos"))).alias("fn"))
    splits = steps.select(*groups).distinct() if splits is None else splits
    thresholds = threshold_metrics_from_counts(splits.join(counts, groups, "left").fillna(0), groups)
    wide = thresholds.join(maps, groups, "left").join(whole, groups, "left")
    cols = {"mAP": "map", "avg_precision": "avg_precision", "precision": "precision",
            "recall": "recall", "f1": "f1", "accuracy": "accuracy",
            "roc_auc": "roc_auc_at_threshold"}
    return wide.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
        for m, c in cols.items()])).alias("m")).select(*groups, "m.metric", "m.value")


def class_totals(scored: DataFrame, label: str = "label") -> tuple[int, int]:
    """(positives, negatives): two scalars brought to the driver."""
    row = scored.agg(F.count_if(F.col(label)).alias("p"), F.count_if(~F.col(label)).alias("n")).first()
    return int(row["p"]), int(row["n"])


def precision_recall_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t: tp, fp at s >= t, precision, recall, fpr."""
    positives, negatives = class_totals(scored, label)
    steps = score_steps(scored, (), score, label)
    tp = F.col("pos_cum")
    fp = F.col("n_cum") - F.col("pos_cum")
    return steps.select(
        F.col(score).alias("threshold"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        (tp / F.lit(positives) if positives else F.lit(None).cast("double")).alias("recall"),
        (fp / F.lit(negatives) if negatives else F.lit(None).cast("double")).alias("fpr"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """AUC with ties counted as half: one row of positives, negatives, auc."""
    positives, negatives = class_totals(scored, label)
    spark = scored.sparkSession
    if positives == 0 or negatives == 0:
        return spark.createDataFrame([(positives, negatives, None)],
                                     "positives long, negatives long, auc double")
    steps = score_steps(scored, (), score, label)
    neg_here = F.col("n") - F.col("pos")
    fp_cum = F.col("n_cum") - F.col("pos_cum")
    lower = F.lit(negatives) - fp_cum
    wins = F.col("pos") * (lower + 0.5 * neg_here)
    return steps.agg(F.sum(wins).alias("w")).select(
        F.lit(positives).cast("long").alias("positives"),
        F.lit(negatives).cast("long").alias("negatives"),
        (F.col("w") / F.lit(float(positives) * float(negatives))).alias("auc"))


def calibration_by_quantile(scored: DataFrame, bins: int = 100, score: str = "score",
                            label: str = "label") -> DataFrame:
    """Rows in right-closed score-quantile bins, repeated edges merged."""
    edges = exact_quantiles(scored, score, [k / bins for k in range(bins + 1)])
    edges = [e for e in edges if e is not None]
    unique = sorted(set(edges))
    if not unique:
        unique = [0.0]
    arr = F.array(*[F.lit(float(e)) for e in unique])
    s = F.col(score)
    bin_no = F.greatest(F.lit(1), F.size(F.filter(arr, lambda e: e < s)))
    return (scored.groupBy(bin_no.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum(s).alias("sum_score"),
                 F.sum(_label_int(label)).cast("long").alias("sum_label"))
            .select("bin", "count", "sum_score", "sum_label",
                    (F.col("sum_score") / F.col("count")).alias("predicted"),
                    (F.col("sum_label") / F.col("count")).alias("actual")))


def calibration_uniform(scored: DataFrame, n_bins: int = 5, score: str = "score",
                        label: str = "label") -> DataFrame:
    """Equal-width right-closed bins on [0, 1]; a score on an inner edge goes low."""
    s = F.col(score)
    bin_no = F.lit(1)
    for k in range(1, n_bins):
        bin_no = bin_no + (s > F.lit(k / n_bins)).cast("int")
    return (scored.groupBy(bin_no.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg(s).alias("mean_score"),
                 F.avg(_label_int(label).cast("double")).alias("actual")))


def score_buckets(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Pairs and purchase rate by floor(score * 100)."""
    return (scored.groupBy(F.floor(F.col(score) * 100).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(_label_int(label).cast("double")).alias("purchase_rate")))


def ranked(scored: DataFrame, n: int, score: str = "score") -> DataFrame:
    """The first n rows of every customer's ranking (score desc, productId asc).

    row_number with a limit lets Spark keep only n rows per customer in each
    task before the shuffle, so a customer with very many pairs stays cheap.
    """
    w = Window.partitionBy("customerId").orderBy(F.col(score).desc(), F.col("productId").asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def buyers(scored: DataFrame, label: str = "label") -> DataFrame:
    """Customers with at least one positive."""
    return (scored.groupBy("customerId").agg(F.max(_label_int(label)).alias("_b"))
            .filter(F.col("_b") == 1).select("customerId"))


def top_n_per_customer(scored: DataFrame, n: int = 3, score: str = "score",
                       label: str = "label") -> DataFrame:
    return ranked(scored, n, score).select(
        "customerId", F.col("rank").cast("int").alias("rank"), "productId",
        F.col(score).alias("score"), F.col(label).alias("purchased"))


def ranked_hit_vector(scored: DataFrame, length: int = 20, score: str = "score",
                      label: str = "label") -> DataFrame:
    """Bought flags of each buyer's first `length` ranked rows, -1 padded."""
    top = ranked(scored.join(buyers(scored, label), "customerId", "left_semi"), length, score)
    hits = F.transform(F.array_sort(F.collect_list(F.struct("rank", _label_int(label).alias("y")))),
                       lambda r: r["y"])
    pad = F.array_repeat(F.lit(-1), F.lit(length) - F.size(F.col("h")))
    return (top.groupBy("customerId").agg(hits.alias("h"))
            .select("customerId", F.concat("h", pad).alias("hits")))


def first_hit_rank(scored: DataFrame, depth: int, score: str = "score",
                   label: str = "label") -> DataFrame:
    """Per buyer: place of the first positive in its ranking if within depth."""
    top = ranked(scored, depth, score)
    best = (top.filter(F.col(label)).groupBy("customerId")
            .agg(F.min("rank").alias("first_hit")))
    return buyers(scored, label).join(best, "customerId", "left")


def hit_rate_at_n(scored: DataFrame, ns: Sequence[int] = (1, 2, 3, 5, 10), score: str = "score",
                  label: str = "label") -> DataFrame:
    hits = first_hit_rank(scored, max(ns), score, label)
    agg = hits.agg(F.count(F.lit(1)).alias("buyers"),
                   *[F.count_if(F.col("first_hit") <= n).alias(f"h{n}") for n in ns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col("buyers").alias("buyers"),
                 F.try_divide(F.col(f"h{n}").cast("double"), F.col("buyers").cast("double")).alias("hit_rate"))
        for n in ns])).alias("r")).select("r.*")


def adjust_prior(score: Column, true_prior: float, resampled_prior: float = 0.5) -> Column:
    """Map a score from a model trained at prior q back to the true prior t.

    a = s t / q, b = (1 - s)(1 - t) / (1 - q), adjusted = a / (a + b).
    Strictly increasing in s, so rankings are unchanged.
    """
    t, q = F.lit(float(true_prior)), F.lit(float(resampled_prior))
    a = score * t / q
    b = (F.lit(1.0) - score) * (F.lit(1.0) - t) / (F.lit(1.0) - q)
    return F.try_divide(a, a + b)


def mean_score_by_segment(scored: DataFrame, score: str = "score") -> DataFrame:
    """Overall mean score plus one row per (newCustomer, purchased)."""
    return (scored.groupingSets([["newCustomer", "purchased"], []], "newCustomer", "purchased")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(score).alias("mean_score")))
