"""Time split, pair-level view counts and label recovery.

History is every purchase strictly before the cutoff and is the only purchase
data features may see. The target window is the rest: it holds the outcome of
every labelled pair, so any job that learns from history filters on date first
(the filter reaches the Parquet scan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)
DEFAULT_AS_OF = dt.datetime(2026, 2, 1)

PAIR = ["customerId", "productId"]


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def history(purchases: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Purchases strictly before the cutoff."""
    return purchases.filter(F.col("date") < _ts(cutoff))


def target_window(purchases: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Purchases at or after the cutoff (a purchase exactly at cutoff is in)."""
    return purchases.filter(F.col("date") >= _ts(cutoff))


def pair_view_counts(views: DataFrame, name: str = "views") -> DataFrame:
    """Rows of product_views per (customerId, productId), repeats counted.

    Grouping on both keys spreads a heavily viewed product over many tasks;
    partial aggregation runs before the shuffle.
    """
    return views.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name))


def view_count_scores(labels: DataFrame, views: DataFrame,
                      label_col: str = "purchased") -> DataFrame:
    """Stand-in score of a labelled pair: v / (v + 1), v its view rows.

    Returns customerId, productId, views (v, 0 if none), score and label.
    Used wherever an evaluation job needs a deterministic, reproducible score.
    """
    counts = pair_view_counts(views)
    v = F.coalesce(F.col("views"), F.lit(0)).cast("long")
    return (labels.select(*PAIR, F.col(label_col).alias("label"))
            .join(counts, PAIR, "left")
            .select(*PAIR, v.alias("views"),
                    (v / (v + F.lit(1))).cast("double").alias("score"),
                    "label"))


def derive_labels(views: DataFrame, purchases: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One row per distinct viewed pair: was it bought in the target window?

    Repeat views and repeat purchases never add rows (both sides are made
    distinct before the join).
    """
    pairs = views.select(*PAIR).distinct()
    bought = (target_window(purchases, cutoff).select(*PAIR).distinct()
              .withColumn("purchased", F.lit(True)))
    return (pairs.join(bought, PAIR, "left")
            .select(*PAIR, F.coalesce("purchased", F.lit(False)).alias("purchased")))
