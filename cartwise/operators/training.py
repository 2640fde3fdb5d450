"""Scaling of features, and a random forest trained with MLlib.

Keys (customerId, productId) stay on every row but are never features. Feature
columns are standardised with training-side statistics only. Scores are the
positive-class probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.spread import sample_spread

def feature_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample stddev of each column over the training rows (one pass)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), sample_spread(x).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_standardise(df: DataFrame, stats: dict, prefix: str = "") -> DataFrame:
    """(x - m) / s per column; null for a constant column."""
    out = df
    for c, (m, s) in stats.items():
        x = F.col(f"`{c}`").cast("double")
        if m is None or s is None or s == 0:
            z = F.lit(None).cast("double")
        else:
            z = (x - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def standardise(train: DataFrame, other: DataFrame, cols: Sequence[str], prefix: str = ""):
    """Standardise both frames with the training frame's statistics."""
    stats = feature_stats(train, cols)
    return apply_standardise(train, stats, prefix), apply_standardise(other, stats, prefix)


def as_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast feature columns to double and fill nulls with 0 (MLlib takes no nulls)."""
    return df.select(*[c for c in df.columns if c not in cols],
                     *[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(c) for c in cols])


def spread_rows(df: DataFrame) -> DataFrame:
    """Training rows dealt evenly over all cores, and alike however they were stored before."""
    deal = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, deal).sortWithinPartitions(deal)


def _pipeline(estimator, features: Sequence[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator])


def train_forest(train: DataFrame, features: Sequence[str], label: str = "purchased",
                 seed: int = 42, num_trees: int = 100, **params) -> PipelineModel:
    """Fit a random forest baseline (per-split feature subsets)."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="_y", seed=seed, numTrees=num_trees,
                                featureSubsetStrategy="sqrt", **params)
    data = spread_rows(train.withColumn("_y", F.col(label).cast("double")))
    return _pipeline(rf, features).fit(data)


def score(model: PipelineModel, df: DataFrame, name: str = "score") -> DataFrame:
    """Attach the positive-class probability; input columns are kept."""
    out = model.transform(df)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return out.select(*df.columns, prob.alias(name))

