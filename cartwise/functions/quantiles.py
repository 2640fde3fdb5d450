"""Exact quantiles without gathering a column in one place.

Values are first reduced to (distinct value, count); a distributed running
count then gives every distinct value its range of ranks. Only the handful of
ranks the requested quantiles need are brought back, so the driver receives at
most two values per probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import running_sums


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Linear-interpolation quantiles at position p * (n - 1), counting from 0.

    Returns one value per probability (None when the column has no value).
    """
    values = (df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    total = values.agg(F.sum("c")).first()[0] or 0
    if total == 0:
        return [None for _ in probs]
    wanted = []
    plan = []
    for p in probs:
        # As a fraction, 0.29 of 100 is 29 and not a little less.
        pos = Fraction(p).limit_denominator(1_000_000) * (total - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, total - 1)
        plan.append((lo, hi, float(pos - lo)))
        wanted.extend([lo, hi])
    wanted = sorted(set(wanted))
    ranked = running_sums(values, ["v"], ["c"])
    start = F.col("c_cum") - F.col("c")
    ranks = F.array(*[F.lit(r).cast("long") for r in wanted])
    hits = (ranked.select("v", F.explode(F.filter(
        ranks, lambda r: (r >= start) & (r < F.col("c_cum")))).alias("r")).collect())
    at = {row["r"]: row["v"] for row in hits}
    return [at[lo] + (at[hi] - at[lo]) * frac for lo, hi, frac in plan]
