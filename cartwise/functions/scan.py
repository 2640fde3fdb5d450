"""Distributed running totals in a global (or per-group) order.

A window with an ORDER BY and no PARTITION BY runs in a single task, and a
window partitioned by a hot key puts that key's rows in one task. Both break at
scale. The helpers here split the ordered key space into ranges of similar
size, using boundaries taken from a bounded sample, then:

1. total every range (a small aggregate),
2. turn the range totals into offsets with a window over that small table,
3. add a window *within* each range to the offset of the ranges before it.

Each range becomes its own window partition, so a hot group (one customer or
one score value holding a large share of rows) is spread over several tasks.
The ranges are fixed literals, so the result does not depend on partitioning
or on the sample: the sample only decides how evenly work is spread.

Keys must be non-null and unique within a group (aggregate ties first).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one window partition may hold before the key range is split.
DEFAULT_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 1024
_SAMPLE_PER_RANGE = 64


def _key_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])


def _boundaries(df: DataFrame, cols: Sequence[str], total: int, ranges: int,
                seed: int) -> list[tuple]:
    """Pick `ranges - 1` split points from a bounded sample of the keys."""
    want = ranges * _SAMPLE_PER_RANGE
    fraction = min(1.0, 1.5 * want / max(total, 1))
    sample = (df.select(*cols).sample(False, fraction, seed)
              .orderBy(*cols).limit(2 * want).collect())
    if not sample:
        return []
    step = len(sample) / ranges
    cuts = []
    for i in range(1, ranges):
        row = tuple(sample[min(len(sample) - 1, int(i * step))])
        if not cuts or row != cuts[-1]:
            cuts.append(row)
    return cuts


def with_range_bucket(df: DataFrame, order_cols: Sequence[str], total: int | None = None,
                      rows_per_range: int = DEFAULT_ROWS_PER_RANGE, seed: int = 17,
                      name: str = "_range") -> DataFrame:
    """Add an integer column numbering contiguous ranges of `order_cols`.

    Range i holds keys in [cut_{i-1}, cut_i); ranges are ordered like the keys.
    """
    if total is None:
        total = df.count()
    ranges = min(MAX_RANGES, max(1, math.ceil(total / rows_per_range)))
    cuts = _boundaries(df, order_cols, total, ranges, seed) if ranges > 1 else []
    if not cuts:
        return df.withColumn(name, F.lit(0))
    types = dict(df.dtypes)
    lits = F.array(*[
        F.struct(*[F.lit(v).cast(types[c]).alias(f"k{i}") for i, (c, v) in enumerate(zip(order_cols, cut))])
        for cut in cuts])
    key = _key_struct(order_cols)
    return df.withColumn(name, F.size(F.filter(lits, lambda b: b <= key)))


def running_sums(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                 partition_cols: Sequence[str] = (), suffix: str = "_cum",
                 rows_per_range: int = DEFAULT_ROWS_PER_RANGE, total: int | None = None) -> DataFrame:
    """Add `<value><suffix>`: the sum of value over rows with key <= this key.

    Keys are ordered ascending by `order_cols` (negate a column for descending
    order) and restarted for every distinct value of `partition_cols`.
    """
    bucketed = with_range_bucket(df, list(partition_cols) + list(order_cols), total,
                                 rows_per_range)
    group = list(partition_cols)
    totals = bucketed.groupBy("_range", *group).agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *group,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
          for v in value_cols])
    if not group:
        # One row per range: bounded by MAX_RANGES, safe to broadcast.
        offsets = F.broadcast(offsets)
    within = Window.partitionBy("_range", *group).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(offsets, ["_range", *group], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(within)).alias(f"{v}{suffix}")
          for v in value_cols])


def global_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                     partition_cols: Sequence[str] = (),
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                     total: int | None = None) -> DataFrame:
    """Add the 1-based place of every row in the order of `order_cols`."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_sums(ones, order_cols, ["_one"], partition_cols, suffix="_pos",
                       rows_per_range=rows_per_range, total=total)
    return out.withColumnRenamed("_one_pos", name).drop("_one")
