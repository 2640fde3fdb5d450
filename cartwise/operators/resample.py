"""Repeatable sampling and class rebalancing of training rows.

Randomness comes from a seeded 64-bit hash of each row's keys, never from
`rand()`, so the same seed selects the same rows whatever the partitioning or
file order. Exact "first m rows by hash" selections avoid a global sort of the
whole table: a hash threshold first keeps a candidate set slightly larger than
m (its size is checked), and only the candidates are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scan import global_positions

_SPAN = 2 ** 64
_LOW = -(2 ** 63)


def seeded_hash(seed: int, cols: Sequence[str], salt: str = "") -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(f"{salt}{seed}"), *[F.col(c) for c in cols])


def take_smallest_by_hash(df: DataFrame, keys: Sequence[str], m: int, seed: int,
                          total: int | None = None) -> DataFrame:
    """Exactly min(m, rows) rows: those with the smallest seeded hash.

    Every row is equally likely to be chosen. Ties in the hash are broken by
    the keys, so the choice is total and repeatable.
    """
    keys = list(keys)
    hashed = df.withColumn("_h", seeded_hash(seed, keys))
    if total is None:
        total = df.count()
    if m <= 0:
        return df.limit(0)
    if m >= total:
        return df
    margin = 1.1
    while True:
        frac = min(1.0, margin * m / total + 64.0 / total)
        if frac >= 1.0:
            cands = hashed
            n_cands = total
        else:
            threshold = _LOW + int(frac * _SPAN)
            cands = hashed.filter(F.col("_h") < F.lit(threshold))
            n_cands = cands.count()
        if n_cands >= m:
            break
        margin *= 2
    ranked = global_positions(cands, ["_h", *keys], name="_pos", total=n_cands)
    return ranked.filter(F.col("_pos") <= m).select(*df.columns)


def sample_rows(df: DataFrame, n: int, seed: int, keys: Sequence[str]) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, rows) distinct rows."""
    return take_smallest_by_hash(df, keys, n, seed)


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label)).alias("p"), F.count_if(~F.col(label)).alias("n")).first()
    return int(row["p"]), int(row["n"])


def undersample(df: DataFrame, label: str, keys: Sequence[str], seed: int) -> DataFrame:
    """Every minority row plus as many majority rows, chosen by seeded hash."""
    pos, neg = class_counts(df, label)
    minority_is_pos = pos <= neg
    minority = df.filter(F.col(label) == F.lit(minority_is_pos))
    majority = df.filter(F.col(label) == F.lit(not minority_is_pos))
    m = min(pos, neg)
    chosen = take_smallest_by_hash(majority, keys, m, seed, total=max(pos, neg))
    return minority.unionByName(chosen)


def oversample(df: DataFrame, label: str, keys: Sequence[str], seed: int) -> DataFrame:
    """All rows plus (majority - minority) minority copies drawn with replacement.

    Minority rows get a dense index by seeded hash; each of the d draws picks
    an index from its own seeded hash and joins the copy in.
    """
    pos, neg = class_counts(df, label)
    minority_is_pos = pos <= neg
    m, d = min(pos, neg), abs(pos - neg)
    if d == 0 or m == 0:
        return df
    minority = df.filter(F.col(label) == F.lit(minority_is_pos))
    indexed = global_positions(minority.withColumn("_h", seeded_hash(seed, keys)), ["_h", *keys],
                               name="_idx", total=m).drop("_h")
    spark = df.sparkSession
    draws = (spark.range(d).select(
        (F.pmod(F.xxhash64(F.lit(f"draw{seed}"), F.col("id")), F.lit(m)) + 1).alias("_idx")))
    copies = draws.join(indexed, "_idx", "inner").select(*df.columns)
    return df.unionByName(copies)
