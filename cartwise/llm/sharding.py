"""Dealing documents into shards that all have the corpus's mixture of sources.

The method is proportional stratified interleaving. The rows of each source are
shuffled by a seeded hash and numbered; row r of n gets the fraction
(2r + 1) / 2n. In the order of these fractions every source is spread evenly, so
any stretch of it holds the sources in their proportions, and equal stretches
are the shards.

Both orders are cut into parts of similar size, hashes and fractions being
evenly spread. A row's place is its place within its part plus the rows of the
parts before it, so no source, however large, is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.tables import read_documents
from cartwise.session import materialize

SHARDS = 40
SEED = 17
#: Bytes that a row takes beside its text.
ROW_BYTES = 16
#: Rows that one task sorts, about.
PART_ROWS = 20_000


def _before(sizes: DataFrame, *group: str) -> DataFrame:
    """sizes with the column `before`: the rows of the parts before each part."""
    order = Window.partitionBy(*group).orderBy("part")
    return sizes.withColumn("before", F.sum("n").over(order) - F.col("n"))


def interleave(docs: DataFrame, shards: int = SHARDS, stratum: str = "source", seed: int = SEED,
               part_rows: int = PART_ROWS) -> DataFrame:
    """docs with the columns shard (0 to shards - 1) and slot (place in the shard, from 0).

    Shards differ by one row at most. All columns are kept, but those named
    shard or slot are replaced. Rows without a stratum form one of their own,
    repeated rows are rows like any other, and an empty table stays empty. The
    same rows and seed give the same places however they are partitioned.
    """
    total = docs.count()
    parts = max(1, math.ceil(total / part_rows))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    # Spark can't hash maps. Rows that differ in nothing else may swap places.
    alike = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(stratum).alias("stratum"), key.alias("key"),
        F.xxhash64(*alike).alias("tie"),
        F.floor((key / F.lit(2.0 ** 64) + 0.5) * parts * (1 - 1e-12)).alias("part"))
    sizes = _before(dealt.groupBy("stratum", "part").agg(F.count("*").alias("n")), "stratum")
    sizes = sizes.withColumn("rows", F.sum("n").over(Window.partitionBy("stratum"))).withColumnsRenamed(
        {"stratum": "of", "part": "at"})
    within = F.row_number().over(Window.partitionBy("stratum", "part").orderBy("key", "tie")) - 1
    ranked = dealt.withColumn("within", within).join(
        sizes, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    # Whole numbers keep the parts exact: the fraction is odd / (2 * rows).
    odd = 2 * (F.col("before") + F.col("within")) + 1
    spread = materialize(ranked.select("row", "key", "tie", (odd / (2 * F.col("rows"))).alias("fraction")), "interleaved")

    spread = spread.withColumn("part", F.floor(F.col("fraction") * parts))
    starts = _before(spread.groupBy("part").agg(F.count("*").alias("n"))).select("part", "before")
    place = F.row_number().over(Window.partitionBy("part").orderBy("fraction", "key", "tie")) - 1
    placed = spread.withColumn("within", place).join(starts, "part").withColumn("at", F.col("before") + F.col("within"))
    placed = placed.withColumn("shard", F.floor(F.col("at") * shards / max(total, 1)).cast("int"))
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return placed.select("row.*", "shard", (F.col("at") - first).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes the rows of interleave as Parquet, one folder a shard, in the order of their slots."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir, "doc_id", "source", "text").select(
        "doc_id", "source", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
