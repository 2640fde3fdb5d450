"""Drawing the documents that look most like a target text collection.

A document's weight is its features' mean log-ratio of frequency in the target
to frequency in the corpus, looked up in one array of hashed features. Adding
Gumbel noise to the weights and taking the highest sums draws without
replacement in proportion to the exponential of the weights.

The ranks come from parallel sorting by regular sampling. Every run of rows is
sorted where it lies and gives rows at regular steps; these choose the
splitters. Rows then go to the segment between their splitters, where they are
sorted again, and the sizes of the segments before give exact ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwise.llm.tables import read_documents
from cartwise.session import materialize

BUCKETS = 10_000
#: Most words in a row that form a feature.
LONGEST = 1
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
#: Rows of a segment, about, until there are this many segments, and rows for each that choose the splitters.
SEGMENT_ROWS = 20_000
SEGMENTS = 2_000
SAMPLES = 50

#: A-Z in lower case; ASCII characters other than letters and digits part the words.
_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(128)).lower() + bytes(range(128, 256)))


class _Buckets(dict):
    """The value of each feature seen, given one for every bucket.

    Starts afresh after a million features, so its memory is bounded.
    """

    def __init__(self, values):
        super().__init__()
        self.values_by_bucket = values

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[feature] = self.values_by_bucket[crc32(feature) % len(self.values_by_bucket)]
        return value


def features(text: bytes | None, longest: int = LONGEST) -> tuple[int, list[bytes]]:
    """The number of words of UTF-8 text and all runs of 1 to `longest` words."""
    words = (text or b"").translate(_WORDS).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs.extend(map(b" ".join, zip(*(words[i:] for i in range(size)))))
    return len(words), runs


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        seen, totals = Counter(), np.zeros(buckets, np.int64)

        def settle():
            for feature, times in seen.items():
                totals[crc32(feature) % buckets] += times
            seen.clear()

        for batch in batches:
            for text in batch.column(0):
                seen.update(features(text.as_py(), longest)[1])
                if len(seen) > 1_000_000:
                    settle()
        settle()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log-ratio of smoothed frequencies in target and corpus, for each bucket."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return [math.floor(1000 * math.log(float(t + 1) * (s_all + size) / (float(s + 1) * (t_all + size))))
            for s, t in zip(corpus.tolist(), target.tolist())]


def weigh(docs: DataFrame, gains: list[int], longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row of docs; without features the weight is 0."""

    def run(batches):
        gain = _Buckets(gains)
        for batch in batches:
            words, sizes, weights = [], [], []
            for text in batch.column(1):
                count, runs = features(text.as_py(), longest)
                words.append(count)
                sizes.append(len(runs))
                weights.append(sum(map(gain.__getitem__, runs)) // max(len(runs), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (words, sizes, weights))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def rank_by_regular_sampling(rows: DataFrame, keys: list[str], limit: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """The first `limit` of rows in ascending order of keys, with their rank from 1.

    keys are whole numbers, not null and different in every row. rows must give
    the same result each time they are read, as a written table does.
    """
    total = rows.count()
    segments = min(math.ceil(total / segment_rows), SEGMENTS)
    # Each run gives every step-th row, and the last row of a started step: about SAMPLES a segment and one a run.
    step = max(1, total // max(segments * SAMPLES, 1))

    def regular(batches):
        at, last = 0, None
        for batch in batches:
            first = (step - 1 - at) % step
            at += batch.num_rows
            if first < batch.num_rows:
                yield batch.take(pa.array(range(first, batch.num_rows, step)))
            last = batch.slice(batch.num_rows - 1) if batch.num_rows else last
        if last is not None and at % step:
            yield last

    splitters = []
    if segments > 1:
        kind = ", ".join(f"`{k}` long" for k in keys)
        runs = rows.select([F.col(k).cast("long") for k in keys]).sortWithinPartitions(*keys)
        samples = sorted(map(tuple, runs.mapInArrow(regular, kind).collect()))
        splitters = [samples[i * len(samples) // segments] for i in range(1, segments)]

    def place(batches):
        for batch in batches:
            own = zip(*(batch.column(k).to_pylist() for k in keys))
            yield batch.append_column("segment", pa.array([bisect_right(splitters, key) for key in own], pa.int64()))

    sent = rows.mapInArrow(
        place, StructType([*rows.schema.fields, StructField("segment", LongType())])) if splitters else rows.withColumn(
        "segment", F.lit(0).cast("long"))
    sent = materialize(sent, "segments") if splitters else sent
    sizes, before = dict(sent.groupBy("segment").count().collect()), {}
    for segment in sorted(sizes):
        before[segment] = sum(sizes[s] for s in before)
    # Segments behind the limit need no order.
    starts = [(s, b) for s, b in before.items() if b < limit]
    starts = rows.sparkSession.createDataFrame(starts, "segment long, before long")
    place_within = F.row_number().over(Window.partitionBy("segment").orderBy(*keys))
    ranked = sent.join(F.broadcast(starts), "segment").withColumn("rank", F.col("before") + place_within)
    return ranked.where(F.col("rank") <= limit).drop("segment", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             buckets: int = BUCKETS, longest: int = LONGEST, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of docs.

    Of the documents with at least min_words words, the given percentage
    (rounded down) with the highest scores is drawn and ranked from 1; equal
    scores go by doc_id. Others have no rank. The noise depends on seed and
    doc_id alone. Null texts have no features and weigh 0. Repeated rows are
    ranked one after the other, a null doc_id counts as the smallest, and other
    columns are ignored. An empty table gives an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                .cast("binary"), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = materialize(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise).withColumn(
        "row", F.monotonically_increasing_id()), "scored")
    long_enough = F.col("n_words") >= min_words
    # Once written, a row's number stays, and tells repeated rows apart.
    ranked = scored.where(long_enough).select(
        "row", (-F.col("score")).alias("down"), F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"))
    limit = percent * ranked.count() // 100
    ranks = rank_by_regular_sampling(ranked, ["down", "id", "row"], limit, segment_rows).select("row", "rank")
    return scored.join(ranks, "row", "left").select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents, the likest to the benchmark's texts."""
    return resample(read_documents(spark, data_dir, "doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
