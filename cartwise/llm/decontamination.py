"""Finding benchmark passages in training documents.

Benchmark items become windows of consecutive normalised words. Every window of
every document is looked up among them by hash and then compared word by word.
Documents are never shuffled for that while the windows are few enough to be
sent to every executor; beyond that size the same join runs as a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.tables import lower_ascii, read_documents
from cartwise.session import materialize

WINDOW = 10
#: Windows of about 100 bytes that may be broadcast.
MAX_BROADCAST_WINDOWS = 500_000

#: Runs of ASCII characters other than letters and digits part the words.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words():
    return F.array_remove(F.split(lower_ascii(F.coalesce("text", F.lit(""))), BREAKS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(gram, size, items): distinct windows of the items and the items that hold them.

    An item with fewer words than a window is one window; one without any has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words().alias("words")).where(
        F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    grams = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).withColumn("size", F.size("gram"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, n_hit, items) for documents that hold a window of an item.

    text_key is a hash of the text; n_hit counts the words inside any such
    window; items are sorted as strings. Repeated rows give one row.
    """
    grams = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    found = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}
    grams = grams.select(F.xxhash64(*(F.get("gram", F.lit(k)) for k in range(window))).alias("gram_hash"), "gram",
                         "size", "items")
    few = sum(found.values()) <= MAX_BROADCAST_WINDOWS
    if few:
        grams = F.broadcast(grams)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words().alias("words"))
    places = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    # Short items need windows of their length as well. At the end of a text the missing words don't count.
    hashes = [F.xxhash64(*(F.get("words", F.col("at") + k) for k in range(size))) for size in sorted(found)]
    if len(hashes) == 1:
        places = places.withColumn("hash", hashes[0])
    else:
        places = places.withColumn("hash", F.explode(F.array_distinct(F.array(*hashes)) if hashes
                                                     else F.array().cast("array<long>")))
    start = F.col("at") + 1
    if not few:  # a shuffled row carries the words of its own window, not those of the whole text
        places, start = places.withColumn("words", F.slice("words", start, window)), F.lit(1)
    same = (F.col("hash") == F.col("gram_hash")) & (F.slice("words", start, F.col("size")) == F.col("gram"))
    hits = places.join(grams, same).select("doc_id", "text_key", "at", "size", "items")
    spans = F.array_sort(F.collect_set(F.struct("at", "size")))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["at"] + span["size"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["at"] + span["size"] - F.greatest(span["at"], seen["end"]))).alias("n")))
    return hits.groupBy("doc_id", "text_key").agg(
        covered["n"].alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _join(docs: DataFrame, hits: DataFrame, how: str) -> DataFrame:
    keys = hits.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key")), how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs without those that hold a window of a benchmark item."""
    return _join(docs, benchmark_hits(docs, benchmark, window).select("doc_id", "text_key"), "left_anti")


def report_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of docs (doc_id, text) its words, words hit and the items found.

    A null or empty text has no words. Items without an id hit words but aren't
    listed. Other columns are ignored.
    """
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(F.array_remove(
        F.split(F.coalesce("text", F.lit("")), BREAKS), "")).cast("long").alias("n_words"))
    hits = benchmark_hits(docs, benchmark, window).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")),
                        "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table, in windows of 10 words."""
    return report_contamination(read_documents(spark, data_dir, "doc_id", "text"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
