"""Structured Streaming jobs that keep running totals over arriving rows.

The jobs read a table folder as a file stream, aggregate with Spark's state
store and write each micro-batch's updated rows with `foreachBatch` into a
change log partitioned by batch id. Each write of a batch is a new committed
version of that batch's folder and readers take only the latest committed
version per batch, so a batch replayed after a failure replaces its own
output rather than adding to it (and nothing is deleted); together with the
checkpoint (source offsets and state) this makes a stop-and-restart give the
same final rows as one uninterrupted run. The current totals are the latest
change-log row per key. Every tenth batch also writes them as a whole, so
readers never need more than the ten batches after that.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.labels import PAIR
from ..session import materialize
from ..sources.tables import SCHEMAS
from ..sources.versioned import latest_version, partitions, write_version

#: Batches after which the totals are written as a whole.
MERGE_EVERY = 10


def log_batch(batch: DataFrame, batch_id: int, changelog: str, keys: list[str]) -> None:
    """Adds a batch of updated rows, one a key, to a change log."""
    write_version(batch, f"{changelog}/batch_id={batch_id}")
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        write_version(latest_rows(batch.sparkSession, changelog, keys, "", batch_id), f"{changelog}/totals/batch_id={batch_id}")


def run_to_end(query_builder, checkpoint: str, write: Callable[[DataFrame, int], None]):
    """Start the stream, process everything available, and stop."""
    writer = (query_builder.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write)
              .trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    return query


def latest_rows(spark: SparkSession, changelog: str, keys: list[str], schema: str, until: int | None = None) -> DataFrame:
    """Current totals: for every key, its row from the latest batch (up to `until`)."""
    def committed(folder: str, after: int) -> dict[int, str]:
        ids = [int(b) for b in partitions(spark, folder, "batch_id")]
        paths = {b: latest_version(spark, f"{folder}/batch_id={b}") for b in ids
                 if b > after and (until is None or b <= until)}
        return {b: path for b, path in paths.items() if path}

    whole = sorted(int(b) for b in partitions(spark, f"{changelog}/totals", "batch_id"))
    whole = [b for b in whole if until is None or b < until][-2:]  # the last one may be unfinished
    merged = committed(f"{changelog}/totals", whole[0] - 1) if whole else {}
    merged = {b: path for b, path in merged.items() if until is None or b < until}
    start = max(merged, default=-1)
    parts = {**({start: merged[start]} if merged else {}), **committed(changelog, start)}
    if not parts:
        return spark.createDataFrame([], schema)
    log = reduce(DataFrame.unionByName, [spark.read.parquet(path).withColumn("batch_id", F.lit(b)) for b, path in
                                         parts.items()])
    value_cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _file_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    """A stream over a table's Parquet files, read in file order.

    The table is either a folder `name.parquet` of part files (new files are
    picked up as they land) or a single file `name.parquet` in `data_dir`.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def view_count_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per (customer, product) view totals over a stream of product_views files.

    No watermark: a pair can be viewed again at any time, and late rows must
    still count, so pair state is kept for the life of the query.
    """
    views = _file_stream(spark, data_dir, "product_views", max_files)
    return views.groupBy("customerId", "productId").agg(
        F.count(F.lit(1)).alias("view_count"), F.min("date").alias("first_view"), F.max("date").alias("last_view"))


def daily_purchase_stream(spark: SparkSession, data_dir: str, lateness: str = "3 days",
                          max_files: int | None = None) -> DataFrame:
    """Purchases and revenue per calendar day over a stream of purchase files.

    The watermark keeps a day's state until rows can no longer be `lateness`
    behind the latest time seen, so late rows within that bound still count.
    """
    rows = _file_stream(spark, data_dir, "purchases", max_files).withColumn("_ts", F.col("date").cast("timestamp"))
    return (rows.withWatermark("_ts", lateness)
            .groupBy(F.window("_ts", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchasePrice").alias("_rev"))
            .select(F.to_date(F.col("w.start")).alias("day"), "purchases",
                    F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue")))


VIEW_TOTALS = "customerId long, productId long, view_count long, first_view timestamp_ntz, last_view timestamp_ntz"


def live_view_counts(spark: SparkSession, data_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the view-count stream over product_views and return totals."""
    log = f"{work_dir}/changelog"
    run_to_end(view_count_stream(spark, data_dir, max_files), f"{work_dir}/checkpoint",
               lambda batch, batch_id: log_batch(batch, batch_id, log, PAIR))
    return latest_rows(spark, log, PAIR, VIEW_TOTALS)


def live_daily_purchases(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Run (or resume) the daily purchase stream and return per-day totals."""
    log = f"{work_dir}/changelog"
    run_to_end(daily_purchase_stream(spark, data_dir), f"{work_dir}/checkpoint",
               lambda batch, batch_id: log_batch(batch, batch_id, log, ["day"]))
    return latest_rows(spark, log, ["day"], "day date, purchases long, revenue decimal(22,2)")


def live_scores(spark: SparkSession, data_dir: str, work_dir: str, products: DataFrame,
                score: Callable[[DataFrame], DataFrame], max_files: int | None = None) -> DataFrame:
    """Run (or resume) a stream of views that keeps the score of every viewed pair current.

    A view also counts for the customer's other pairs of the product's type or
    brand, so each batch scores all pairs of the customers in it anew. score
    takes pairs with their three view counts and returns (customerId, productId,
    purchase_probability). Products not in `products` have no type or brand.
    """
    views, scores = f"{work_dir}/views", f"{work_dir}/scores"
    attributes = products.select("productId", "productType", "brand")
    counts = ["productId_viewCount", "productType_viewCount", "brand_viewCount"]

    def update(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, batch_id, views, PAIR)
        seen = latest_rows(batch.sparkSession, views, PAIR, VIEW_TOTALS, batch_id)
        active = batch.sparkSession.read.parquet(latest_version(batch.sparkSession, f"{views}/batch_id={batch_id}"))
        pairs = (seen.join(active.select("customerId").distinct(), "customerId", "left_semi")
                 .select(*PAIR, F.col("view_count").alias(counts[0])).join(attributes, "productId", "left"))
        for level in ("productType", "brand"):
            totals = pairs.where(F.col(level).isNotNull()).groupBy("customerId", level).agg(
                F.sum(counts[0]).alias(f"{level}_viewCount"))
            pairs = pairs.join(totals, ["customerId", level], "left")
        pairs = materialize(pairs.select(*PAIR, *counts).fillna(0, counts), "viewed-pairs")
        log_batch(pairs.join(score(pairs), PAIR), batch_id, scores, PAIR)

    run_to_end(view_count_stream(spark, data_dir, max_files), f"{work_dir}/checkpoint", update)
    return latest_rows(spark, scores, PAIR, "customerId long, productId long, productId_viewCount long, "
                       "productType_viewCount long, brand_viewCount long, purchase_probability double")
