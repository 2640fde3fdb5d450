"""Item popularity brought forward day by day.

The store keeps, for every step applied, who bought a product, type or brand for
the first time, and the features of each day. The features are written last, so a
step counts only when it is whole, and a stopped run goes on after the last
whole one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.versioned import committed_versions, new_version_path
from .features import _levels_long, _with_product_attrs

FEATURES = "as_of date, level string, value string, buyers long, log_rate double"
BUYERS = "level string, value string, customerId long"


def refresh_popularity(purchases: DataFrame, products: DataFrame, n_customers: int, store: str,
                       days_at_once: int = 1) -> DataFrame:
    """FEATURES of every day with purchases, after applying the days that the store doesn't hold yet.

    `buyers` are the distinct customers who bought the value on or before the day;
    each value bought on a day has a row for it. Days are applied in order, each
    once, so a day should be complete before it is applied. A backlog is worked
    off in steps of `days_at_once` days, which gives the same rows as single days.
    """
    spark = purchases.sparkSession

    def stored(name: str, schema: str) -> DataFrame:
        steps = committed_versions(spark, store, marker="features/_SUCCESS")
        return spark.read.schema(schema).parquet(*(f"{s}/{name}" for s in steps)) if steps else spark.createDataFrame([], schema)

    day = F.to_date("date")
    first, last = purchases.agg(F.min(day), F.max(day)).first()
    applied = stored("features", FEATURES).agg(F.max("as_of")).first()[0]
    start = applied + dt.timedelta(days=1) if applied else first
    while first and start <= last:
        end = start + dt.timedelta(days=days_at_once)
        within = purchases.where((F.col("date") >= F.lit(start).cast("timestamp_ntz"))
                                 & (F.col("date") < F.lit(end).cast("timestamp_ntz"))).withColumn("as_of", day)
        start = end
        if within.isEmpty():
            continue
        bought = _levels_long(_with_product_attrs(within, products), "customerId", "as_of").distinct()
        known, keys, path = stored("buyers", BUYERS), ["level", "value"], new_version_path(store)
        (bought.groupBy(*keys, "customerId").agg(F.min("as_of").alias("as_of")).join(known, [*keys, "customerId"], "left_anti")
         .write.parquet(f"{path}/buyers"))
        new = spark.read.parquet(f"{path}/buyers").groupBy(*keys, "as_of").agg(F.count("*").alias("new"))
        before = known.groupBy(*keys).agg(F.count("*").alias("before"))
        buyers = F.coalesce("before", F.lit(0)) + F.sum(F.coalesce("new", F.lit(0))).over(
            Window.partitionBy(*keys).orderBy("as_of"))
        days = bought.select(*keys, "as_of").distinct().join(new, [*keys, "as_of"], "left").join(before, keys, "left")
        days.select("as_of", *keys, buyers.alias("buyers")).withColumn(
            "log_rate", F.log10((F.col("buyers") + 1) / F.lit(float(max(n_customers, 1))))).write.parquet(f"{path}/features")
    return stored("features", FEATURES)
