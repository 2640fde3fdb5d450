"""Cleaning of the customer, catalogue and purchase tables, and the narrowest lossless type of numeric columns.

Money becomes whole pence by exact decimal arithmetic (19.99 gives 1999).
Missing listing dates take the brand's mean date, else the overall mean after
the brand fill; every listing date is then rounded to the second, halves to
even. Timestamps are averaged as exact decimals of epoch microseconds, since a
sum of microseconds overflows a long and loses digits as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_COUNTRY = "Unknown"
NO_DISCOUNT = "No Discount"


def to_pence(col: Column) -> Column:
    """Pounds (decimal) to whole pence, exactly."""
    return (col.cast(T.DecimalType(14, 2)) * F.lit(100)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Naive timestamp to exact epoch microseconds (session zone is UTC)."""
    return F.unix_micros(ts.cast("timestamp")).cast(T.DecimalType(38, 0))


def micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_micros(micros.cast("long")).cast("timestamp_ntz")


def round_to_second(micros: Column) -> Column:
    """Round epoch microseconds to whole seconds, halves to even."""
    return F.bround(micros / F.lit(1_000_000), 0) * F.lit(1_000_000)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Missing country becomes 'Unknown'; values are otherwise kept as stored."""
    return customers.select(
        "customerId", "isFemale",
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        "yearOfBirth", "isPremier")


def impute_listing_dates(products: DataFrame) -> DataFrame:
    """Fill missing dateOnSite from the brand mean, then the overall mean.

    Both means are small aggregates (one row per brand, one row overall); the
    catalogue is a dimension table, so this is a cheap side job.
    """
    micros = epoch_micros(F.col("dateOnSite"))
    with_m = products.withColumn("_m", micros)
    brand_mean = (with_m.filter(F.col("_m").isNotNull()).groupBy("brand")
                  .agg(F.avg("_m").alias("_brand_m")))
    filled = (with_m.join(brand_mean, "brand", "left")
              .withColumn("_f", F.coalesce(F.col("_m"), F.col("_brand_m"))))
    # The overall mean is one scalar: computed once and inlined as a literal.
    overall = filled.agg(F.avg("_f")).first()[0]
    final = F.col("_f") if overall is None else F.coalesce(F.col("_f"), F.lit(overall))
    rounded = micros_to_ntz(round_to_second(final))
    return filled.select(*[rounded.alias(c) if c == "dateOnSite" else F.col(c)
                           for c in products.columns])


def clean_products(products: DataFrame) -> DataFrame:
    """Price to whole pence and listing dates imputed and rounded to seconds."""
    dated = impute_listing_dates(products)
    return dated.select("productId", "brand", "productType", to_pence(F.col("price")).alias("price"),
                        "onSale", "dateOnSite")


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Price paid to whole pence; missing discount type to 'No Discount'.

    Every row is kept, exact repeats and unknown customers or products too.
    """
    return purchases.select(
        "customerId", "productId", "date",
        to_pence(F.col("purchasePrice")).alias("purchasePrice"),
        F.coalesce(F.col("discountType"), F.lit(NO_DISCOUNT)).alias("discountType"))


_INT_RANGES = [("TINYINT", -128, 127), ("SMALLINT", -32768, 32767),
               ("INT", -2147483648, 2147483647),
               ("BIGINT", -9223372036854775808, 9223372036854775807)]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def narrowest_types(df: DataFrame, table_name: str) -> DataFrame:
    """Narrowest lossless type of every numeric column, from one aggregate.

    One pass computes min, max, wholeness and 0/1-ness of all columns; the type
    rule then runs on that single row.
    """
    cols = [f for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    spark = df.sparkSession
    schema = "table_name string, column_name string, min_value double, max_value double, narrow_type string"
    if not cols:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, f in enumerate(cols):
        c = F.col(f"`{f.name}`")
        aggs += [F.min(c).cast("double").alias(f"mn{i}"), F.max(c).cast("double").alias(f"mx{i}"),
                 F.coalesce(F.bool_and(c == F.floor(c)), F.lit(True)).alias(f"wh{i}"),
                 F.coalesce(F.bool_and(c.isin(0, 1)), F.lit(True)).alias(f"bo{i}"),
                 F.min(F.floor(c)).cast("decimal(38,0)").alias(f"fmn{i}"),
                 F.max(F.floor(c)).cast("decimal(38,0)").alias(f"fmx{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(cols):
        own = F.lit(f.dataType.simpleString().upper())
        lo, hi = F.col(f"fmn{i}"), F.col(f"fmx{i}")
        int_type = F.lit("BIGINT")
        for name, a, b in reversed(_INT_RANGES):
            int_type = F.when((lo >= F.lit(a)) & (hi <= F.lit(b)), F.lit(name)).otherwise(int_type)
        narrow = (F.when(F.col(f"mn{i}").isNull(), own)
                  .when(F.col(f"bo{i}"), F.lit("BOOLEAN"))
                  .when(F.col(f"wh{i}"), int_type)
                  .otherwise(own))
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                             F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"),
                             narrow.alias("narrow_type")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
