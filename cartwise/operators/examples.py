"""One learning example per product view, as things stood at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .labels import PAIR

EXAMPLE_KEYS = [*PAIR, "date"]
EXAMPLE_COUNTS = ["productId_viewCount", "productType_viewCount", "brand_viewCount", "customer_purchases", "pair_purchases",
                  "brand_buyers"]


def brand_buyers_by_day(views: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct customers who had bought a brand before a day, for each (brand, day) with a view.

    A customer counts from the day after their first purchase of the brand, so
    one running total per brand over its days replaces a count of distinct
    customers for each day.
    """
    brands = products.select("productId", "brand")
    newcomers = (purchases.join(brands, "productId").groupBy("brand", "customerId")
                 .agg(F.to_date(F.min("date")).alias("day")).groupBy("brand", "day").agg(F.count("*").alias("new")))
    viewed = (views.select("productId", F.to_date("date").alias("day")).distinct().join(brands, "productId")
              .select("brand", "day", F.lit(0).cast("long").alias("new")).distinct())
    days = newcomers.union(viewed).groupBy("brand", "day").agg(F.sum("new").alias("new"))
    earlier = Window.partitionBy("brand").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("brand", "day", F.sum("new").over(earlier).alias("brand_buyers"))


def view_examples(views: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct (customerId, productId, date) of views.

    The counts hold only events strictly before date: the customer's views of
    the product, its type and its brand, their purchases in all and of the
    product, and the brand's distinct buyers up to the day before. `purchased`
    tells whether the customer bought the product at or after date. Counts that
    need a product's type or brand are 0 for products not in `products`.

    Views and purchases become one timeline, which is shuffled once by customer:
    every window below groups by customer first.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    timeline = (views.select(*EXAMPLE_KEYS, one.alias("views"), none.alias("bought"))
                .union(purchases.select(*EXAMPLE_KEYS, none, one))
                .groupBy(*EXAMPLE_KEYS).agg(F.sum("views").alias("views"), F.sum("bought").alias("bought"))
                .join(products.select("productId", "productType", "brand"), "productId", "left")
                .withColumn("at", F.unix_micros(F.col("date").cast("timestamp"))).repartition("customerId"))

    def before(count: str, *keys: str):
        earlier = Window.partitionBy("customerId", *keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
        total = F.coalesce(F.sum(count).over(earlier), none)
        return F.when(F.col(keys[0]).isNotNull(), total).otherwise(none) if keys else total

    last_bought = F.max(F.when(F.col("bought") > 0, F.col("at"))).over(Window.partitionBy(*PAIR))
    examples = timeline.select(
        *EXAMPLE_KEYS, "views", "brand", before("views", "productId").alias("productId_viewCount"),
        before("views", "productType").alias("productType_viewCount"), before("views", "brand").alias("brand_viewCount"),
        before("bought").alias("customer_purchases"), before("bought", "productId").alias("pair_purchases"),
        F.coalesce(last_bought >= F.col("at"), F.lit(False)).alias("purchased")).where("views > 0")
    return (examples.withColumn("day", F.to_date("date"))
            .join(brand_buyers_by_day(views, purchases, products), ["brand", "day"], "left")
            .fillna(0, ["brand_buyers"]).select(*EXAMPLE_KEYS, *EXAMPLE_COUNTS, "purchased"))
