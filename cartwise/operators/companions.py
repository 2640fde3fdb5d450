"""Products that the same customers buy, and what to recommend from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .labels import PAIR


def companions(bought: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """(productId, companion, common): the n products of the catalogue that share the most buyers with each product.

    `bought` holds distinct (customerId, productId). Ties go to the companion
    with fewer buyers, then to the smaller id. Every two products of a customer
    are paired once, and the counts are then read in both directions. The work
    grows with the square of the different products that one customer bought.
    """
    other = bought.select("customerId", F.col("productId").alias("companion"))
    once = (bought.join(other, "customerId").where("productId < companion").groupBy("productId", "companion")
            .agg(F.count("*").alias("common")))
    both = once.select(F.explode(F.array(
        F.struct("productId", "companion", "common"),
        F.struct(F.col("companion").alias("productId"), F.col("productId").alias("companion"), "common"))).alias("p")).select("p.*")
    known = (bought.join(products, "productId", "left_semi").groupBy(F.col("productId").alias("companion"))
             .agg(F.count("*").alias("buyers")))
    best = Window.partitionBy("productId").orderBy(F.desc("common"), "buyers", "companion")
    return (both.join(known, "companion").withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
            .select("productId", "companion", "common"))


def recommend_new(purchases: DataFrame, views: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Each buyer's n best supported companions of what they bought, without products they have bought or viewed.

    `support` adds up the common buyers over the customer's products that have
    the companion.
    """
    bought = materialize(purchases.select(*PAIR).distinct(), "bought")
    found = (bought.join(companions(bought, products, n), "productId")
             .groupBy("customerId", F.col("companion").alias("productId")).agg(F.sum("common").alias("support")))
    fresh = found.join(bought, PAIR, "left_anti").join(views, PAIR, "left_anti")
    best = Window.partitionBy("customerId").orderBy(F.desc("support"), "productId")
    return (fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("customerId", "rank", "productId", "support"))
