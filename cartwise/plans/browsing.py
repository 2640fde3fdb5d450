"""Jobs on single product views: examples to learn from, how a model ages, and new products to recommend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import companions, evaluation as ev, examples as ex
from ..operators import resample as rs
from ..operators import training as tr
from ..operators.cleaning import clean_products
from ..operators.customers import country_indicators, enrich_customers
from ..operators.products import days_on_site
from ..operators.trees import TreeSettings, fit_trees, score_trees
from ..session import materialize
from ..sources.tables import load_tables


def view_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per product view, holding only what was known at that moment."""
    t = load_tables(spark, data_dir)
    return ex.view_examples(t.product_views, t.purchases, t.products)


VIEW_EXAMPLES_SQL = """
WITH v AS (SELECT customerId, productId, date, productType, brand FROM product_views LEFT JOIN products USING (productId)),
     b AS (SELECT customerId, productId, date, brand FROM purchases LEFT JOIN products USING (productId)),
     e AS (SELECT DISTINCT * FROM v)
SELECT customerId, productId, date,
       (SELECT count(*) FROM v WHERE v.customerId = e.customerId AND v.productId = e.productId AND v.date < e.date)
           AS productId_viewCount,
       (SELECT count(*) FROM v WHERE v.customerId = e.customerId AND v.productType = e.productType AND v.date < e.date)
           AS productType_viewCount,
       (SELECT count(*) FROM v WHERE v.customerId = e.customerId AND v.brand = e.brand AND v.date < e.date)
           AS brand_viewCount,
       (SELECT count(*) FROM b WHERE b.customerId = e.customerId AND b.date < e.date) AS customer_purchases,
       (SELECT count(*) FROM b WHERE b.customerId = e.customerId AND b.productId = e.productId AND b.date < e.date)
           AS pair_purchases,
       (SELECT count(DISTINCT b.customerId) FROM b WHERE b.brand = e.brand AND b.date < date_trunc('day', e.date))
           AS brand_buyers,
       EXISTS (SELECT 1 FROM b WHERE b.customerId = e.customerId AND b.productId = e.productId AND b.date >= e.date)
           AS purchased
FROM e
"""


def recommend_new_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to n products for every buyer that buyers of the same products also bought, new to them."""
    t = load_tables(spark, data_dir)
    return companions.recommend_new(t.purchases, t.product_views, t.products, n)


RECOMMEND_NEW_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customerId, productId FROM purchases),
     buyers AS (SELECT productId, count(*) AS buyers FROM b GROUP BY 1),
     common AS (SELECT x.productId, y.productId AS companion, count(*) AS common
                FROM b x JOIN b y ON x.customerId = y.customerId AND x.productId <> y.productId
                WHERE y.productId IN (SELECT productId FROM products) GROUP BY 1, 2),
     best AS (SELECT c.* FROM common c JOIN buyers ON buyers.productId = companion
              QUALIFY row_number() OVER (PARTITION BY c.productId ORDER BY common DESC, buyers, companion) <= 10),
     found AS (SELECT customerId, companion AS productId, sum(common)::BIGINT AS support
               FROM b JOIN best USING (productId) GROUP BY 1, 2)
SELECT customerId, row_number() OVER (PARTITION BY customerId ORDER BY support DESC, productId)::INT AS rank,
       productId, support
FROM found f
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customerId = f.customerId AND b.productId = f.productId)
  AND NOT EXISTS (SELECT 1 FROM product_views v WHERE v.customerId = f.customerId AND v.productId = f.productId)
QUALIFY rank <= 10
"""


def model_ageing(spark: SparkSession, data_dir: str, trained_until: dt.datetime = dt.datetime(2026, 1, 15),
                 settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Ranking and calibration, day by day, of a model that learned only from events before trained_until.

    One row per day with later examples. map and constant_map are means over
    the customers with a purchased example that day, and null without any.
    """
    t = load_tables(spark, data_dir)
    until = F.lit(trained_until).cast("timestamp_ntz")
    products = clean_products(t.products)
    items = products.select("productId", "price", "onSale").join(days_on_site(products), "productId")
    known = materialize(ex.view_examples(t.product_views.where(F.col("date") < until), t.purchases.where(F.col("date") < until),
                                         t.products), "examples")
    later = ex.view_examples(t.product_views, t.purchases, t.products).where(F.col("date") >= until)

    def with_attributes(examples: DataFrame) -> DataFrame:
        return country_indicators(enrich_customers(examples, t.customers, known).join(items, "productId", "left")).drop("country")

    train = with_attributes(known)
    cols = [c for c in train.columns if c not in (*ex.EXAMPLE_KEYS, "purchased")]
    train = materialize(tr.as_numeric(train, cols), "examples")
    prior = train.agg(F.avg(F.col("purchased").cast("double"))).first()[0]
    trees = materialize(fit_trees(rs.undersample(train, "purchased", ex.EXAMPLE_KEYS, settings.seed), cols, settings), "trees")

    scored = score_trees(trees, tr.as_numeric(with_attributes(later), cols), cols)
    corrected = ev.adjust_prior(F.col("score"), prior, 0.5) if prior else F.lit(0.0)
    scored = materialize(scored.select("customerId", F.to_date("date").alias("day"), F.col("purchased").alias("label"),
                                       corrected.alias("score"), F.lit(0.0).alias("constant")), "scores")
    days = scored.groupBy("day").agg(F.count("*").alias("examples"), F.avg(F.col("label").cast("double")).alias("purchase_rate"),
                                     F.avg("score").alias("mean_score"))
    constant = ev.mean_average_precision(scored, ["day"], "constant").select("day", F.col("map").alias("constant_map"))
    return (days.join(ev.mean_average_precision(scored, ["day"]), "day", "left").join(constant, "day", "left")
            .select("day", "examples", "purchase_rate", "mean_score",
                    F.coalesce("customers", F.lit(0)).cast("long").alias("buyers"), "map", "constant_map"))
