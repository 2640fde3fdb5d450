"""Cleaning and staging jobs, and the per-product attributes derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as cl
from ..operators.products import days_on_site as _days_on_site, relative_price as _relative_price
from ..operators.labels import DEFAULT_AS_OF
from ..sources.staging import stage_tables as _stage_tables
from ..sources.tables import TABLE_NAMES, load_tables


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with missing country set to 'Unknown'."""
    return cl.clean_customers(load_tables(spark, data_dir).customers)


CLEAN_CUSTOMERS_SQL = """
SELECT customerId, isFemale, coalesce(country, 'Unknown') AS country, yearOfBirth, isPremier
FROM customers
"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with whole-pence prices and imputed, second-rounded listing dates."""
    return cl.clean_products(load_tables(spark, data_dir).products)


# Listing dates are averaged as epoch microseconds: brand mean first, then the
# overall mean after the brand fill, then rounded to seconds (halves to even).
CLEAN_PRODUCTS_SQL = """
WITH p AS (SELECT *, epoch_us(dateOnSite)::HUGEINT AS m FROM products),
bm AS (SELECT brand, avg(m) AS bm FROM p WHERE m IS NOT NULL GROUP BY brand),
f AS (SELECT p.*, coalesce(p.m, bm.bm) AS f FROM p LEFT JOIN bm ON p.brand = bm.brand),
om AS (SELECT avg(f) AS om FROM f)
SELECT productId, brand, productType, (price * 100)::BIGINT AS price, onSale,
       make_timestamp((round_even(coalesce(f, om) / 1e6, 0) * 1000000)::BIGINT) AS dateOnSite
FROM f, om
"""


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with whole-pence prices and 'No Discount' for a missing code."""
    return cl.clean_purchases(load_tables(spark, data_dir).purchases)


CLEAN_PURCHASES_SQL = """
SELECT customerId, productId, date, (purchasePrice * 100)::BIGINT AS purchasePrice,
       coalesce(discountType, 'No Discount') AS discountType
FROM purchases
"""


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest lossless type of every numeric column of the six tables."""
    t = load_tables(spark, data_dir)
    out = None
    for name in TABLE_NAMES:
        part = cl.narrowest_types(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def days_on_site(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days from the cleaned listing date to the as-of date, floored (negative)."""
    return _days_on_site(cl.clean_products(load_tables(spark, data_dir).products), as_of)


DAYS_ON_SITE_SQL = """
WITH p AS (SELECT *, epoch_us(dateOnSite)::HUGEINT AS m FROM products),
bm AS (SELECT brand, avg(m) AS bm FROM p WHERE m IS NOT NULL GROUP BY brand),
f AS (SELECT p.*, coalesce(p.m, bm.bm) AS f FROM p LEFT JOIN bm ON p.brand = bm.brand),
om AS (SELECT avg(f) AS om FROM f),
c AS (SELECT productId, round_even(coalesce(f, om) / 1e6, 0) * 1000000 AS m FROM f, om)
SELECT productId, floor((m - epoch_us(TIMESTAMP '2026-02-01 00:00:00')) / 86400000000.0)::INT AS daysOnSite
FROM c
"""


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price z-score of every product within its type and within its brand."""
    return _relative_price(load_tables(spark, data_dir).products)


RELATIVE_PRICE_SQL = """
WITH t AS (SELECT productType, avg(price::DOUBLE) AS m, stddev_samp(price::DOUBLE) AS s FROM products GROUP BY 1),
b AS (SELECT brand, avg(price::DOUBLE) AS m, stddev_samp(price::DOUBLE) AS s FROM products GROUP BY 1)
SELECT p.productId,
       CASE WHEN t.s > 0 THEN (p.price::DOUBLE - t.m) / t.s END AS productId_priceToType,
       CASE WHEN b.s > 0 THEN (p.price::DOUBLE - b.m) / b.s END AS productId_priceToBrand
FROM products p LEFT JOIN t ON p.productType = t.productType LEFT JOIN b ON p.brand = b.brand
"""


def stage_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and write the six staged tables; returns rows written per table."""
    return _stage_tables(spark, data_dir, out_dir)


STAGE_TABLES_SQL = """
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'product_views', count(*) FROM product_views
UNION ALL SELECT 'labels_training', count(*) FROM labels_training
UNION ALL SELECT 'labels_predict', count(*) FROM labels_predict
"""
