"""Streaming jobs over the views and purchases tables, resumable from a checkpoint.

State, progress and the change log live in a stable folder per data folder
under the session's checkpoint root, so calling a job again resumes it: rows
already consumed are not read or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.labels import PAIR
from ..operators.popularity import refresh_popularity
from ..operators.trees import TreeSettings
from ..session import data_tag, stream_dir
from ..sources.tables import load_tables
from ..streaming import live
from .modelling import final_model


def live_view_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """View count, first and last view per pair, maintained from a view stream."""
    return live.live_view_counts(spark, data_dir, work_dir or stream_dir(spark, data_dir, "product_views", "view-counts"))


LIVE_VIEW_COUNTS_SQL = """
SELECT customerId, productId, count(*)::BIGINT AS view_count, min(date) AS first_view, max(date) AS last_view
FROM product_views GROUP BY 1, 2
"""


def live_daily_purchases(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Purchases and revenue per day, maintained from a purchase stream."""
    return live.live_daily_purchases(spark, data_dir, work_dir or stream_dir(spark, data_dir, "purchases", "daily-purchases"))


LIVE_DAILY_PURCHASES_SQL = """
SELECT date::DATE AS day, count(*)::BIGINT AS purchases,
       coalesce(sum(purchasePrice), 0)::DECIMAL(22,2) AS revenue
FROM purchases GROUP BY 1
"""


def live_purchase_scores(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings(),
                         work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """View counts and purchase probability of every viewed pair, kept current from a view stream.

    All but the view counts comes from the saved model and its saved feature tables.
    """
    model = final_model(spark, data_dir, settings)
    # Scores of another model must not be mixed with these.
    work = work_dir or stream_dir(spark, data_dir, "product_views", f"scores-{settings.tag()}-{data_tag(spark, data_dir)}")
    return live.live_scores(spark, data_dir, work, load_tables(spark, data_dir).products,
                            lambda pairs: model.purchase_probability(model.feature_rows(pairs, views=False)), max_files)


def daily_feature_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          days_at_once: int = 31) -> DataFrame:
    """The popularity of products, types and brands as it stood on each day."""
    t = load_tables(spark, data_dir)
    return refresh_popularity(t.purchases, t.products, t.customers.count(),
                              work_dir or stream_dir(spark, data_dir, "purchases", "popularity"), days_at_once)


DAILY_FEATURE_REFRESH_SQL = """
WITH b AS (SELECT p.date::DATE AS day, p.customerId, p.productId, c.productType, c.brand
           FROM purchases p LEFT JOIN products c USING (productId)),
long AS (SELECT day, 'productId' AS level, productId::VARCHAR AS value, customerId FROM b
         UNION ALL SELECT day, 'productType', productType, customerId FROM b
         UNION ALL SELECT day, 'brand', brand, customerId FROM b),
firsts AS (SELECT level, value, customerId, min(day) AS day FROM long WHERE value IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT day, level, value FROM long WHERE value IS NOT NULL),
news AS (SELECT level, value, day, count(*) AS n FROM firsts GROUP BY ALL),
totals AS (SELECT d.day, d.level, d.value,
                  sum(coalesce(n, 0)) OVER (PARTITION BY d.level, d.value ORDER BY d.day) AS buyers
           FROM days d LEFT JOIN news f ON f.day = d.day AND f.level = d.level AND f.value = d.value)
SELECT day AS as_of, level, value, buyers::BIGINT AS buyers,
       log10((buyers + 1) / (SELECT count(*) FROM customers)) AS log_rate FROM totals
"""
