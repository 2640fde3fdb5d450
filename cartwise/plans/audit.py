"""Data audits: referential integrity, label splits, leakage and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scan import global_positions
from ..operators.labels import DEFAULT_CUTOFF, PAIR, pair_view_counts, target_window
from ..sources.tables import VIEW_COUNTERS, load_tables

# The ten integrity checks: (from_table, to_table, key_column).
ORPHAN_CHECKS = [
    ("product_views", "products", "productId"),
    ("products", "product_views", "productId"),
    ("product_views", "customers", "customerId"),
    ("customers", "product_views", "customerId"),
    ("labels_training", "product_views", "productId"),
    ("labels_training", "product_views", "customerId"),
    ("labels_training", "purchases", "customerId"),
    ("labels_training", "purchases", "productId"),
    ("labels_predict", "customers", "customerId"),
    ("purchases", "products", "productId"),
]


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of one table missing from another, for ten table pairs."""
    t = load_tables(spark, data_dir)
    parts = []
    for src, dst, key in ORPHAN_CHECKS:
        keys = getattr(t, src).select(key).distinct()
        missing = keys.join(getattr(t, dst).select(key), key, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("orphans")).select(
            F.lit(src).alias("from_table"), F.lit(dst).alias("to_table"), F.lit(key).alias("key_column"),
            "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS from_table, '{d}' AS to_table, '{k}' AS key_column, "
    f"count(*)::BIGINT AS orphans FROM (SELECT DISTINCT {k} FROM {s}) a "
    f"WHERE NOT EXISTS (SELECT 1 FROM {d} b WHERE b.{k} = a.{k})"
    for s, d, k in ORPHAN_CHECKS)


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and products in both label sets; training share of customers."""
    t = load_tables(spark, data_dir)

    def flagged(key):
        a = t.labels_training.select(key).distinct().withColumn("_t", F.lit(1))
        b = t.labels_predict.select(key).distinct().withColumn("_p", F.lit(1))
        return a.join(b, key, "full_outer")

    cust = flagged("customerId").agg(
        F.count_if(F.col("_t").isNotNull() & F.col("_p").isNotNull()).alias("shared"),
        F.try_divide(F.count_if(F.col("_t").isNotNull()).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("share")).first()
    prod = flagged("productId").agg(
        F.count_if(F.col("_t").isNotNull() & F.col("_p").isNotNull()).alias("shared")).first()
    return spark.createDataFrame([(cust["shared"], prod["shared"], cust["share"])],
                                 "shared_customers long, shared_products long, train_customer_share double")


SPLIT_OVERLAP_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT customerId FROM labels_training
        INTERSECT SELECT DISTINCT customerId FROM labels_predict))::BIGINT AS shared_customers,
       (SELECT count(*) FROM (SELECT DISTINCT productId FROM labels_training
        INTERSECT SELECT DISTINCT productId FROM labels_predict))::BIGINT AS shared_products,
       (SELECT count(DISTINCT customerId) FROM labels_training)::DOUBLE /
       (SELECT count(*) FROM (SELECT customerId FROM labels_training UNION SELECT customerId FROM labels_predict))
         AS train_customer_share
"""


def leakage_audit(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Prediction pairs whose outcome is already in the purchase log."""
    t = load_tables(spark, data_dir)
    seen = (target_window(t.purchases, cutoff).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("purchases"), F.min("date").alias("first_purchase")))
    return t.labels_predict.select(*PAIR).join(seen, PAIR, "inner")


LEAKAGE_AUDIT_SQL = """
SELECT l.customerId, l.productId, count(*)::BIGINT AS purchases, min(p.date) AS first_purchase
FROM labels_predict l JOIN purchases p USING (customerId, productId)
WHERE p.date >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1, 2
"""


def undated_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and first view of every product without a listing date."""
    t = load_tables(spark, data_dir)
    undated = t.products.filter(F.col("dateOnSite").isNull()).select("productId")
    buys = (t.purchases.join(undated, "productId", "left_semi").groupBy("productId")
            .agg(F.count(F.lit(1)).alias("purchases"), F.min("date").alias("first_purchase")))
    views = (t.product_views.join(undated, "productId", "left_semi").groupBy("productId")
             .agg(F.min("date").alias("first_view")))
    return (undated.join(buys, "productId", "left").join(views, "productId", "left")
            .select("productId", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
                    "first_purchase", "first_view"))


UNDATED_PRODUCT_ACTIVITY_SQL = """
SELECT p.productId,
       (SELECT count(*) FROM purchases u WHERE u.productId = p.productId)::BIGINT AS purchases,
       (SELECT min(date) FROM purchases u WHERE u.productId = p.productId) AS first_purchase,
       (SELECT min(date) FROM product_views v WHERE v.productId = p.productId) AS first_view
FROM products p WHERE p.dateOnSite IS NULL
"""

JOIN_COVERAGE_COLUMNS = ["customerId", "productId", "purchased", "date", *VIEW_COUNTERS]


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of labels_training left-joined to product_views.

    The join is not materialised: views are reduced to per-pair row and null
    counts, and every label row contributes max(1, matches) result rows.
    """
    t = load_tables(spark, data_dir)
    view_cols = ["date", *VIEW_COUNTERS]
    per_pair = t.product_views.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in view_cols])
    joined = t.labels_training.join(per_pair, PAIR, "left")
    mult = F.coalesce(F.col("_n"), F.lit(1))
    aggs = [F.sum(mult).alias("rows")]
    for c in ["customerId", "productId", "purchased"]:
        aggs.append(F.sum(F.when(F.col(c).isNull(), mult).otherwise(F.lit(0))).alias(f"n_{c}"))
    for c in view_cols:
        aggs.append(F.sum(F.when(F.col("_n").isNull(), F.lit(1)).otherwise(F.col(f"_null_{c}"))).alias(f"n_{c}"))
    stats = joined.agg(*aggs)
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("long").alias("null_count"),
                 rows.alias("rows")) for c in JOIN_COVERAGE_COLUMNS])).alias("r")).select("r.*")


JOIN_COVERAGE_SQL = """
WITH j AS (SELECT l.customerId, l.productId, l.purchased, v.date, v.viewOnly, v.imageZoom, v.changeThumbnail,
                  v.viewCatwalk, v.view360, v.sizeGuide
           FROM labels_training l LEFT JOIN product_views v USING (customerId, productId))
SELECT c AS column_name, n::BIGINT AS null_count, (SELECT count(*) FROM j)::BIGINT AS rows FROM (
  SELECT 'customerId' AS c, count_if(customerId IS NULL) AS n FROM j
  UNION ALL SELECT 'productId', count_if(productId IS NULL) FROM j
  UNION ALL SELECT 'purchased', count_if(purchased IS NULL) FROM j
  UNION ALL SELECT 'date', count_if(date IS NULL) FROM j
  UNION ALL SELECT 'viewOnly', count_if(viewOnly IS NULL) FROM j
  UNION ALL SELECT 'imageZoom', count_if(imageZoom IS NULL) FROM j
  UNION ALL SELECT 'changeThumbnail', count_if(changeThumbnail IS NULL) FROM j
  UNION ALL SELECT 'viewCatwalk', count_if(viewCatwalk IS NULL) FROM j
  UNION ALL SELECT 'view360', count_if(view360 IS NULL) FROM j
  UNION ALL SELECT 'sizeGuide', count_if(sizeGuide IS NULL) FROM j)
"""


def denormalise_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of training labels after successive left joins.

    Computed from match multiplicities (a left join yields max(1, matches)
    rows per input row) instead of materialising the fanned-out joins.
    """
    t = load_tables(spark, data_dir)
    cm = t.customers.groupBy("customerId").agg(F.count(F.lit(1)).alias("_c"))
    pm = t.products.groupBy("productId").agg(F.count(F.lit(1)).alias("_p"))
    um = t.purchases.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_u"))
    j = (t.labels_training.select(*PAIR).join(cm, "customerId", "left").join(pm, "productId", "left")
         .join(um, PAIR, "left"))
    c = F.coalesce("_c", F.lit(1)).cast("long")
    p = F.coalesce("_p", F.lit(1)).cast("long")
    u = F.coalesce("_u", F.lit(1)).cast("long")
    s = j.agg(F.count(F.lit(1)).alias("s0"), F.sum(c).alias("s1"), F.sum(c * p).alias("s2"),
              F.sum(c * p * u).alias("s3"))
    names = ["labels", "customers", "products", "purchases"]
    return s.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("step_name"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("long").alias("rows"))
        for i, n in enumerate(names)])).alias("r")).select("r.*")


DENORMALISE_FANOUT_SQL = """
WITH s1 AS (SELECT l.customerId, l.productId FROM labels_training l LEFT JOIN customers c USING (customerId)),
s2 AS (SELECT s1.* FROM s1 LEFT JOIN products p USING (productId)),
s3 AS (SELECT s2.* FROM s2 LEFT JOIN purchases u USING (customerId, productId))
SELECT 0 AS step, 'labels' AS step_name, (SELECT count(*) FROM labels_training)::BIGINT AS rows
UNION ALL SELECT 1, 'customers', (SELECT count(*) FROM s1)
UNION ALL SELECT 2, 'products', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'purchases', (SELECT count(*) FROM s3)
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct customers and distinct products of views and label tables."""
    t = load_tables(spark, data_dir)
    parts = [getattr(t, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                               F.count_distinct("customerId").alias("customers"),
                               F.count_distinct("productId").alias("products"))
             for n in ("product_views", "labels_training", "labels_predict")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT customerId)::BIGINT AS customers, "
    f"count(DISTINCT productId)::BIGINT AS products FROM {n}"
    for n in ("product_views", "labels_training", "labels_predict"))


def default_timeline_pair(spark: SparkSession, data_dir: str) -> tuple[int, int] | None:
    """The purchased training pair with most views (ties: smaller ids)."""
    t = load_tables(spark, data_dir)
    counts = pair_view_counts(t.product_views)
    best = (t.labels_training.filter(F.col("purchased")).select(*PAIR).join(counts, PAIR, "left")
            .select(*PAIR, F.coalesce("views", F.lit(0)).alias("views"))
            .orderBy(F.col("views").desc(), "customerId", "productId").limit(1).collect())
    return (best[0]["customerId"], best[0]["productId"]) if best else None


def pair_timeline(spark: SparkSession, data_dir: str, customer_id: int | None = None,
                  product_id: int | None = None) -> DataFrame:
    """One pair's views and purchases in time order (views first at equal times)."""
    t = load_tables(spark, data_dir)
    if customer_id is None or product_id is None:
        pair = default_timeline_pair(spark, data_dir)
        if pair is None:
            return spark.createDataFrame([], "seq long, event string, date timestamp_ntz")
        customer_id, product_id = pair

    def rows(df, event, order):
        return (df.filter((F.col("customerId") == F.lit(customer_id)) & (F.col("productId") == F.lit(product_id)))
                .select(F.lit(event).alias("event"), "date", F.lit(order).alias("_o"),
                        F.monotonically_increasing_id().alias("_tie")))

    events = rows(t.product_views, "view", 0).unionByName(rows(t.purchases, "purchase", 1))
    return (global_positions(events, ["date", "_o", "_tie"], name="seq")
            .select(F.col("seq").cast("long").alias("seq"), "event", "date"))


PAIR_TIMELINE_SQL = """
WITH pv AS (SELECT customerId, productId, count(*) AS v FROM product_views GROUP BY 1, 2),
best AS (SELECT l.customerId, l.productId FROM labels_training l LEFT JOIN pv USING (customerId, productId)
         WHERE l.purchased ORDER BY coalesce(pv.v, 0) DESC, l.customerId, l.productId LIMIT 1),
ev AS (SELECT 'view' AS event, v.date, 0 AS o FROM product_views v JOIN best USING (customerId, productId)
       UNION ALL SELECT 'purchase', p.date, 1 FROM purchases p JOIN best USING (customerId, productId))
SELECT row_number() OVER (ORDER BY date, o)::BIGINT AS seq, event, date FROM ev
"""
