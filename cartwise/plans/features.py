"""Feature jobs: each lookup on its own, and the full feature table.

History is purchases before the cutoff (2026-01-01 by default); the January
rows hold the outcomes of the labelled pairs and never reach a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as fe
from ..operators import products as pr
from ..operators.cleaning import clean_products, clean_purchases
from ..operators.customers import enrich_customers as _enrich, median_birth_year as _median
from ..operators.drift import feature_drift as _drift
from ..operators.labels import DEFAULT_CUTOFF, derive_labels as _derive, history, view_count_scores
from ..session import scratch_path
from ..sources.export import read_predictions, write_predictions
from ..sources.tables import load_tables


def median_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median birth year of the distinct training customers."""
    t = load_tables(spark, data_dir)
    return _median(t.customers, t.labels_training)


MEDIAN_BIRTH_YEAR_SQL = """
WITH c AS (SELECT yearOfBirth FROM customers
           WHERE customerId IN (SELECT customerId FROM labels_training) AND yearOfBirth IS NOT NULL)
SELECT count(*)::BIGINT AS customers, floor(median(yearOfBirth))::INT AS median_year FROM c
"""


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled customer attributes for every training and prediction pair."""
    t = load_tables(spark, data_dir)
    pairs = (t.labels_training.select(F.lit("train").alias("split"), "customerId", "productId")
             .unionByName(t.labels_predict.select(F.lit("predict").alias("split"), "customerId", "productId")))
    return _enrich(pairs, t.customers, t.labels_training)


ENRICH_CUSTOMERS_SQL = """
WITH m AS (SELECT floor(median(yearOfBirth))::INT AS m FROM customers
           WHERE customerId IN (SELECT customerId FROM labels_training) AND yearOfBirth IS NOT NULL),
pairs AS (SELECT 'train' AS split, customerId, productId FROM labels_training
          UNION ALL SELECT 'predict', customerId, productId FROM labels_predict)
SELECT p.split, p.customerId, p.productId, c.customerId IS NULL AS newCustomer,
       (CASE WHEN c.isFemale THEN 1 WHEN NOT c.isFemale THEN -1 ELSE 0 END)::INT AS isFemale,
       coalesce(c.yearOfBirth, m.m)::INT AS yearOfBirth, coalesce(c.country, 'Unknown') AS country,
       coalesce(c.isPremier, false) AS isPremier
FROM pairs p LEFT JOIN customers c USING (customerId), m
"""


def derive_labels(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Label of every distinct viewed pair: bought in the target window or not."""
    t = load_tables(spark, data_dir)
    return _derive(t.product_views, t.purchases, cutoff)


DERIVE_LABELS_SQL = """
SELECT v.customerId, v.productId,
       EXISTS (SELECT 1 FROM purchases p WHERE p.customerId = v.customerId AND p.productId = v.productId
               AND p.date >= TIMESTAMP '2026-01-01 00:00:00') AS purchased
FROM (SELECT DISTINCT customerId, productId FROM product_views) v
"""


def item_popularity(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Log share of all customers who, among training customers, bought each item."""
    t = load_tables(spark, data_dir)
    return fe.item_popularity(history(t.purchases, cutoff), t.products, t.customers, t.labels_training)


_HIST = "(SELECT * FROM purchases WHERE date < TIMESTAMP '2026-01-01 00:00:00')"

ITEM_POPULARITY_SQL = f"""
WITH h AS (SELECT h.customerId, h.productId, p.productType, p.brand FROM {_HIST} h
           LEFT JOIN products p USING (productId)
           WHERE h.customerId IN (SELECT customerId FROM labels_training)),
n AS (SELECT count(*)::DOUBLE AS n FROM customers),
long AS (SELECT 'productId' AS level, productId::VARCHAR AS value, customerId FROM h
         UNION ALL SELECT 'productType', productType, customerId FROM h
         UNION ALL SELECT 'brand', brand, customerId FROM h)
SELECT level, value, count(DISTINCT customerId)::BIGINT AS buyers,
       log10((count(DISTINCT customerId) + 1) / max(n.n)) AS log_rate
FROM long, n WHERE value IS NOT NULL GROUP BY 1, 2
"""


def customer_totals(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Priced history purchases and mean on-sale flag per customer."""
    t = load_tables(spark, data_dir)
    return fe.customer_totals(history(t.purchases, cutoff), t.products)


CUSTOMER_TOTALS_SQL = f"""
SELECT h.customerId, count(h.purchasePrice)::BIGINT AS total_customerPurchases,
       avg(p.onSale::INT::DOUBLE) AS onSale_customerPurchases
FROM {_HIST} h LEFT JOIN products p USING (productId) GROUP BY 1
"""


def customer_affinity(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Share of each customer's history purchases per product, type and brand."""
    t = load_tables(spark, data_dir)
    return fe.customer_affinity(history(t.purchases, cutoff), t.products)


CUSTOMER_AFFINITY_SQL = f"""
WITH h AS (SELECT h.customerId, h.purchasePrice, h.productId, p.productType, p.brand FROM {_HIST} h
           LEFT JOIN products p USING (productId)),
tot AS (SELECT customerId, count(purchasePrice) AS total FROM h GROUP BY 1),
long AS (SELECT 'productId' AS level, productId::VARCHAR AS value, customerId, purchasePrice FROM h
         UNION ALL SELECT 'productType', productType, customerId, purchasePrice FROM h
         UNION ALL SELECT 'brand', brand, customerId, purchasePrice FROM h)
SELECT l.customerId, level, value, count(purchasePrice)::BIGINT AS purchases,
       count(purchasePrice) / nullif(max(tot.total), 0)::DOUBLE AS rate
FROM long l JOIN tot USING (customerId) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of the pair's product, type and brand by the pair's customer."""
    t = load_tables(spark, data_dir)
    pairs = (t.labels_training.select("customerId", "productId")
             .unionByName(t.labels_predict.select("customerId", "productId")))
    return fe.attach_view_counts(pairs, t.product_views, t.products)


VIEW_COUNTS_SQL = """
WITH v AS (SELECT v.customerId, v.productId, p.productType, p.brand FROM product_views v
           JOIN products p USING (productId) WHERE v.viewOnly IS NOT NULL),
vp AS (SELECT customerId, productId, count(*) AS n FROM product_views WHERE viewOnly IS NOT NULL GROUP BY 1, 2),
vt AS (SELECT customerId, productType, count(*) AS n FROM v GROUP BY 1, 2),
vb AS (SELECT customerId, brand, count(*) AS n FROM v GROUP BY 1, 2),
pairs AS (SELECT customerId, productId FROM labels_training UNION ALL SELECT customerId, productId FROM labels_predict)
SELECT l.customerId, l.productId, coalesce(vp.n, 0)::BIGINT AS productId_viewCount,
       coalesce(vt.n, 0)::BIGINT AS productType_viewCount, coalesce(vb.n, 0)::BIGINT AS brand_viewCount
FROM pairs l LEFT JOIN products p USING (productId)
LEFT JOIN vp ON vp.customerId = l.customerId AND vp.productId = l.productId
LEFT JOIN vt ON vt.customerId = l.customerId AND vt.productType = p.productType
LEFT JOIN vb ON vb.customerId = l.customerId AND vb.brand = p.brand
"""


def brand_catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and type: catalogue share and median within-type price z-score."""
    return pr.brand_catalogue_profile(load_tables(spark, data_dir).products)


BRAND_CATALOGUE_PROFILE_SQL = """
WITH t AS (SELECT productType, avg(price::DOUBLE) AS m, stddev_samp(price::DOUBLE) AS s FROM products GROUP BY 1),
z AS (SELECT p.brand, p.productType, (p.price::DOUBLE - t.m) / t.s AS z FROM products p JOIN t USING (productType)
      WHERE t.s > 0),
cells AS (SELECT brand, productType, count(*) AS n, median(z) AS med FROM z GROUP BY 1, 2),
bn AS (SELECT brand, sum(n) AS bn FROM cells GROUP BY 1),
types AS (SELECT DISTINCT productType FROM products WHERE productType IS NOT NULL)
SELECT bn.brand, types.productType, coalesce(cells.n, 0) / bn.bn AS share, coalesce(cells.med, 0)::DOUBLE AS median_z
FROM bn CROSS JOIN types LEFT JOIN cells ON cells.brand = bn.brand AND cells.productType = types.productType
"""


def brand_female_share(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Share of each brand's history purchase rows made by female customers."""
    t = load_tables(spark, data_dir)
    return fe.brand_female_share(history(t.purchases, cutoff), t.products, t.customers)


BRAND_FEMALE_SHARE_SQL = f"""
SELECT p.brand, coalesce(avg(c.isFemale::INT::DOUBLE), 0) AS brand_purchasedByFemale
FROM {_HIST} h JOIN products p USING (productId) LEFT JOIN customers c USING (customerId)
GROUP BY 1
"""


def brand_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five principal components of each brand's catalogue profile."""
    return pr.brand_embedding(load_tables(spark, data_dir).products)


def type_profile(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per product type: z across types of mean price and of female purchase share."""
    t = load_tables(spark, data_dir)
    return fe.type_profile(history(t.purchases, cutoff), t.products, t.customers)


TYPE_PROFILE_SQL = f"""
WITH tp AS (SELECT productType, avg(price::DOUBLE) AS x FROM products WHERE productType IS NOT NULL GROUP BY 1),
tz AS (SELECT productType, (x - avg(x) OVER ()) / nullif(stddev_samp(x) OVER (), 0) AS productTypePrice FROM tp),
f AS (SELECT p.productType, avg(c.isFemale::INT::DOUBLE) AS x FROM {_HIST} h
      JOIN products p USING (productId) JOIN customers c USING (customerId)
      WHERE c.isFemale IS NOT NULL GROUP BY 1),
fz AS (SELECT productType, (x - avg(x) OVER ()) / nullif(stddev_samp(x) OVER (), 0) AS z FROM f)
SELECT tz.productType, tz.productTypePrice, coalesce(fz.z, 0) AS productType_purchasedByFemale
FROM tz LEFT JOIN fz USING (productType)
"""


def customer_type_spend(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per customer and type bought in history: the type's relative price level."""
    t = load_tables(spark, data_dir)
    hist = history(t.purchases, cutoff)
    types = fe.type_profile(hist, t.products, t.customers)
    return fe.customer_type_spend(hist, t.products, types)


CUSTOMER_TYPE_SPEND_SQL = f"""
WITH tp AS (SELECT productType, avg(price::DOUBLE) AS x FROM products WHERE productType IS NOT NULL GROUP BY 1),
tz AS (SELECT productType, (x - avg(x) OVER ()) / nullif(stddev_samp(x) OVER (), 0) AS z FROM tp)
SELECT DISTINCT h.customerId, p.productType, coalesce(tz.z, 0) AS customer_productTypeSpend
FROM {_HIST} h JOIN products p USING (productId) LEFT JOIN tz USING (productType)
WHERE p.productType IS NOT NULL
"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per training and per prediction label pair.

    Lookups are fitted on labels_training and history only; the 'split'
    column tells the two sets apart.
    """
    t = load_tables(spark, data_dir)
    model, _ = fe.fit_features(t.customers, clean_products(t.products), clean_purchases(t.purchases), t.product_views,
                               t.labels_training)
    train = model.transform(t.labels_training).withColumn("split", F.lit("train"))
    predict = (model.transform(t.labels_predict.select("customerId", "productId"), None)
               .withColumn("purchased", F.lit(None).cast("boolean")).withColumn("split", F.lit("predict")))
    return train.unionByName(predict)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pairs to score differ from those to learn from, for every base feature."""
    t = load_tables(spark, data_dir)
    model, _ = fe.fit_features(t.customers, clean_products(t.products), clean_purchases(t.purchases), t.product_views,
                               t.labels_training, similarity=False)
    return _drift(*(model.transform(pairs, None, deal=True) for pairs in (t.labels_training, t.labels_predict)), fe.BASE_FEATURES)


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-count features of both label sets standardised with training statistics."""
    from ..operators.training import standardise
    t = load_tables(spark, data_dir)
    cols = ["productId_viewCount", "productType_viewCount", "brand_viewCount"]
    train = fe.attach_view_counts(t.labels_training.select("customerId", "productId"),
                                  t.product_views, t.products).withColumn("split", F.lit("train"))
    pred = fe.attach_view_counts(t.labels_predict.select("customerId", "productId"),
                                 t.product_views, t.products).withColumn("split", F.lit("predict"))
    tr, pr_ = standardise(train, pred, cols, prefix="z_")
    keep = ["split", "customerId", "productId", *[f"z_{c}" for c in cols]]
    return tr.select(*keep).unionByName(pr_.select(*keep))


def export_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stand-in scores of every prediction pair as CSV and read them back."""
    t = load_tables(spark, data_dir)
    scored = (view_count_scores(t.labels_predict.withColumn("purchased", F.lit(False)), t.product_views)
              .select("customerId", "productId", F.col("score").alias("purchase_probability")))
    path = out_dir or scratch_path(spark, "predictions")
    write_predictions(scored, path)
    return read_predictions(spark, path)


EXPORT_PREDICTIONS_SQL = """
WITH pv AS (SELECT customerId, productId, count(*) AS v FROM product_views GROUP BY 1, 2)
SELECT l.customerId, l.productId, coalesce(pv.v, 0) / (coalesce(pv.v, 0) + 1.0) AS purchase_probability
FROM labels_predict l LEFT JOIN pv USING (customerId, productId)
"""
