"""Evaluation jobs over the training label pairs.

These jobs measure a ranking of each customer's viewed products. So that they
run on any data folder without a trained model, they score a pair by its view
activity: s = v / (v + 1), v being the pair's product_views rows (0 if none).
Swap in a model's scores by calling the operators in
`cartwise.operators.evaluation` on any frame with customerId, productId, score
and label.

Each job has a SQL statement beside it stating the same result over the raw
tables, used by the test suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators.customers import enrich_customers, DEFAULT_KEPT_COUNTRIES, country_group
from ..operators.labels import view_count_scores
from ..sources.tables import load_tables


def scored_training(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return view_count_scores(t.labels_training, t.product_views)


# Shared SQL preamble: the stand-in score of every training pair.
SCORED_SQL = """
WITH pv AS (SELECT customerId, productId, count(*) AS v FROM product_views GROUP BY 1, 2),
scored AS (
  SELECT l.customerId, l.productId, coalesce(pv.v, 0) AS v,
         coalesce(pv.v, 0) / (coalesce(pv.v, 0) + 1.0) AS score,
         l.purchased AS label, CAST(l.purchased AS INTEGER) AS y
  FROM labels_training l LEFT JOIN pv USING (customerId, productId))
"""


def view_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision of a pair's view count as its score."""
    scored = scored_training(spark, data_dir)
    return ev.mean_average_precision(scored, score="views").select(
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "map")


VIEW_COUNT_MAP_SQL = SCORED_SQL + """,
steps AS (SELECT customerId, v, count(*) AS n, sum(y) AS pos FROM scored GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER (PARTITION BY customerId ORDER BY v DESC) AS n_cum,
               sum(pos) OVER (PARTITION BY customerId ORDER BY v DESC) AS pos_cum FROM steps),
ap AS (SELECT customerId, sum(pos * pos_cum / n_cum) / sum(pos) AS ap FROM cum
       GROUP BY 1 HAVING sum(pos) > 0)
SELECT count(*)::BIGINT AS customers, avg(ap) AS map FROM ap
"""


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer average precision of customers with a purchase."""
    return ev.customer_average_precision(scored_training(spark, data_dir))


MEAN_AVERAGE_PRECISION_SQL = SCORED_SQL + """,
steps AS (SELECT customerId, score, count(*) AS n, sum(y) AS pos FROM scored GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER (PARTITION BY customerId ORDER BY score DESC) AS n_cum,
               sum(pos) OVER (PARTITION BY customerId ORDER BY score DESC) AS pos_cum FROM steps)
SELECT customerId, sum(n)::BIGINT AS rows, sum(pos)::BIGINT AS positives,
       sum(pos * pos_cum / n_cum) / sum(pos) AS ap
FROM cum GROUP BY 1 HAVING sum(pos) > 0
"""


def global_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of all training pairs taken as one ranking."""
    return ev.global_average_precision(scored_training(spark, data_dir))


GLOBAL_AVERAGE_PRECISION_SQL = SCORED_SQL + """,
steps AS (SELECT score, count(*) AS n, sum(y) AS pos FROM scored GROUP BY 1),
cum AS (SELECT *, sum(n) OVER (ORDER BY score DESC) AS n_cum,
               sum(pos) OVER (ORDER BY score DESC) AS pos_cum FROM steps)
SELECT coalesce(sum(n), 0)::BIGINT AS rows, coalesce(sum(pos), 0)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 THEN sum(pos * pos_cum / n_cum) / sum(pos) END AS ap
FROM cum
"""


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, accuracy and hard-prediction AUC at score > 0.5."""
    return ev.threshold_metrics(scored_training(spark, data_dir))


THRESHOLD_METRICS_SQL = SCORED_SQL + """,
c AS (SELECT count_if(label AND score > 0.5)::DOUBLE AS tp,
             count_if(NOT label AND score > 0.5)::DOUBLE AS fp,
             count_if(NOT label AND score <= 0.5)::DOUBLE AS tn,
             count_if(label AND score <= 0.5)::DOUBLE AS fn FROM scored)
SELECT CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc_at_threshold
FROM c
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of actual against predicted purchase at score > 0.5."""
    return ev.confusion_matrix(scored_training(spark, data_dir))


CONFUSION_MATRIX_SQL = SCORED_SQL + """,
cells AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) t(actual, predicted))
SELECT c.actual, c.predicted,
       (SELECT count(*) FROM scored s WHERE s.label = c.actual AND (s.score > 0.5) = c.predicted)::BIGINT AS count
FROM cells c
"""


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven metrics for a customer-disjoint stand-in train / valid split.

    The stand-in split puts customers with customerId % 3 = 0 in 'valid'.
    """
    scored = scored_training(spark, data_dir).withColumn(
        "split", F.when(F.col("customerId") % 3 == 0, F.lit("valid")).otherwise(F.lit("train")))
    return ev.metric_report(scored, splits=spark.createDataFrame([("train",), ("valid",)], "split string"))


METRIC_REPORT_SQL = SCORED_SQL + """,
sp AS (SELECT *, CASE WHEN customerId % 3 = 0 THEN 'valid' ELSE 'train' END AS split FROM scored),
cs AS (SELECT split, customerId, score, count(*) AS n, sum(y) AS pos FROM sp GROUP BY 1, 2, 3),
ccum AS (SELECT *, sum(n) OVER (PARTITION BY split, customerId ORDER BY score DESC) AS n_cum,
                sum(pos) OVER (PARTITION BY split, customerId ORDER BY score DESC) AS pos_cum FROM cs),
cap AS (SELECT split, customerId, sum(pos * pos_cum / n_cum) / sum(pos) AS ap FROM ccum
        GROUP BY 1, 2 HAVING sum(pos) > 0),
m1 AS (SELECT split, avg(ap) AS v FROM cap GROUP BY 1),
gs AS (SELECT split, score, count(*) AS n, sum(y) AS pos FROM sp GROUP BY 1, 2),
gcum AS (SELECT *, sum(n) OVER (PARTITION BY split ORDER BY score DESC) AS n_cum,
                sum(pos) OVER (PARTITION BY split ORDER BY score DESC) AS pos_cum FROM gs),
m2 AS (SELECT split, CASE WHEN sum(pos) > 0 THEN sum(pos * pos_cum / n_cum) / sum(pos) END AS v
       FROM gcum GROUP BY 1),
c AS (SELECT split, count_if(label AND score > 0.5)::DOUBLE AS tp,
             count_if(NOT label AND score > 0.5)::DOUBLE AS fp,
             count_if(NOT label AND score <= 0.5)::DOUBLE AS tn,
             count_if(label AND score <= 0.5)::DOUBLE AS fn FROM sp GROUP BY 1),
splits AS (SELECT * FROM (VALUES ('train'), ('valid')) t(split))
SELECT s.split, m.metric, m.value FROM splits s
LEFT JOIN m1 ON m1.split = s.split LEFT JOIN m2 ON m2.split = s.split
JOIN (SELECT s.split, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(tn, 0) AS tn, coalesce(fn, 0) AS fn
      FROM splits s LEFT JOIN c ON c.split = s.split) c ON c.split = s.split,
LATERAL (VALUES ('mAP', m1.v), ('avg_precision', m2.v),
  ('precision', CASE WHEN c.tp + c.fp = 0 THEN 0 ELSE c.tp / (c.tp + c.fp) END),
  ('recall', CASE WHEN c.tp + c.fn = 0 THEN 0 ELSE c.tp / (c.tp + c.fn) END),
  ('f1', CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0 ELSE 2 * c.tp / (2 * c.tp + c.fp + c.fn) END),
  ('accuracy', (c.tp + c.tn) / nullif(c.tp + c.tn + c.fp + c.fn, 0)),
  ('roc_auc', (c.tp / nullif(c.tp + c.fn, 0) + c.tn / nullif(c.tn + c.fp, 0)) / 2)) m(metric, value)
"""


def calibration_by_quantile(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Mean score against purchase rate in score-quantile bins."""
    return ev.calibration_by_quantile(scored_training(spark, data_dir), bins)


CALIBRATION_BY_QUANTILE_SQL = SCORED_SQL + """,
e AS (SELECT unnest(quantile_cont(score, [i / 100 FOR i IN range(101)])) AS edge FROM scored),
u AS (SELECT DISTINCT edge FROM e),
b AS (SELECT s.score, s.y, greatest(1, (SELECT count(*) FROM u WHERE u.edge < s.score)) AS bin FROM scored s)
SELECT bin::INT AS bin, count(*)::BIGINT AS count, sum(score) AS sum_score, sum(y)::BIGINT AS sum_label,
       sum(score) / count(*) AS predicted, sum(y) / count(*) AS actual
FROM b GROUP BY 1
"""


def calibration_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against purchase rate in five equal-width bins."""
    return ev.calibration_uniform(scored_training(spark, data_dir))


CALIBRATION_UNIFORM_SQL = SCORED_SQL + """
SELECT (1 + (score > 0.2)::INT + (score > 0.4)::INT + (score > 0.6)::INT + (score > 0.8)::INT)::INT AS bin,
       count(*)::BIGINT AS count, avg(score) AS mean_score, avg(y) AS actual
FROM scored GROUP BY 1
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and false positive rate at every distinct score."""
    return ev.precision_recall_curve(scored_training(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = SCORED_SQL + """,
tot AS (SELECT sum(y) AS p, count(*) - sum(y) AS n FROM scored),
steps AS (SELECT score, count(*) AS n, sum(y) AS pos FROM scored GROUP BY 1),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp,
               sum(n - pos) OVER (ORDER BY score DESC) AS fp FROM steps)
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       tp / nullif(tot.p, 0) AS recall, fp / nullif(tot.n, 0) AS fpr
FROM cum, tot
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve, ties counted as half."""
    return ev.roc_auc(scored_training(spark, data_dir))


ROC_AUC_SQL = SCORED_SQL + """,
tot AS (SELECT sum(y) AS p, count(*) - sum(y) AS neg FROM scored),
steps AS (SELECT score, count(*) AS k, sum(y) AS pos FROM scored GROUP BY 1),
cum AS (SELECT *, sum(k - pos) OVER (ORDER BY score DESC) AS fp_cum FROM steps)
SELECT tot.p::BIGINT AS positives, tot.neg::BIGINT AS negatives,
       CASE WHEN tot.p > 0 AND tot.neg > 0 THEN
         sum(pos * (tot.neg - fp_cum + 0.5 * (k - pos))) / (tot.p::DOUBLE * tot.neg) END AS auc
FROM cum, tot GROUP BY tot.p, tot.neg
"""


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate and pair count by score percentile bucket."""
    return ev.score_buckets(scored_training(spark, data_dir))


SCORE_BUCKETS_SQL = SCORED_SQL + """
SELECT floor(score * 100)::INT AS bucket, count(*)::BIGINT AS pairs, avg(y) AS purchase_rate
FROM scored GROUP BY 1
"""


def mean_score_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score overall and by (newCustomer, purchased)."""
    t = load_tables(spark, data_dir)
    known = t.customers.select("customerId").distinct().withColumn("_known", F.lit(True))
    scored = (scored_training(spark, data_dir).join(known, "customerId", "left")
              .withColumn("newCustomer", F.col("_known").isNull())
              .withColumn("purchased", F.col("label")))
    return ev.mean_score_by_segment(scored)


MEAN_SCORE_BY_SEGMENT_SQL = SCORED_SQL + """,
x AS (SELECT s.*, (s.customerId NOT IN (SELECT customerId FROM customers WHERE customerId IS NOT NULL)) AS newCustomer
      FROM scored s)
SELECT newCustomer, label AS purchased, count(*)::BIGINT AS pairs, avg(score) AS mean_score
FROM x GROUP BY GROUPING SETS ((newCustomer, label), ())
"""


def top_n_per_customer(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each customer's n highest-scored products."""
    return ev.top_n_per_customer(scored_training(spark, data_dir), n)


TOP_N_PER_CUSTOMER_SQL = SCORED_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY score DESC, productId) AS rank FROM scored)
SELECT customerId, rank::INT AS rank, productId, score, label AS purchased FROM r WHERE rank <= 3
"""


def ranked_hit_vector(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Each buyer's bought flags in ranking order, cut or padded to `length`."""
    return ev.ranked_hit_vector(scored_training(spark, data_dir), length)


RANKED_HIT_VECTOR_SQL = SCORED_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY score DESC, productId) AS rank FROM scored)
SELECT customerId, list_resize(list(y ORDER BY rank), 20, -1)::INT[] AS hits
FROM r GROUP BY 1 HAVING bool_or(label)
"""


def hit_rate_at_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with a purchase among their top n, for n in 1, 2, 3, 5, 10."""
    return ev.hit_rate_at_n(scored_training(spark, data_dir))


HIT_RATE_AT_N_SQL = SCORED_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY score DESC, productId) AS rank FROM scored),
b AS (SELECT customerId, min(CASE WHEN label THEN rank END) AS first_hit FROM r
      GROUP BY 1 HAVING bool_or(label)),
ns AS (SELECT * FROM (VALUES (1), (2), (3), (5), (10)) t(n))
SELECT ns.n::INT AS n, count(*)::BIGINT AS buyers, avg((coalesce(first_hit, 1000000) <= ns.n)::INT) AS hit_rate
FROM ns, b GROUP BY ns.n
"""


def hit_rate_by_segment(spark: SparkSession, data_dir: str, min_country: int = 500,
                        min_year: int = 20) -> DataFrame:
    """Top-3 hit rate of buyers by gender, country and birth year."""
    t = load_tables(spark, data_dir)
    hits = ev.first_hit_rank(scored_training(spark, data_dir), 3)
    people = t.customers.select("customerId", "isFemale",
                                F.coalesce("country", F.lit("Unknown")).alias("country"),
                                "yearOfBirth")
    joined = hits.join(people, "customerId", "inner")
    year = F.col("yearOfBirth")
    segs = F.array(
        F.struct(F.lit("isFemale").alias("segment"),
                 F.lower(F.col("isFemale").cast("string")).alias("segment_value")),
        F.struct(F.lit("country").alias("segment"), F.col("country").alias("segment_value")),
        F.struct(F.lit("yearOfBirth").alias("segment"),
                 F.when(year.between(1910, 2010), year.cast("string")).alias("segment_value")))
    long = joined.select(F.explode(segs).alias("s"),
                         (F.col("first_hit").isNotNull()).cast("double").alias("hit"))
    agg = (long.filter(F.col("s.segment_value").isNotNull())
           .groupBy(F.col("s.segment").alias("segment"), F.col("s.segment_value").alias("segment_value"))
           .agg(F.count(F.lit(1)).alias("buyers"), F.avg("hit").alias("hit_rate")))
    keep = (F.col("segment") == "isFemale") | \
        ((F.col("segment") == "country") & (F.col("buyers") > min_country)) | \
        ((F.col("segment") == "yearOfBirth") & (F.col("buyers") > min_year))
    return agg.filter(keep)


HIT_RATE_BY_SEGMENT_SQL = SCORED_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY score DESC, productId) AS rank FROM scored),
b AS (SELECT customerId, bool_or(label AND rank <= 3) AS hit FROM r GROUP BY 1 HAVING bool_or(label)),
j AS (SELECT b.hit::INT AS hit, c.isFemale, coalesce(c.country, 'Unknown') AS country, c.yearOfBirth
      FROM b JOIN customers c USING (customerId)),
seg AS (
  SELECT 'isFemale' AS segment, lower(isFemale::VARCHAR) AS segment_value, hit FROM j WHERE isFemale IS NOT NULL
  UNION ALL SELECT 'country', country, hit FROM j
  UNION ALL SELECT 'yearOfBirth', yearOfBirth::VARCHAR, hit FROM j WHERE yearOfBirth BETWEEN 1910 AND 2010)
SELECT segment, segment_value, count(*)::BIGINT AS buyers, avg(hit) AS hit_rate FROM seg
GROUP BY 1, 2
HAVING segment = 'isFemale' OR (segment = 'country' AND count(*) > 500)
    OR (segment = 'yearOfBirth' AND count(*) > 20)
"""


def map_by_segment(spark: SparkSession, data_dir: str,
                   kept_countries=DEFAULT_KEPT_COUNTRIES) -> DataFrame:
    """Mean AP by filled gender, kept country group and filled birth year."""
    t = load_tables(spark, data_dir)
    ap = ev.customer_average_precision(scored_training(spark, data_dir))
    people = enrich_customers(ap.select("customerId"), t.customers, t.labels_training)
    joined = ap.join(people, "customerId", "inner")
    segs = F.array(
        F.struct(F.lit("isFemale").alias("segment"), F.col("isFemale").cast("string").alias("segment_value")),
        F.struct(F.lit("country").alias("segment"),
                 country_group(F.col("country"), kept_countries).alias("segment_value")),
        F.struct(F.lit("yearOfBirth").alias("segment"),
                 F.col("yearOfBirth").cast("string").alias("segment_value")))
    return (joined.select(F.explode(segs).alias("s"), "ap")
            .groupBy(F.col("s.segment").alias("segment"), F.col("s.segment_value").alias("segment_value"))
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("ap").alias("map")))


def adjust_prior(spark: SparkSession, data_dir: str, resampled_prior: float = 0.5) -> DataFrame:
    """Stand-in scores corrected from a balanced prior back to the true one."""
    scored = scored_training(spark, data_dir)
    t = load_tables(spark, data_dir)
    true_prior = t.labels_training.agg(F.avg(F.col("purchased").cast("double"))).first()[0]
    return scored.select("customerId", "productId", "score",
                         ev.adjust_prior(F.col("score"), true_prior, resampled_prior).alias("adjusted"))


ADJUST_PRIOR_SQL = SCORED_SQL + """,
t AS (SELECT avg(y) AS t FROM scored)
SELECT customerId, productId, score,
       CASE WHEN score * t.t / 0.5 + (1 - score) * (1 - t.t) / 0.5 = 0 THEN NULL ELSE
       (score * t.t / 0.5) / (score * t.t / 0.5 + (1 - score) * (1 - t.t) / 0.5) END AS adjusted
FROM scored, t
"""


MAP_BY_SEGMENT_SQL = SCORED_SQL + """,
steps AS (SELECT customerId, score, count(*) AS n, sum(y) AS pos FROM scored GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER (PARTITION BY customerId ORDER BY score DESC) AS n_cum,
               sum(pos) OVER (PARTITION BY customerId ORDER BY score DESC) AS pos_cum FROM steps),
ap AS (SELECT customerId, sum(pos * pos_cum / n_cum) / sum(pos) AS ap FROM cum GROUP BY 1 HAVING sum(pos) > 0),
m AS (SELECT floor(median(yearOfBirth))::INT AS m FROM customers
      WHERE customerId IN (SELECT customerId FROM labels_training) AND yearOfBirth IS NOT NULL),
f AS (SELECT ap.ap,
             (CASE WHEN c.isFemale THEN 1 WHEN NOT c.isFemale THEN -1 ELSE 0 END)::VARCHAR AS gender,
             CASE WHEN coalesce(c.country, 'Unknown') IN ('United Kingdom', 'France', 'United States', 'Germany',
                  'Unknown') THEN coalesce(c.country, 'Unknown') ELSE 'Other' END AS country,
             coalesce(c.yearOfBirth, m.m)::VARCHAR AS year
      FROM ap LEFT JOIN customers c USING (customerId), m),
seg AS (SELECT 'isFemale' AS segment, gender AS segment_value, ap FROM f
        UNION ALL SELECT 'country', country, ap FROM f
        UNION ALL SELECT 'yearOfBirth', year, ap FROM f)
SELECT segment, segment_value, count(*)::BIGINT AS customers, avg(ap) AS map FROM seg GROUP BY 1, 2
"""
