"""Profiling jobs: the tables behind the exploration charts.

Every job aggregates first (a per-value, per-pair or per-customer count with
partial aggregation before the shuffle) and only then works on the reduced
table, whose size is bounded by the number of distinct values, not by rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scan import global_positions
from ..functions.spread import sample_spread
from ..operators.cleaning import clean_customers, clean_purchases
from ..operators.labels import PAIR, pair_view_counts
from ..sources.tables import VIEW_COUNTERS, load_tables


def _top_n_other(df: DataFrame, col: str, n: int, name: str) -> DataFrame:
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = [r["value"] for r in counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(n).collect()]
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    grouped = (counts.groupBy(F.when(F.col("value").isin(top), F.col("value")).otherwise(F.lit("Other")).alias("value"))
               .agg(F.sum("count").alias("count")))
    # At most n + 1 rows here, so a window over all of them is cheap.
    return grouped.select(F.lit(name).alias("column_name"), "value", F.col("count").cast("long").alias("count"),
                          (F.col("count") / total).alias("share"))


def top_n_with_other(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Count and share of the n most frequent values of four columns, rest as 'Other'."""
    t = load_tables(spark, data_dir)
    parts = [
        _top_n_other(clean_customers(t.customers), "country", n, "country"),
        _top_n_other(clean_purchases(t.purchases), "discountType", n, "discountType"),
        _top_n_other(t.products, "brand", n, "brand"),
        _top_n_other(t.products, "productType", n, "productType"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _top_sql(table: str, expr: str, name: str, n: int = 10) -> str:
    return f"""SELECT * FROM (
  WITH c AS (SELECT {expr} AS value, count(*) AS cnt FROM {table} GROUP BY 1),
  r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, value ASC) AS rk FROM c)
  SELECT '{name}' AS column_name, CASE WHEN rk <= {n} THEN value ELSE 'Other' END AS value,
         sum(cnt)::BIGINT AS count, sum(cnt) / (SELECT count(*) FROM {table}) AS share
  FROM r GROUP BY 2)"""


TOP_N_WITH_OTHER_SQL = "\nUNION ALL\n".join([
    _top_sql("customers", "coalesce(country, 'Unknown')", "country"),
    _top_sql("purchases", "coalesce(discountType, 'No Discount')", "discountType"),
    _top_sql("products", "brand", "brand"),
    _top_sql("products", "productType", "productType"),
])


def view_rank_profile(spark: SparkSession, data_dir: str, step: int = 1000, tail: int = 1000) -> DataFrame:
    """Products and customers by ascending view count: every step-th and the last `tail`."""
    views = load_tables(spark, data_dir).product_views
    parts = []
    for entity, key in (("product", "productId"), ("customer", "customerId")):
        counts = views.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("view_count"))
        total = counts.count()
        ranked = global_positions(counts, ["view_count", "id"], total=total)
        keep = (F.pmod(F.col("position") - 1, F.lit(step)) == 0) | (F.col("position") > F.lit(total - tail))
        parts.append(ranked.filter(keep).select(F.lit(entity).alias("entity"),
                                                F.col("position").cast("long").alias("position"),
                                                "id", F.col("view_count").cast("long").alias("view_count")))
    return parts[0].unionByName(parts[1])


VIEW_RANK_PROFILE_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (
  WITH c AS (SELECT {k} AS id, count(*) AS view_count FROM product_views GROUP BY 1),
  r AS (SELECT *, row_number() OVER (ORDER BY view_count, id) AS position, count(*) OVER () AS n FROM c)
  SELECT '{e}' AS entity, position::BIGINT AS position, id, view_count::BIGINT AS view_count FROM r
  WHERE (position - 1) % 1000 = 0 OR position > n - 1000)""" for e, k in (("product", "productId"),
                                                                           ("customer", "customerId")))

VALUE_SHARE_COLUMNS = [("customers", "isFemale"), ("customers", "isPremier"), ("customers", "yearOfBirth"),
                       ("products", "onSale"), ("labels_training", "purchased")]


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of every value of five flag, year and label columns."""
    t = load_tables(spark, data_dir)
    parts = []
    for table, col in VALUE_SHARE_COLUMNS:
        counts = (getattr(t, table).filter(F.col(col).isNotNull())
                  .groupBy(F.lower(F.col(col).cast("string")).alias("value")).agg(F.count(F.lit(1)).alias("count")))
        total = F.sum("count").over(Window.partitionBy(F.lit(1)))
        parts.append(counts.select(F.lit(f"{table}.{col}").alias("column_name"), "value",
                                   F.col("count").cast("long").alias("count"), (F.col("count") / total).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALUE_SHARES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, lower({c}::VARCHAR) AS value, count(*)::BIGINT AS count, "
    f"count(*) / sum(count(*)) OVER () AS share FROM {t} WHERE {c} IS NOT NULL GROUP BY 2"
    for t, c in VALUE_SHARE_COLUMNS)


def birth_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share born 1980-1999 and counts of implausible and plausible birth years."""
    y = F.col("yearOfBirth")
    c = load_tables(spark, data_dir).customers.filter(y.isNotNull())
    return c.agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(y.between(1980, 1999).cast("double")).alias("share_1980_1999"),
                 F.count_if(y < 1910).alias("before_1910"),
                 F.count_if(y.between(1910, 2009)).alias("from_1910_to_2009"),
                 F.count_if(y >= 2010).alias("from_2010"))


BIRTH_YEAR_PROFILE_SQL = """
SELECT count(*)::BIGINT AS customers, avg((yearOfBirth BETWEEN 1980 AND 1999)::INT) AS share_1980_1999,
       count_if(yearOfBirth < 1910)::BIGINT AS before_1910,
       count_if(yearOfBirth BETWEEN 1910 AND 2009)::BIGINT AS from_1910_to_2009,
       count_if(yearOfBirth >= 2010)::BIGINT AS from_2010
FROM customers WHERE yearOfBirth IS NOT NULL
"""


def basket_sizes(spark: SparkSession, data_dir: str, smallest: int = 10) -> DataFrame:
    """Share of baskets (customer, exact timestamp) by size; large sizes pooled."""
    p = load_tables(spark, data_dir).purchases
    sizes = p.groupBy("customerId", "date").agg(F.count(F.lit(1)).alias("size"))
    dist = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("baskets"))
    keep = [r["size"] for r in dist.select("size").orderBy("size").limit(smallest).collect()]
    grouped = (dist.groupBy(F.when(F.col("size").isin(keep), F.col("size").cast("string"))
                            .otherwise(F.lit("Other")).alias("basket_size"))
               .agg(F.sum("baskets").alias("baskets")))
    total = F.sum("baskets").over(Window.partitionBy(F.lit(1)))
    return grouped.select("basket_size", F.col("baskets").cast("long").alias("baskets"),
                          (F.col("baskets") / total).alias("share"))


BASKET_SIZES_SQL = """
WITH b AS (SELECT customerId, date, count(*) AS size FROM purchases GROUP BY 1, 2),
d AS (SELECT size, count(*) AS baskets FROM b GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY size) AS rk FROM d)
SELECT CASE WHEN rk <= 10 THEN size::VARCHAR ELSE 'Other' END AS basket_size, sum(baskets)::BIGINT AS baskets,
       sum(baskets) / (SELECT count(*) FROM b) AS share
FROM r GROUP BY 1
"""


def brand_size_thresholds(spark: SparkSession, data_dir: str, thresholds=(10, 100, 250)) -> DataFrame:
    """Share of brands listing at least 10, 100 and 250 products."""
    sizes = load_tables(spark, data_dir).products.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    agg = sizes.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("n") >= k).alias(f"t{k}") for k in thresholds])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("threshold"), F.col(f"t{k}").cast("long").alias("brands"),
                 F.try_divide(F.col(f"t{k}").cast("double"), F.col("all").cast("double")).alias("share"))
        for k in thresholds])).alias("r")).select("r.*")


BRAND_SIZE_THRESHOLDS_SQL = """
WITH s AS (SELECT brand, count(*) AS n FROM products GROUP BY 1)
SELECT k AS threshold, count_if(n >= k)::BIGINT AS brands, count_if(n >= k) / count(*) AS share
FROM s, (VALUES (10), (100), (250)) t(k) GROUP BY k
"""

DESCRIBE_COLUMNS = [("products", "price")] + [("product_views", c) for c in VIEW_COUNTERS]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, extremes and exact quartiles of price and view counters.

    Values have few distinct levels (prices in pence, small counters), so the
    exact percentile aggregate's per-value buffer stays small.
    """
    t = load_tables(spark, data_dir)
    parts = []
    for table, col in DESCRIBE_COLUMNS:
        x = F.col(col).cast("double")
        q = F.percentile(x, [0.25, 0.5, 0.75])
        parts.append(getattr(t, table).agg(
            F.lit(f"{table}.{col}").alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
            .select("column_name", "count", "mean", "stddev", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max "
    f"FROM {t}" for t, c in DESCRIBE_COLUMNS)

DENSITY_GRID = [float(x) for x in list(range(0, 100)) + list(range(100, 600, 10))]


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of list prices (pounds) on a fixed price grid.

    Prices are reduced to (distinct price, count) first; each distinct price
    then adds its weighted kernel to every grid point.
    """
    p = load_tables(spark, data_dir).products
    x = F.col("price").cast("double")
    stats = p.agg(F.count(x).alias("n"), sample_spread(x).alias("s")).first()
    n, s = stats["n"], stats["s"]
    grid = F.array(*[F.lit(g) for g in DENSITY_GRID])
    if not n or n < 2 or not s:
        return spark.createDataFrame([(g, None) for g in DENSITY_GRID], "price double, density double")
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    levels = p.filter(x.isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    contrib = levels.select(F.explode(grid).alias("price"), "x", "c").select(
        "price", (F.col("c") * F.exp(-F.pow(F.col("price") - F.col("x"), 2) / F.lit(2 * h * h))).alias("k"))
    return contrib.groupBy("price").agg((F.sum("k") * F.lit(norm)).alias("density"))


def counter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of views at each of a counter's smallest values, larger values pooled as '5+'."""
    v = load_tables(spark, data_dir).product_views
    counters = ["viewOnly", "changeThumbnail", "viewCatwalk", "view360", "sizeGuide", "imageZoom"]
    total = v.count()
    long = v.select(F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value"))
                                        for c in counters])).alias("s")).select("s.*")
    dist = long.groupBy("counter", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per (counter, distinct value): a small table, ranked per counter.
    rank = F.row_number().over(Window.partitionBy("counter").orderBy(F.col("value").asc_nulls_last()))
    keep = F.when(F.col("counter") == "imageZoom", F.lit(2)).otherwise(F.lit(5))
    ranked = dist.withColumn("_r", rank).withColumn("_k", keep)
    own = ranked.filter(F.col("_r") <= F.col("_k")).select(
        "counter", F.col("value").cast("string").alias("value"), (F.col("n") / F.lit(float(total))).alias("share"))
    pooled = (ranked.filter(F.col("counter") != "imageZoom")
              .groupBy("counter").agg(F.sum(F.when(F.col("_r") > F.col("_k"), F.col("n")).otherwise(F.lit(0)))
                                      .alias("n"))
              .select("counter", F.lit("5+").alias("value"), (F.col("n") / F.lit(float(total))).alias("share")))
    return own.unionByName(pooled)


COUNTER_DISTRIBUTION_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (
  WITH d AS (SELECT {c} AS value, count(*) AS n FROM product_views GROUP BY 1),
  r AS (SELECT *, row_number() OVER (ORDER BY value) AS rk FROM d)
  SELECT '{c}' AS counter, value::VARCHAR AS value, n / (SELECT count(*) FROM product_views) AS share
  FROM r WHERE rk <= {k}
  {"" if c == "imageZoom" else f"UNION ALL SELECT '{c}', '5+', coalesce(sum(n) FILTER (WHERE rk > {k}), 0) / (SELECT count(*) FROM product_views) FROM r"})"""
    for c, k in [("viewOnly", 5), ("changeThumbnail", 5), ("viewCatwalk", 5), ("view360", 5), ("sizeGuide", 5),
                 ("imageZoom", 2)])


def repeat_view_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of viewed pairs by their number of views."""
    counts = pair_view_counts(load_tables(spark, data_dir).product_views)
    dist = counts.groupBy(F.col("views").cast("long").alias("view_count")).agg(F.count(F.lit(1)).alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy(F.lit(1)))
    return dist.select("view_count", "pairs", (F.col("pairs") / total).alias("share"))


REPEAT_VIEW_DISTRIBUTION_SQL = """
WITH c AS (SELECT customerId, productId, count(*) AS v FROM product_views GROUP BY 1, 2)
SELECT v::BIGINT AS view_count, count(*)::BIGINT AS pairs, count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY 1
"""


def _viewed_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return t.labels_training.join(pair_view_counts(t.product_views), PAIR, "inner")


def view_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of views per pair, normalised within bought and not-bought pairs."""
    pairs = _viewed_training_pairs(spark, data_dir)
    dist = pairs.groupBy(F.col("views").cast("long").alias("view_count")).agg(
        F.count_if(~F.col("purchased")).alias("neg"), F.count_if(F.col("purchased")).alias("pos"))
    whole = Window.partitionBy(F.lit(1))
    neg_total, pos_total = F.sum("neg").over(whole), F.sum("pos").over(whole)
    return dist.select("view_count",
                       F.coalesce(F.try_divide(F.col("neg").cast("double"), neg_total.cast("double")), F.lit(0.0))
                       .alias("share_not_purchased"),
                       F.coalesce(F.try_divide(F.col("pos").cast("double"), pos_total.cast("double")), F.lit(0.0))
                       .alias("share_purchased"))


VIEW_DISTRIBUTION_BY_LABEL_SQL = """
WITH c AS (SELECT customerId, productId, count(*) AS v FROM product_views GROUP BY 1, 2),
j AS (SELECT l.purchased, c.v FROM labels_training l JOIN c USING (customerId, productId)),
d AS (SELECT v, count_if(NOT purchased) AS neg, count_if(purchased) AS pos FROM j GROUP BY 1)
SELECT v::BIGINT AS view_count, coalesce(neg / nullif(sum(neg) OVER (), 0), 0) AS share_not_purchased,
       coalesce(pos / nullif(sum(pos) OVER (), 0), 0) AS share_purchased FROM d
"""


def conversion_by_views(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Purchase rate of viewed training pairs by view count, ten or more pooled."""
    pairs = _viewed_training_pairs(spark, data_dir)
    return (pairs.groupBy(F.least(F.col("views"), F.lit(cap)).cast("long").alias("views_capped"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.col("purchased").cast("double")).alias("purchase_rate")))


CONVERSION_BY_VIEWS_SQL = """
WITH c AS (SELECT customerId, productId, count(*) AS v FROM product_views GROUP BY 1, 2)
SELECT least(c.v, 10)::BIGINT AS views_capped, count(*)::BIGINT AS pairs, avg(l.purchased::INT) AS purchase_rate
FROM labels_training l JOIN c USING (customerId, productId) GROUP BY 1
"""

CORRELATION_VARIABLES = ["views", *VIEW_COUNTERS, "purchased"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among per-pair view activity and the label (28 pairs of 8 variables)."""
    t = load_tables(spark, data_dir)
    sums = t.product_views.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("views"),
                                             *[F.sum(c).alias(c) for c in VIEW_COUNTERS])
    pairs = t.labels_training.join(sums, PAIR, "left").select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ["views", *VIEW_COUNTERS]],
        F.col("purchased").cast("double").alias("purchased"))
    names = CORRELATION_VARIABLES
    combos = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = [(F.min(c) < F.max(c)).alias(f"v_{c}") for c in names]
    aggs += [F.corr(a, b).alias(f"c_{a}_{b}") for a, b in combos]
    stats = pairs.agg(*aggs)
    rows = []
    for a, b in combos:
        defined = F.col(f"v_{a}") & F.col(f"v_{b}")
        rows.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                             F.when(defined, F.col(f"c_{a}_{b}")).alias("corr")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def views_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean product views per viewing customer, by gender."""
    t = load_tables(spark, data_dir)
    people = t.customers.filter(F.col("isFemale").isNotNull()).select("customerId", "isFemale")
    per = t.product_views.groupBy("customerId").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(people, "customerId", "inner").groupBy("isFemale")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("views"))
            .withColumn("mean_views", F.col("views") / F.col("customers")))


VIEWS_BY_GENDER_SQL = """
SELECT c.isFemale, count(DISTINCT v.customerId)::BIGINT AS customers, count(*)::BIGINT AS views,
       count(*) / count(DISTINCT v.customerId) AS mean_views
FROM product_views v JOIN customers c USING (customerId) WHERE c.isFemale IS NOT NULL GROUP BY 1
"""


def variety_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct types and brands bought per customer, summarised by gender and birth year."""
    t = load_tables(spark, data_dir)
    people = t.customers.select("customerId", "isFemale", "yearOfBirth")
    rows = t.purchases.join(t.products.select("productId", "productType", "brand"), "productId", "inner")
    per = (rows.groupBy("customerId").agg(F.count_distinct("productType").alias("types"),
                                          F.count_distinct("brand").alias("brands"))
           .join(people, "customerId", "inner"))
    y = F.col("yearOfBirth")
    segs = F.array(
        F.struct(F.lit("isFemale").alias("segment"), F.lower(F.col("isFemale").cast("string")).alias("segment_value")),
        F.struct(F.lit("yearOfBirth").alias("segment"),
                 F.when(y.between(1960, 2000), y.cast("string")).alias("segment_value")))
    long = per.select(F.explode(segs).alias("s"), "types", "brands").filter(F.col("s.segment_value").isNotNull())
    return long.groupBy(F.col("s.segment").alias("segment"), F.col("s.segment_value").alias("segment_value")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("types").alias("mean_types"),
        F.stddev_samp("types").alias("sd_types"), F.avg("brands").alias("mean_brands"),
        F.stddev_samp("brands").alias("sd_brands"))


VARIETY_BY_SEGMENT_SQL = """
WITH per AS (SELECT u.customerId, count(DISTINCT p.productType) AS types, count(DISTINCT p.brand) AS brands
             FROM purchases u JOIN products p USING (productId) GROUP BY 1),
j AS (SELECT per.*, c.isFemale, c.yearOfBirth FROM per JOIN customers c USING (customerId)),
seg AS (SELECT 'isFemale' AS segment, lower(isFemale::VARCHAR) AS segment_value, types, brands FROM j
        WHERE isFemale IS NOT NULL
        UNION ALL SELECT 'yearOfBirth', yearOfBirth::VARCHAR, types, brands FROM j
        WHERE yearOfBirth BETWEEN 1960 AND 2000)
SELECT segment, segment_value, count(*)::BIGINT AS customers, avg(types) AS mean_types,
       stddev_samp(types) AS sd_types, avg(brands) AS mean_brands, stddev_samp(brands) AS sd_brands
FROM seg GROUP BY 1, 2
"""


def approx_product_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers and buyers per product (HyperLogLog++ sketches)."""
    t = load_tables(spark, data_dir)
    viewers = t.product_views.groupBy("productId").agg(F.approx_count_distinct("customerId", rsd).alias("viewers"))
    buyers = t.purchases.groupBy("productId").agg(F.approx_count_distinct("customerId", rsd).alias("buyers"))
    return (viewers.join(buyers, "productId", "full_outer")
            .select("productId", F.coalesce("viewers", F.lit(0)).cast("double").alias("viewers"),
                    F.coalesce("buyers", F.lit(0)).cast("double").alias("buyers")))


APPROX_PRICE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of list price and price paid (rank error 1 / accuracy)."""
    t = load_tables(spark, data_dir)
    parts = []
    for table, col in (("products", "price"), ("purchases", "purchasePrice")):
        x = F.col(col).cast("double")
        q = getattr(t, table).filter(x.isNotNull()).agg(F.percentile_approx(x, APPROX_PRICE_PROBS, accuracy).alias("q"))
        parts.append(q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PRICE_PROBS]).alias("p"),
                                                     F.col("q").alias("value"))).alias("z"))
                     .select(F.lit(f"{table}.{col}").alias("column_name"), F.col("z.p").alias("p"),
                             F.col("z.value").alias("value")))
    return parts[0].unionByName(parts[1])
