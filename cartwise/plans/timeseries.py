"""Daily purchase and listing series on a dense calendar.

Rows are first reduced to one count per day (partial aggregation), and the
calendar is generated from the first and last day with `sequence`, so every
step after the first aggregate works on a table of days, whose size is
bounded by the date range rather than by the number of rows. Windows over the
calendar (trailing sums) are therefore cheap even without a partition key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import NO_DISCOUNT, clean_products
from ..sources.tables import load_tables


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar(days: DataFrame, start=None, end=None) -> DataFrame:
    """All days from start to end (defaults: the first and last day in `days`)."""
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = F.lit(_as_date(start)).cast("date") if start is not None else F.col("lo")
    hi = F.lit(_as_date(end)).cast("date") if end is not None else F.col("hi")
    return bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))


def daily_counts(df: DataFrame, ts: str = "date", start=None, end=None, name: str = "purchases") -> DataFrame:
    """Rows per calendar day, every day from start to end, 0 when empty."""
    per_day = df.groupBy(F.to_date(F.col(ts)).alias("day")).agg(F.count(F.lit(1)).alias(name))
    cal = calendar(per_day, start, end)
    return (cal.join(per_day, "day", "left")
            .select("day", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def daily_purchases(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Purchases per calendar day on a dense calendar."""
    return daily_counts(load_tables(spark, data_dir).purchases, start=start, end=end)


_CAL_SQL = """
WITH d AS (SELECT date::DATE AS day, count(*) AS n FROM purchases GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day),
daily AS (SELECT cal.day, coalesce(d.n, 0) AS n FROM cal LEFT JOIN d USING (day))
"""

DAILY_PURCHASES_SQL = _CAL_SQL + "SELECT day, n::BIGINT AS purchases FROM daily"


def weekend_split(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily counts split into a weekday column and a weekend column."""
    daily = daily_purchases(spark, data_dir, start, end)
    weekend = F.weekday("day") >= 5
    return daily.select("day", F.when(~weekend, F.col("purchases")).alias("weekday_purchases"),
                        F.when(weekend, F.col("purchases")).alias("weekend_purchases"))


WEEKEND_SPLIT_SQL = _CAL_SQL + """
SELECT day, CASE WHEN isodow(day) <= 5 THEN n END::BIGINT AS weekday_purchases,
       CASE WHEN isodow(day) > 5 THEN n END::BIGINT AS weekend_purchases FROM daily
"""


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per day of the week, Monday = 0."""
    p = load_tables(spark, data_dir).purchases
    return (p.groupBy(F.weekday(F.to_date("date")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("purchases"))
            .select(F.col("weekday").cast("int").alias("weekday"), _day_name(F.col("weekday")).alias("day_name"),
                    "purchases"))


def _day_name(weekday) -> F.Column:
    # English day names, Monday first (weekday 0 to 6).
    names = F.array(*[F.lit(n) for n in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                          "Saturday", "Sunday")])
    return F.element_at(names, weekday.cast("int") + 1)


WEEKDAY_TOTALS_SQL = """
SELECT (isodow(date) - 1)::INT AS weekday, dayname(date) AS day_name, count(*)::BIGINT AS purchases
FROM purchases GROUP BY 1, 2
"""


def weekday_seasonality(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily counts standardised within each Monday-start week, averaged per weekday."""
    daily = daily_purchases(spark, data_dir, start, end).withColumn("week", F.date_trunc("week", "day"))
    weeks = daily.groupBy("week").agg(F.avg(F.col("purchases").cast("double")).alias("_m"),
                                      F.stddev_samp(F.col("purchases").cast("double")).alias("_s"))
    z = F.try_divide(F.col("purchases") - F.col("_m"), F.col("_s"))
    scored = daily.join(weeks, "week", "inner").select(F.weekday("day").alias("weekday"), z.alias("z"))
    return (scored.groupBy("weekday").agg(F.avg("z").alias("mean_z"))
            .select(F.col("weekday").cast("int").alias("weekday"), _day_name(F.col("weekday")).alias("day_name"),
                    "mean_z"))


WEEKDAY_SEASONALITY_SQL = _CAL_SQL + """,
w AS (SELECT *, date_trunc('week', day) AS wk FROM daily),
s AS (SELECT wk, avg(n) AS m, stddev_samp(n) AS sd FROM w GROUP BY 1),
z AS (SELECT w.day, (w.n - s.m) / nullif(s.sd, 0) AS z FROM w JOIN s USING (wk))
SELECT (isodow(day) - 1)::INT AS weekday, dayname(day) AS day_name, avg(z) AS mean_z FROM z GROUP BY 1, 2
"""


def top_discount_series(spark: SparkSession, data_dir: str, n: int = 10, start=None, end=None) -> DataFrame:
    """Daily counts, dense calendar, for each of the n most used discount types."""
    p = load_tables(spark, data_dir).purchases
    code = F.coalesce(F.col("discountType"), F.lit(NO_DISCOUNT))
    totals = p.groupBy(code.alias("discountType")).agg(F.count(F.lit(1)).alias("n"))
    top = [r["discountType"] for r in totals.orderBy(F.col("n").desc(), F.col("discountType").asc())
           .limit(n).collect()]
    per = (p.select(F.to_date("date").alias("day"), code.alias("discountType"))
           .filter(F.col("discountType").isin(top))
           .groupBy("day", "discountType").agg(F.count(F.lit(1)).alias("purchases")))
    days = p.select(F.to_date("date").alias("day"))
    grid = calendar(days, start, end).select("day", F.explode(F.array(*[F.lit(c) for c in top])).alias("discountType"))
    return (grid.join(per, ["day", "discountType"], "left")
            .select("day", "discountType", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases")))


TOP_DISCOUNT_SERIES_SQL = """
WITH p AS (SELECT date::DATE AS day, coalesce(discountType, 'No Discount') AS discountType FROM purchases),
top AS (SELECT discountType FROM p GROUP BY 1 ORDER BY count(*) DESC, discountType ASC LIMIT 10),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM p), (SELECT max(day) FROM p), INTERVAL 1 DAY))::DATE AS day),
c AS (SELECT day, discountType, count(*) AS n FROM p GROUP BY 1, 2)
SELECT cal.day, top.discountType, coalesce(c.n, 0)::BIGINT AS purchases
FROM cal CROSS JOIN top LEFT JOIN c ON c.day = cal.day AND c.discountType = top.discountType
"""


def rolling_listings(spark: SparkSession, data_dir: str, window: int = 30, brand: str | None = None) -> DataFrame:
    """Products listed per day and their trailing sum over `window` days."""
    products = clean_products(load_tables(spark, data_dir).products)
    if brand is not None:
        products = products.filter(F.col("brand") == F.lit(brand))
    daily = daily_counts(products.filter(F.col("dateOnSite").isNotNull()), "dateOnSite", name="listed")
    # One row per calendar day: a window over the whole (bounded) calendar.
    ordered = Window.orderBy("day")
    trailing = ordered.rowsBetween(-(window - 1), 0)
    return daily.select("day", "listed",
                        F.when(F.row_number().over(ordered) >= window, F.sum("listed").over(trailing))
                        .cast("long").alias("rolling_sum"))


ROLLING_LISTINGS_SQL = """
WITH p AS (SELECT *, epoch_us(dateOnSite)::HUGEINT AS m FROM products),
bm AS (SELECT brand, avg(m) AS bm FROM p WHERE m IS NOT NULL GROUP BY brand),
f AS (SELECT p.*, coalesce(p.m, bm.bm) AS f FROM p LEFT JOIN bm ON p.brand = bm.brand),
om AS (SELECT avg(f) AS om FROM f),
c AS (SELECT make_timestamp((round_even(coalesce(f, om) / 1e6, 0) * 1000000)::BIGINT)::DATE AS day FROM f, om),
d AS (SELECT day, count(*) AS n FROM c WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day),
daily AS (SELECT cal.day, coalesce(d.n, 0) AS listed FROM cal LEFT JOIN d USING (day))
SELECT day, listed::BIGINT AS listed,
       CASE WHEN row_number() OVER (ORDER BY day) >= 30
            THEN sum(listed) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END::BIGINT AS rolling_sum
FROM daily
"""
