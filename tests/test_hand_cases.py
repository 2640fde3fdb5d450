"""Hand-computed cases: ties, nulls and boundaries on tiny tables built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise.functions.scan import global_positions, running_sums
from cartwise.operators import evaluation as ev
from cartwise.operators import features as fe
from cartwise.operators.cleaning import clean_products, to_pence
from cartwise.operators.customers import median_birth_year
from cartwise.operators.labels import derive_labels
from cartwise.operators.products import days_on_site, relative_price
from cartwise.plans.timeseries import daily_counts

SCORED = "customerId long, productId long, score double, label boolean"


def _scored(spark, cust, pairs):
    return spark.createDataFrame([(cust, i, s, bool(y)) for i, (y, s) in enumerate(pairs)], SCORED)


def test_average_precision_ties(spark):
    a = _scored(spark, 1, [(1, .9), (0, .8), (1, .7), (0, .1)])
    b = _scored(spark, 2, [(1, .5), (0, .5), (0, .5)])
    c = _scored(spark, 3, [(0, .9), (1, .6), (0, .6), (1, .2)])
    d = _scored(spark, 4, [(0, .9), (0, .3)])
    df = a.unionByName(b).unionByName(c).unionByName(d)
    aps = {r["customerId"]: r["ap"] for r in ev.customer_average_precision(df).collect()}
    assert aps == pytest.approx({1: 5 / 6, 2: 1 / 3, 3: 5 / 12})
    row = ev.mean_average_precision(df).first()
    assert row["customers"] == 3 and row["map"] == pytest.approx(19 / 36)


def test_average_precision_split_over_many_ranges(spark):
    # Force the running totals over several key ranges; the result must not change.
    rows = [(c, i, float((i * 7 + c) % 5) / 5, (i + c) % 3 == 0) for c in range(1, 6) for i in range(40)]
    df = spark.createDataFrame(rows, SCORED)
    steps = (df.groupBy("customerId", "score").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_neg", -F.col("score")))
    small = running_sums(steps, ["_neg"], ["n"], ["customerId"], rows_per_range=3).collect()
    big = running_sums(steps, ["_neg"], ["n"], ["customerId"]).collect()
    assert sorted((r["customerId"], r["score"], r["n_cum"]) for r in small) == \
        sorted((r["customerId"], r["score"], r["n_cum"]) for r in big)


def test_global_positions_many_ranges(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "a long, b long")
    got = sorted((r["a"], r["b"], r["position"]) for r in global_positions(df, ["a", "b"], rows_per_range=37).collect())
    expected = [(a, b, i + 1) for i, (a, b) in enumerate(sorted((i % 7, i) for i in range(500)))]
    assert got == expected


def test_threshold_metrics_case(spark):
    df = _scored(spark, 1, [(1, .9), (1, .5), (0, .6), (0, .1), (0, .2)])
    r = ev.threshold_metrics(df).first()
    assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((0.5, 0.5, 0.5))
    assert r["accuracy"] == pytest.approx(3 / 5)
    assert r["roc_auc_at_threshold"] == pytest.approx(7 / 12)
    cells = {(r["actual"], r["predicted"]): r["count"] for r in ev.confusion_matrix(df).collect()}
    assert cells == {(True, True): 1, (True, False): 1, (False, True): 1, (False, False): 2}


def test_adjust_prior_case(spark):
    df = spark.createDataFrame([(s,) for s in (0.0, 0.5, 0.8, 0.98, 1.0)], "s double")
    got = [r[0] for r in df.select(ev.adjust_prior(F.col("s"), 0.02, 0.5)).collect()]
    assert got == pytest.approx([0.0, 0.02, 0.075472, 0.5, 1.0], abs=1e-6)


def test_ranked_hit_vector_padding(spark):
    df = _scored(spark, 1, [(0, .9), (1, .5), (0, .1)])
    assert ev.ranked_hit_vector(df, 5).first()["hits"] == [0, 1, 0, -1, -1]


def test_median_birth_year(spark):
    customers = spark.createDataFrame([(1, 1980), (2, 1991), (3, 1950)], "customerId long, yearOfBirth int")
    labels = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (9, 10)], "customerId long, productId long")
    r = median_birth_year(customers, labels).first()
    assert (r["customers"], r["median_year"]) == (2, 1985)


def test_popularity_and_affinity(spark):
    products = spark.createDataFrame([(1, "a", "t", True), (2, "a", "t", False), (3, "b", "u", True)],
                                     "productId long, brand string, productType string, onSale boolean")
    hist = spark.createDataFrame([(5, 1, 100), (5, 2, 100), (5, 3, 200)],
                                 "customerId long, productId long, purchasePrice long")
    aff = {(r["level"], r["value"]): r["rate"] for r in fe.customer_affinity(hist, products).collect()}
    assert aff[("brand", "a")] == pytest.approx(2 / 3) and aff[("brand", "b")] == pytest.approx(1 / 3)
    customers = spark.createDataFrame([(i,) for i in range(100)], "customerId long")
    buyers = spark.createDataFrame([(c, 1, 1) for c in range(9)], "customerId long, productId long, purchasePrice long")
    labels = spark.createDataFrame([(c,) for c in range(20)], "customerId long")
    pop = fe.item_popularity(buyers, products, customers, labels)
    r = pop.filter("level = 'productId' AND value = '1'").first()
    assert r["buyers"] == 9 and r["log_rate"] == pytest.approx(-1.0)


def test_relative_price_groups(spark):
    products = spark.createDataFrame([(1, "a", "t", 100), (2, "a", "t", 200), (3, "a", "t", 300), (4, "b", "u", 50)],
                                     "productId long, brand string, productType string, price long")
    z = {r["productId"]: r["productId_priceToType"] for r in relative_price(products).collect()}
    assert z[1] == pytest.approx(-1) and z[2] == pytest.approx(0) and z[3] == pytest.approx(1)
    assert z[4] is None


def test_listing_date_imputation_and_pence(spark):
    def day(d):
        return dt.datetime(2025, 1, d)

    rows = [(1, "a", "t", Decimal("19.99"), True, day(1)), (2, "a", "t", Decimal("0.29"), True, day(3)),
            (3, "a", "t", Decimal("0.00"), True, None), (4, "b", "t", Decimal("1.00"), True, day(10)),
            (5, "c", "t", Decimal("1.00"), True, None)]
    df = spark.createDataFrame(rows, "productId long, brand string, productType string, price decimal(12,2), "
                                     "onSale boolean, dateOnSite timestamp_ntz")
    out = {r["productId"]: r for r in clean_products(df).collect()}
    assert out[3]["dateOnSite"] == day(2) and out[5]["dateOnSite"] == day(4)
    assert (out[1]["price"], out[2]["price"], out[3]["price"]) == (1999, 29, 0)


def test_days_on_site_floor(spark):
    as_of = dt.datetime(2026, 2, 1)
    df = spark.createDataFrame([(1, as_of - dt.timedelta(hours=12)), (2, as_of - dt.timedelta(days=1)), (3, None)],
                               "productId long, dateOnSite timestamp_ntz")
    got = {r["productId"]: r["daysOnSite"] for r in days_on_site(df, as_of).collect()}
    assert got == {1: -1, 2: -1, 3: None}


def test_labels_at_cutoff_and_repeats(spark):
    cutoff = dt.datetime(2026, 1, 1)
    views = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 3)], "customerId long, productId long")
    buys = spark.createDataFrame([(1, 1, cutoff), (1, 1, cutoff + dt.timedelta(days=3)),
                                  (1, 2, cutoff - dt.timedelta(seconds=1))],
                                 "customerId long, productId long, date timestamp_ntz")
    got = sorted(tuple(r) for r in derive_labels(views, buys, cutoff).collect())
    assert got == [(1, 1, True), (1, 2, False), (2, 3, False)]


def test_daily_calendar_and_rolling(spark):
    from pyspark.sql import Window
    def day(d):
        return dt.datetime(2025, 3, d, 10)

    df = spark.createDataFrame([(day(1),), (day(3),), (day(3),)] + [(day(4),)] * 4, "date timestamp_ntz")
    daily = daily_counts(df)
    assert [r["purchases"] for r in daily.orderBy("day").collect()] == [1, 0, 2, 4]
    w = Window.orderBy("day")
    rolled = daily.select(F.when(F.row_number().over(w) >= 3, F.sum("purchases").over(w.rowsBetween(-2, 0))))
    assert [r[0] for r in rolled.collect()] == [None, None, 3, 6]


def test_to_pence_exact(spark):
    df = spark.createDataFrame([(Decimal("19.99"),), (Decimal("0.29"),), (None,)], "p decimal(12,2)")
    assert [r[0] for r in df.select(to_pence(F.col("p"))).collect()] == [1999, 29, None]


def test_raw_csv_reads_with_declared_schema(spark, tmp_path):
    # A made-up export: flags as 0/1 and true/false, \N for a missing date, columns out of order.
    text = ("productId,price,brand,productType,onSale,dateOnSite\n"
            "1,19.99,a,t,1,2025-01-02 10:00:00.123\n"
            "2,0.00,b,t,false,\\N\n")
    path = tmp_path / "products.txt"
    path.write_text(text)
    from cartwise.sources.tables import SCHEMAS, read_csv_table
    df = read_csv_table(spark, str(path), "products")
    assert df.schema == SCHEMAS["products"]
    rows = sorted(df.collect())
    assert rows[0]["onSale"] is True and rows[1]["onSale"] is False
    assert rows[0]["dateOnSite"] == dt.datetime(2025, 1, 2, 10, 0, 0, 123000) and rows[1]["dateOnSite"] is None
    assert rows[0]["price"] == Decimal("19.99")
