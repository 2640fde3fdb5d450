"""Property and brute-force checks for jobs without a SQL statement."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cartwise.operators import resample as rs
from cartwise.plans import evaluation, features, live, modelling, profiling
from cartwise.plans.cleaning import narrow_types, stage_tables
from cartwise.sources.tables import load_tables
from conftest import data_dir

KEYS = ["customerId", "productId"]


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.01")


def test_undersample_and_oversample(spark, small):
    labels = load_tables(spark, small).labels_training
    u1 = rs.undersample(labels.repartition(2), "purchased", KEYS, 5)
    u2 = rs.undersample(labels.repartition(9), "purchased", KEYS, 5)
    rows1 = sorted(tuple(r) for r in u1.collect())
    assert rows1 == sorted(tuple(r) for r in u2.collect())
    counts = pd.Series([r[2] for r in rows1]).value_counts()
    assert counts[True] == counts[False] == labels.filter("purchased").count()
    assert len(set(rows1)) == len(rows1)
    o = rs.oversample(labels, "purchased", KEYS, 5)
    oc = {r[0]: r[1] for r in o.groupBy("purchased").count().collect()}
    assert oc[True] == oc[False] == labels.filter("NOT purchased").count()
    o2 = rs.oversample(labels.repartition(5), "purchased", KEYS, 5)
    assert sorted(tuple(r) for r in o.collect()) == sorted(tuple(r) for r in o2.collect())
    assert o.subtract(labels).count() == 0


def test_sample_rows(spark, small):
    labels = load_tables(spark, small).labels_training
    a = rs.sample_rows(labels.repartition(4), 500, 1, KEYS).collect()
    b = rs.sample_rows(labels.repartition(13), 500, 1, KEYS).collect()
    c = rs.sample_rows(labels, 500, 2, KEYS).collect()
    assert len(a) == 500 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert len(rs.sample_rows(labels, 10 ** 9, 1, KEYS).collect()) == labels.count()


def test_class_prior_and_baselines(spark, small):
    r = modelling.class_prior(spark, small).first()
    assert r["resampled_prior"] == 0.5 and r["true_prior"] == pytest.approx(r["positives"] / r["rows"])
    base = {x["baseline"]: x["map"] for x in modelling.baseline_scores(spark, small).collect()}
    labels = load_tables(spark, small).labels_training.toPandas()
    folds = modelling.fold_table(spark, small).toPandas()
    m = labels.merge(folds, on="customerId")
    share = m.groupby(["fold", "customerId"]).purchased.mean()
    expected = share[share > 0].groupby(level=0).mean().mean()
    assert base["constant"] == pytest.approx(expected)
    assert 0 <= base["random"] <= 1


def _brute_knn(x, k):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(d, np.inf)
    return d


def test_brand_embedding_matches_numpy(spark):
    folder = data_dir("sf0.001")
    prof = features.brand_catalogue_profile(spark, folder).toPandas()
    types = sorted(prof.productType.unique())
    wide = prof.pivot(index="brand", columns="productType")
    mat = np.hstack([wide["share"][types].to_numpy(), wide["median_z"][types].to_numpy()])
    c = mat - mat.mean(0)
    _, s, vt = np.linalg.svd(c, full_matrices=False)
    emb = features.brand_embedding(spark, folder).toPandas().set_index("brand").loc[wide.index]
    for k in range(5):
        if s[k] ** 2 / max((s ** 2).sum(), 1e-300) <= 1e-12:
            assert np.allclose(emb[f"brand_pca_{k}"], 0)
            continue
        v = vt[k] * (1 if vt[k][np.argmax(np.abs(vt[k]))] >= 0 else -1)
        assert np.allclose(emb[f"brand_pca_{k}"].to_numpy(), c @ v, atol=1e-6)
    assert np.allclose(emb.sum().to_numpy(), 0, atol=1e-8)


def test_price_density_and_correlation(spark):
    folder = data_dir("sf0.001")
    prices = load_tables(spark, folder).products.select(F.col("price").cast("double")).toPandas().price.dropna()
    x = prices.to_numpy()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    got = profiling.price_density(spark, folder).toPandas().set_index("price").density
    for g in (0.0, 55.0, 300.0):
        want = np.exp(-((g - x) ** 2) / (2 * h * h)).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert got[g] == pytest.approx(want, rel=1e-9)
    corr = profiling.correlation_matrix(spark, folder).toPandas()
    assert len(corr) == 28
    t = load_tables(spark, folder)
    pv = t.product_views.toPandas()
    agg = pv.groupby(KEYS).agg(views=("date", "size"), **{c: (c, "sum") for c in
                                                          ["viewOnly", "imageZoom", "changeThumbnail",
                                                           "viewCatwalk", "view360", "sizeGuide"]})
    lab = t.labels_training.toPandas().merge(agg.reset_index(), on=KEYS, how="left").fillna(0)
    lab["purchased"] = lab.purchased.astype(float)
    r = corr[(corr.var_x == "views") & (corr.var_y == "purchased")]["corr"].iloc[0]
    assert r == pytest.approx(lab.views.astype(float).corr(lab.purchased), rel=1e-9)


def test_calibration_by_quantile_brute_force(spark, small):
    scored = evaluation.scored_training(spark, small).toPandas()
    s = scored.score.to_numpy()
    edges = sorted(set(np.quantile(s, [k / 10 for k in range(11)], method="linear")))
    got = evaluation.calibration_by_quantile(spark, small, bins=10).toPandas().set_index("bin")
    bins = np.maximum(1, np.searchsorted(np.array(edges), s, side="left"))
    want = pd.Series(bins).value_counts()
    for b, n in want.items():
        assert got.loc[b, "count"] == n


def test_approximations_within_bounds(spark):
    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    got = profiling.approx_product_reach(spark, folder).toPandas().set_index("productId")
    exact = t.product_views.groupBy("productId").agg(F.count_distinct("customerId").alias("v")).toPandas()
    for _, r in exact.iterrows():
        assert abs(got.loc[r.productId, "viewers"] - r.v) <= max(0.05 * r.v, 2)
    q = profiling.approx_price_quantiles(spark, folder).toPandas()
    price = t.products.select(F.col("price").cast("double")).toPandas().price.dropna().to_numpy()
    for _, r in q[q.column_name == "products.price"].iterrows():
        assert (price <= r.value).mean() >= r.p - 0.01 and (price < r.value).mean() <= r.p + 0.01


def test_narrow_types_rules(spark):
    rows = {(r["table_name"], r["column_name"]): r["narrow_type"]
            for r in narrow_types(spark, data_dir("sf0.001")).collect()}
    assert rows[("labels_predict", "purchase_probability")] == "DOUBLE"
    assert rows[("product_views", "viewOnly")] == "BOOLEAN"
    assert rows[("products", "price")] == "DECIMAL(12,2)"
    assert rows[("products", "productId")] == "INT"


def test_stage_tables_resumes_after_partial_write(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="staged-")
    # A folder left by a stopped run: some rows and no commit marker.
    spark.sparkContext._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    load_tables(spark, folder).purchases.limit(5).write.parquet(os.path.join(out, "purchases", "v0-stopped"))
    spark.sparkContext._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    first = {r["table_name"]: r["row_count"] for r in stage_tables(spark, folder, out).collect()}
    again = {r["table_name"]: r["row_count"] for r in stage_tables(spark, folder, out).collect()}
    t = load_tables(spark, folder)
    assert first == again == {n: getattr(t, n).count() for n in first}


def test_live_view_counts_restart(spark):
    folder = data_dir("sf0.001")
    views = load_tables(spark, folder).product_views
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    halves = views.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(os.path.join(src, "product_views.parquet"))
    live.live_view_counts(spark, src, work)
    halves[1].coalesce(1).write.mode("append").parquet(os.path.join(src, "product_views.parquet"))
    got = live.live_view_counts(spark, src, work)
    want = views.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("view_count"), F.min("date").alias("first_view"),
                                    F.max("date").alias("last_view"))
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0


def test_export_overwrites(spark):
    folder = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "preds")
    n1 = features.export_predictions(spark, folder, out).count()
    n2 = features.export_predictions(spark, folder, out).count()
    plain = spark.read.option("header", True).csv(out)
    assert n1 == n2 == plain.count() == load_tables(spark, folder).labels_predict.count()
    assert plain.columns == ["customerId", "productId", "purchase_probability"]


def test_cross_validation_beats_constant(spark, small):
    cv = modelling.cross_validate(spark, small).toPandas()
    assert len(cv) == 42 and cv.value.between(0, 1).all()
    valid = cv[(cv.split == "valid") & (cv.metric == "mAP")].value.mean()
    const = {r["baseline"]: r["map"] for r in modelling.baseline_scores(spark, small).collect()}["constant"]
    assert valid >= const + 0.05


def test_random_search_resumes(spark, small):
    grid = {"max_depth": [2, 3], "n_estimators": [3]}
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "runs")
    first = modelling.random_search(spark, small, grid, n_runs=6, seed=9, ledger_dir=ledger, stop_after=1).collect()
    assert len(first) == 1
    final = modelling.random_search(spark, small, grid, n_runs=6, seed=9, ledger_dir=ledger).collect()
    draws = modelling._draws(grid, 6, 9)
    firsts = {}
    for i, d in enumerate(draws):
        firsts.setdefault(tuple(sorted((k, str(v)) for k, v in d.items())), i)
    assert sorted(r["run"] for r in final) == sorted(firsts.values())
    assert {tuple(sorted(r["params"].items())) for r in final} == set(firsts)
    assert sorted(r["rank"] for r in final) == list(range(1, len(final) + 1))
    kept = {r["run"]: r["valid_map"] for r in final}
    assert kept[first[0]["run"]] == first[0]["valid_map"]
