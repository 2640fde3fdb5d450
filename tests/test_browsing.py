"""Examples per view, a model that ages, and drift between label sets."""

import os
import shutil

import numpy as np
import pytest
from conftest import data_dir

from cartwise.operators.drift import feature_drift
from cartwise.operators.features import BASE_FEATURES, FeatureModel
from cartwise.plans import browsing, features
from cartwise.session import ALL_KEYS
from cartwise.sources.tables import TABLE_NAMES


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def first_half(spark, tmp_path_factory):
    """The smallest tables without any event from 15 January on."""
    folder = str(tmp_path_factory.mktemp("half"))
    for name in TABLE_NAMES:
        if name in ("purchases", "product_views"):
            table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
            table.where("date < '2026-01-15'").write.parquet(f"{folder}/{name}.parquet")
        else:
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
    return folder


def test_later_events_change_no_example_but_its_outcome(spark, first_half):
    whole = browsing.view_examples(spark, data_dir("sf0.001")).where("date < '2026-01-15'")
    assert rows(whole.drop("purchased")) == rows(browsing.view_examples(spark, first_half).drop("purchased"))


def test_drift_equals_numpy(spark):
    folder = data_dir("sf0.001")
    found = features.feature_drift(spark, folder).toPandas().set_index("feature")
    built = features.build_features(spark, folder).toPandas()
    assert set(found.index) == set(BASE_FEATURES)
    for name in BASE_FEATURES:
        train, predict = (np.sort(built[name][built.split == s].dropna().astype(float)) for s in ("train", "predict"))
        values = np.union1d(train, predict)
        shares = [np.searchsorted(side, values, "right") / len(side) for side in (train, predict)]
        assert found.drift[name] == pytest.approx(np.abs(shares[0] - shares[1]).max())
        assert found.train_mean[name] == pytest.approx(train.mean()) and found.predict_mean[name] == pytest.approx(predict.mean())


def test_drift_of_equal_separate_and_missing_values(table):
    schema = "same int, apart double, gone boolean"
    train = table([(1, 0.5, True), (2, 0.7, None), (2, None, False)], schema)
    predict = table([(2, 3.0, None), (1, 4.0, None), (2, 3.0, None)], schema)
    found = {r["feature"]: r for r in feature_drift(train, predict, train.columns).collect()}
    assert found["same"]["drift"] == 0 and found["apart"]["drift"] == 1 and found["apart"]["train_mean"] == pytest.approx(0.6)
    assert found["gone"]["train_mean"] == 0.5 and found["gone"]["predict_mean"] is found["gone"]["drift"] is None


def test_dealt_rows_are_shuffled_once_for_all_tables_by_customer(spark, table):
    model = FeatureModel({
        "items": table([(1, "b", "t", 2.0)], "productId long, brand string, productType string, price double"),
        "pairs": table([(1, 1, 5)], "customerId long, productId long, views long"),
        "types": table([(1, "t", 6)], "customerId long, productType string, type_views long"),
        "brands": table([(2, "b", 7)], "customerId long, brand string, brand_views long"),
        "people": table([(1, 1980)], "customerId long, yearOfBirth int")}, 1980, 1, (), False)
    pairs = table([(1, 1), (2, 1), (1, 9), (None, 1), (1, 1)], "customerId long, productId long")
    names = ["customerId", "productId", "price", "views", "type_views", "brand_views", "yearOfBirth"]
    settings = {ALL_KEYS: "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        dealt = model._joined(pairs, deal=True).select(names)
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        rows = sorted(dealt.collect(), key=str)
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert plan.count("Exchange hashpartitioning") == 7  # the rows by product and by customer, and each of five tables
    assert rows == sorted(model._joined(pairs).select(names).collect(), key=str) and len(rows) == 5
