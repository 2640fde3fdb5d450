"""Features without leaks, saved models, and how well models rank."""

import os
import shutil

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cartwise.operators import evaluation as ev
from cartwise.operators import features as fe
from cartwise.plans import features, modelling
from cartwise.sources.tables import TABLE_NAMES, load_tables
from cartwise.sources.versioned import exists

KEYS = ["customerId", "productId"]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def without_outcomes(spark, tmp_path_factory):
    """The smallest tables, but with no purchase on or after the cutoff."""
    folder = str(tmp_path_factory.mktemp("history"))
    for name in TABLE_NAMES:
        if name != "purchases":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
    purchases = spark.read.parquet(os.path.join(data_dir("sf0.001"), "purchases.parquet"))
    purchases.where("date < '2026-01-01'").write.parquet(f"{folder}/purchases.parquet")
    return folder


def test_one_feature_row_a_pair_and_no_outcome_in_it(spark, without_outcomes):
    whole, history = (features.build_features(spark, f).cache() for f in (data_dir("sf0.001"), without_outcomes))
    t = load_tables(spark, data_dir("sf0.001"))
    pairs = t.labels_training.select("*", F.lit("train").alias("split")).union(
        t.labels_predict.select(*KEYS, F.lit(None), F.lit("predict")))
    assert rows(whole.select(*KEYS, "purchased", "split")) == rows(pairs)
    assert rows(whole) == rows(history)


def test_country_columns_mark_one_value_each(spark):
    found = features.build_features(spark, data_dir("sf0.001"))
    marks = [F.col(f"`{c}`").cast("int") for c in found.columns if c.startswith("country__")]
    assert len(marks) == 6 and found.where(sum(marks[1:], marks[0]) != 1).isEmpty()


def test_classifiers_and_feature_sets_beat_a_constant(spark, small_data):
    constant = {r["baseline"]: r["map"] for r in modelling.baseline_scores(spark, small_data).collect()}["constant"]
    found = modelling.compare_classifiers(spark, small_data).toPandas()
    assert len(found) == 42 and found.value.between(0, 1).all()
    sets = modelling.compare_feature_sets(spark, small_data).toPandas()
    assert len(sets) == 28 and sets.groupby("feature_set").features.first().to_dict() == {"initial": 29, "improved": 32}
    for table in (found, sets):
        assert (table[(table.split == "valid") & (table.metric == "mAP")].value > constant).all()


def test_leaderboard_reads_the_ledger_alone(spark, tmp_path):
    folder, ledger = data_dir("sf0.001"), f"{tmp_path}/ledger"
    grid = {"n_estimators": [2, 3, 4], "max_depth": [2, 3, 4, 5]}
    best = modelling.leaderboard(spark, folder, grid, ledger_dir=ledger).collect()
    files = sorted(os.listdir(ledger))
    again = modelling.leaderboard(spark, folder, grid, ledger_dir=ledger).collect()
    assert again == best and sorted(os.listdir(ledger)) == files and len(best) == 10
    runs = modelling.random_search(spark, folder, grid, ledger_dir=ledger).where("rank <= 10").collect()
    assert {(r["rank"], r["run"], r["valid_map"], r["train_map"]) for r in runs} == {
        (r["rank"], r["run"], r["valid_map"], r["train_map"]) for r in best}


def test_report_lists_a_split_without_rows(spark):
    scored = spark.createDataFrame([("valid", 1, 0.7, True), ("valid", 1, 0.2, False)],
                                   "split string, customerId long, score double, label boolean")
    names = spark.createDataFrame([("train",), ("valid",)], "split string")
    found = {(r["split"], r["metric"]): r["value"] for r in ev.metric_report(scored, splits=names).collect()}
    assert len(found) == 14 and found["valid", "mAP"] == 1.0 and found["valid", "accuracy"] == 1.0
    assert found["train", "mAP"] is found["train", "accuracy"] is None and found["train", "recall"] == 0.0


def test_rows_joined_once_for_all_folds_are_those_of_a_fit_for_each(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    labels = t.labels_training.withColumn("fold", (F.col("customerId") % 3).cast("int"))
    fit = lambda part: fe.fit_features(t.customers, t.products, t.purchases, t.product_views, part)
    model, history = fit(labels)
    together = model.transform_folds(labels, [0, 2], history, t.products, t.customers)
    assert list(together) == [0, 2]
    for fold, found in together.items():
        alone, _ = fit(labels.where(F.col("fold") != fold))
        assert rows(found.drop("fold")) == rows(alone.transform(labels))


def test_only_the_folds_asked_for_are_built(spark):
    found = modelling.fold_features(spark, data_dir("sf0.001"), seed=11, folds=[1])
    assert {tuple(r) for r in found.select("fold", "role").distinct().collect()} == {(1, "train"), (1, "valid")}
    assert not exists(spark, modelling._work_dir(spark, data_dir("sf0.001"), "fold-features-n3-s11-sim1/fold=0"))
