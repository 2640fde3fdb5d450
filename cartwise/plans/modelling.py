"""Folds, rebalancing, training, search and the end-to-end prediction job.

Intermediate tables (folds, per-fold features, models, the search ledger)
live under the session's checkpoint folder, which on a cluster is shared
storage; a rerun finds complete outputs there and reuses them.
"""

from __future__ import annotations

import hashlib
import json
import logging
import random
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import features as fe
from ..operators import folds as fo
from ..operators import neighbours as nb
from ..operators import resample as rs
from ..operators import training as tr
from ..operators.cleaning import clean_products, clean_purchases
from ..operators.customers import DEFAULT_KEPT_COUNTRIES, OTHER, country_indicators
from ..operators.labels import pair_view_counts, target_window
from ..operators.trees import EXTRA_TREES, RANDOM_FOREST, TreeSettings, fit_trees, score_trees
from ..session import materialize, scratch_path, work_dir
from ..sources.export import read_predictions, write_predictions
from ..sources.staging import is_complete, read_staged, stage_tables
from ..sources.versioned import exists, latest_version, new_version_path, read_latest, write_version
from ..sources.tables import TABLE_NAMES, load_tables

log = logging.getLogger(__name__)

KEYS = ["customerId", "productId"]
LABEL = "purchased"

# Settings for the many fits inside cross-validation and search: fewer, larger boosting steps.
CV_SETTINGS = TreeSettings(learning_rate=0.1, n_estimators=60, max_depth=6)

# Default search grid (parameter name -> values to draw from).
DEFAULT_GRID = {"learning_rate": [0.05, 0.2], "min_split_loss": [0.0, 1.0], "max_depth": [4, 6], "subsample": [0.7, 1.0],
                "n_estimators": [30, 60], "scale_pos_weight": [1.0]}
#: Search runs that are trained side by side.
SEARCH_BATCH = 8

# The feature sets that compare_feature_sets sets side by side: columns, and countries with a column of their own.
FEATURE_SETS = {
    "initial": (fe.BASE_FEATURES, ("United Kingdom", "France", "United States", "Germany", "Australia", "Russia", "Italy",
                                   "Spain", "Denmark", "Unknown")),
    "improved": ([c for c in fe.BASE_FEATURES + fe.SIMILARITY_FEATURES
                  if c not in ("newCustomer", "isPremier", "productId_customerPurchaseRate")], DEFAULT_KEPT_COUNTRIES),
}


def _work_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder per code version, data folder and job under the checkpoint root."""
    return work_dir(spark, data_dir, name)


def fold_table(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42) -> DataFrame:
    """The (customerId, fold) table, written once and reused."""
    path = _work_dir(spark, data_dir, f"folds-n{n_folds}-s{seed}")
    if not is_complete(spark, path):
        labels = load_tables(spark, data_dir).labels_training
        write_version(fo.assign_folds(labels, n_folds, seed), path)
    return read_latest(spark, path)


def assign_folds(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42) -> DataFrame:
    """Grouped, stratified folds of the training customers."""
    return fold_table(spark, data_dir, n_folds, seed)


def fold_sizes(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42) -> DataFrame:
    """Rows, positives and percent of training label rows per fold."""
    labels = load_tables(spark, data_dir).labels_training
    return fo.fold_sizes(labels, fold_table(spark, data_dir, n_folds, seed))


def fold_features(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42,
                  similarity: bool = True, folds: Sequence[int] | None = None) -> DataFrame:
    """Feature tables per fold: lookups fitted on the other folds' label pairs.

    Stored partitioned by fold and role ('train' = other folds, 'valid' = the
    fold itself); a complete partition is not rebuilt. `folds` names those to
    return, all by default.
    """
    folds = range(n_folds) if folds is None else folds
    root = _work_dir(spark, data_dir, f"fold-features-n{n_folds}-s{seed}-sim{int(similarity)}")
    parts = {(k, role): f"{root}/fold={k}/role={role}" for k in folds for role in ("train", "valid")}
    missing = [part for part, path in parts.items() if not is_complete(spark, path)]
    if missing:
        t = load_tables(spark, data_dir)
        labels = t.labels_training.join(fold_table(spark, data_dir, n_folds, seed), "customerId", "inner")
        products = clean_products(t.products)
        model, hist = fe.fit_features(t.customers, products, clean_purchases(t.purchases), t.product_views, labels,
                                      similarity=similarity)
        rows = model.transform_folds(labels.select(*KEYS, LABEL, "fold"), sorted({k for k, _ in missing}), hist, products,
                                     t.customers, keep=["country"])
        for k, role in missing:
            own = F.col("fold") == k if role == "valid" else F.col("fold") != k
            write_version(rows[k].where(own).drop("fold"), parts[k, role])
    out = None
    for (k, role), path in parts.items():
        part = read_latest(spark, path).withColumn("fold", F.lit(k)).withColumn("role", F.lit(role))
        out = part if out is None else out.unionByName(part)
    return out


def _feature_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (*KEYS, LABEL, "fold", "role", "split", "country")]


def _prepare(train: DataFrame, others: list[DataFrame], cols: list[str]):
    stats = tr.feature_stats(train, cols)
    return [tr.as_numeric(tr.apply_standardise(d, stats), cols) for d in [train, *others]]


def resample(df: DataFrame, method: str, features: list[str], seed: int) -> DataFrame:
    """Rebalance training rows: 'under', 'over', 'smote', 'tomek' or 'none'."""
    if method == "under":
        return rs.undersample(df, LABEL, KEYS, seed)
    if method == "over":
        return rs.oversample(df, LABEL, KEYS, seed)
    if method == "smote":
        return nb.smote(df, features, LABEL, KEYS, seed)
    if method == "tomek":
        return nb.tomek_links(df, features, LABEL, KEYS, seed)
    if method == "none":
        return df
    raise ValueError(f"unknown resampler {method}")


def _fold_rows(spark: SparkSession, data_dir: str, n_folds: int, seed: int, resampler: str,
               features: Sequence[str] | None, kept_countries: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    """Rows to learn from and to check on, for every fold, and their feature columns.

    Standardised with the training side's statistics; only that side is
    rebalanced. Written once.
    """
    store = fold_features(spark, data_dir, n_folds, seed)
    if kept_countries:
        store = country_indicators(store.drop(*(c for c in store.columns if c.startswith("country__"))), kept_countries)
    countries = [f"country__{c}" for c in [*(kept_countries or DEFAULT_KEPT_COUNTRIES), OTHER]]
    cols = [*features, *countries] if features else _feature_cols(store)
    parts = []
    for k in range(n_folds):
        train, valid = (store.where((F.col("fold") == k) & (F.col("role") == role)).select(*KEYS, LABEL, *cols)
                        for role in ("train", "valid"))
        train, valid = _prepare(train, [valid], cols)
        parts += [part.withColumns({"fold": F.lit(k), "split": F.lit(split)}) for part, split in (
            (resample(train, resampler, cols, seed + k), "train"), (valid, "valid"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return materialize(rows, "fold-rows"), cols


def evaluate_runs(rows: DataFrame, cols: Sequence[str], runs: Mapping[int, TreeSettings], n_folds: int) -> DataFrame:
    """(run, fold, split, metric, value, seconds) of every run's model on every fold.

    rows are those of _fold_rows. The models of all runs and folds are trained
    side by side, each row is scored once by each model that it belongs to, and
    seconds is the training time of the model.
    """
    settings = {run * n_folds + k: s for run, s in runs.items() for k in range(n_folds)}
    own = F.explode(F.array(*[F.lit(run * n_folds) for run in runs]))
    rows = rows.withColumn("model", own).withColumn("model", F.col("model") + F.col("fold"))
    trees = materialize(fit_trees(rows.where("split = 'train'"), cols, settings, LABEL), "trees")
    scored = score_trees(trees, rows, cols, [m for m, s in settings.items() if s.forest]).withColumnRenamed(LABEL, "label")
    metrics = ev.metric_report(scored, ["model", "split"])
    times = trees.groupBy("model").agg(F.max("seconds").alias("seconds"))
    return metrics.join(times, "model", "left").select(
        F.floor(F.col("model") / n_folds).cast("int").alias("run"), (F.col("model") % n_folds).alias("fold"), "split",
        "metric", "value", "seconds")


def _evaluate(spark: SparkSession, data_dir: str, runs: Mapping[str, TreeSettings], n_folds: int, seed: int,
              resampler: str = "under", features: Sequence[str] | None = None,
              kept_countries: Sequence[str] | None = None) -> DataFrame:
    """(name, fold, split, metric, value) of each named run; the time of each fold is logged and kept."""
    rows, cols = _fold_rows(spark, data_dir, n_folds, seed, resampler, features, kept_countries)
    found = materialize(evaluate_runs(rows, cols, dict(enumerate(runs.values())), n_folds), "metrics")
    found = found.withColumn("name", F.element_at(F.array(*map(F.lit, runs)), F.col("run") + 1))
    times = (found.select("name", "fold", F.lit(resampler).alias("resampler"), F.lit(len(cols)).alias("features"), "seconds")
             .distinct())
    times.write.mode("append").parquet(_work_dir(spark, data_dir, "fold-times"))
    for r in times.collect():
        log.info("%s, fold %d trained in %.1f s", r["name"], r["fold"], r["seconds"])
    return found.withColumn("features", F.lit(len(cols))).drop("run", "seconds")


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42,
                   settings: TreeSettings = CV_SETTINGS, resampler: str = "under",
                   features: Sequence[str] | None = None) -> DataFrame:
    """(fold, split, metric, value): seven metrics for both sides of every fold.

    `features` are the columns to learn from beside the country columns, all by default.
    """
    found = _evaluate(spark, data_dir, {"boosted trees": settings}, n_folds, seed, resampler, features)
    return found.select("fold", "split", "metric", "value")


LEDGER = ("run int, params map<string, string>, params_key string, valid_map double, train_map double, "
          "train_avg_precision double, valid_avg_precision double, seconds double")


def _draws(grid: dict, n_runs: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    names = sorted(grid)
    return [{n: grid[n][rng.randrange(len(grid[n]))] for n in names} for _ in range(n_runs)]


def _search_ledger(spark: SparkSession, data_dir: str, grid: dict, seed: int) -> str:
    """The folder of a search's ledger."""
    tag = hashlib.sha1(json.dumps(grid, sort_keys=True).encode()).hexdigest()[:8]
    return _work_dir(spark, data_dir, f"search-{seed}-{tag}")


def random_search(spark: SparkSession, data_dir: str, grid: dict | None = None, n_runs: int = 100,
                  seed: int = 42, ledger_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Random draws from a grid, each new combination cross-validated.

    Runs are trained in batches and appended to a Parquet ledger when all their
    folds are done; a restarted search with the same seed replays the draws,
    skips combinations already in the ledger and trains only the rest.
    `stop_after` ends the search after that many new trainings (to resume later).
    """
    grid = grid or DEFAULT_GRID
    ledger = ledger_dir or _search_ledger(spark, data_dir, grid, seed)
    seen = set()
    if exists(spark, ledger):
        seen = {r["params_key"] for r in spark.read.schema(LEDGER).parquet(ledger).select("params_key").collect()}
    waiting = {}
    for run, draw in enumerate(_draws(grid, n_runs, seed)):
        key = json.dumps({k: str(v) for k, v in draw.items()}, sort_keys=True)
        if key not in seen:
            seen.add(key)
            waiting[run] = (draw, key)
    waiting = dict(list(waiting.items())[:stop_after])
    if waiting:
        rows, cols = _fold_rows(spark, data_dir, 3, seed, "under", None, None)
    for at in range(0, len(waiting), SEARCH_BATCH):
        batch = dict(list(waiting.items())[at:at + SEARCH_BATCH])
        found = evaluate_runs(rows, cols, {run: replace(CV_SETTINGS, **draw) for run, (draw, _) in batch.items()}, 3)
        about = spark.createDataFrame([(run, {k: str(v) for k, v in draw.items()}, key) for run, (draw, key) in batch.items()],
                                      "run int, params map<string, string>, params_key string")
        means = found.groupBy("run").agg(
            *[F.avg(F.when((F.col("split") == split) & (F.col("metric") == metric), F.col("value"))).alias(name)
              for split, metric, name in (("valid", "mAP", "valid_map"), ("train", "mAP", "train_map"),
                                          ("train", "avg_precision", "train_avg_precision"),
                                          ("valid", "avg_precision", "valid_avg_precision"))],
            F.avg("seconds").alias("seconds"))
        about.join(means, "run").select(*[c.split()[0] for c in (
            "run", "params", "params_key", "valid_map", "train_map", "train_avg_precision", "valid_avg_precision",
            "seconds")]).coalesce(1).write.mode("append").parquet(ledger)
    return _ranked(spark.read.schema(LEDGER).parquet(ledger)).select("run", "params", "valid_map", "train_map", "rank")


def _ranked(ledger: DataFrame) -> DataFrame:
    """Runs with their rank by validation mAP (ties: earlier run first)."""
    # The ledger has one row per tried combination, bounded by the grid size.
    order = Window.orderBy(F.col("valid_map").desc_nulls_last(), F.col("run"))
    return ledger.dropDuplicates(["params_key"]).withColumn("rank", F.row_number().over(order).cast("int"))


def leaderboard(spark: SparkSession, data_dir: str, grid: dict | None = None, seed: int = 42,
                ledger_dir: str | None = None) -> DataFrame:
    """The ten best runs in the ledger of random_search, which runs first if there is none."""
    ledger = ledger_dir or _search_ledger(spark, data_dir, grid or DEFAULT_GRID, seed)
    if not exists(spark, ledger):
        random_search(spark, data_dir, grid, seed=seed, ledger_dir=ledger)
    return _ranked(spark.read.schema(LEDGER).parquet(ledger)).where("rank <= 10").select(
        "rank", "run", "params", "train_map", "valid_map", "train_avg_precision", "valid_avg_precision", "seconds")


CLASSIFIERS = {"boosted_trees": CV_SETTINGS, "random_forest": RANDOM_FOREST, "extra_trees": EXTRA_TREES}


def compare_classifiers(spark: SparkSession, data_dir: str, classifiers: Mapping[str, TreeSettings] | None = None,
                        n_folds: int = 3, seed: int = 42) -> DataFrame:
    """Fold means of seven metrics for each classifier, trained on every row without rebalancing."""
    found = _evaluate(spark, data_dir, classifiers or CLASSIFIERS, n_folds, seed, "none")
    return stack_results(found.withColumnRenamed("name", "classifier"), ["classifier"])


def compare_feature_sets(spark: SparkSession, data_dir: str, drop: Sequence[str] = (), n_folds: int = 3,
                         seed: int = 42) -> DataFrame:
    """Fold means of seven metrics of the boosted model on the initial and the improved features.

    Features named in `drop` are left out of both sets.
    """
    parts = [_evaluate(spark, data_dir, {name: CV_SETTINGS}, n_folds, seed, "none",
                       [c for c in features if c not in drop], countries) for name, (features, countries) in
             FEATURE_SETS.items()]
    found = parts[0].unionByName(parts[1]).withColumnRenamed("name", "feature_set")
    return stack_results(found, ["feature_set", "features"]).select("feature_set", "split", "metric", "features", "value")


def compare_resamplers(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42,
                       resamplers=("none", "under", "over", "smote")) -> DataFrame:
    """Cross-validated metrics of the boosted model for each way of rebalancing.

    One row per (resampler, split, metric): the mean over folds, so the
    rebalancing choices can be compared side by side.
    """
    parts = [cross_validate(spark, data_dir, n_folds, seed, resampler=r).withColumn("resampler", F.lit(r))
             for r in resamplers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return stack_results(out, ["resampler"])


def stack_results(results: DataFrame, run_cols: list[str]) -> DataFrame:
    """Fold-mean of every (run, split, metric) of long-form fold results."""
    return results.groupBy(*run_cols, "split", "metric").agg(F.avg("value").alias("value"))


def _holdout_split(spark: SparkSession, data_dir: str, seed: int):
    """Feature rows of folds other than 0 (train) and fold 0 (held out)."""
    store = fold_features(spark, data_dir, 3, seed, folds=[0])
    train = store.filter((F.col("fold") == 0) & (F.col("role") == "train")).drop("fold", "role")
    valid = store.filter((F.col("fold") == 0) & (F.col("role") == "valid")).drop("fold", "role")
    return train, valid


def _holdout_trees(spark: SparkSession, data_dir: str, settings: TreeSettings) -> tuple[DataFrame, DataFrame, list[str]]:
    """Boosted trees learnt from undersampled folds 1 and 2 (fitted once), scaled rows of fold 0, and feature names."""
    train, valid = _holdout_split(spark, data_dir, settings.seed)
    cols = _feature_cols(train)
    train_s, valid_s = _prepare(train, [valid], cols)
    path = _work_dir(spark, data_dir, "models/holdout-" + settings.tag())
    if not is_complete(spark, path):
        write_version(fit_trees(rs.undersample(train_s, LABEL, KEYS, settings.seed), cols, settings, LABEL), path)
    return read_latest(spark, path), valid_s, cols


def train_boosted_trees(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Boosted trees with the final settings on undersampled folds 1-2; scores of every fold-0 pair."""
    trees, valid, cols = _holdout_trees(spark, data_dir, settings)
    return score_trees(trees, valid, cols).select(*KEYS, "score")


def train_forest(spark: SparkSession, data_dir: str, seed: int = 42, num_trees: int = 100) -> DataFrame:
    """Random forest baseline on folds 1-2 (no resampling); fold-0 scores."""
    train, valid = _holdout_split(spark, data_dir, seed)
    cols = _feature_cols(train)
    train_s, valid_s = _prepare(train, [valid], cols)
    model = tr.train_forest(train_s, cols, LABEL, seed=seed, num_trees=num_trees)
    return tr.score(model, valid_s).select(*KEYS, "score")


def feature_importance(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Splits per feature in the boosted model of train_boosted_trees."""
    trees, _, cols = _holdout_trees(spark, data_dir, settings)
    name = F.element_at(F.array(*map(F.lit, cols)), F.col("feature") + 1)
    return trees.where("feature >= 0").groupBy(name.alias("feature")).agg(F.count("*").alias("splits"))


def baseline_scores(spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = 42) -> DataFrame:
    """Fold-averaged mAP of a constant score and of a seeded random 0/1 score."""
    labels = load_tables(spark, data_dir).labels_training.join(
        fold_table(spark, data_dir, n_folds, seed), "customerId", "inner")
    rnd = F.pmod(rs.seeded_hash(seed, KEYS, "coin"), F.lit(2)).cast("double")
    both = (labels.select("fold", *KEYS, F.col(LABEL).alias("label"), F.lit("constant").alias("baseline"),
                          F.lit(0.0).alias("score"))
            .unionByName(labels.select("fold", *KEYS, F.col(LABEL).alias("label"),
                                       F.lit("random").alias("baseline"), rnd.alias("score"))))
    per_fold = ev.mean_average_precision(both, ["baseline", "fold"])
    return per_fold.groupBy("baseline").agg(F.avg("map").alias("map"))


def class_prior(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Positive rate of the training labels before and after undersampling."""
    labels = load_tables(spark, data_dir).labels_training
    balanced = rs.undersample(labels, LABEL, KEYS, seed)
    before = labels.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL)).alias("positives"))
    pos, neg = rs.class_counts(labels, LABEL)
    after = (balanced.agg(F.avg(F.col(LABEL).cast("double")).alias("resampled_prior")).first()[0]
             if pos and neg else None)
    return before.select("rows", "positives",
                         F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("true_prior"),
                         F.lit(after).cast("double").alias("resampled_prior"))


def undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every minority training row and as many seeded-random majority rows."""
    return rs.undersample(load_tables(spark, data_dir).labels_training, LABEL, KEYS, seed)


def oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All training rows plus minority copies drawn with replacement."""
    return rs.oversample(load_tables(spark, data_dir).labels_training, LABEL, KEYS, seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n training label rows."""
    return rs.sample_rows(load_tables(spark, data_dir).labels_training, n, seed, KEYS)


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training feature rows balanced with synthetic minority rows."""
    train, _ = _holdout_split(spark, data_dir, seed)
    cols = _feature_cols(train)
    train_s = _prepare(train, [], cols)[0]
    return nb.smote(train_s, cols, LABEL, KEYS, seed)


def tomek_links(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training feature rows without the majority side of each Tomek link."""
    train, _ = _holdout_split(spark, data_dir, seed)
    cols = _feature_cols(train)
    train_s = _prepare(train, [], cols)[0]
    return nb.tomek_links(train_s, cols, LABEL, KEYS, seed)


@dataclass
class PurchaseModel:
    """All that scoring needs: feature tables, scaling, trees and the true purchase rate."""

    features: fe.FeatureModel
    scaling: dict[str, tuple[float | None, float | None]]
    trees: DataFrame
    true_prior: float

    def feature_rows(self, pairs: DataFrame, views: bool = True) -> DataFrame:
        """Scaled feature rows of (customerId, productId) pairs."""
        cols = list(self.scaling)
        return tr.as_numeric(tr.apply_standardise(self.features.transform(pairs, None, views), self.scaling), cols)

    def score(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Scores feature rows, before the correction for balanced training."""
        return score_trees(self.trees, rows, list(self.scaling), name=name)

    def purchase_probability(self, rows: DataFrame) -> DataFrame:
        """(customerId, productId, purchase_probability) of feature rows."""
        p = ev.adjust_prior(F.col("probability"), self.true_prior, 0.5) if self.true_prior else F.lit(0.0)
        return self.score(rows).select(*KEYS, p.alias("purchase_probability"))

    @classmethod
    def fit(cls, features: fe.FeatureModel, labels: DataFrame, settings: TreeSettings) -> "PurchaseModel":
        """Learns from all positive pairs and as many negative ones."""
        train, cols = materialize(features.transform(labels, deal=True), "features", keep_dealt=True), features.feature_columns()
        scaling = tr.feature_stats(train, cols)
        balanced = rs.undersample(tr.as_numeric(tr.apply_standardise(train, scaling), cols), LABEL, KEYS, settings.seed)
        prior = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
        return cls(features, scaling, materialize(fit_trees(balanced, cols, settings, LABEL), "trees"), prior)

    def save(self, path: str) -> None:
        """Writes a new folder. The trees come last, so a model with trees is whole."""
        self.features.save(f"{path}/features")
        about = json.dumps({"scaling": self.scaling, "true_prior": self.true_prior})
        self.trees.sparkSession.createDataFrame([(about,)], "about string").write.parquet(f"{path}/about")
        self.trees.write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
        return cls(fe.FeatureModel.load(spark, f"{path}/features"), about["scaling"], spark.read.parquet(f"{path}/trees"),
                   about["true_prior"])


def final_model(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()) -> PurchaseModel:
    """The saved model of these tables and settings; fitted and saved first if there is none."""
    base = _work_dir(spark, data_dir, "models/final-" + settings.tag())
    path = latest_version(spark, base, marker="trees/_SUCCESS")
    if path is None:
        tables = _staged(spark, data_dir)
        labels = tables["labels_training"]
        features, _ = fe.fit_features(*(tables[n] for n in ("customers", "products", "purchases", "product_views")), labels)
        path = new_version_path(base)
        PurchaseModel.fit(features, labels, settings).save(path)
    return PurchaseModel.load(spark, path)


def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The staged tables, written first if need be."""
    staged = _work_dir(spark, data_dir, "staged")
    stage_tables(spark, data_dir, staged)
    return {name: read_staged(spark, staged, name) for name in TABLE_NAMES}


def predict_purchases(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings(),
                      out_dir: str | None = None) -> DataFrame:
    """End to end: score every prediction pair, correct for the balanced prior, export CSV."""
    model = final_model(spark, data_dir, settings)
    rows = model.feature_rows(_staged(spark, data_dir)["labels_predict"])
    path = out_dir or scratch_path(spark, "predictions")
    write_predictions(model.purchase_probability(rows), path)
    return read_predictions(spark, path)


def score_saved_model(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Scores the prediction feature rows with the saved final model; nothing is fitted if it exists."""
    model = final_model(spark, data_dir, settings)
    rows = model.feature_rows(_staged(spark, data_dir)["labels_predict"])
    return model.score(rows).select(*KEYS, "probability", (F.col("probability") > 0.5).alias("predicted"))


def scoring_throughput(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Rows per second at which the saved model scores all prediction feature rows.

    The clock runs from reading the written feature rows until every row has its class.
    """
    model = final_model(spark, data_dir, settings)
    rows = materialize(model.feature_rows(_staged(spark, data_dir)["labels_predict"]), "features")
    scored = model.score(rows)
    start = time.time()
    total, positives = scored.agg(F.count("probability"), F.count_if(F.col("probability") > 0.5)).first()
    seconds = time.time() - start
    return spark.createDataFrame([(total, positives, seconds, total / seconds)],
                                 "rows long, positives long, seconds double, rows_per_second double")


HIT_RATES = (1, 2, 3, 5, 10)


def test_set_report(spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """How well the final predictions, view counts and a constant rank what the scored customers bought."""
    t = load_tables(spark, data_dir)
    bought = target_window(t.purchases).select(*KEYS).distinct().withColumn("label", F.lit(True))
    scored = (predict_purchases(spark, data_dir, settings).join(pair_view_counts(t.product_views), KEYS, "left")
              .join(bought, KEYS, "left").fillna({"views": 0, "label": False}))
    kinds = {"model": F.col("purchase_probability"), "view_count": F.col("views").cast("double"), "constant": F.lit(0.0)}
    scored = materialize(scored.select(*KEYS, "label", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), v.alias("score")) for k, v in kinds.items()])).alias("s")).select(
        *KEYS, "label", "s.*"), "test-scores")
    maps = {r["kind"]: r for r in ev.mean_average_precision(scored, ["kind"]).collect()}
    order = Window.partitionBy("kind", "customerId").orderBy(F.col("score").desc(), "productId")
    first_hit = (scored.withColumn("place", F.row_number().over(order)).where("label").groupBy("kind", "customerId")
                 .agg(F.min("place").alias("place")))
    hits = {r["kind"]: r for r in first_hit.groupBy("kind").agg(
        *[F.avg((F.col("place") <= n).cast("double")).alias(f"hit_rate_{n}") for n in HIT_RATES]).collect()}
    buyers = maps["model"]["customers"] if maps else 0
    rows = [("mAP", buyers, *(maps[k]["map"] if maps else None for k in kinds))]
    rows += [(m, buyers, *(hits[k][m] if hits else None for k in kinds)) for m in (f"hit_rate_{n}" for n in HIT_RATES)]
    return spark.createDataFrame(rows, "metric string, customers long, model double, view_count double, constant double")
