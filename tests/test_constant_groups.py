"""Constant columns over several partitions, and quantiles that fall on a rank."""

import glob
import os

from conftest import data_dir
from cartwise.functions.quantiles import exact_quantiles
from cartwise.operators.products import zscore_within
from cartwise.operators.training import apply_standardise, feature_stats
from cartwise.plans.cleaning import stage_tables
from cartwise.plans.profiling import price_density
from cartwise.session import work_dir


def test_constant_groups_have_no_z_score(spark):
    rows = spark.range(98).selectExpr("id", "'a' AS g", "1.1D AS v").repartition(4)
    assert zscore_within(rows, "v", "g", "z").where("z IS NOT NULL").count() == 0
    assert apply_standardise(rows, feature_stats(rows, ["v"])).where("v IS NOT NULL").count() == 0


def test_quantile_on_a_rank_takes_its_value(spark):
    scores = spark.range(101).selectExpr("IF(id < 29, 0.0D, 1.0D) AS s")
    assert exact_quantiles(scores, "s", [28 / 100, 0.29]) == [0.0, 1.0]


def test_equal_prices_have_no_density(spark, tmp_path):
    products = spark.range(98).selectExpr("id AS productId", "'1' AS brand", "'1' AS productType",
                                          "CAST(1 AS DECIMAL(12, 2)) AS price", "true AS onSale",
                                          "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS dateOnSite")
    products.repartition(2).write.parquet(f"{tmp_path}/products.parquet")
    density = price_density(spark, str(tmp_path)).collect()
    assert len(density) == 150 and {r["density"] for r in density} == {None}


def test_second_staging_writes_nothing(spark):
    folder = data_dir("sf0.001")
    stage_tables(spark, folder).count()
    staged = work_dir(spark, folder, "staged").removeprefix("file:")
    before = sorted(glob.glob(os.path.join(staged, "**"), recursive=True))
    assert stage_tables(spark, folder).count() == 6
    assert before and sorted(glob.glob(os.path.join(staged, "**"), recursive=True)) == before
