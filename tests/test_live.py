"""Streams and daily refreshes: stopped and resumed runs end with the same rows."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cartwise.operators.popularity import refresh_popularity
from cartwise.sources.tables import load_tables
from cartwise.streaming import live

KEYS = ["customerId", "productId"]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The smallest tables with the views in 23 files."""
    import os
    folder = str(tmp_path_factory.mktemp("many"))
    for name in os.listdir(data_dir("sf0.001")):
        if not name.startswith("product_views"):
            os.symlink(os.path.join(data_dir("sf0.001"), name), os.path.join(folder, name))
    load_tables(spark, data_dir("sf0.001")).product_views.repartition(23).write.parquet(f"{folder}/product_views.parquet")
    return folder


def test_totals_after_many_batches_read_few_of_them(spark, many_files, tmp_path):
    got = live.live_view_counts(spark, many_files, str(tmp_path), max_files=1)
    want = load_tables(spark, many_files).product_views.groupBy(*KEYS).agg(
        F.count("*").alias("view_count"), F.min("date").alias("first_view"), F.max("date").alias("last_view"))
    assert rows(got) == rows(want)
    folders = {f.split("batch_id=")[0].rsplit("/", 2)[1] + f.split("batch_id=")[1].split("/")[0] for f in got.inputFiles()}
    assert len(folders) <= live.MERGE_EVERY + 1


def test_popularity_is_the_same_in_any_steps(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.001"))
    november = t.purchases.where("date >= '2025-11-20' AND date < '2025-12-01'")
    whole = refresh_popularity(november, t.products, 125, f"{tmp_path}/whole", 31)
    for until in ("2025-11-22", "2025-11-23", "2025-12-01"):  # stopped twice
        daily = refresh_popularity(november.where(F.col("date") < until), t.products, 125, f"{tmp_path}/daily", 1)
    again = refresh_popularity(november, t.products, 125, f"{tmp_path}/daily", 1)
    assert rows(whole) == rows(daily) == rows(again)
    empty = refresh_popularity(november.limit(0), t.products, 125, f"{tmp_path}/none")
    assert empty.columns == whole.columns and empty.isEmpty()
