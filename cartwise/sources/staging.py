"""Staged tables: the cleaned inputs every later job reads.

Each table is a versioned folder (see `versioned`): a table with a committed
version is complete and is skipped on a later run, while a version left by a
stopped run has no commit marker, is never read and is superseded by a fresh
version. Rerunning after a stop therefore ends with the same six tables and
rows as an uninterrupted run, without deleting anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_customers, clean_products, clean_purchases
from ..session import work_dir
from .tables import TABLE_NAMES, load_tables, read_csv_table
from .versioned import latest_version, write_version

CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "purchases": clean_purchases,
}


def is_complete(spark: SparkSession, base: str) -> bool:
    """True when the table folder `base` has a committed version."""
    return latest_version(spark, base) is not None


def stage_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, clean and write the six tables to out_dir; skip complete ones.

    By default out_dir depends on the input tables, so a second call on the same
    data writes nothing and a stopped one is taken up again.

    Returns (table_name, row_count) read back from the staged tables.
    """
    out_dir = (out_dir or work_dir(spark, data_dir, "staged")).rstrip("/")
    tables = load_tables(spark, data_dir)
    write_staged(spark, {name: getattr(tables, name) for name in TABLE_NAMES}, out_dir)
    counts = [(name, read_staged(spark, out_dir, name).count()) for name in TABLE_NAMES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def write_staged(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Cleans and writes the tables that out_dir doesn't hold yet."""
    for name, table in tables.items():
        if not is_complete(spark, f"{out_dir}/{name}"):
            write_version(CLEANERS.get(name, lambda t: t)(table), f"{out_dir}/{name}")


def stage_raw_files(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Reads the six tables from raw_dir/<name>.csv, cleans and stages them, and reports what was loaded.

    One row for each column of each staged table: its type, and the table's rows,
    nulls and distinct values.
    """
    write_staged(spark, {name: read_csv_table(spark, f"{raw_dir}/{name}.csv", name) for name in TABLE_NAMES}, out_dir)
    reports = []
    for name in TABLE_NAMES:
        table = read_staged(spark, out_dir, name)
        columns = [(c, kind.upper()) for c, kind in table.dtypes]
        cells = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias(
            "value")) for c, _ in columns])).alias("cell")).select("cell.*")
        # Values are counted first, so a common one costs no more than a rare one.
        counted = cells.groupBy("column_name", "value").agg(F.count("*").alias("n")).groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("distinct_values"))
        about = spark.createDataFrame([(name, *c) for c in columns], "table_name string, column_name string, column_type string")
        reports.append(about.join(counted, "column_name", "left").fillna(0).select(
            "table_name", "column_name", "column_type", "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, reports)


def read_staged(spark: SparkSession, staged_dir: str, name: str) -> DataFrame:
    """The latest committed version of one staged table."""
    path = latest_version(spark, f"{staged_dir.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no committed staged table {name} in {staged_dir}")
    return spark.read.parquet(path)
