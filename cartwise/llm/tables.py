"""Readers of the text tables and small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The documents table, or just the named columns of it."""
    table = spark.read.parquet(f"{data_dir}/documents.parquet")
    return table.select(*columns) if columns else table


def lower_ascii(text):
    """Text with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
