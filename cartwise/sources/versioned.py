"""Versioned table folders: write a new version, read the latest committed one.

A table folder holds one sub-folder per write, named so that names sort in
write order (`v<nanoseconds>-<random>`). Spark's committer leaves a `_SUCCESS`
marker in a version only once the whole write has committed, so readers take
the newest version with a marker and ignore anything a stopped run left
behind. Nothing is ever deleted or overwritten: rewriting a table adds a
version that replaces the previous one for every reader.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> list[str]:
    """Paths of the committed versions of `base`, oldest first."""
    base = base.rstrip("/")
    return [f"{base}/{name}" for name in _children(spark, base)
            if name.startswith("v") and exists(spark, f"{base}/{name}/{marker}")]


def latest_version(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    versions = committed_versions(spark, base, marker)
    return versions[-1] if versions else None


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write df as a new version of the table at `base`; returns its path."""
    path = new_version_path(base)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_version(spark, base)
    return spark.read.parquet(path) if path else None


def partitions(spark: SparkSession, base: str, column: str) -> list[str]:
    """Values of a `column=value` partition level directly under `base`."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in _children(spark, base) if name.startswith(prefix)]
