"""Spark session settings and the shared work folder.

Every job in this package is a lazy DataFrame plan. The settings below are the
ones the plans rely on: UTC session time (epoch arithmetic on naive
timestamps), adaptive execution (runtime join choice, partition coalescing
and skew splitting) and a shared checkpoint folder for jobs that cut lineage
or keep state.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (one row per viewed pair) lives in RocksDB on local disk
    # rather than on the JVM heap, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cartwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs depend on (UTC time zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from `spark.checkpoint.dir`, or else from the folder given to
    `sparkContext.setCheckpointDir` (Spark adds a per-application subfolder;
    its parent is the stable, shared location). Jobs put intermediate tables
    and stream state under it, so a later application finds and resumes them.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        app_dir = spark.sparkContext.getCheckpointDir()
        if app_dir:
            root = app_dir.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/cartwise-{name}-{uuid.uuid4().hex[:12]}"


def drop_at_exit(spark: SparkSession, path: str) -> None:
    """Have the application remove a folder of its own when it ends.

    Only for paths from `scratch_path`, which no other run can share.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder.getParent())
    files.create(folder).close()  # only a path that exists can be registered
    files.deleteOnExit(folder)
    files.delete(folder, False)


#: Has Spark delete an execution's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: If false, a join may leave rows where they are that are dealt by some of its keys only.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def materialize(df, name: str = "table", keep_dealt: bool = False):
    """Write df once as Parquet under the checkpoint root and read it back.

    Cuts lineage like `checkpoint()`, but in one job and with columnar files
    whose sizes the optimizer can see (for join planning). The files go when
    the application ends, and those of the job's shuffles at once.

    With keep_dealt, rows that `repartition` dealt by one key stay there in joins
    on this key and others, instead of being shuffled for each. The key must
    spread them well.
    """
    path = scratch_path(df.sparkSession, name)
    _write(df, path, keep_dealt)
    return df.sparkSession.read.parquet(path)


@contextmanager
def written(df, name: str = "table"):
    """`materialize` for large tables that only a with block needs: the files go at its end."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    try:
        _write(df, path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _write(df, path: str, keep_dealt: bool = False) -> None:
    """Writes df to a folder from `scratch_path`, which goes with the application, if not before."""
    spark = df.sparkSession
    drop_at_exit(spark, path)
    settings = {SHUFFLE_CLEANUP: "true"} | ({ALL_KEYS: "false"} if keep_dealt else {})
    usual = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)


_CODE_TAG: list[str] = []


def code_tag() -> str:
    """A short hash of this package's source, so stored intermediate results
    written by one version of the code are never reused by another."""
    if not _CODE_TAG:
        import hashlib
        import pathlib
        root = pathlib.Path(__file__).resolve().parent
        digest = hashlib.sha1()
        for path in sorted(root.rglob("*.py")):
            digest.update(str(path.relative_to(root)).encode())
            digest.update(path.read_bytes())
        _CODE_TAG.append(digest.hexdigest()[:10])
    return _CODE_TAG[0]


def data_tag(spark: SparkSession, data_dir: str, names=None) -> str:
    """A short hash of a data folder's path and its tables' sizes and times.

    Stored results derived from the tables are keyed by it, so changed input
    leads to fresh results rather than stale ones.
    """
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1(data_dir.rstrip("/").encode())
    for name in names or ("customers", "products", "purchases", "product_views", "labels_training",
                          "labels_predict"):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            status = fs.getFileStatus(path)
            summary = fs.getContentSummary(path)
            digest.update(f"{name}:{summary.getLength()}:{summary.getFileCount()}:"
                          f"{status.getModificationTime()}".encode())
    return digest.hexdigest()[:12]


def work_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for one job's stored results on one data folder."""
    return f"{checkpoint_root(spark)}/cartwise-work/{code_tag()}/{data_tag(spark, data_dir)}/{name}"


#: Changes when stored stream state can't be read by newer code.
STATE_VERSION = 2


def stream_dir(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """A stable folder for a job that keeps state while a table grows.

    Keyed by the table's path and its oldest file, so the job resumes from here
    when files have been added or the code has changed, but starts afresh on
    other data.
    """
    import hashlib
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    oldest = min((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files if f.isFile() and f.getLen())
    tag = hashlib.sha1(f"{path}:{oldest}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cartwise-streams/v{STATE_VERSION}/{tag}/{name}"
