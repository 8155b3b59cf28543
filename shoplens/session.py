"""Session construction and the shared work folder used for outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings the jobs are designed for.  Adaptive execution re-plans joins
# from measured sizes (broadcasting a side only when its measured size is under
# the threshold), splits skewed join partitions and coalesces small shuffle
# partitions; the session time zone is pinned so date/timestamp casts are stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str = "local[*]",
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass ``master=None`` to keep the master from spark-submit and
    size ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is always used when present.  Only a local session
    without one gets a fresh private folder, so tests and laptops work too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and (sc.master or "").startswith("local"):
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/shoplens-work/{name}/run-{uuid.uuid4().hex}"


def written_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the written table.

    This cuts lineage: whatever reads the table later never recomputes ``df``, even
    after executors were lost.  The shuffle files behind the write are of no more
    use, so Spark is asked to remove them with it instead of keeping them on disk.
    """
    path = fresh_work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def spread(table: DataFrame, *keys: str, rows: int = 250_000) -> DataFrame:
    """A written table dealt out by ``keys``, or evenly without any, to tasks of about ``rows`` rows each.

    For steps that make many times the rows they read: Spark sizes tasks by what they read.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, table.count() // rows + 1)
    return table.repartition(tasks, *keys)
