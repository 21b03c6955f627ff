"""Session helpers: building a session with the settings the jobs are tuned for, and finding the
shared folder where jobs may write their intermediate and versioned tables."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders written by materialize() in this process.
_work_tables: list[str] = []

# Settings every job relies on. Adaptive execution re-plans joins from measured shuffle sizes
# (broadcasting a side only once its real size is known to be small) and splits skewed
# partitions of hot keys at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files Spark wrote for a DataFrame are removed once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    max_partition_bytes: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset and let the launcher decide. ``shuffle_partitions`` should
    be sized so one shuffle partition stays well inside an executor's memory (about 128-256 MB of
    shuffle data per partition); adaptive execution coalesces small ones afterwards.
    ``max_partition_bytes`` (for example "256m") sets how much Parquet one scan task reads.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = max_partition_bytes
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep versioned tables write below it, never to a machine-local
    temporary folder, so an executor lost mid-job does not take the data with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, per_core: int | None = None) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the shared folder, and read it back.

    Used where one intermediate feeds several outputs: the work is not repeated per output, each
    output reads only its own columns, and a lost executor re-reads the table instead of
    recomputing from the raw files. The tables of a run are removed by ``remove_work_tables``,
    at the latest when the Python process ends.

    ``per_core`` limits the files to that many for each core. Loops that write many narrow tables
    use it: a file for each shuffle partition would cost more time than its rows. Each writing task
    then goes through several shuffle partitions, one after the other."""
    if per_core:
        df = df.coalesce(per_core * df.sparkSession.sparkContext.defaultParallelism)
    path = new_work_dir(df.sparkSession, "stage")
    if not _work_tables:
        atexit.register(remove_work_tables, df.sparkSession)
    _work_tables.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_tables() -> list[str]:
    """The folders of the intermediate tables that ``materialize`` wrote in this run and that still
    stand, oldest first."""
    return list(_work_tables)


def remove_work_tables(spark: SparkSession, tables: list[str] | None = None) -> None:
    """Delete ``tables``, some of ``work_tables()``, by default all. Call it once the results that read
    them have been written. Other folders are never touched."""
    for table in work_tables() if tables is None else tables:
        if table in _work_tables and spark.sparkContext._jsc is not None:
            _work_tables.remove(table)
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
