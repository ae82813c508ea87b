"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution for runtime re-planning (join strategy,
# partition coalescing, skew splitting), the web UI off, naive timestamps by default.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Let per-group top-k filters up to this size run as limits before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.ui.enabled": "false",
}

# Application id -> temporary folder of a local session that names no shared one.
_LOCAL_FOLDERS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "contrail",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library defaults; on a cluster pass ``master`` of the cluster manager."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a fresh temporary folder, the same one for
    its whole life. On a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _LOCAL_FOLDERS.setdefault(spark.sparkContext.applicationId, tempfile.mkdtemp(prefix="run-"))


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder; what is written there is deleted when the application ends."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = written.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(written)
    files.deleteOnExit(written)
    return path


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a frame that a query scans several times.

    The frame is written once as Parquet into the shared folder and the query reads the
    written table, which also cuts the lineage a lost executor would have to replay. (An
    RDD checkpoint would compute the frame twice, once to count and once to save it.) The
    copy is deleted when the application ends.
    """
    path = temporary_folder(df.sparkSession, "reuse")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
