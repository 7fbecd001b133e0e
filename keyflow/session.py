"""Session settings and the shared working folder used by jobs that write tables.

Jobs that write intermediate or final tables (stream checkpoints, quarantines,
delivered files) place them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name a shared file system; only a local-mode
session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}

# Settings for large clusters: adaptive execution sizes shuffle partitions and
# splits skewed join partitions at run time, scans read 256 MiB splits, and
# stream state lives in RocksDB so that large keyed state spills to disk.
CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, read from the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
        )
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="keyflow-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[app] = sc.getCheckpointDir() or folder
    return _LOCAL_FALLBACK[app].rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: its checkpoints and output tables."""
    return f"{shared_dir(spark)}/keyflow-runs/{job}-{uuid.uuid4().hex[:12]}"


def int_conf(spark: SparkSession, key: str, default: int) -> int:
    """An integer setting of this library, read from the session."""
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that the session can read."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what is in a folder; none if it isn't there."""
    if not path_exists(spark, path):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jvm_path)
    return [f.getPath().getName() for f in found]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared folder, with its lineage cut.

    For an intermediate result that several later steps read: they read the
    saved copy instead of recomputing it, and a lost executor cannot force a
    recomputation from the source.  The partitioning of ``df`` is kept.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/saved-steps")
    return df.checkpoint(eager=True)
