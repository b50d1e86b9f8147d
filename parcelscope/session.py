"""Session settings and the shared storage folder.

Jobs that store checkpoints or publications write under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  The
library reads that setting from the session and never invents a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every parcelscope session should carry: UTC day boundaries,
# adaptive execution with skew splitting, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(shuffled_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Settings sized for a cluster that shuffles about ``shuffled_bytes`` in its largest exchange.

    That is what is left of the input after pruning and map-side aggregation,
    not the lake's size.  Shuffle partitions target about 256 MB each before
    adaptive coalescing (at least two per core).  Input splits are 1 GB, so
    that few map tasks meet few partitions, and adaptive execution splits
    skewed join partitions above 512 MB.
    """
    target = 256 * 1024 * 1024
    partitions = max(2 * executor_cores * executors, shuffled_bytes // target)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(4 * target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "parcelscope", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example on HDFS or S3)"
        )
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/parcelscope/{job}/{uuid.uuid4().hex}"
