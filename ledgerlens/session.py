"""Session-level helpers: where a job may keep durable intermediate state.

Jobs that cut lineage, keep streaming progress or stage tables use the shared
folder the cluster names in ``spark.checkpoint.dir``. The library reads that
setting and never falls back to a machine-local folder: on a cluster a local
path would vanish with the executor that wrote it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs durable storage and the session names none."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of ``job``."""
    stamp = time.strftime("%Y%m%d_%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/ledgerlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` below the checkpoint root and reads it from there: computed once, without lineage."""
    folder = new_work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20,
                     executor_cores: int = 4000) -> dict[str, str]:
    """Suggested session settings for running the analyses over ``input_bytes`` of exports.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of input (at least two waves of the cluster's cores); adaptive execution
    then merges small partitions and splits skewed ones. The RocksDB state
    store keeps streaming dedup state off the JVM heap. These are suggestions
    for whoever builds the session; the library never sets them itself.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
