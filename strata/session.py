"""Where jobs keep their outputs, checkpoints and state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can read and write.

    It is the one named by ``spark.checkpoint.dir``, or else the one given to
    ``SparkContext.setCheckpointDir``. Without either there is no folder that
    executors and driver are known to share, so the call fails.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares before starting the session")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized so shuffle and scan partitions fit executor memory.

    ``input_bytes`` is the compressed size of the largest input read by one
    job and ``cores`` the total executor cores. Scans are split into
    ``partition_bytes`` pieces; the shuffle starts wide enough for about one
    such piece per partition (at least two waves of tasks) and adaptive
    execution merges small partitions and splits skewed ones at run time.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
    }
