"""Session settings sized for the data a job reads.

Spark's defaults suit neither a laptop nor a large cluster: 200 shuffle
partitions is too many for megabytes and too few for terabytes. These helpers
size shuffles and scans from the input volume and turn on the adaptive
features the jobs rely on (runtime broadcast decisions, skew-join splitting,
partition coalescing).
"""

from __future__ import annotations

import math

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are at least twice the cores and about one per
    ``target_bytes`` of input, so each reducer's share fits in executor memory;
    adaptive execution then coalesces small partitions and splits skewed ones.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def apply(spark, settings: dict[str, str]) -> None:
    """Apply runtime SQL settings to a session.

    Stateful streams fix their shuffle partitions in the checkpoint at first
    start, so size them before the first run.
    """
    for key, value in settings.items():
        spark.conf.set(key, value)


def fit_to_input(spark, folder: str) -> None:
    """Size a session for the files of a folder; settings given at launch stay."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    given = spark.sparkContext.getConf()
    settings = scale_settings(size, spark.sparkContext.defaultParallelism)
    apply(spark, {k: v for k, v in settings.items() if not given.contains(k)})
