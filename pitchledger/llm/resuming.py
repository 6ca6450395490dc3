"""Checkpoints that persist across applications, so a long job can resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchledger.scaling.scratch import scratch_scope, unique_name
from pitchledger.sources import files

_COMPLETION_MARKER = "_COMPLETE"


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed result from `checkpoint_dir`, computing and writing it first if missing.

    Each attempt writes to its own subdirectory and then adds a completion marker, so partial output
    is never read and cannot block a retry. Temporary tables created by `compute` are cleaned up
    when the attempt ends.
    """
    for name in files.list_names(spark, checkpoint_dir):
        if files.exists(spark, f"{checkpoint_dir}/{name}/{_COMPLETION_MARKER}"):
            return spark.read.parquet(f"{checkpoint_dir}/{name}")
    attempt_dir = f"{checkpoint_dir}/{unique_name('attempt')}"
    with scratch_scope(spark):
        compute().write.parquet(attempt_dir, compression="zstd")
    files.write_marker(spark, f"{attempt_dir}/{_COMPLETION_MARKER}")
    return spark.read.parquet(attempt_dir)
