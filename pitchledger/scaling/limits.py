"""Size thresholds at which a job switches from its default plan to a more distributed one.

Each can be set on the session, for instance with `--conf spark.pitchledger.legMatches=5000000`.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size of a broadcast lookup table.
BROADCAST_BYTES = ConfigurableLimit("spark.pitchledger.broadcastBytes", 64 * 2**20)
# A key with fewer rows than this is not split, regardless of its share of the table.
HOT_KEY_ROWS = ConfigurableLimit("spark.pitchledger.hotKeyRows", 40_000)
# Maximum number of edges between teams that one task holds in memory.
MAX_EDGES_PER_TASK = ConfigurableLimit("spark.pitchledger.taskLinks", 1_000_000)
# A pool with at least twice this many matches is rated in segments of about this size.
SEGMENT_MATCHES = ConfigurableLimit("spark.pitchledger.legMatches", 2_000_000)
# Maximum number of tasks used to fit a booster, unless each would then get too many matches.
FIT_TASKS = ConfigurableLimit("spark.pitchledger.fitTasks", 8)
# Models are fitted concurrently only while their matches per core stay within this limit.
CORE_FIT_MATCHES = ConfigurableLimit("spark.pitchledger.coreFitMatches", 500_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession, row_count: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a task count for compute-heavy rows, whose partitions AQE would coalesce by byte size.

    The session's shuffle partition count is used if each task gets `fewest_rows` to `most_rows`.
    The result is at least two, so a small table uses the same plan as a large one.
    """
    preferred_tasks = min(
        get_shuffle_partitions(spark), math.ceil(row_count / fewest_rows)
    )
    return max(preferred_tasks, math.ceil(row_count / most_rows), 2)
