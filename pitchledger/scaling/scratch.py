"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, supports
column pruning, and gives the planner size statistics. All tables are written to one folder that
this module creates under `spark.checkpoint.dir` and that is deleted when the application exits.
"""

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchledger.sources import files

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured shared checkpoint folder, also setting up `DataFrame.checkpoint`.

    If none is configured, only a local session falls back to a temporary folder, deleted on exit.
    """
    context = spark.sparkContext
    with _lock:
        configured_folder = spark.conf.get("spark.checkpoint.dir", None)
        if context.getCheckpointDir() is None:
            if not configured_folder and context.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(configured_folder or _create_local_folder(spark))
        return configured_folder or context.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    temp_folder = tempfile.mkdtemp(prefix="pitchledger-")
    fs, path = files.locate(spark, f"file:{temp_folder}")
    fs.deleteOnExit(path)
    return path.toString()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's root scratch folder, creating it on first use."""
    checkpoint_folder = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_folder)
    with _lock:
        if key not in _application_folders:
            folder = f"{checkpoint_folder.rstrip('/')}/{unique_name('pitchledger')}"
            fs, path = files.locate(spark, folder)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _application_folders[key] = folder
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary output."""
    return f"{_scope.get() or get_application_folder(spark)}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    """Return a unique folder name that starts with `prefix`."""
    return f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a temporary Parquet table and return a DataFrame that reads from it."""
    return RollingTable().advance(df, compression)


class RollingTable:
    """A temporary table for the state of an iterative job, retaining only the latest version."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write `df` as the next version, then delete the previous one, which `df` may read."""
        spark = df.sparkSession
        folder = new_scratch_path(spark, "table")
        df.write.parquet(folder, compression=compression)
        if self._own_folder:
            fs, path = files.locate(spark, self._own_folder)
            fs.delete(path, True)
        self._own_folder = folder
        return spark.read.schema(df.schema).parquet(folder)

    def advance_and_measure(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Call `advance` and also return named aggregates, observed without an extra Spark job."""
        observation = Observation()
        # Serialize to JSON, since an observation cannot return arrays to Python directly.
        materialized_df = self.advance(
            df.observe(observation, F.to_json(F.struct(*aggregates)).alias("all"))
        )
        return materialized_df, json.loads(observation.get["all"])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created inside the block on exit, as streaming jobs require."""
    scope_folder = new_scratch_path(spark, "scope")
    token = _scope.set(scope_folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = files.locate(spark, scope_folder)
        fs.delete(path, True)
