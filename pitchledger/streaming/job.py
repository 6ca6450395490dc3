"""Base classes for micro-batch streaming jobs and helpers for incremental table updates.

Spark may replay a batch after a restart. Each write is labelled with its batch and skipped if
already committed, and state is read as of the version preceding that batch. Replays are therefore
idempotent: they complete any missing writes and change nothing else.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.records import is_result
from pitchledger.operators.cleaning import SCORES, with_result_columns
from pitchledger.scaling.scratch import materialize, new_scratch_path, scratch_scope
from pitchledger.scaling.windows import latest_per_key
from pitchledger.schema import MATCH_KEY, MESSAGE_ORDER, Schema
from pitchledger.session import set_defaults
from pitchledger.sources import files
from pitchledger.sources.versioned import VersionedTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State holds an entry for every match ever reported, so keep it on disk in RocksDB and use
# changelog checkpointing to persist only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base streaming job. The checkpoint and tables share `folder` so that they stay in sync."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before a batch is passed to `apply`."""
        return stream

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch before it is materialized for `apply`.

        Unlike `prepare`, this can aggregate and deduplicate without accumulating streaming state.
        """
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables from one materialized micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming after the last completed batch.

        `every` is the trigger interval; without it, the query stops once all available input is
        processed. Sets the session's state store to RocksDB unless one is already configured.
        """
        set_defaults(self.spark, _ROCKSDB_STATE_SETTINGS)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the job's output."""
        self.start(*streams).awaitTermination()
        return self.read()

    def table(
        self, name: str, schema: Schema, keys: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a versioned table under this job's folder."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators once and provides size statistics.
        # Read it back in the job's session, because the stream's cloned session has AQE disabled.
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch = self.reduce(batch)
            batch.write.parquet(path)
            self.apply(
                self.spark.read.schema(batch.schema).parquet(path), f"batch-{batch_id}"
            )
        _log.info(
            "%s: stored batch %d in %s", type(self).__name__, batch_id, self.folder
        )


class ResultsJob(StreamJob):
    """Base job for feed results, where the latest report of a match supersedes earlier ones.

    Spark's state store keeps the latest report per match, so `apply` receives the current report
    for every match in the batch and never a stale one.
    """

    output_mode = "update"
    # Columns the job needs in addition to the date, teams and score.
    details: Sequence[str] = ()

    def prepare(self, feed: DataFrame) -> DataFrame:
        results = feed.filter(is_result()).select(*MESSAGE_ORDER, *self._reported())
        return with_result_columns(latest_per_key(results, MATCH_KEY, MESSAGE_ORDER))

    def load_history(self, matches: DataFrame) -> None:
        """Backfill the job from cleaned historical matches. Subsequent calls are no-ops."""
        marker_path = f"{self.folder}/_history_loaded"
        if files.exists(self.spark, marker_path):
            return
        if files.exists(self.spark, f"{self.folder}/checkpoint"):
            raise RuntimeError(
                "history must be loaded before the feed, whose reports overrule it"
            )
        latest = latest_per_key(
            matches.select("row_id", *self._reported()), MATCH_KEY, ["row_id"]
        )
        reports = latest.select(
            F.lit(None).cast("bigint").alias("message_id"), *self._reported()
        )
        with scratch_scope(self.spark):
            self.apply_history(with_result_columns(reports), "history")
        files.write_marker(self.spark, marker_path)

    def apply_history(self, reports: DataFrame, label: str) -> None:
        """Apply the backfill as the first batch. Jobs that read it once can skip materializing."""
        self.apply(materialize(reports), label)

    def _reported(self) -> list[str]:
        return list(dict.fromkeys([*MATCH_KEY, *SCORES, "neutral", *self.details]))


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `existing` to a materialized batch on `keys`. A small batch avoids a shuffle."""
    return existing.join(batch.select(*keys), list(keys), "left_semi")


def filter_new_rows(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized batch whose key is not in `existing`."""
    return batch.join(
        filter_by_batch_keys(existing.select(key), batch, [key]), key, "left_anti"
    )


def upsert_aggregates(
    table: VersionedTable,
    deltas: DataFrame,
    label: str,
    aggs: Sequence[Column] | None = None,
) -> None:
    """Upsert `deltas`, which share the table's schema, merging by key with `aggs` (default sum)."""
    aggs = aggs or [
        F.sum(name).alias(name) for name in table.schema if name not in table.keys
    ]
    updates = materialize(deltas.groupBy(*table.keys).agg(*aggs))
    existing = filter_by_batch_keys(table.read_before(label), updates, table.keys)
    table.add(updates.unionByName(existing).groupBy(*table.keys).agg(*aggs), label)
