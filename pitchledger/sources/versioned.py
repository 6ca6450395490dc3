"""A versioned Parquet table with atomic batch commits and time travel.

Each batch is written to its own directory and committed by an empty marker of the same name in
`_versions`. A failed write leaves no marker, so readers never see it. Upserts and appends write
only a delta, which is merged with the latest full snapshot on read. Concurrent writers are not
supported.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchledger.scaling.windows import latest_per_key
from pitchledger.schema import Schema, to_ddl, empty_table, require_schema
from pitchledger.sources import files

# Version kinds: a full snapshot, a single delta, or the compacted deltas since the last snapshot.
FULL = "full"
CHANGES = "changes"
COMBINED = "combined"
# Once more than this fraction of rows has changed, a new snapshot is cheaper to read.
_REWRITE_SHARE = 0.25


class Version(NamedTuple):
    """Metadata for a table version: its 0-based number, storage kind and batch label."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The name of the version's directory and commit marker."""
        return f"{self.number:08d}.{self.kind}.{self.label}"


class VersionedTable:
    """A merge-on-read table with a declared schema and, for upserts, non-null key columns.

    Deltas are compacted once their count would exceed `compact_after`, which keeps reads cheap
    for long-running streams. The snapshot is only rewritten once much of it has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        marker_names = files.list_names(self.spark, f"{self.path}/_versions")
        name_parts = (name.split(".", 2) for name in marker_names)
        return [Version(int(number), kind, label) for number, kind, label in name_parts]

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self.versions())

    def last_label(self) -> str | None:
        """Return the label of the latest committed batch, if any."""
        versions = self.versions()
        return versions[-1].label if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or a given version. The table is empty before the first write."""
        versions = self.versions()
        if version is None:
            return self._state(versions)
        if not 0 <= version < len(versions):
            raise LookupError(f"{self.path} has no version {version}")
        return self._state(versions[: version + 1])

    def read_before(self, label: str) -> DataFrame:
        """Read the table as it was before the batch with this label, even if the batch is rerun."""
        versions = self.versions()
        stop = next(
            (version.number for version in versions if version.label == label), None
        )
        return self._state(versions[:stop])

    def written_by(self, label: str) -> DataFrame:
        """Read the rows written by the batch with this label, including any compacted with them."""
        return self._scan(
            next(v for v in reversed(self.versions()) if v.label == label)
        )

    def read_all_versions(self) -> DataFrame:
        """Return every stored row once, with its validity range (`first_version`, `last_version`).

        This scans each file once, whereas reading each version separately would rescan the snapshot.
        """
        versions = self.versions()
        if not versions:
            raise LookupError(f"{self.path} has no versions")
        last_active = {
            active: v.number
            for v in versions
            for active in _get_active_versions(versions[: v.number + 1])
        }
        version_dfs = (
            self._numbered(v).withColumn("last_version", F.lit(n))
            for v, n in last_active.items()
        )
        history_df = reduce(DataFrame.unionByName, version_dfs)
        if not self.keys:
            return history_df
        # A key has at most one row per version, which bounds the window partition size.
        key_window = Window.partitionBy(*self.keys).orderBy("first_version")
        valid_to = F.lead("first_version").over(key_window) - 1
        return history_df.withColumn("last_version", F.least("last_version", valid_to))

    def is_worth_rewriting(self, changes_df: DataFrame) -> bool:
        """Return whether the stored changes exceed the rewrite threshold or no snapshot exists."""
        active_versions = _get_active_versions(self.versions())
        return (
            not active_versions
            or changes_df.count()
            > _REWRITE_SHARE * self._scan(active_versions[0]).count()
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Commit `df` as a new full snapshot, unless the latest batch has this label."""
        if self.last_label() != label:
            self._store(df, Version(len(self.versions()), FULL, label))

    def add(self, df: DataFrame, label: str) -> None:
        """Upsert a batch with one row per key, or append it if the table has no keys.

        A batch whose label is already committed is skipped, so retries are idempotent.
        """
        versions = self.versions()
        if any(version.label == label for version in versions):
            return
        df = require_schema(df, self.schema)
        deltas = _get_active_versions(versions)[1:]
        if len(deltas) < self.compact_after:
            kind = CHANGES if versions else FULL
        elif self.is_worth_rewriting(self._scan(*deltas)):
            df = self._overlay(self._state(versions), df)
            kind = FULL
        else:
            df = self._overlay(self._changes(deltas), df)
            kind = COMBINED
        self._store(df, Version(len(versions), kind, label))

    def _store(self, df: DataFrame, version: Version) -> None:
        if not re.fullmatch(r"[\w.-]+", version.label):
            raise ValueError(f"label {version.label!r} cannot be part of a folder name")
        # Overwriting is safe: an existing directory can only be left over from an uncommitted write.
        require_schema(df, self.schema).write.mode("overwrite").parquet(
            self._folder(version)
        )
        files.write_marker(self.spark, f"{self.path}/_versions/{version.name}")

    def _state(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        snapshot, *deltas = _get_active_versions(versions)
        snapshot_df = self._scan(snapshot)
        return (
            self._overlay(snapshot_df, self._changes(deltas)) if deltas else snapshot_df
        )

    def _changes(self, deltas: Sequence[Version]) -> DataFrame:
        if len(deltas) == 1 or not self.keys:
            return self._scan(*deltas)
        changes_df = reduce(DataFrame.unionByName, map(self._numbered, deltas))
        return latest_per_key(changes_df, self.keys, ["first_version"]).drop(
            "first_version"
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.keys:
            base_df = base_df.join(
                changes_df.select(*self.keys), self.keys, "left_anti"
            )
        return base_df.unionByName(changes_df).select(*self.schema)

    def _numbered(self, version: Version) -> DataFrame:
        return self._scan(version).withColumn("first_version", F.lit(version.number))

    def _scan(self, *versions: Version) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *map(self._folder, versions)
        )

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{version.name}"


def _get_active_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the versions needed to read the latest one: a snapshot, then its deltas in order."""
    active_versions = []
    for version in versions:
        if version.kind == FULL:
            active_versions = []
        elif version.kind == COMBINED:
            active_versions = active_versions[:1]
        active_versions.append(version)
    return active_versions
