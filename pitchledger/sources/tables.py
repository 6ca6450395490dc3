"""Readers for the input tables, each stored as `<name>.parquet` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchledger import schema
from pitchledger.sources.exports import read_csv
from pitchledger.sources.replay import replay

SCHEMAS = {
    "raw_matches": schema.DOWNLOAD_SCHEMA,
    "earlier_matches": schema.DOWNLOAD_SCHEMA,
    "match_feed": schema.FEED_SCHEMA,
    "result_lines": schema.CSV_LINES_SCHEMA,
    "result_files": schema.CSV_FILES_SCHEMA,
    "forecasts": schema.FORECASTS_SCHEMA,
    "team_aliases": schema.ALIASES_SCHEMA,
    "tournament_weights": schema.WEIGHTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(schema.to_ddl(SCHEMAS[name])).parquet(
            self.path(name)
        )

    def read_checked(self, name: str) -> DataFrame:
        """Read the table, raising `SchemaError` if a column is missing or has the wrong type."""
        return schema.require_schema(
            self.spark.read.parquet(self.path(name)), SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Replay the table as a stream of several micro-batches."""
        return replay(self.spark, self.path(name), SCHEMAS[name])


def read_lookup_table(
    spark: SparkSession, path: str, table_schema: schema.Schema
) -> DataFrame:
    """Read a manually maintained lookup table from Parquet or a `.csv` file with a header."""
    if path.endswith(".csv"):
        return read_csv(spark, path, table_schema, line_end=None)
    return schema.require_schema(spark.read.parquet(path), table_schema)


def read_weights(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the tournament weights, or return an empty DataFrame if `path` is None."""
    if path is None:
        return schema.empty_table(spark, schema.WEIGHTS_SCHEMA)
    return read_lookup_table(spark, path, schema.WEIGHTS_SCHEMA)
