"""Outputs that are fully overwritten on each run: Parquet tables, CSV exports and JSON snapshots."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.schema import Schema, to_ddl
from pitchledger.sources import files

# RFC 4180 quoting. Spark's defaults escape with a backslash and trim values when writing.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COMPLETE = "_COMPLETE"


class MissingOutputError(FileNotFoundError):
    """Raised when an output is missing or was only partially written."""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path`, including its schema, and read it back."""
    df.write.mode("overwrite").parquet(path)
    mark_complete(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the Parquet table at `path`, partitioning by an integer column."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_col
    )
    if not any(
        name.startswith(partition_col)
        for name in files.list_names(df.sparkSession, path)
    ):
        # Empty input produces no data files, so write an empty partition to preserve the schema.
        df.drop(partition_col).limit(0).write.parquet(f"{path}/{partition_col}=0")
    mark_complete(df.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_table`, raising `MissingOutputError` if it is incomplete."""
    require_complete(spark, path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` as CSV with headers. Nulls and empty strings are written identically."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", emptyValue="", lineSep="\n"
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, line_end: str | None = "\n"
) -> DataFrame:
    """Read CSV files with headers, failing on a record or header that does not match the schema.

    If `line_end` is None it is auto-detected, which may alter line breaks within values.
    """
    strict_options = {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.options(**_CSV_OPTIONS, **strict_options).csv(
        path, to_ddl(schema), lineSep=line_end
    )


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite the directory at `path` with JSON Lines files."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of `write_json`, failing on a record that does not match the schema."""
    return spark.read.schema(to_ddl(schema)).json(path, mode="FAILFAST")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a completion marker to the directory at `path`."""
    files.write_marker(spark, f"{path}/{_COMPLETE}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory at `path` has a completion marker."""
    return files.exists(spark, f"{path}/{_COMPLETE}")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise `MissingOutputError` if the directory at `path` has no completion marker."""
    if not is_complete(spark, path):
        raise MissingOutputError(
            f"{path} is missing or incomplete; run the job that writes it"
        )
