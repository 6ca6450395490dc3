"""File streaming sources that monitor a landing directory or replay a table for a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pitchledger.scaling.scratch import new_scratch_path
from pitchledger.schema import Schema, to_ddl


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(directory)
    )


def stream_file_paths(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each incoming non-empty file without reading its contents."""
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files_df = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(file_schema)
        .load(directory)
    )
    return files_df.select("path")


def replay(
    spark: SparkSession, path: str, schema: Schema, num_batches: int = 3
) -> DataFrame:
    """Stream every row of a stored table, unchanged, in about `num_batches` micro-batches.

    Micro-batches read whole files. A table with enough files is streamed in place; otherwise it
    is first copied into smaller files, preserving its stored order.
    """
    reader = spark.read.schema(to_ddl(schema))
    df = reader.parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        rows_per_file = max(1, math.ceil(df.count() / num_batches))
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = reader.parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
