"""Persist bounded-size model parameters as one Parquet row on any Spark-supported filesystem."""

import pyarrow as pa
from pyspark.sql import SparkSession


def write_parameters(
    spark: SparkSession, folder: str, schema: pa.Schema, **params: object
) -> None:
    """Save parameters to the model folder. Call this last, as it marks the model as complete."""
    table = pa.Table.from_pylist([params], schema)
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/parameters")


def read_parameters(spark: SparkSession, folder: str) -> dict:
    """Load the saved parameters as a dict keyed by name, with lists as NumPy arrays."""
    table = spark.read.parquet(f"{folder}/parameters").toArrow()
    return {name: table[name].to_numpy().tolist()[0] for name in table.column_names}
