"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchledger.queries import (
    builds,
    cleaning,
    features,
    forecasts,
    models,
    ratings,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every function in the query modules that has an `sf_dir` parameter, keyed by name."""
    return {
        name: member
        for module in (cleaning, builds, features, ratings, models, forecasts, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and "sf_dir" in inspect.signature(member).parameters
    }
