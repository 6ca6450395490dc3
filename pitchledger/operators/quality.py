"""Data quality checks for a download."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.records import home_is_team_a, outcome
from pitchledger.operators.sides import with_pair_view
from pitchledger.schema import OUTCOMES, PAIR_KEY, RECORD_SCHEMA, require_schema


def profile_columns(download: DataFrame) -> DataFrame:
    """Count the rows, nulls, NaNs, distinct values and space-padded values of each record column.

    All columns are profiled with one scan and one shuffle of distinct values. Raises `SchemaError`
    if a column is missing or has the wrong type.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal numbers stay equal when cast to string.
    string_columns = [
        (F.col(name) + 0.0 if dtype == "double" else F.col(name)).cast("string")
        for name, dtype in RECORD_SCHEMA.items()
    ]
    cells = require_schema(download, RECORD_SCHEMA).select(
        F.posexplode(F.array(*string_columns))
    )
    value_counts = cells.toDF("place", "value").groupBy("place", "value").count()
    value = F.col("value")

    def build_profile(position: int, name: str, dtype: str) -> Column:
        in_column = F.col("place") == position
        is_nan = F.lit(dtype == "double") & (value == "NaN")

        def count_where(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(in_column & condition, F.col("count"))))

        return F.struct(
            F.lit(name).alias("column_name"),
            count_where(F.lit(True)).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(is_nan).alias("nan_count"),
            F.count_if(in_column & value.isNotNull() & ~is_nan).alias("distinct_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
        )

    profiles = (
        build_profile(i, *field) for i, field in enumerate(RECORD_SCHEMA.items())
    )
    return value_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def conflicting_reports(matches: DataFrame) -> DataFrame:
    """Find team pairs with conflicting records on the same date, and summarize the differences."""
    group_keys = ["formated_date", *PAIR_KEY]
    by_score = (
        with_pair_view(matches)
        .groupBy(*group_keys, "a_goals", "b_goals")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(home_is_team_a()).alias("a_at_home"),
            F.min("row_id").alias("row_id"),
        )
    )
    result = outcome(F.col("a_goals"), F.col("b_goals"))
    report_count = F.sum("reports")
    summary = by_score.groupBy(*group_keys).agg(
        report_count.alias("report_count"),
        F.count("*").alias("score_count"),
        sum(F.bool_or(result == code).cast("bigint") for code in OUTCOMES).alias(
            "outcome_count"
        ),
        F.sum("a_at_home").between(1, report_count - 1).alias("sides_swapped"),
        F.min("row_id").alias("first_row_id"),
    )
    return summary.filter(F.col("report_count") > 1)
