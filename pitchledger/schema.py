"""Column names, column types and outcome codes shared across the library."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

DRAW, HOME_WIN, AWAY_WIN = 0, 1, 2
OUTCOMES = (DRAW, HOME_WIN, AWAY_WIN)
PROBABILITY_COLUMN_BY_OUTCOME = {DRAW: "p_draw", HOME_WIN: "p_home", AWAY_WIN: "p_away"}
SIDES = ("home", "away")

# A raw match record from the source.
RECORD_SCHEMA: Schema = {
    "date": "string",
    "home_team": "string",
    "away_team": "string",
    "home_score": "double",
    "away_score": "double",
    "tournament": "string",
    "city": "string",
    "country": "string",
    "neutral": "boolean",
}
DOWNLOAD_SCHEMA: Schema = {"row_id": "bigint", **RECORD_SCHEMA}
FEED_SCHEMA: Schema = {"message_id": "bigint", "sent_at": "timestamp", **RECORD_SCHEMA}
CSV_LINES_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line": "string",
}
CSV_FILES_SCHEMA: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "content": "string",
}
ALIASES_SCHEMA: Schema = {
    "alias_id": "bigint",
    "former_name": "string",
    "new_name": "string",
}
WEIGHTS_SCHEMA: Schema = {"entry_no": "bigint", "tournament": "string", "weight": "int"}
FORECASTS_SCHEMA: Schema = {
    "forecast_id": "bigint",
    "model_name": "string",
    "issued_at": "timestamp",
    "match_date": "date",
    "home_team": "string",
    "away_team": "string",
    "predicted": "int",
    "p_draw": "double",
    "p_home": "double",
    "p_away": "double",
}

# A played match after cleaning. MATCH_SCHEMA adds the source row ID.
RESULT_SCHEMA: Schema = {
    **RECORD_SCHEMA,
    "home_score": "int",
    "away_score": "int",
    "formated_date": "date",
    "match_result": "int",
    "total_goals": "int",
    "is_neutral": "int",
    "match_importance": "int",
}
MATCH_SCHEMA: Schema = {"row_id": "bigint", **RESULT_SCHEMA}

HEAD_TO_HEAD_FEATURES = ("h2h_win_ratio_home", "h2h_avg_goals")
RATING_FEATURES = ("home_elo", "away_elo", "elo_diff", "expected_prob")
FORM_FEATURES = (
    "home_team_win_rate_5",
    "away_team_win_rate_5",
    "home_team_avg_goals_rate_5",
    "away_team_avg_goals_rate_5",
    "home_avg_goals_conceded_last5",
    "away_avg_goals_conceded_last5",
)
# Input features of the outcome model, in the order it expects.
FEATURES = (*HEAD_TO_HEAD_FEATURES, *RATING_FEATURES, *FORM_FEATURES)
FEATURED_SCHEMA: Schema = {
    **MATCH_SCHEMA,
    **dict.fromkeys(FORM_FEATURES + HEAD_TO_HEAD_FEATURES, "double"),
    "inc_id": "bigint",
    **dict.fromkeys(RATING_FEATURES, "double"),
}
PREDICTION_COLUMNS = (*PROBABILITY_COLUMN_BY_OUTCOME.values(), "predicted")

TEAM_COLUMNS = ("home_team", "away_team")
# The two teams sorted by name, regardless of which played at home.
PAIR_KEY = ("team_a", "team_b")
# The source has no match ID, so the date and teams form the natural key.
MATCH_KEY = ("date", *TEAM_COLUMNS)
# Columns that a later record for the same match can update.
DETAIL_COLUMNS = (
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
)
MATCH_ORDER = ("formated_date", "row_id")
# Matches from the feed have no `row_id`, so team names break ties within a day.
LIVE_ORDER = ("formated_date", *TEAM_COLUMNS)
MESSAGE_ORDER = ("sent_at", "message_id")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with this schema that the optimizer can prune from any plan."""
    columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    return spark.range(0).select(*columns).limit(0)


def require_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns from `df`, or raise a `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*schema)
