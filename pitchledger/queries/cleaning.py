"""Queries that parse, clean, validate and normalize a download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.operators import aliases, cleaning, importance, quality, venues
from pitchledger.plans.feature_build import ingest_files, ingest_lines
from pitchledger.plans.lake import Lake
from pitchledger.queries.inputs import Inputs
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.schema import MATCH_KEY, RECORD_SCHEMA, TEAM_COLUMNS
from pitchledger.sources.csv_files import CsvFiles, get_parse_statuses
from pitchledger.sources.exports import write_table


def ingest_results_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CSV lines into typed records with an `accepted` flag; write records and quarantine."""
    parsed = ingest_lines(
        Lake.temporary(spark), Inputs(spark, sf_dir).read("result_lines")
    )
    return parsed.select("line_id", "file_name", "accepted", *RECORD_SCHEMA)


def ingest_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse whole CSV files into records with a parse status; write records and quarantine."""
    files = CsvFiles.of_contents(Inputs(spark, sf_dir).read("result_files"))
    return get_parse_statuses(
        ingest_files(Lake.temporary(spark), files, skip_bad_files=True)
    )


def clean_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated played matches with outcome, total goals, venue flag and importance."""
    return Inputs(spark, sf_dir).matches()


def upcoming_fixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the download's deduplicated matches that have no score yet."""
    inputs = Inputs(spark, sf_dir)
    fixtures = cleaning.unplayed_fixtures(inputs.read("raw_matches"))
    return importance.with_importance(fixtures, inputs.weights())


def quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning drops or modifies, and return each with its reason."""
    inputs = Inputs(spark, sf_dir)
    invalid = cleaning.faulty_rows(inputs.read("raw_matches"), inputs.played())
    quarantined = write_table(invalid, Lake.temporary(spark).quarantined_rows)
    return quarantined.select("row_id", *MATCH_KEY, "reason")


def tournament_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each tournament's effective weight and whether it falls back to the default."""
    inputs = Inputs(spark, sf_dir)
    return importance.weight_usage(inputs.played(), inputs.weights())


def download_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, distinct and padded values per column in the current and previous download."""
    inputs = Inputs(spark, sf_dir)

    def profile(label: str, table: str) -> DataFrame:
        column_stats = quality.profile_columns(inputs.read_checked(table))
        return column_stats.select(F.lit(label).alias("download"), "*")

    return profile("earlier", "earlier_matches").unionByName(
        profile("current", "raw_matches")
    )


def conflicting_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find matches with conflicting records, which deduplication does not remove."""
    return quality.conflicting_reports(Inputs(spark, sf_dir).played())


def resolve_team_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each former team name to its current name by following its chain of renames."""
    return aliases.resolve_aliases(Inputs(spark, sf_dir).read("team_aliases"))


def normalize_team_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return matches with canonical team keys that are stable across spellings and renames."""
    matches = matches_with_team_keys(Inputs(spark, sf_dir), "row_id", *TEAM_COLUMNS)
    return matches.withColumn("same_team", F.col("home_key") == F.col("away_key"))


def normalize_tournaments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each match's tournament name against the weights table and flag weight changes."""
    inputs = Inputs(spark, sf_dir)
    normalized = importance.with_listed_tournament(inputs.matches(), inputs.weights())
    reweighted = (F.col("importance") != F.col("match_importance")).alias("reweighted")
    return normalized.select(
        "row_id", "tournament_name", "listed", "importance", reweighted
    )


def fill_missing_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each match's city, country and neutral flag, imputing nulls from other matches."""
    matches = Inputs(spark, sf_dir).stored("row_id", "home_team", *venues.VENUE_COLUMNS)
    return venues.fill_venues(matches).drop("home_team")


def matches_with_team_keys(inputs: Inputs, *columns: str) -> DataFrame:
    """Select `columns` from the current matches and add canonical team keys."""
    matches, resolved_aliases = run_in_parallel(
        inputs.spark,
        lambda: inputs.stored(*columns),
        lambda: aliases.resolve_aliases(inputs.read("team_aliases")),
    )
    return aliases.with_team_keys(matches, resolved_aliases)
