"""Compare every query that can be expressed in SQL against its DuckDB reference."""

import pytest

from pitchledger.queries import (
    cleaning,
    cleaning_sql,
    forecasts,
    forecasts_sql,
    models,
    models_sql,
)
from tests.support import assert_same_rows, run_queries, run_sql

SQL_BY_QUERY = {
    cleaning.ingest_results_csv: cleaning_sql.PARSED_LINES,
    cleaning.clean_matches: cleaning_sql.CLEAN_MATCHES,
    cleaning.upcoming_fixtures: cleaning_sql.UPCOMING_FIXTURES,
    cleaning.quarantine_rows: cleaning_sql.QUARANTINED_ROWS,
    cleaning.tournament_importance: cleaning_sql.TOURNAMENT_IMPORTANCE,
    cleaning.download_quality_report: cleaning_sql.DOWNLOAD_QUALITY,
    cleaning.conflicting_results: cleaning_sql.CONFLICTING_RESULTS,
    cleaning.resolve_team_aliases: cleaning_sql.RESOLVED_ALIASES,
    cleaning.normalize_team_names: cleaning_sql.NORMALIZED_TEAM_NAMES,
    cleaning.normalize_tournaments: cleaning_sql.NORMALIZED_TOURNAMENTS,
    cleaning.fill_missing_venues: cleaning_sql.FILLED_VENUES,
    models.class_weights: models_sql.CLASS_WEIGHTS,
    forecasts.settle_forecasts: forecasts_sql.SETTLED_FORECASTS,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_MATRIX,
    forecasts.class_report: forecasts_sql.CLASS_REPORT,
    forecasts.forecast_accuracy: forecasts_sql.FORECAST_ACCURACY,
    forecasts.forecast_probability_scores: forecasts_sql.PROBABILITY_SCORES,
    forecasts.forecast_calibration: forecasts_sql.CALIBRATION,
}


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_queries(spark, tables, SQL_BY_QUERY)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, tables, query):
    assert_same_rows(results[query].result(), run_sql(tables, SQL_BY_QUERY[query]))
