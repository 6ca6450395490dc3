"""Test that a streaming job that fails mid-batch produces the same tables after a restart.

The input is ordered and batched differently than in the predefined queries. Each job is stopped
just before the last write of its second batch, when its tables are inconsistent with each other.
"""

import random
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.queries import inputs_sql
from pitchledger.queries.inputs import Inputs
from pitchledger.schema import DOWNLOAD_SCHEMA, FEED_SCHEMA, TEAM_COLUMNS
from pitchledger.streaming.job import StreamJob
from pitchledger.streaming.records import LiveForm
from tests import brute_force, made_up
from tests.support import Stopped, select_columns, run_sql


class StreamingCase(NamedTuple):
    expected: Callable[[str], list[dict]]
    arguments: Callable[[Inputs], tuple] = lambda inputs: ()
    sources: tuple[str, ...] = ("match_feed",)


def expected_from_sql(query: str) -> Callable[[str], list[dict]]:
    return lambda tables_dir: run_sql(tables_dir, query)


def weights_args(inputs: Inputs) -> tuple:
    return (inputs.weights(),)


# The stub model copies these input features to its output columns so tests can check them.
FEATURE_BY_OUTPUT_COLUMN = {
    "p_draw": "h2h_avg_goals",
    "p_home": "home_team_win_rate_5",
    "p_away": "away_elo",
}


def echo_features(features_df: DataFrame) -> DataFrame:
    output_columns = {
        name: F.col(feature) for name, feature in FEATURE_BY_OUTPUT_COLUMN.items()
    }
    return features_df.withColumns({**output_columns, "predicted": F.lit(1)})


def expected_announced_features(tables_dir: str) -> list[dict]:
    announcements = run_sql(
        tables_dir,
        "SELECT DISTINCT message_id, TRY_CAST(date AS DATE) AS formated_date, home_team, away_team"
        f" FROM match_feed WHERE {inputs_sql.IS_FIXTURE}",
    )
    rows = brute_force.featured_fixtures(
        announcements, brute_force.BruteForce(tables_dir).matches
    )
    for row in rows:
        row.update(
            {name: row[feature] for name, feature in FEATURE_BY_OUTPUT_COLUMN.items()},
            predicted=1,
        )
    return select_columns(
        rows,
        "message_id",
        "formated_date",
        *TEAM_COLUMNS,
        "elo_diff",
        *FEATURE_BY_OUTPUT_COLUMN,
        "predicted",
    )


def expected_live_features(tables_dir: str) -> list[dict]:
    rows = brute_force.BruteForce(tables_dir).live_fixture_features()
    return [
        {
            **row,
            **{
                name: row[feature] for name, feature in FEATURE_BY_OUTPUT_COLUMN.items()
            },
            "predicted": 1,
        }
        for row in rows
    ]


def write_input_batch(input_dir: Path, rows: list[dict], schema) -> None:
    input_dir.mkdir(exist_ok=True)
    filename = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(made_up.arrow_table(rows, schema), input_dir / filename)


def inject_failure_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job so its next batch fails with its last write left uncommitted."""
    original_apply = job.apply

    def apply_and_fail(batch: DataFrame, label: str) -> None:
        original_apply(batch, label)
        commit_markers = Path(job.folder).glob(f"*/_versions/[0-9]*.{label}")
        max(commit_markers, key=lambda marker: marker.stat().st_mtime_ns).unlink()
        raise Stopped

    job.apply = apply_and_fail
    return job


def test_history_cannot_be_loaded_after_the_feed(spark, awkward_tables, tmp_path):
    job = LiveForm(spark, str(tmp_path))
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(RuntimeError, match="before the feed"):
        job.load_history(Inputs(spark, awkward_tables).played())
