"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from pitchledger.operators.cleaning import played_matches
from pitchledger.operators.features import build_feature_table
from pitchledger.queries import forecasts, models
from pitchledger.queries.inputs import Inputs
from pitchledger.scaling.slices import SLICE
from pitchledger.schema import MATCH_SCHEMA
from tests.support import get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def inputs(spark, sample_tables):
    return Inputs(spark, sample_tables)


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*)\), [A-Z_]+, ", plan)


def test_cleaning_deduplicates_map_side_before_single_shuffle(inputs):
    plan = get_physical_plan(played_matches(inputs.read("raw_matches")))
    assert len(find_shuffles(plan)) == 1
    assert "partial_min(row_id" in plan


def test_date_filter_is_pushed_down_to_scan(spark, sample_tables):
    plan = get_physical_plan(models.class_weights(spark, sample_tables))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(date,2024-12-31\)", plan)


@pytest.mark.usefixtures("tiny_limits")
def test_skewed_team_and_pool_keys_are_split_across_tasks(spark, awkward_tables):
    plan = get_physical_plan(
        build_feature_table(Inputs(spark, awkward_tables).stored(*MATCH_SCHEMA))
    )
    shuffle_keys = [
        keys for keys in find_shuffles(plan) if re.match(r"(team|pool)#", keys)
    ]
    assert shuffle_keys
    assert all(SLICE in keys or "leg" in keys for keys in shuffle_keys)
