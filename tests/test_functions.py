"""Tests for column functions: rounding, date validation, name normalization and record digests."""

import math
import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from pitchledger.functions import records
from pitchledger.functions.rounding import round_half_even, rounded_quotient
from pitchledger.schema import RECORD_SCHEMA
from tests import brute_force
from tests.made_up import INVALID_DATES, make_record
from tests.support import make_df


def evaluate_expression(spark, dtype: str, values: list, expression) -> list:
    """Evaluate the expression for each value, passed in a column named `date`."""
    df = make_df(spark, [{"date": value} for value in values], {"date": dtype})
    return [row[0] for row in df.select(expression(F.col("date"))).collect()]


def test_round_half_even_uses_exact_double_value(spark):
    ties = [n / 1000 for n in range(-3005, 3005, 10)] + [
        1500 + n / 200 for n in range(1, 600, 2)
    ]
    neighbours = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    rng = random.Random(1)
    values = ties + neighbours + [rng.uniform(-3000, 3000) for _ in range(1000)]
    assert evaluate_expression(spark, "double", values, round_half_even) == [
        round(v, 2) for v in values
    ]


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    cases = [
        (total, count) for count in (1, 3, 8, 40, 200) for total in range(-210, 210)
    ]
    cases += [(2 * 10**9 * 10**6 + 5000, 10**6), (-(10**15) - 5000, 10**6)]
    df = make_df(
        spark, [{"t": t, "c": c} for t, c in cases], {"t": "bigint", "c": "bigint"}
    )
    rounded = df.select(rounded_quotient(F.col("t"), F.col("c"))).collect()
    assert [row[0] for row in rounded] == [
        brute_force.quotient(*case) for case in cases
    ]


def test_rounded_quotient_returns_null_on_division_by_zero(spark):
    assert evaluate_expression(
        spark, "bigint", [0], lambda zero: rounded_quotient(zero, zero)
    ) == [None]


def test_has_valid_date_accepts_only_iso_calendar_dates(spark):
    valid_dates = ["2024-02-29", "1582-10-10", "0001-01-01", "9999-12-31"]
    # These dates are deliberately corrupted for this test.
    invalid_dates = [
        *INVALID_DATES,
        "1900-02-29",
        "+021-01-05",
        "2021-01-05T00",
        "05/01/2021",
        "２０２１-01-05",
    ]
    actual = evaluate_expression(
        spark, "string", valid_dates + invalid_dates, lambda _: records.has_valid_date()
    )
    assert actual == [True] * len(valid_dates) + [False] * len(invalid_dates)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 6, 1, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(2026, 6, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    dates = evaluate_expression(
        spark, "timestamp", timestamps, lambda _: records.to_utc_date("date")
    )
    assert dates == [date(2026, 6, 1), date(2026, 6, 2), date(1969, 12, 31)]


def test_record_digests_match_only_when_all_values_are_equal(spark):
    base_record = make_record("2020-01-01", "A", "B", 0.0, 1.0)
    equal_records = [base_record, {**base_record, "home_score": -0.0}]
    changes = [
        {"home_score": 0.5},
        {"city": None},
        {"city": ""},
        {"city": "null"},
        {"city": "PortA", "country": ""},
        {"city": "A", "country": "Port"},
        {"neutral": None},
    ]
    df = make_df(
        spark,
        equal_records + [{**base_record, **change} for change in changes],
        RECORD_SCHEMA,
    )
    digests = [bytes(row[0]) for row in df.select(records.record_digest()).collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == len(changes) + 1
