"""Ratings and features on matches small enough to check by hand, and laws that they must obey."""

import logging
import random
import re
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchledger.operators.cleaning import played_matches
from pitchledger.operators.features import build_feature_table
from pitchledger.operators.importance import with_importance
from pitchledger.operators.sequence import with_consecutive_id
from pitchledger.ratings import legs, pools, roster, sweeps
from pitchledger.ratings.elo import rate_matches
from pitchledger.ratings.equilibrium import equilibrium_ratings
from pitchledger.ratings.legs import Variant
from pitchledger.scaling import limits
from pitchledger.scaling.scratch import materialize
from pitchledger.schema import (
    DOWNLOAD_SCHEMA,
    FEATURES,
    RATING_FEATURES,
    WEIGHTS_SCHEMA,
)
from tests import brute_force
from tests.made_up import assign_ids, make_record
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    select_columns,
    get_physical_plan,
    collect_rows,
    stored_plans,
)


def materialize_matches(spark, records: list[dict]):
    weights = make_df(
        spark, [{"entry_no": 1, "tournament": "Cup", "weight": 40}], WEIGHTS_SCHEMA
    )
    download = make_df(spark, assign_ids(records), DOWNLOAD_SCHEMA)
    return materialize(with_importance(played_matches(download), weights))


def collect_featured_rows(spark, records: list[dict]) -> list[dict]:
    return brute_force.sort_matches(
        collect_rows(build_feature_table(materialize_matches(spark, records)))
    )


def make_league_records(matches: int, teams: int, seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    names = [f"Team {n}" for n in range(teams)]
    return [
        make_record(
            f"{1900 + n // 10}-05-01", *rng.sample(names, 2), n % 4, rng.randrange(3)
        )
        for n in range(matches)
    ]


def strip_cached_subplans(plan: str) -> str:
    """The steps of a plan's tree, without those that only filled a cache."""
    steps, cache_depth = [], None
    for line in plan.split("\n\n")[0].splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cache_depth is None or depth <= cache_depth:
            steps.append(line)
            cache_depth = depth if "InMemoryRelation" in line else None
    return "\n".join(steps)


def test_a_worked_example(spark):
    first, second, third = collect_featured_rows(
        spark,
        [
            make_record("2020-01-01", "A", "B", 3, 0),
            make_record("2020-02-01", "B", "A", 1, 1, tournament="Unlisted"),
            make_record("2020-02-01", "A", "B", 0, 2),
        ],
    )
    # Two of three matches were won, with seven goals in all; a first match falls back on that.
    assert [first[name] for name in FEATURES] == [
        *(0, 0, 1500, 1500, 0, 0.5),
        *(0.67, 0.67, 2.33, 2.33, 1.17, 1.17),
    ]
    assert [second[name] for name in FEATURES] == [
        *(0, 3, 1480, 1520, -40, 0.44),
        *(0, 1, 0, 3, 3, 0),
    ]
    # The draw of the same day counts for form and ratings, but not for the head-to-head record.
    assert [third[name] for name in FEATURES] == [
        *(1, 3, 1518.85, 1481.15, 37.7, 0.55),
        *(0.5, 0, 2, 0.5, 0.5, 2),
    ]


def test_ids_rise_even_if_row_ids_span_all_of_bigint(spark):
    places = [(2**63 - 1, "2020-01-01"), (-(2**63), "2020-01-02"), (0, "2020-01-02")]
    rows = [{**make_record(day, "A", f"B{n}", 1, 0), "row_id": n} for n, day in places]
    with_ids = with_consecutive_id(
        played_matches(make_df(spark, rows, DOWNLOAD_SCHEMA))
    )
    assert [
        row["inc_id"] for row in brute_force.sort_matches(collect_rows(with_ids))
    ] == [1, 2, 3]


def test_no_feature_depends_on_the_match_itself_or_on_later_ones(spark):
    records = make_league_records(120, teams=5)
    day = "1908-05-01"
    # Swapping the scores changes who won but not the overall averages, which first matches use.
    swapped = [
        {**row, "home_score": row["away_score"], "away_score": row["home_score"]}
        for row in records
    ]
    changed = [new if old["date"] >= day else old for old, new in zip(records, swapped)]
    before, after = (collect_featured_rows(spark, rows) for rows in (records, changed))
    known = sum(row["date"] < day for row in before) + 1
    assert select_columns(before[:known], *FEATURES) == select_columns(
        after[:known], *FEATURES
    )
    assert select_columns(before[known:], *FEATURES) != select_columns(
        after[known:], *FEATURES
    )


@pytest.mark.parametrize("leg_matches", [400, 90])
def test_a_pool_cut_into_legs_is_rated_to_the_last_digit(spark, leg_matches):
    matches = materialize_matches(spark, make_league_records(1000, teams=12))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rated = collect_rows(rate_matches(matches, ["row_id"], leg_matches=leg_matches))
    in_one_pass = brute_force.rate(brute_force.sort_matches(collect_rows(matches)))
    names = ("row_id", *RATING_FEATURES, "home_elo_after", "away_elo_after")
    assert len({row["leg"] for row in rated}) >= 800 // leg_matches
    assert_same_rows(select_columns(rated, *names), select_columns(in_one_pass, *names))


def test_a_large_pool_finds_its_equilibrium_without_a_broadcast_in_each_step(spark):
    matches = materialize_matches(spark, make_league_records(300, teams=20))
    in_one_task = {
        row["team"]: row for row in collect_rows(equilibrium_ratings(matches))
    }
    with configured(
        spark, {limits.MAX_EDGES_PER_TASK.key: "40"}
    ), stored_plans() as plans:
        spread = collect_rows(equilibrium_ratings(matches))
    steps = [plan for plan in plans if "CollectMetrics" in plan]
    assert len(steps) > 2 and not any(
        "Broadcast" in strip_cached_subplans(plan) for plan in steps
    )
    assert sorted(row["team"] for row in spread) == sorted(in_one_task)
    assert all(
        row == pytest.approx(in_one_task[row["team"]], abs=1e-6) for row in spread
    )


def test_sweeps_replay_only_open_legs_and_never_move_the_matches(
    spark, monkeypatch, caplog
):
    # In the second pool every team plays twice in a row, so few guesses can move.
    chain = [
        make_record(f"{1000 + n}-01-01", f"T{n}", f"T{n + 1}", 1, 1)
        for n in range(1000)
    ]
    matches = materialize_matches(spark, make_league_records(400, teams=12) + chain)
    plans = []
    correct_starts = sweeps._correct_starts

    def watched(stints, *others):
        plans.append(get_physical_plan(stints))
        return correct_starts(stints, *others)

    monkeypatch.setattr(sweeps, "_correct_starts", watched)
    with caplog.at_level(logging.INFO, sweeps.__name__):
        rate_matches(matches, ["row_id"], leg_matches=80)
    open_legs = [
        entry.args[1] for entry in caplog.records if entry.name == sweeps.__name__
    ]
    assert open_legs and max(open_legs) <= 400 // 80
    assert open_legs == sorted(set(open_legs), reverse=True)
    for plan in plans:
        shuffles = re.findall(
            r"\) Exchange\nInput.*points#.*\nArguments: .*, (\w+), \[", plan
        )
        assert "InMemoryTableScan" in plan and set(shuffles) == {"REPARTITION_BY_NUM"}


def test_legs_stream_through_their_tasks_under_every_variant(spark):
    matches = materialize_matches(spark, make_league_records(300, teams=40))
    variants = [Variant(), Variant(50, 100), Variant(200, 50)]
    small_batches = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with configured(spark, small_batches), stored_plans() as plans:
        cut = rate_matches(matches, ["row_id"], variants=variants, leg_matches=80)
    whole = rate_matches(matches, ["row_id"], variants=variants)
    assert_same_rows(
        *(collect_rows(rated.drop("leg", "turn")) for rated in (cut, whole))
    )

    passes = [
        strip_cached_subplans(plan) for plan in plans if "InMemoryRelation" in plan
    ]
    assert len(passes) > 2 and not any("GroupsInArrow" in plan for plan in passes)
    # The only shuffle of the last pass is that of the starting ratings.
    assert passes[-1].count("Exchange") == 1


def test_a_batch_of_a_leg_is_rated_before_the_next_is_read():
    game = {
        "home_team": "A",
        "away_team": "B",
        "points": 1.0,
        "importance": 20.0,
        "at_home": 0.0,
    }
    batches = iter([pa.RecordBatch.from_pylist([{**game, "leg": 0}])] * 5)
    rated = sweeps._play_legs(batches, [], ["leg"], [Variant()])
    assert [next(rated)["home_elo"].to_pylist() for _ in range(2)] == [[1500], [1510]]
    assert len(list(batches)) == 3


def test_a_leg_takes_little_memory_for_each_of_its_teams():
    def batches(teams):
        game = {"points": 1.0, "importance": 20.0, "at_home": 0.0, "leg": 0}
        for first in range(0, teams, 1000):
            hosts = range(first, first + 1000, 2)
            yield pa.RecordBatch.from_pylist(
                [
                    {"home_team": f"Team {n}", "away_team": f"Team {n + 1}", **game}
                    for n in hosts
                ]
            )

    def peak_bytes(teams):
        tracemalloc.start()
        try:
            rated = sweeps._play_legs(batches(teams), [], ["leg"], [Variant()])
            before = pa.total_allocated_bytes()
            in_arrow = max(pa.total_allocated_bytes() - before for _ in rated)
            return in_arrow + tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    list(sweeps._play_legs(batches(1000), [], ["leg"], [Variant()]))
    assert peak_bytes(50_000) - peak_bytes(10_000) < 40_000 * 80


def test_an_uncut_pool_takes_little_memory_for_each_of_its_teams():
    def batches(teams):
        game = {"points": 1.0, "importance": 20.0, "at_home": 0.0, "leg": 0}
        for first in range(0, teams, 1000):
            hosts = range(first, first + 1000, 2)
            yield pa.RecordBatch.from_pylist(
                [
                    {"home_team": f"Team {n}", "away_team": f"Team {n + 1}", **game}
                    for n in hosts
                ]
            )

    def peak_bytes(teams):
        tracemalloc.start()
        try:
            rated = legs.play_in_order(batches(teams), ["leg"], [], [Variant()])
            before = pa.total_allocated_bytes()
            in_arrow = max(pa.total_allocated_bytes() - before for _ in rated)
            return in_arrow + tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    list(legs.play_in_order(batches(1000), ["leg"], [], [Variant()]))
    assert peak_bytes(140_000) - peak_bytes(60_000) < 80_000 * 50


@pytest.mark.parametrize("batch_rows", [1, 7, 60])
def test_ratings_held_in_arrays_are_the_same_and_stay_within_their_leg(
    monkeypatch, batch_rows
):
    rng = random.Random(5)
    names = [f"Team {n}" for n in range(30)]
    rows = []
    for pool, match_count in enumerate([200, 2, 150, 90]):
        for team in rng.sample(names, 10):
            rows.append(
                (pool, 0, team, None, None, None, None, 1400.0 + rng.randrange(200))
            )
        for _ in range(match_count):
            rows.append(
                (pool, 0, *rng.sample(names, 2), rng.randrange(3) / 2, 40.0, 1.0, None)
            )
    table = pa.table(
        list(map(list, zip(*rows))), ["pool", "leg", *legs.GAME_COLUMNS, "start"]
    )

    def rated():
        variants = [Variant(), Variant(50, 100)]
        played = legs.play_in_order(
            table.to_batches(batch_rows), ["pool"], ["pool"], variants
        )
        return pa.Table.from_batches(played).to_pylist()

    in_dictionaries = rated()
    monkeypatch.setattr(legs, "_MOST_LOOSE_RATINGS", 8)
    assert len(in_dictionaries) == 2 * 442 and rated() == in_dictionaries


@pytest.mark.parametrize("hashing", [hash, len, lambda name: -len(name) << 32])
def test_teams_keep_their_own_places_when_their_hashes_collide(monkeypatch, hashing):
    monkeypatch.setattr(roster, "hash", hashing, raising=False)
    names = [
        "",
        "A",
        "a",
        "A ",
        "A\0",
        "Curaçao",
        "日本",
        *(f"Team {n}" for n in range(60)),
    ]
    rng = random.Random(3)
    teams = roster.TeamIndex()
    expected = {}
    for _ in range(30):
        some = rng.sample(names, 15)
        places = teams.places_of(some)
        assert places.tolist() == [
            expected.setdefault(name, len(expected)) for name in some
        ]
        assert teams.names_at(places).to_pylist() == some
    assert len(teams) == len(names)


@pytest.mark.parametrize("colliding", [False, True])
def test_pools_are_found_without_names_and_collisions_change_no_rating(
    spark, monkeypatch, colliding
):
    apart = [
        make_record(f"{1900 + n}-01-01", f"H{n % 9}", f"G{n % 9}", n % 4, 1)
        for n in range(45)
    ]
    matches = materialize_matches(spark, make_league_records(60, teams=8) + apart)
    searched = []
    search = pools.connected_components

    def watched(links):
        searched.extend(kind for _, kind in links.dtypes)
        return search(links)

    monkeypatch.setattr(pools, "connected_components", watched)
    if colliding:
        monkeypatch.setattr(
            pools, "F", SimpleNamespace(xxhash64=lambda name: F.xxhash64(name) % 4)
        )
    rated = rate_matches(matches, ["row_id"]).select("row_id", *RATING_FEATURES)
    in_one_pass = brute_force.rate(brute_force.sort_matches(collect_rows(matches)))
    assert_same_rows(collect_rows(rated), select_columns(in_one_pass, *rated.columns))
    assert searched == ["bigint", "bigint"]
