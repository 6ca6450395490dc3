"""Ratings fitted jointly to all results, and therefore independent of match order.

The ratings follow a Bradley-Terry model with a normal prior. At the solution every team's gradient
is zero: its actual minus expected points, less a regularization term of (rating - 1500) / 100.

Each iteration combines two search directions, the diagonal Newton step and the previous step, with
step sizes that are optimal for the local quadratic approximation. On a quadratic objective this is
the preconditioned conjugate gradient method. Pools of bounded size are solved in batches within
single tasks; larger ones use the same iteration, distributed over tiles of team pairs. Both paths
converge to within the tolerance of the unique solution, but are not numerically identical.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from pitchledger.functions.elo import INITIAL_RATING, SLOPE
from pitchledger.operators.head_to_head import meeting_tallies, tally_aggregates
from pitchledger.operators.sides import explode_sides
from pitchledger.scaling.components import connected_components
from pitchledger.scaling.joins import lookup_join, salted_join
from pitchledger.scaling.limits import MAX_EDGES_PER_TASK, get_shuffle_partitions
from pitchledger.scaling.scratch import RollingTable, materialize
from pitchledger.scaling.slices import LAST_SLICE, plan_slices
from pitchledger.schema import PAIR_KEY

REGULARIZATION = 1 / 100
# Steps up to this size are guaranteed to improve the fit despite the quadratic approximation.
_MAX_STEP_SIZE = 100.0
_MAX_ITERATIONS = 10_000
_VECTOR_COLUMNS = ("above", "own", "last")
_TILE_SUMS_SCHEMA = "band int, excess array<double>, stiffness array<double>"
_BLOCK_SCHEMA = "band int, worst double, " + ", ".join(
    f"{name} array<double>" for name in (*_VECTOR_COLUMNS, "gains", "reaches", "pulls")
)


class ConvergenceError(RuntimeError):
    """Raised when the ratings do not converge to within the tolerance."""


def equilibrium_ratings(matches: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Return each `team` with its `match_count` and fitted `rating`, accurate to `tolerance`."""
    spark = matches.sparkSession
    # Regularization makes the Hessian diagonally dominant: error <= max |gradient| / REGULARIZATION.
    gradient_tolerance = tolerance * REGULARIZATION
    count = F.col("meeting_count")
    a_points = ((count + F.col("a_wins") - F.col("b_wins")) / 2).alias("a_points")
    pairs = meeting_tallies(matches).groupBy(*PAIR_KEY).agg(*tally_aggregates())
    pairs = materialize(pairs.select(*PAIR_KEY, count, a_points))
    pools = connected_components(pairs.select(*PAIR_KEY)).toDF("team_a", "pool")
    pairs = materialize(lookup_join(pairs, pools, ["team_a"]))

    pair_count = pairs.count()
    half_edge_limit = math.ceil(MAX_EDGES_PER_TASK.of(spark) / 2)
    group_count = max(
        get_shuffle_partitions(spark), math.ceil(pair_count / half_edge_limit)
    )
    slice_plan = plan_slices(pairs, ["pool"], PAIR_KEY, half_edge_limit, pair_count)
    if slice_plan is None:
        return _solve_in_tasks(pairs, group_count, gradient_tolerance)
    pairs = slice_plan.with_last_slice(pairs)
    is_large = F.col(LAST_SLICE) > 0
    small_pool_ratings = _solve_in_tasks(
        pairs.where(~is_large), group_count, gradient_tolerance
    )
    large_pool_pairs = materialize(pairs.where(is_large).drop("pool", LAST_SLICE))
    return small_pool_ratings.unionByName(
        _solve_in_tiles(large_pool_pairs, gradient_tolerance)
    )


def _compute_step_sizes(
    slopes: Sequence[float],
    curvatures: Sequence[Sequence[float]],
    max_norms: Sequence[float],
) -> np.ndarray:
    """Return the step size for each search direction; `max_norms` are their infinity norms."""
    scale = np.sqrt(np.diag(curvatures))
    scale[scale == 0] = 1
    scaled_curvatures = np.array(curvatures) / np.outer(scale, scale)
    step_sizes = (
        np.linalg.lstsq(scaled_curvatures, np.array(slopes) / scale, rcond=1e-10)[0]
        / scale
    )
    return (
        step_sizes
        * _MAX_STEP_SIZE
        / max(_MAX_STEP_SIZE, np.abs(step_sizes) @ max_norms)
    )


def _solve_in_tasks(
    pairs: DataFrame, group_count: int, gradient_tolerance: float
) -> DataFrame:
    bucketed_pairs = pairs.withColumn(
        "pool", F.pmod(F.xxhash64("pool"), F.lit(group_count))
    )
    return bucketed_pairs.groupBy("pool").applyInArrow(
        lambda pool_group: _solve_pool_group(pool_group, gradient_tolerance),
        "team string, match_count bigint, rating double",
    )


def _solve_pool_group(pairs: pa.Table, gradient_tolerance: float) -> pa.Table:
    teams = pa.concat_arrays(
        [pairs[team_col].combine_chunks() for team_col in PAIR_KEY]
    ).dictionary_encode()
    a, b = teams.indices.to_numpy().reshape(2, -1)
    count = pairs["meeting_count"].to_numpy()
    sum_by_team = partial(np.bincount, minlength=len(teams.dictionary))

    rating_offsets = last_step = np.zeros(len(teams.dictionary))
    for _ in range(_MAX_ITERATIONS):
        residuals, weights = _compute_pair_terms(
            pairs, rating_offsets[a] - rating_offsets[b]
        )
        gradient = (
            sum_by_team(a, residuals)
            - sum_by_team(b, residuals)
            - REGULARIZATION * rating_offsets
        )
        if np.abs(gradient).max() <= gradient_tolerance:
            match_counts = (sum_by_team(a, count) + sum_by_team(b, count)).astype(
                np.int64
            )
            columns = [teams.dictionary, match_counts, INITIAL_RATING + rating_offsets]
            return pa.table(columns, ["team", "match_count", "rating"])
        directions = np.stack(
            [
                gradient
                / (sum_by_team(a, weights) + sum_by_team(b, weights) + REGULARIZATION),
                last_step,
            ]
        )
        pair_diffs = directions[:, a] - directions[:, b]
        curvatures = (
            pair_diffs * weights
        ) @ pair_diffs.T + REGULARIZATION * directions @ directions.T
        last_step = (
            _compute_step_sizes(
                directions @ gradient, curvatures, np.abs(directions).max(axis=1)
            )
            @ directions
        )
        rating_offsets = rating_offsets + last_step
    raise ConvergenceError(f"no equilibrium after {_MAX_ITERATIONS} steps")


def _compute_pair_terms(
    pairs: pa.Table, rating_diffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's residual (actual minus expected `team_a` points) and Hessian weight."""
    count = pairs["meeting_count"].to_numpy()
    expected = 1 / (1 + np.exp(-SLOPE * rating_diffs))
    residuals = pairs["a_points"].to_numpy() - count * expected
    return residuals, count * SLOPE * expected * (1 - expected)


def _solve_in_tiles(pairs: DataFrame, gradient_tolerance: float) -> DataFrame:
    """Run the `_solve_pool_group` iteration distributed across tasks.

    Teams are hash-partitioned into blocks (`band`). The pairs between two blocks form a tile, which
    is shuffled once and cached. Each block is one row with three arrays: rating offsets from 1500
    (`above`), the Newton direction (`own`) and the previous step (`last`). Each iteration shuffles
    only per-block arrays to and from the tiles.
    """
    spark = pairs.sparkSession
    block_count = max(
        math.ceil(math.sqrt(2 * pairs.count() / MAX_EDGES_PER_TASK.of(spark))), 2
    )
    partition_count = min(math.comb(block_count + 1, 2), get_shuffle_partitions(spark))

    def get_tile_id(*bands: str) -> Column:
        return (F.least(*bands) * block_count + F.greatest(*bands)).alias("tile")

    teams = materialize(_assign_team_blocks(pairs, block_count))
    for team_col in PAIR_KEY:
        team_positions = teams.select("team", "band", "place").toDF(
            team_col, f"{team_col}_band", f"{team_col}_place"
        )
        pairs = materialize(
            salted_join(pairs, team_positions, [team_col]).drop(team_col)
        )
    tiles = pairs.select("*", get_tile_id("team_a_band", "team_b_band"))
    tiles = tiles.repartition(partition_count, "tile").sortWithinPartitions("tile")

    def cogroup_with_tiles(
        bands: DataFrame, *vector_columns: str
    ) -> PandasCogroupedOps:
        replicas = bands.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
        )
        replicas = replicas.select(
            get_tile_id("band", "other"), "band", *vector_columns
        )
        return tiles.groupBy("tile").cogroup(
            replicas.repartition(partition_count, "tile").groupBy("tile")
        )

    def aggregate_elementwise(
        aggregate: Callable[[Column], Column], name: str, size: int
    ) -> Column:
        return F.array(*(aggregate(F.col(name)[i]) for i in range(size))).alias(name)

    summary_aggregates = [
        F.max("worst").alias("worst"),
        aggregate_elementwise(F.sum, "gains", 2),
        aggregate_elementwise(F.max, "reaches", 2),
        aggregate_elementwise(F.sum, "pulls", 4),
    ]
    state_table = RollingTable()
    zeros = F.array_repeat(F.lit(0.0), F.count("*").cast("int"))
    bands = state_table.advance(
        teams.groupBy("band").agg(zeros.alias("above"), zeros.alias("last"))
    )
    try:
        # Materialize the cache so the planner can see its partitioning.
        tiles.cache().count()
        for _ in range(_MAX_ITERATIONS):
            tile_sums = cogroup_with_tiles(bands, "above").applyInArrow(
                _compute_tile_sums, _TILE_SUMS_SCHEMA
            )
            parts = bands.select("band", "above", "last")
            parts = parts.unionByName(tile_sums, allowMissingColumns=True)
            updated_blocks = parts.groupBy("band").applyInArrow(
                _compute_block_update, _BLOCK_SCHEMA
            )
            bands, totals = state_table.advance_and_measure(
                updated_blocks, *summary_aggregates
            )
            if totals["worst"] <= gradient_tolerance:
                solution = bands.select(
                    "band", F.posexplode("above").alias("place", "above")
                )
                rated = teams.join(solution.hint("merge"), ["band", "place"])
                rating = (INITIAL_RATING + F.col("above")).alias("rating")
                return rated.select("team", "match_count", rating)

            tile_curvatures = cogroup_with_tiles(bands, *_VECTOR_COLUMNS).applyInArrow(
                _compute_tile_curvatures, "bend array<double>"
            )
            pair_curvatures = tile_curvatures.agg(
                aggregate_elementwise(F.sum, "bend", 4)
            ).first()[0]
            curvatures = np.add(pair_curvatures, totals["pulls"]).reshape(2, 2)
            step = _step_vector(
                *_compute_step_sizes(
                    totals["gains"], curvatures, totals["reaches"]
                ).tolist()
            )
            rating_offsets = F.zip_with(
                "above", step, lambda offset, delta: offset + delta
            )
            bands = bands.withColumns({"above": rating_offsets, "last": step})
    finally:
        tiles.unpersist()
    raise ConvergenceError(f"no equilibrium after {_MAX_ITERATIONS} steps")


def _assign_team_blocks(pairs: DataFrame, block_count: int) -> DataFrame:
    """Return each `team` with its `match_count`, block (`band`) and 0-based index in it (`place`)."""
    sides = explode_sides(pairs, ["meeting_count"], team=PAIR_KEY)
    teams = sides.groupBy("team").agg(F.sum("meeting_count").alias("match_count"))
    teams = teams.withColumn(
        "band", F.pmod(F.xxhash64("team"), F.lit(block_count)).cast("int")
    )
    block_window = Window.partitionBy("band").orderBy("team")
    return teams.withColumn("place", F.row_number().over(block_window) - 1)


def _step_vector(newton_step_size: float, last_step_size: float) -> Column:
    return F.zip_with(
        "own",
        "last",
        lambda newton, last: newton_step_size * newton + last_step_size * last,
    )


def _compute_tile_sums(pairs: pa.Table, bands: pa.Table) -> pa.Table:
    """Sum a tile's residuals (`excess`) and weights (`stiffness`) by team, one row per block."""
    (a, b), rating_offsets = _get_tile_team_indices(pairs, bands), _flatten_list_column(
        bands, "above"
    )
    residuals, weights = _compute_pair_terms(
        pairs, rating_offsets[a] - rating_offsets[b]
    )
    sum_by_team = partial(np.bincount, minlength=len(rating_offsets))
    sums = {
        "excess": sum_by_team(a, residuals) - sum_by_team(b, residuals),
        "stiffness": sum_by_team(a, weights) + sum_by_team(b, weights),
    }
    list_offsets = [0, *np.cumsum(pc.list_value_length(bands["above"]).to_numpy())]
    return pa.table(
        {
            "band": bands["band"],
            **{
                name: _to_list_array(values, list_offsets)
                for name, values in sums.items()
            },
        }
    )


def _compute_block_update(parts: pa.Table) -> pa.Table:
    """Compute a block's Newton direction (`own`) and partial totals from its row and tile sums."""
    rating_offsets = _flatten_list_column(parts, "above")
    last_step = _flatten_list_column(parts, "last")
    residuals, weights = (
        _flatten_list_column(parts, name).reshape(-1, len(rating_offsets)).sum(axis=0)
        for name in ("excess", "stiffness")
    )
    gradient = residuals - REGULARIZATION * rating_offsets
    directions = np.stack([gradient / (weights + REGULARIZATION), last_step])
    arrays = {
        **dict(zip(_VECTOR_COLUMNS, [rating_offsets, *directions])),
        "gains": directions @ gradient,
        "reaches": np.abs(directions).max(axis=1),
        "pulls": REGULARIZATION * directions @ directions.T,
    }
    row = {"band": parts["band"][:1], "worst": [np.abs(gradient).max()]}
    return pa.table(
        row | {name: _to_list_array(values) for name, values in arrays.items()}
    )


def _compute_tile_curvatures(pairs: pa.Table, bands: pa.Table) -> pa.Table:
    a, b = _get_tile_team_indices(pairs, bands)
    vectors = np.stack([_flatten_list_column(bands, name) for name in _VECTOR_COLUMNS])
    pair_diffs = vectors[:, a] - vectors[:, b]
    _, weights = _compute_pair_terms(pairs, pair_diffs[0])
    return pa.table(
        {"bend": _to_list_array((pair_diffs[1:] * weights) @ pair_diffs[1:].T)}
    )


def _get_tile_team_indices(pairs: pa.Table, bands: pa.Table) -> list[np.ndarray]:
    """Return each pair's team indices into the concatenation of the tile's one or two blocks."""
    first_block = bands["band"][0].as_py()
    first_block_size = len(bands["above"][0])
    return [
        pairs[f"{team_col}_place"].to_numpy()
        + first_block_size * (pairs[f"{team_col}_band"].to_numpy() != first_block)
        for team_col in PAIR_KEY
    ]


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _to_list_array(values: np.ndarray, offsets: Sequence[int] = ()) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`, or as one row by default."""
    offsets = pa.array(offsets or [0, values.size], pa.int32())
    return pa.ListArray.from_arrays(offsets, values.ravel().astype(np.float64))
