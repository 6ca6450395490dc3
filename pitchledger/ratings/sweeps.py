"""Parallel rating of the segments of a large pool.

Each segment depends on the end ratings of earlier segments. Instead of running sequentially, all
segments are rated in parallel from estimated start ratings, and each sweep (iteration) corrects the
estimates from its results, as in the parareal method (Lions, Maday and Turinici, 2001). When a
sweep changes no estimate, every segment starts exactly where the previous one ended, so the result
is identical to that of a single sequential pass.

Segment k converges by sweep k at the latest. The influence of old ratings decays, so the sweep
count grows much more slowly than the segment count. Matches are shuffled only once. A sweep
shuffles one row per team and segment, and recomputes only segments whose estimates changed, so each
pool stops when it converges. A segment is streamed through its task, which holds a few numbers per
team and one batch of matches.
"""

import itertools
import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchledger.functions.elo import INITIAL_RATING, SLOPE
from pitchledger.ratings.legs import (
    GAME_COLUMNS,
    MatchSegments,
    Variant,
    rate_batch,
    round_two_decimals,
    columns_to_lists,
    with_group_start_flags,
)
from pitchledger.ratings.roster import TeamIndex
from pitchledger.scaling.scratch import RollingTable, materialize
from pitchledger.scaling.slices import LAST_SLICE
from pitchledger.schema import TEAM_COLUMNS, empty_table

# Per team and segment: the estimated start rating (`guess`), the resulting end rating (`reached`),
# and the approximate fraction of a start error that remains at the end (`retained`).
_SEGMENT_SUMMARY_SCHEMA = (
    "variant int, team string, guess double, reached double, retained double"
)
_BATCH_ROWS = 50_000
_log = logging.getLogger(__name__)


def rate_segmented_pools(
    segments: MatchSegments,
    opening: DataFrame | None,
    keep: Sequence[str],
    most_sweeps: int | None = None,
) -> DataFrame:
    """Iterate to convergence, or at most `most_sweeps` times, and materialize the rated matches.

    `segments.games` must include each pool's `LAST_SLICE`. `opening` holds the initial `start`
    estimate per `team` and segment, which must be exact for the team's first segment.
    """
    key = [*segments.pool, "leg", LAST_SLICE]
    spark = segments.games.sparkSession
    key_schema = segments.games.select(*key).schema
    if opening is None:
        columns = {
            **dict(segments.games.select(*key).dtypes),
            "team": "string",
            "start": "double",
        }
        opening = empty_table(spark, columns)
    variant_index = F.explode(F.lit(list(range(len(segments.variants)))))
    start_ratings = materialize(opening.withColumn("variant", variant_index))
    rating_kwargs = {"key": key, "variants": segments.variants}
    partitioned_df = segments.games.repartition(
        segments.tasks, *key
    ).sortWithinPartitions(*key, *segments.order)

    def with_start_rows(matches: DataFrame, ratings: DataFrame) -> DataFrame:
        start_rows = ratings.select(
            *key, "variant", F.col("team").alias("home_team"), "start"
        )
        df = matches.unionByName(
            start_rows.repartition(segments.tasks, *key), allowMissingColumns=True
        )
        # Both inputs already have this partitioning, so Spark skips the shuffle. Start rows have
        # null order columns, so they sort before their segment's matches.
        return df.repartition(segments.tasks, *key).sortWithinPartitions(
            *key, *segments.order
        )

    try:
        # A populated cache exposes its partitioning to the planner. It also keeps its lineage, in
        # case an executor is lost.
        partitioned_df.cache().count()
        table, needs_recompute = RollingTable(), F.lit(True)
        narrow_df = partitioned_df.select(
            *dict.fromkeys([*key, *segments.order, *GAME_COLUMNS])
        )
        for sweep in itertools.count(1):
            summaries = with_start_rows(
                narrow_df.filter(needs_recompute), start_ratings.filter(needs_recompute)
            ).mapInArrow(
                partial(_summarize_segments, **rating_kwargs),
                StructType([*key_schema, *StructType.fromDDL(_SEGMENT_SUMMARY_SCHEMA)]),
            )
            if sweep > 1:
                summaries = summaries.unionByName(
                    start_ratings.filter(~needs_recompute).drop("start")
                )
            start_ratings, pending_segments = _correct_starts(
                summaries, segments.pool, table
            )
            if not pending_segments or sweep == most_sweeps:
                break
            _log.info("sweep %d leaves %d legs open", sweep, len(pending_segments))
            needs_recompute = _is_in_segments(segments.pool, pending_segments)
        rated_df = with_start_rows(partitioned_df, start_ratings).mapInArrow(
            partial(_play_legs, keep=keep, **rating_kwargs), segments.rated_schema(keep)
        )
        return materialize(rated_df)
    finally:
        partitioned_df.unpersist()


def _correct_starts(
    stints: DataFrame, pool: Sequence[str], table: RollingTable
) -> tuple[DataFrame, list[int]]:
    """Materialize the segment summaries with a corrected `start` and list segments to recompute.

    Segments are listed by key hash. A pool's last segment is never included, since no start rating
    depends on it. The list is bounded by the maximum number of slices in a table.
    """
    team_key = [*pool, "variant", "team"]
    schema = stints.withColumn("start", F.col("guess")).schema
    sorted_df = stints.repartition(*team_key).sortWithinPartitions(*team_key, "leg")
    corrected_df = sorted_df.mapInArrow(
        partial(_propagate_start_ratings, team=team_key), schema
    )
    needs_recompute = (F.col("start") != F.col("guess")) & (
        F.col("leg") < F.col(LAST_SLICE)
    )
    pending_segments = F.collect_set(
        F.when(needs_recompute, F.xxhash64(*pool, "leg"))
    ).alias("legs")
    materialized_df, metrics = table.advance_and_measure(corrected_df, pending_segments)
    return materialized_df, metrics["legs"]


def _is_in_segments(pool: Sequence[str], segment_hashes: Sequence[int]) -> Column:
    # Build a SQL string, since a list of thousands of values would be sent to the JVM one by one.
    columns = ", ".join(f"`{name}`" for name in pool)
    return F.expr(
        f"xxhash64({columns}, leg) IN ({', '.join(f'{value}L' for value in segment_hashes)})"
    )


class _SegmentState:
    """The running state of a segment, as arrays with a row per team and a column per variant."""

    def __init__(self, variants: Sequence[Variant]):
        self.variants = variants
        self.turns = 0
        self.roster = TeamIndex()
        self.guess, self.reached, self.retained = (
            np.empty((0, len(variants))) for _ in range(3)
        )

    def play(
        self, batch: pa.RecordBatch, keep: Sequence[str] = ()
    ) -> list[pa.RecordBatch]:
        """Apply the next start rows and matches, and return one rated batch per variant."""
        start_count = batch["away_team"].null_count
        start_rows = batch[:start_count]
        matches = batch[start_count:]
        if len(start_rows):
            names, codes = _factorize_teams(start_rows["home_team"])
            cells = self._places_of(names)[codes], start_rows["variant"].to_numpy()
            self.guess[cells] = self.reached[cells] = start_rows["start"].to_numpy()
        if not len(matches):
            return []

        names, codes = _factorize_teams(
            pa.concat_arrays(matches.select(TEAM_COLUMNS).columns)
        )
        indices = self._places_of(names)
        variant_ratings = [
            dict(zip(names, ratings)) for ratings in self.reached[indices].T.tolist()
        ]
        start_flags = [False] * len(matches)
        rated_batches = list(
            rate_batch(
                matches, start_flags, self.turns, keep, self.variants, variant_ratings
            )
        )
        self.reached[indices] = np.transpose(
            [list(ratings.values()) for ratings in variant_ratings]
        )
        self.turns += len(matches)

        match_team_indices = indices[codes.reshape(2, -1).T.ravel()]
        for variant, rated_batch, retained in zip(
            self.variants, rated_batches, self.retained.T
        ):
            # An overrated team gains slightly less, so each match reduces the error.
            k_factors = matches["importance"].to_numpy(False) * variant.k_percent / 100
            expected = rated_batch["expected"].to_numpy()
            decay = np.exp(-abs(k_factors) * SLOPE * expected * (1 - expected))
            np.multiply.at(retained, match_team_indices, decay.repeat(2))
        return rated_batches

    def stints(self, leg: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield a summary per team and variant, prefixed with the single-row segment key `leg`."""
        column_names = [
            *leg.column_names,
            "variant",
            "team",
            "guess",
            "reached",
            "retained",
        ]
        for offset in range(0, len(self.roster), _BATCH_ROWS):
            indices = np.arange(offset, min(offset + _BATCH_ROWS, len(self.roster)))
            teams = self.roster.names_at(indices)
            key_columns = [pa.repeat(column[0], len(teams)) for column in leg.columns]
            for variant_index in range(len(self.variants)):
                cells = indices, variant_index
                values = self.guess[cells], self.reached[cells], self.retained[cells]
                variant_column = np.full(len(teams), variant_index, np.int32)
                yield pa.record_batch(
                    [*key_columns, variant_column, teams, *values], column_names
                )

    def _places_of(self, teams: Sequence[str]) -> np.ndarray:
        """Return the row indices of distinct `teams`, adding new teams at the initial rating."""
        indices = self.roster.places_of(teams)
        if len(self.roster) > len(self.guess):
            pad_width = (0, len(self.roster) * 5 // 4 - len(self.guess)), (0, 0)
            self.guess = np.pad(self.guess, pad_width, constant_values=INITIAL_RATING)
            self.reached = np.pad(
                self.reached, pad_width, constant_values=INITIAL_RATING
            )
            self.retained = np.pad(self.retained, pad_width, constant_values=1)
        return indices


def _factorize_teams(teams: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the distinct team names and each row's index into them."""
    encoded = teams.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def _group_by_segment(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Group sorted rows by segment, pairing each single-row `key` with the segment's batches."""
    chunks = (
        batch[start:end]
        for batch, start_flags in with_group_start_flags(batches, key)
        for start, end in itertools.pairwise(
            sorted({0, *np.flatnonzero(start_flags), len(batch)})
        )
    )
    return itertools.groupby(chunks, lambda chunk: chunk.select(key).take([0]))


def _play_legs(
    batches: Iterable[pa.RecordBatch],
    keep: Sequence[str],
    key: Sequence[str],
    variants: Sequence[Variant],
) -> Iterator[pa.RecordBatch]:
    for _, chunks in _group_by_segment(batches, key):
        state = _SegmentState(variants)
        for chunk in chunks:
            yield from state.play(chunk, keep)


def _summarize_segments(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], variants: Sequence[Variant]
) -> Iterator[pa.RecordBatch]:
    for segment_key, chunks in _group_by_segment(batches, key):
        state = _SegmentState(variants)
        for chunk in chunks:
            state.play(chunk)
        yield from state.stints(segment_key)


def _propagate_start_ratings(
    batches: Iterator[pa.RecordBatch], team: list[str]
) -> Iterator[pa.RecordBatch]:
    """Set each `start` to the team's previous end rating, corrected for that segment's error."""
    previous_end = None
    for batch, start_flags in with_group_start_flags(batches, team):
        start_ratings = []
        rows = zip(
            start_flags, *columns_to_lists(batch, ["guess", "reached", "retained"])
        )
        for is_first_segment, estimate, end_rating, retained in rows:
            start_rating = estimate if is_first_segment else previous_end
            previous_end = round_two_decimals(
                end_rating + retained * (start_rating - estimate)
            )
            start_ratings.append(start_rating)
        yield batch.append_column("start", pa.array(start_ratings, pa.float64()))
