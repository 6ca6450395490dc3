"""Elo rating updates over segments, where a segment is a run of consecutive matches in one pool.

Most pools are a single segment, streamed through a task that holds only its teams' ratings. A large
pool is split by time into several segments, and `sweeps` computes the start ratings of each. The
`leg` column holds the segment number.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchledger.functions.elo import (
    POST_MATCH_COLUMNS,
    PRE_MATCH_COLUMNS,
    INITIAL_RATING,
    ELO_SCALE,
)
from pitchledger.ratings.roster import TeamIndex
from pitchledger.schema import TEAM_COLUMNS

# Input columns required to rate a match.
GAME_COLUMNS = (*TEAM_COLUMNS, "points", "importance", "at_home")
_RATING_COLUMNS = (*PRE_MATCH_COLUMNS, "expected", *POST_MATCH_COLUMNS)
_SEGMENT_SEQUENCE_STRIDE = 2**44
# Ten to a higher power would overflow a double.
_MAX_EXPONENT = 308.0
# Above this many ratings, a segment uses arrays, which are slower than dicts but much smaller.
_MOST_LOOSE_RATINGS = 50_000


class Variant(NamedTuple):
    """Elo parameters: the K-factor as a percentage of match importance, and the home advantage."""

    k_percent: int = 100
    home_bonus: int = 0


@dataclass(frozen=True)
class MatchSegments:
    """Matches with `GAME_COLUMNS` and a segment number (`leg`), rated independently per `pool`.

    A task keeps one rating per team for each of the `variants`, so they need no extra shuffle.
    """

    games: DataFrame
    pool: Sequence[str]
    order: Sequence[str]
    variants: Sequence[Variant]
    tasks: int

    def play(self, start_ratings: DataFrame | None, keep: Sequence[str]) -> DataFrame:
        """Rate each segment in order. `start_ratings` has a `start` per `team` and segment."""
        segment_key = [*self.pool, "leg"]
        df = self.games.withColumn("start", F.lit(None).cast("double"))
        if start_ratings is not None:
            # Start rows have null order columns, so they sort before their segment's matches.
            start_rows = start_ratings.select(
                *segment_key, F.col("team").alias("home_team"), "start"
            )
            df = df.unionByName(start_rows, allowMissingColumns=True)
        rate_partition = partial(
            play_in_order, leg=segment_key, keep=keep, variants=self.variants
        )
        return (
            df.repartition(self.tasks, *segment_key)
            .sortWithinPartitions(*segment_key, *self.order)
            .select(*dict.fromkeys([*segment_key, *GAME_COLUMNS, "start", *keep]))
            .mapInArrow(rate_partition, self.rated_schema(keep))
        )

    def rated_schema(self, keep: Sequence[str]) -> StructType:
        """Return the output schema of `play_in_order`."""
        ratings_ddl = ", ".join(f"{name} double" for name in _RATING_COLUMNS)
        added_fields = StructType.fromDDL(
            f"leg int, variant int, {ratings_ddl}, turn bigint"
        )
        return StructType([*self.games.select(*keep).schema, *added_fields])


class _RatingMatrix:
    """Compact rating storage for a large segment, with a row per team and a column per variant."""

    def __init__(self, variant_ratings: Sequence[dict[str, float]]):
        self._roster = TeamIndex()
        self._lent = self._roster.places_of(list(variant_ratings[0]))
        self._ratings = np.empty((len(self._roster), len(variant_ratings)))

    def exchange(
        self, variant_ratings: Sequence[dict[str, float]], batch: pa.RecordBatch
    ) -> list[dict[str, float]]:
        """Write back the active ratings and load the ratings of the teams in `batch`."""
        self._ratings[self._lent] = np.transpose(
            [list(ratings.values()) for ratings in variant_ratings]
        )
        unique_teams = (
            pa.chunked_array(batch.select(TEAM_COLUMNS).columns).unique().drop_null()
        )
        teams = unique_teams.to_numpy(zero_copy_only=False).tolist()
        self._lent = self._roster.places_of(teams)
        if len(self._roster) > len(self._ratings):
            pad_width = (0, len(self._roster) * 5 // 4 - len(self._ratings)), (0, 0)
            self._ratings = np.pad(
                self._ratings, pad_width, constant_values=INITIAL_RATING
            )
        return [
            dict(zip(teams, ratings))
            for ratings in self._ratings[self._lent].T.tolist()
        ]


def play_in_order(
    batches: Iterable[pa.RecordBatch],
    leg: Sequence[str],
    keep: Sequence[str],
    variants: Sequence[Variant],
) -> Iterator[pa.RecordBatch]:
    """Rate rows sorted by the segment key columns in `leg`, once for each variant.

    Teams start at the initial rating, or at the `start` of a row with a null away team. In addition
    to the ratings, the output has `turn`, a sequence number that orders each team's matches.
    """
    variant_ratings = [{} for _ in variants]
    match_count = 0
    rating_matrix = None
    for batch, start_flags in with_group_start_flags(batches, leg):
        if rating_matrix or sum(map(len, variant_ratings)) > _MOST_LOOSE_RATINGS:
            rating_matrix = rating_matrix or _RatingMatrix(variant_ratings)
            variant_ratings = rating_matrix.exchange(variant_ratings, batch)
        yield from rate_batch(
            batch, start_flags, match_count, keep, variants, variant_ratings
        )
        match_count += len(batch) - batch["away_team"].null_count
        if any(start_flags):
            rating_matrix = None


def rate_batch(
    batch: pa.RecordBatch,
    start_flags: Sequence[bool],
    match_offset: int,
    keep: Sequence[str],
    variants: Sequence[Variant],
    variant_ratings: Sequence[dict[str, float]],
) -> Iterator[pa.RecordBatch]:
    """Rate a batch that follows `match_offset` matches, updating `variant_ratings` in place."""
    is_match = batch["away_team"].is_valid()
    matches = batch.select([*keep, "leg"]).filter(is_match)
    sequence_base = (
        matches["leg"].to_numpy().astype(np.int64) * _SEGMENT_SEQUENCE_STRIDE
        + match_offset
    )
    match_columns = columns_to_lists(batch, [*TEAM_COLUMNS, "points"])
    start_ratings = (
        batch["start"].drop_null().to_pylist() if is_match.false_count else []
    )
    for variant_index, (variant, ratings) in enumerate(zip(variants, variant_ratings)):
        k_factors = (
            batch["importance"].to_numpy(False) * variant.k_percent / 100
        ).tolist()
        bonuses = (batch["at_home"].to_numpy(False) * variant.home_bonus).tolist()
        values = _update_ratings(
            ratings,
            zip(start_flags, *match_columns, k_factors, bonuses),
            iter(start_ratings),
        )
        yield pa.record_batch(
            [
                *matches.columns,
                np.full(len(matches), variant_index, np.int32),
                *np.fromiter(values, np.float64, len(values))
                .reshape(-1, len(_RATING_COLUMNS))
                .T,
                sequence_base + np.arange(len(matches)),
            ],
            [*keep, "leg", "variant", *_RATING_COLUMNS, "turn"],
        )


def _update_ratings(
    ratings: dict[str, float], rows: Iterable, start_ratings: Iterator[float]
) -> list[float]:
    """Update `ratings` in place and return the matches' `_RATING_COLUMNS` values as a flat list."""
    values = []
    for is_segment_start, home, away, points, k_factor, bonus in rows:
        if is_segment_start:
            ratings.clear()
        if away is None:
            ratings[home] = next(start_ratings)
            continue
        home_before = ratings.get(home, INITIAL_RATING)
        away_before = ratings.get(away, INITIAL_RATING)
        exponent = (away_before - (home_before + bonus)) / ELO_SCALE
        expected = 1.0 / (1.0 + 10.0**exponent) if exponent < _MAX_EXPONENT else 0.0
        home_after = round_two_decimals(home_before + k_factor * (points - expected))
        away_after = round_two_decimals(
            away_before + k_factor * ((1.0 - points) - (1.0 - expected))
        )
        ratings[home], ratings[away] = home_after, away_after
        values += (home_before, away_before, expected, home_after, away_after)
    return values


def with_group_start_flags(
    batches: Iterable[pa.RecordBatch], group_key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[bool]]]:
    """Yield each non-empty batch of sorted rows with flags marking the first row of each group."""
    previous_key = None
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in group_key]
        continues_group = previous_key == [values[0] for values in columns]
        key_changed = np.any([values[1:] != values[:-1] for values in columns], axis=0)
        previous_key = [values[-1] for values in columns]
        yield batch, [not continues_group, *key_changed.tolist()]


def round_two_decimals(rating: float) -> float:
    """Round like `round(rating, 2)`, falling back to that slower call only for apparent ties."""
    hundredths = rating * 100.0
    nearest = round(hundredths)
    return nearest / 100 if -0.5 < hundredths - nearest < 0.5 else round(rating, 2)


def columns_to_lists(batch: pa.RecordBatch, names: Sequence[str]) -> list[list]:
    """Convert the named columns to lists via NumPy, which is much faster than direct conversion."""
    return [batch[name].to_numpy(zero_copy_only=False).tolist() for name in names]
