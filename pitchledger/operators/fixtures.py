"""Point-in-time feature lookup for unplayed fixtures.

The lookup is an as-of join: fixtures are unioned and sorted with the played matches, then take the
latest state before their date. Fixtures never update that state, so they do not affect each other.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.elo import (
    POST_MATCH_COLUMNS,
    INITIAL_RATING,
    elo_diff_features,
)
from pitchledger.functions.records import ordered_team_pair
from pitchledger.operators.baselines import FormDefaults, form_defaults
from pitchledger.operators.features import FORM_FEATURE_NAMES, fill_form_features
from pitchledger.operators.form import FORM_COLUMNS, with_post_match_form
from pitchledger.operators.head_to_head import meeting_tallies, record_before_fixtures
from pitchledger.operators.sides import pivot_sides, explode_sides, team_timeline
from pitchledger.scaling.joins import join_one_to_one, prefilter
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import running_max, with_prior_day_aggregates
from pitchledger.schema import FEATURES, MATCH_ORDER, TEAM_COLUMNS

_MAX_DATE = "9999-12-31"


@dataclass(frozen=True)
class Standings:
    """The state of every team and team pair after each played match.

    `teams` holds each team's post-match form and `elo`, with `until` as an upper bound on their
    validity period. `pairs` holds each match's contribution to its pair's head-to-head record.
    """

    teams: DataFrame
    pairs: DataFrame
    defaults: FormDefaults

    @classmethod
    def of(cls, ledger: DataFrame, defaults: FormDefaults | None = None) -> Self:
        """Precompute standings from a materialized `rating_ledger` for reuse across lookups.

        If `defaults` is provided, the ledger only needs the matches of the teams being looked up.
        """

        def compute_team_states() -> DataFrame:
            states = with_post_match_form(team_timeline(ledger, elo=POST_MATCH_COLUMNS))
            valid_until = F.coalesce("next_day", F.lit(_MAX_DATE).cast("date")).alias(
                "until"
            )
            states = states.select(
                "team", *MATCH_ORDER, *FORM_COLUMNS, "elo", valid_until
            )
            return materialize(states.filter(F.col("until") > F.col("formated_date")))

        states, resolved_defaults = run_in_parallel(
            ledger.sparkSession,
            compute_team_states,
            lambda: defaults or form_defaults(ledger),
        )
        return cls(states, meeting_tallies(ledger, *MATCH_ORDER), resolved_defaults)

    def features_for(self, fixtures: DataFrame) -> DataFrame:
        """Return the `row_id`, date, teams and twelve features for materialized `fixtures`."""
        fixtures = fixtures.select("row_id", "formated_date", *TEAM_COLUMNS)
        by_team, by_pair = run_in_parallel(
            fixtures.sparkSession,
            lambda: self._form_and_ratings(fixtures),
            lambda: self._records(fixtures),
        )
        joined = join_one_to_one(fixtures, [by_team, by_pair], "row_id")
        return joined.select(*fixtures.columns, *FEATURES)

    def _form_and_ratings(self, fixtures: DataFrame) -> DataFrame:
        sides = explode_sides(fixtures, MATCH_ORDER, team=TEAM_COLUMNS)
        # Drop expired states so that, for future fixtures, only each team's latest is shuffled.
        min_date = fixtures.agg(F.min("formated_date").cast("string")).first()[0]
        valid_states = self.teams.filter(F.col("until") >= F.lit(min_date).cast("date"))
        team_states = prefilter(valid_states, sides.select("team"))
        combined = sides.unionByName(team_states, allowMissingColumns=True)
        state = F.when(F.isnull("side"), F.struct(*MATCH_ORDER, *FORM_COLUMNS, "elo"))
        as_of_df = with_prior_day_aggregates(
            combined, ["team"], MATCH_ORDER, {"state": running_max(state)}
        )

        templates = {**FORM_FEATURE_NAMES, "elo": "{side}_elo"}
        as_of_df = as_of_df.dropna(subset="side").select(
            "row_id", "side", *(f"state.{n}" for n in templates)
        )
        pivoted = pivot_sides(as_of_df, templates).fillna(
            INITIAL_RATING, ["home_elo", "away_elo"]
        )
        return pivoted.withColumns(
            {**fill_form_features(self.defaults), **elo_diff_features()}
        )

    def _records(self, fixtures: DataFrame) -> DataFrame:
        tallies = prefilter(self.pairs, fixtures.select(*ordered_team_pair()))
        return record_before_fixtures(fixtures, tallies)
