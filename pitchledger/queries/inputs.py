"""Cleaned views of the input tables, used by most queries."""

from pyspark.sql import DataFrame

from pitchledger.operators.cleaning import played_matches
from pitchledger.operators.features import build_feature_table
from pitchledger.operators.fixtures import Standings
from pitchledger.operators.importance import with_importance
from pitchledger.ratings.elo import LEDGER_COLUMNS, rating_ledger
from pitchledger.scaling.scratch import materialize
from pitchledger.schema import FEATURES, MATCH_SCHEMA, MATCH_ORDER, TEAM_COLUMNS
from pitchledger.sources.tables import Tables

SCORE_COLUMNS = (*MATCH_ORDER, *TEAM_COLUMNS, "home_score", "away_score")
RATING_INPUT_COLUMNS = (*MATCH_ORDER, *TEAM_COLUMNS, "match_result", "match_importance")


class Inputs(Tables):
    """The input tables in one directory, with cleaned views of the raw match data."""

    def weights(self) -> DataFrame:
        """Read the tournament weights table."""
        return self.read("tournament_weights")

    def played(self, table_name: str = "raw_matches") -> DataFrame:
        """Return the cleaned matches from a raw table, without `match_importance`."""
        return played_matches(self.read(table_name))

    def matches(self, table_name: str = "raw_matches") -> DataFrame:
        """Return the cleaned matches from a raw table, with `match_importance`."""
        return with_importance(self.played(table_name), self.weights())

    def stored(self, *columns: str) -> DataFrame:
        """Materialize the given columns of the current cleaned matches for reuse across passes."""
        matches = self.matches() if "match_importance" in columns else self.played()
        return materialize(matches.select(*dict.fromkeys(columns)))

    def featured(self) -> DataFrame:
        """Build the feature table for the current matches."""
        return build_feature_table(self.stored(*MATCH_SCHEMA))

    def model_table(self) -> DataFrame:
        """Build the feature table without the descriptive text columns, which no model uses."""
        features_df = build_feature_table(self.stored(*LEDGER_COLUMNS))
        return features_df.select(*MATCH_ORDER, "match_result", *FEATURES)

    def standings(self) -> Standings:
        """Compute the standings after each of the current matches."""
        return Standings.of(materialize(rating_ledger(self.stored(*LEDGER_COLUMNS))))
