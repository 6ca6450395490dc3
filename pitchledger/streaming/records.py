"""Team form and head-to-head records, updated incrementally from the live feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.rounding import rounded_quotient
from pitchledger.operators.form import FORM_MATCHES, MEASURES
from pitchledger.operators.head_to_head import TALLY_COLUMNS, meeting_tallies
from pitchledger.operators.sides import team_timeline
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import last_n_per_key
from pitchledger.schema import LIVE_ORDER, MATCH_KEY, PAIR_KEY, RESULT_SCHEMA
from pitchledger.streaming.job import (
    ResultsJob,
    upsert_aggregates,
    filter_by_batch_keys,
)

_FORM_SCHEMA = {
    "team": "string",
    "played": "int",
    "last_date": "date",
    "win_rate": "double",
    "avg_goals": "double",
    "avg_conceded": "double",
}
_RECENT_MATCHES_TYPE = (
    "array<struct<formated_date:date,home_team:string,away_team:string,"
    "win:int,goals:int,goal_conced:int>>"
)


class LiveForm(ResultsJob):
    """Maintain each team's form over its last six matches.

    Matches are never deleted and corrections never reorder them, so a match that has left a team's
    six-match window cannot re-enter it. Only those six matches need to be kept as state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.teams = self.table(
            "teams", {**_FORM_SCHEMA, "recent": _RECENT_MATCHES_TYPE}, ["team"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        latest_matches = last_n_per_key(
            team_timeline(batch, LIVE_ORDER), ["team"], LIVE_ORDER, FORM_MATCHES
        )
        match_structs = F.collect_list(F.struct(*LIVE_ORDER, *MEASURES))
        updates = materialize(
            latest_matches.groupBy("team").agg(match_structs.alias("new"))
        )
        existing = filter_by_batch_keys(
            self.teams.read_before(label).select("team", "recent"), updates, ["team"]
        )

        def is_not_superseded(old: Column) -> Column:
            return ~F.exists(
                "new", lambda new: _match_key_struct(new) == _match_key_struct(old)
            )

        merged_matches = F.coalesce(
            F.concat("new", F.filter("recent", is_not_superseded)), "new"
        )
        recent_matches = F.slice(
            F.sort_array(merged_matches, asc=False), 1, FORM_MATCHES
        )
        teams = updates.join(existing, "team", "left").select(
            "team", recent_matches.alias("recent")
        )
        form_columns = {
            "played": F.size("recent"),
            "last_date": F.col("recent")[0]["formated_date"],
            **dict(
                zip(
                    ("win_rate", "avg_goals", "avg_conceded"),
                    map(_recent_mean, MEASURES),
                )
            ),
        }
        self.teams.add(teams.withColumns(form_columns), label)

    apply_history = apply

    def read(self) -> DataFrame:
        return self.teams.read().select(*_FORM_SCHEMA)


class LiveHeadToHead(ResultsJob):
    """Maintain all-time head-to-head records. A correction retracts the score it replaces."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        score_schema = {
            name: RESULT_SCHEMA[name]
            for name in (*MATCH_KEY, "home_score", "away_score")
        }
        pair_schema = {
            **dict.fromkeys(PAIR_KEY, "string"),
            **dict.fromkeys(TALLY_COLUMNS, "bigint"),
        }
        self.scores = self.table("scores", score_schema, MATCH_KEY)
        self.pairs = self.table("pairs", pair_schema, PAIR_KEY)

    def apply(self, batch: DataFrame, label: str) -> None:
        previous_counts = meeting_tallies(
            filter_by_batch_keys(self.scores.read_before(label), batch, MATCH_KEY)
        )
        retractions = previous_counts.withColumns(
            {name: -F.col(name) for name in TALLY_COLUMNS}
        )
        run_in_parallel(
            self.spark,
            lambda: upsert_aggregates(
                self.pairs, meeting_tallies(batch).unionByName(retractions), label
            ),
            lambda: self.scores.add(batch, label),
        )

    def read(self) -> DataFrame:
        draws = (F.col("meeting_count") - F.col("a_wins") - F.col("b_wins")).alias(
            "draws"
        )
        pairs = self.pairs.read()
        return pairs.select(
            *PAIR_KEY, "meeting_count", "a_wins", draws, "b_wins", "goal_sum"
        )


def _match_key_struct(match: Column) -> Column:
    return F.struct(*(match[name] for name in LIVE_ORDER))


def _recent_mean(measure: str) -> Column:
    total = F.aggregate(
        F.col("recent")[measure], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return rounded_quotient(total, F.size("recent"))
