"""Brute-force reference implementation of ratings and features, in sequential plain Python."""

import math
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from functools import cached_property
from itertools import product
from operator import itemgetter
from statistics import fmean

from pitchledger.queries import cleaning_sql, forecasts_sql, inputs_sql, streams_sql
from pitchledger.schema import FEATURES, MATCH_SCHEMA, RATING_FEATURES, RECORD_SCHEMA
from tests import plain_csv
from tests.support import select_columns, run_sql

END_OF_2024 = date(2024, 12, 31)
POINTS = {1: 1, 0: 0.5, 2: 0}
OPPOSITE_SIDE = {"home": "away", "away": "home"}


def sort_matches(matches: list[dict]) -> list[dict]:
    return sorted(matches, key=itemgetter("formated_date", "row_id"))


def group_rows(rows: list[dict], key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def rating_features(home_elo: float, away_elo: float) -> dict:
    expected = 1 / (1 + 10 ** ((away_elo - home_elo) / 400))
    return dict(
        zip(
            RATING_FEATURES,
            (home_elo, away_elo, round(home_elo - away_elo, 2), round(expected, 2)),
        )
    )


def rate(
    sorted_matches: list[dict], k_percent: int = 100, home_bonus: int = 0
) -> list[dict]:
    ratings = defaultdict(lambda: 1500.0)
    rated_matches = []
    for match in sorted_matches:
        home_elo = ratings[match["home_team"]]
        away_elo = ratings[match["away_team"]]
        bonus = 0 if match["is_neutral"] else home_bonus
        expected = 1 / (1 + 10 ** ((away_elo - (home_elo + bonus)) / 400))
        k_factor = match["match_importance"] * k_percent / 100
        actual = POINTS[match["match_result"]]
        new_ratings = {
            "home_elo_after": round(home_elo + k_factor * (actual - expected), 2),
            "away_elo_after": round(
                away_elo + k_factor * ((1 - actual) - (1 - expected)), 2
            ),
        }
        ratings[match["home_team"]], ratings[match["away_team"]] = new_ratings.values()
        rated_matches.append(
            {
                **match,
                **rating_features(home_elo, away_elo),
                **new_ratings,
                "error": actual - expected,
            }
        )
    return rated_matches


def to_team_perspective(side: str, match: dict) -> dict:
    scored = match[f"{side}_score"]
    conceded = match[f"{OPPOSITE_SIDE[side]}_score"]
    return {
        "team": match[f"{side}_team"],
        "name": match.get(f"{side}_name"),
        "day": match["formated_date"],
        "elo": match[f"{side}_elo_after"],
        "form": (scored > conceded, scored, conceded),
    }


def team_histories(rated_matches: list[dict]) -> dict[str, list[dict]]:
    return group_rows(
        [to_team_perspective(side, m) for m in rated_matches for side in OPPOSITE_SIDE],
        itemgetter("team"),
    )


def rating_snapshot(rated_matches: list[dict]) -> list[dict]:
    return [
        {
            "team": team,
            "elo": history[-1]["elo"],
            "match_count": len(history),
            "last_date": history[-1]["day"],
        }
        for team, history in team_histories(rated_matches).items()
    ]


def quotient(total: int, count: int) -> float:
    hundredths = math.floor(abs(Fraction(100 * total, count)) + Fraction(1, 2))
    return math.copysign(hundredths, total) / 100


def form_defaults(matches: list[dict]) -> tuple:
    if not matches:
        return None, None, None
    decisive_count = sum(match["match_result"] != 0 for match in matches)
    goals = sum(match["total_goals"] for match in matches)
    count = len(matches)
    return (
        round(decisive_count / count, 2),
        round(goals / count, 2),
        quotient(goals, 2 * count),
    )


def pair_of(match: dict) -> frozenset:
    return frozenset((match["home_team"], match["away_team"]))


def features(
    match: dict,
    history: dict[str, list[dict]],
    h2h_matches: list[dict],
    defaults: tuple,
) -> dict:
    """Add the twelve features to a match from each side's history and all head-to-head matches."""
    row = rating_features(
        *(
            history[side][-1]["elo"] if history[side] else 1500.0
            for side in OPPOSITE_SIDE
        )
    )
    for side in OPPOSITE_SIDE:
        recent_form = [entry["form"] for entry in history[side][-6:]]
        means = [
            quotient(sum(values), len(values)) for values in zip(*recent_form)
        ] or defaults
        names = ("team_win_rate_5", "team_avg_goals_rate_5", "avg_goals_conceded_last5")
        row.update({f"{side}_{name}": mean for name, mean in zip(names, means)})
    h2h_matches = [
        m for m in h2h_matches if m["formated_date"] < match["formated_date"]
    ]
    wins = sum(
        m["match_result"] == (1 if m["home_team"] == match["home_team"] else 2)
        for m in h2h_matches
    )
    row["h2h_win_ratio_home"] = quotient(wins, len(h2h_matches) or 1)
    row["h2h_avg_goals"] = quotient(
        sum(m["total_goals"] for m in h2h_matches), len(h2h_matches) or 1
    )
    return {**match, **row}


def featured(sorted_matches: list[dict], defaults: tuple | None = None) -> list[dict]:
    defaults = defaults or form_defaults(sorted_matches)
    matches_by_pair = group_rows(sorted_matches, pair_of)
    history_by_team, rows = defaultdict(list), []
    for match in rate(sorted_matches):
        history = {
            side: history_by_team[match[f"{side}_team"]] for side in OPPOSITE_SIDE
        }
        rows.append(features(match, history, matches_by_pair[pair_of(match)], defaults))
        for side in OPPOSITE_SIDE:
            history[side].append(to_team_perspective(side, match))
    return rows


def featured_fixtures(fixtures: list[dict], sorted_matches: list[dict]) -> list[dict]:
    history_by_team = team_histories(rate(sorted_matches))
    matches_by_pair = group_rows(sorted_matches, pair_of)
    defaults, rows = form_defaults(sorted_matches), []
    for fixture in fixtures:
        day = fixture["formated_date"]
        history = {
            s: [m for m in history_by_team[fixture[f"{s}_team"]] if m["day"] < day]
            for s in OPPOSITE_SIDE
        }
        rows.append(
            features(fixture, history, matches_by_pair[pair_of(fixture)], defaults)
        )
    return rows


def filter_through_2024(matches: list[dict]) -> list[dict]:
    return [match for match in matches if match["formated_date"] <= END_OF_2024]


class BruteForce:
    """Compute expected query results for the tables in a folder. Methods match the query names."""

    def __init__(self, folder: str):
        self.folder = folder

    def cleaned(self, source: str) -> list[dict]:
        return sort_matches(run_sql(self.folder, f"FROM {inputs_sql.cleaned(source)}"))

    @cached_property
    def matches(self) -> list[dict]:
        return self.cleaned("raw_matches")

    @cached_property
    def csv_matches(self) -> list[dict]:
        return self.cleaned(
            f"(SELECT line_id AS row_id, * FROM ({cleaning_sql.PARSED_LINES}))"
        )

    @cached_property
    def rated(self) -> list[dict]:
        return featured(self.matches)

    def featured_matches(self):
        return select_columns(self.rated, *MATCH_SCHEMA, *FEATURES)

    def featured_matches_normalized(self):
        names_sql = f"""
            FROM ({cleaning_sql.NORMALIZED_TEAM_NAMES})
            JOIN ({cleaning_sql.NORMALIZED_TOURNAMENTS}) USING (row_id)
            SELECT row_id, home_key AS home_team, away_key AS away_team,
                tournament_name AS tournament, importance AS match_importance
            WHERE NOT same_team"""
        normalized = {row["row_id"]: row for row in run_sql(self.folder, names_sql)}
        matches = [
            m | normalized[m["row_id"]]
            for m in self.matches
            if m["row_id"] in normalized
        ]
        return select_columns(featured(matches), *MATCH_SCHEMA, *FEATURES)

    def export_training_csv(self):
        rows = self.featured_matches()
        return [
            {name: None if v == "" else v for name, v in row.items()} for row in rows
        ]

    def preprocess_results_csv(self):
        return select_columns(featured(self.csv_matches), *MATCH_SCHEMA, *FEATURES)

    def stream_featured_matches(self):
        return select_columns(
            self.rated, "row_id", "formated_date", "match_result", *FEATURES
        )

    def extend_featured_table(self):
        rows = featured(self.matches, form_defaults(filter_through_2024(self.matches)))
        rows = [
            {**row, "run_no": 1 if row["formated_date"] <= END_OF_2024 else 2}
            for row in rows
        ]
        return select_columns(
            rows, "row_id", "formated_date", "match_result", "run_no", *FEATURES
        )

    def temporal_split(self):
        rows = []
        for row in self.stream_featured_matches():
            if date(1872, 11, 30) <= row["formated_date"] <= END_OF_2024:
                rows.append({**row, "split": "train"})
            elif row["formated_date"].year in (2025, 2026) and row["match_result"]:
                rows.append({**row, "split": "test"})
        return rows

    def fixture_features(self):
        rows = featured_fixtures(
            run_sql(self.folder, cleaning_sql.UPCOMING_FIXTURES), self.matches
        )
        return select_columns(
            rows, "row_id", "formated_date", "home_team", "away_team", *FEATURES
        )

    def elo_ratings(self):
        return select_columns(
            self.rated, "row_id", *RATING_FEATURES, "home_elo_after", "away_elo_after"
        )

    def elo_snapshot(self):
        return rating_snapshot(self.rated)

    def stream_elo_ratings(self):
        matches = run_sql(self.folder, streams_sql.LIVE_MATCH_TABLE)
        return rating_snapshot(
            rate(sorted(matches, key=itemgetter("date", "home_team", "away_team")))
        )

    def live_fixture_features(self):
        matches = run_sql(self.folder, streams_sql.LIVE_MATCH_TABLE)
        matches.sort(key=itemgetter("date", "home_team", "away_team"))
        rows = featured_fixtures(
            run_sql(self.folder, streams_sql.OPEN_FIXTURES), matches
        )
        return select_columns(
            rows, "formated_date", "home_team", "away_team", *FEATURES
        )

    def ingest_csv_files(self):
        rows = plain_csv.parse_files(run_sql(self.folder, "FROM result_files"))
        return select_columns(rows, "file_id", "line_no", "status", *RECORD_SCHEMA)

    def elo_resume_from_snapshot(self):
        snapshot_histories = team_histories(filter_through_2024(self.rated))
        return [
            {
                "team": team,
                "elo_before": (
                    snapshot_histories[team][-1]["elo"]
                    if snapshot_histories[team]
                    else None
                ),
                "new_matches": len(history) - len(snapshot_histories[team]),
                "elo": history[-1]["elo"],
            }
            for team, history in team_histories(self.rated).items()
        ]

    def elo_by_tournament(self):
        return [
            {
                "tournament": tournament,
                "team": team,
                "elo": history[-1]["elo"],
                "peak_elo": max(entry["elo"] for entry in history),
                "match_count": len(history),
            }
            for tournament, matches in group_rows(
                self.matches, itemgetter("tournament")
            ).items()
            if tournament is not None
            for team, history in team_histories(rate(matches)).items()
        ]

    def elo_year_end_ranking(self):
        latest_by_team, rows = {}, []
        for year, matches in group_rows(
            self.rated, lambda m: m["formated_date"].year
        ).items():
            latest_by_team.update(
                {row["team"]: row for row in rating_snapshot(matches)}
            )
            active_teams = [
                row
                for row in latest_by_team.values()
                if row["last_date"].year >= year - 3
            ]
            top_teams = sorted(
                active_teams, key=lambda row: (-row["elo"], row["team"])
            )[:20]
            rows += [
                {**row, "match_year": year, "place": rank}
                for rank, row in enumerate(top_teams, 1)
            ]
        return select_columns(rows, "match_year", "place", "team", "elo", "last_date")

    def elo_correction_impact(self):
        earlier = team_histories(
            rate(filter_through_2024(self.cleaned("earlier_matches")))
        )
        current = team_histories(filter_through_2024(self.rated))
        rows = []
        for team in {*earlier, *current}:
            old_elo, new_elo = (
                histories[team][-1]["elo"] if histories[team] else None
                for histories in (earlier, current)
            )
            counts = {
                "matches_earlier": len(earlier[team]),
                "matches_current": len(current[team]),
            }
            shift = None if None in (old_elo, new_elo) else round(new_elo - old_elo, 2)
            ratings = {
                "elo_earlier": old_elo,
                "elo_current": new_elo,
                "elo_shift": shift,
            }
            rows.append({"team": team, **ratings, **counts})
        return rows

    def elo_across_renames(self):
        normalized = run_sql(self.folder, cleaning_sql.NORMALIZED_TEAM_NAMES)
        team_keys = {row["row_id"]: row for row in normalized if not row["same_team"]}
        matches = [
            {
                **match,
                **{f"{side}_name": match[f"{side}_team"] for side in OPPOSITE_SIDE},
                **{
                    f"{side}_team": team_keys[match["row_id"]][f"{side}_key"]
                    for side in OPPOSITE_SIDE
                },
            }
            for match in self.matches
            if match["row_id"] in team_keys
        ]
        return [
            {
                "team_key": key,
                "elo": history[-1]["elo"],
                "match_count": len(history),
                "name_count": len({entry["name"] for entry in history}),
            }
            for key, history in team_histories(rate(matches)).items()
        ]

    def elo_parameter_search(self):
        rows = []
        for k_percent, home_bonus in product((50, 100, 150, 200), (0, 50, 100)):
            rated_matches = rate(self.matches, k_percent, home_bonus)
            squared_errors = [
                m["error"] ** 2
                for m in rated_matches
                if m["formated_date"] > END_OF_2024
            ]
            mse = fmean(squared_errors) if squared_errors else None
            metrics = {"match_count": len(squared_errors), "mean_squared_error": mse}
            rows.append({"k_percent": k_percent, "home_bonus": home_bonus, **metrics})
        best = min(rows, key=lambda row: row["mean_squared_error"] or 0)
        return [{**row, "chosen": row is best} for row in rows]

    def elo_backtest(self):
        buckets = group_rows(
            self.rated, lambda m: (int(m["elo_diff"] // 50) * 50, m["is_neutral"])
        )
        return [
            {
                "gap_from": gap_from,
                "is_neutral": is_neutral,
                "match_count": len(matches),
                "home_wins": sum(m["match_result"] == 1 for m in matches),
                "draws": sum(m["match_result"] == 0 for m in matches),
                "away_wins": sum(m["match_result"] == 2 for m in matches),
                "mean_expected": fmean(m["expected_prob"] for m in matches),
                "mean_actual": fmean(POINTS[m["match_result"]] for m in matches),
            }
            for (gap_from, is_neutral), matches in buckets.items()
        ]

    def forecasts_against_elo(self):
        elo_predictions = {
            match["row_id"]: 1 if match["elo_diff"] >= 0 else 2 for match in self.rated
        }
        settled_forecasts = [
            f
            for f in run_sql(self.folder, forecasts_sql.SETTLED_FORECASTS)
            if f["actual"]
        ]
        rows = []
        for model, forecasts in group_rows(
            settled_forecasts, itemgetter("model_name")
        ).items():
            counts = Counter(
                (f["correct"], elo_predictions[f["row_id"]] == f["actual"])
                for f in forecasts
            )
            rows.append(
                {
                    "model_name": model,
                    "match_count": len(forecasts),
                    "both_right": counts[True, True],
                    "model_only": counts[True, False],
                    "elo_only": counts[False, True],
                    "both_wrong": counts[False, False],
                    "accuracy_gain": (counts[True, False] - counts[False, True])
                    / len(forecasts),
                }
            )
        return rows
