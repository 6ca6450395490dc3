"""Small synthetic input tables that cover as many edge cases as possible.

The data is skewed: one team plays a third of the matches, one pair and one date are hot keys, and
one record has many duplicates. Text, dates and scores are deliberately corrupted for the tests.
"""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pitchledger.schema import RECORD_SCHEMA, Schema
from pitchledger.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
HUB, RIVAL = "Hub", "Rival"
NAME_VARIANTS = [
    "Évora",
    "E\N{COMBINING ACUTE ACCENT}vora",
    " évora",
    "ÉVORA\xa0",
    "Old\t Town",
]
EDGE_CASE_NAMES = ["", " ", "NA", 'The "Quoted", Club']
EDGE_CASE_NAMES += ["\N{SOCCER BALL}", "\N{TROPHY}", "\N{FULLWIDTH TILDE}"]
OPPONENTS = [RIVAL, *NAME_VARIANTS, *EDGE_CASE_NAMES, *(f"Club {n}" for n in range(12))]
TOURNAMENTS = [
    "Cup",
    "League",
    "Twice",
    "Zero",
    " cup",
    "LEAGUE",
    "Taça",
    "Unlisted",
    "",
    None,
]
LONG_NOTE = "#" + "long " * 900
CITIES = [
    "Port",
    "Port",
    "Bay",
    "",
    None,
    ' say "hi", \\ then\nleave ',
    "a\r\nb\r",
    LONG_NOTE,
]
INVALID_DATES = [None, "", "2023-02-29", "2021-1-05"]
INVALID_DATES += ["2021-01-05 ", "2021-01-05\n", "0000-01-01", "2021"]
EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e9,
    999_999_999.5,
    -0.0,
    -2.5,
    0.5,
    1.5,
    1.25,
]


def make_record(
    match_date: str | None, home, away, home_score, away_score, **overrides
) -> dict:
    """Build a source record, using defaults for fields that are not overridden."""
    values = (
        match_date,
        home,
        away,
        home_score,
        away_score,
        "Cup",
        "Port",
        home,
        False,
    )
    return {**dict(zip(RECORD_SCHEMA, values)), **overrides}


def arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    """Build an Arrow table from rows and a pitchledger schema."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def assign_ids(rows: list[dict], id_column: str = "row_id") -> list[dict]:
    """Return the rows with increasing, non-consecutive IDs that start below zero."""
    return [{**row, id_column: 3 * index - 30} for index, row in enumerate(rows)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    records = _make_download(rng)
    sampled_records = (row for row in records if rng.random() < 0.8)
    previous_snapshot = [
        _make_correction(rng, row) if rng.random() < 0.3 else row
        for row in sampled_records
    ]
    feed = _make_feed(rng, records)
    weights = [
        ("Cup", 60),
        ("Twice", 50),
        ("League", 30),
        ("Zero", 0),
        ("Twice", 25),
        ("CUP", 40),
    ]
    weights = [
        {"tournament": name, "weight": weight}
        for name, weight in [*weights, ("Taça", 25)]
    ]
    return {
        "raw_matches": assign_ids(records[:-20]),
        "earlier_matches": assign_ids(previous_snapshot),
        "match_feed": feed,
        "result_lines": _make_csv_lines(rng, records),
        "result_files": make_csv_files(random.Random(seed)),
        "forecasts": _make_forecasts(rng, records + feed),
        "team_aliases": _make_aliases(),
        "tournament_weights": assign_ids(weights, "entry_no"),
    }


def _make_download(rng: random.Random) -> list[dict]:
    def make_match(home: str, away: str, match_date: str | None = None) -> dict:
        match_date = match_date or str(
            date(2026, 6, 1) - timedelta(days=7 * rng.randrange(520))
        )
        home, away = (away, home) if rng.random() < 0.3 else (home, away)
        return make_record(
            *(match_date, home, away, float(rng.randrange(4)), float(rng.randrange(3))),
            tournament=rng.choice(TOURNAMENTS),
            city=rng.choice(CITIES),
            country=rng.choice([home, home, HUB, None]),
            neutral=rng.choice([False, False, True, None]),
        )

    rows = [make_match(HUB, rng.choice(OPPONENTS)) for _ in range(120)]
    rows += [make_match(HUB, RIVAL) for _ in range(70)]
    rows += [make_match(HUB, RIVAL, "2024-12-31") for _ in range(110)]
    rows += [make_match(*rng.sample(OPPONENTS, 2)) for _ in range(80)]
    rows += [make_match(f"Chain {n:02}", f"Chain {n + 1:02}") for n in range(40)]
    for group in "ABCD":
        rows += [
            make_match(*rng.sample([f"{group}{n}" for n in range(5)], 2))
            for _ in range(35)
        ]
    boundary_dates = (
        "0001-01-01",
        "1582-10-10",
        "1872-11-29",
        "1872-11-30",
        "2025-01-01",
        "9999-12-31",
    )
    rows += [
        make_match("A0", "A1", day)
        for day in (*boundary_dates, "2023-01-01", "2024-01-01", "2024-01-02")
    ]

    def random_row_with(**overrides) -> dict:
        return {**rng.choice(rows), **overrides}

    edge_cases = [random_row_with(date=day) for day in INVALID_DATES]
    for score_column in ("home_score", "away_score"):
        edge_cases += [
            random_row_with(**{score_column: score}) for score in EDGE_CASE_SCORES
        ]
    edge_cases += [
        random_row_with(home_team=None),
        random_row_with(away_team=None),
        random_row_with(home_team="X", away_team="X"),
    ]
    edge_cases += [
        make_record("2020-05-05", "B0", "B1", score, 0.0)
        for score in (0.0, -0.0, 0.25, 0.5)
    ]
    edge_cases += [
        dict.fromkeys(RECORD_SCHEMA),
        make_record("2026-07-01", "Newcomer", HUB, None, None),
    ]
    missing_scores = (None, math.nan)
    unplayed = [random_row_with() for _ in range(40)]
    for row in unplayed + unplayed[:10]:
        edge_cases.append(
            {
                **row,
                "home_score": rng.choice(missing_scores),
                "away_score": rng.choice(missing_scores),
            }
        )
    rows += edge_cases + rng.sample(rows, 30) + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def _make_correction(rng: random.Random, row: dict) -> dict:
    candidates = {
        "home_score": [0.0, 1.0, 4.0],
        "away_score": [0.0, 2.0],
        "tournament": TOURNAMENTS,
        "city": CITIES,
        "neutral": [True, False, None],
    }
    return {
        **row,
        **{
            name: rng.choice(candidates[name])
            for name in rng.sample(list(candidates), 2)
        },
    }


def _make_feed(rng: random.Random, records: list[dict]) -> list[dict]:
    new_records = [
        {**row, "date": f"2026-0{rng.randrange(6, 9)}-10"}
        for row in rng.sample(records, 70)
    ]
    payloads = (
        rng.sample(records, 110)
        + new_records
        + [make_record("2019-03-03", "C0", "D0", 1.0, 0.0)]
    )
    payloads += [
        _make_correction(rng, row) for row in rng.choices(payloads, k=80)
    ] + rng.sample(payloads, 30)
    payloads += [
        {**row, "home_score": None, "away_score": math.nan}
        for row in rng.choices(payloads, k=70)
    ]
    payloads += [
        make_record("2026-12-01", HUB, "A0", None, None, city=city) for city in CITIES
    ]
    payloads += [
        make_record("2026-07-07", HUB, RIVAL, float(rng.randrange(3)), 1.0)
        for _ in range(120)
    ]
    rng.shuffle(payloads)
    start = datetime(2026, 6, 1, tzinfo=UTC)
    timestamps = [
        start + timedelta(days=5 * n, microseconds=-(n % 2)) for n in range(15)
    ]
    messages = [
        {**row, "sent_at": rng.choice(timestamps)}
        for row in assign_ids(payloads, "message_id")
    ]
    messages += rng.sample(messages, 60) + [messages[0]] * 30
    rng.shuffle(messages)
    return messages


def _make_forecasts(rng: random.Random, records: list[dict]) -> list[dict]:
    probabilities = [
        (0.2, 0.5, 0.3),
        (0.0, 1.0, 0.0),
        (0.1, 0.2, 0.7),
        (0.34, 0.34, 0.33),
        (20, 50, 30),
    ]
    probabilities += [
        (None, 0.5, 0.5),
        (math.nan, 0.5, 0.5),
        (-0.1, 0.6, 0.5),
        (0.3, 0.3, 0.3),
    ]
    dated_records = [
        row
        for row in records
        if row["date"] not in INVALID_DATES and row["date"][:2] == "20"
    ]
    rows = []
    for match in rng.choices(dated_records, k=500):
        midnight = datetime.fromisoformat(match["date"]).replace(tzinfo=UTC)
        model = rng.choice(["all", "all", "All", "no draws", "home only"])
        predictions = {"no draws": [1, 2], "home only": [1]}.get(
            model, [0, 1, 1, 2, 3, None]
        )
        rows.append(
            {
                "model_name": model,
                "issued_at": midnight
                - timedelta(microseconds=rng.choice([-1, 0, 1, 1, 10**11])),
                "match_date": midnight.date() if rng.random() < 0.98 else None,
                "home_team": match["home_team"],
                "away_team": match["away_team"],
                "predicted": rng.choice(predictions),
                **dict(zip(("p_draw", "p_home", "p_away"), rng.choice(probabilities))),
                **({"p_home": None} if model == "home only" else {}),
            }
        )
    rows = assign_ids(rows, "forecast_id")
    return rng.sample(rows, len(rows)) + rows[:20]


def _make_csv_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        values = [
            rng.choice(["", "NA"]) if v is None or v != v else v for v in row.values()
        ]
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    valid_line = "2020-01-01,A0,A1,1,0,Cup,Port,A0,FALSE"
    corruptions = [
        ("Port", 'Po"rt'),
        ("Port", '"Port'),
        ("Port", '"Port" '),
        ("Port", "Port,x"),
    ]
    corruptions += [
        ("Port,", ""),
        (",1,", ",1.,"),
        (",1,", ",+1,"),
        (",1,", ",1e1,"),
        (",1,", ", 1,"),
    ]
    corruptions += [
        (",1,", ",1\n,"),
        ("FALSE", "no"),
        ("FALSE", "FALSE,"),
        ("FALSE", 'FALSE,"'),
    ]
    lines = [
        *map(to_csv_line, records),
        *(valid_line.replace(*corruption) for corruption in corruptions),
    ]
    lines += [valid_line, "", " ", "," * 8]
    header = ",".join(RECORD_SCHEMA)
    files = {
        "one.csv": [header, *lines[:300]],
        "two.csv": [header, *lines[300:], header],
    }
    rows = [
        {"file_name": name, "line": line}
        for name, file_lines in files.items()
        for line in file_lines
    ]
    return assign_ids(rows, "line_id")


def make_csv_files(rng: random.Random) -> list[dict]:
    """Generate whole CSV files with valid and invalid headers and ambiguous quoting."""
    header = ",".join(RECORD_SCHEMA)
    valid_line = "2020-01-01,A0,A1,1,0,Cup,Port,A0,FALSE"
    cities = ['"two\nlines"', f'"a\r\n\n{valid_line}\n{header}\n""b"""']
    cities += ['"open', 'stray"', '"x"y', '"\n"']
    lines = [
        valid_line,
        "",
        valid_line.replace(",1,", ",one,"),
        *(valid_line.replace("Port", c) for c in cities),
    ]
    lines += [
        '2020-01-02,"A\n0","A\n1",NA,,Cup,Port,"",true',
        'x",A0,TRUE',
        '"',
        '",,,,,,,,"',
    ]
    lines += [',,,,,,",,', ',,,,,,",,\n,,,,,,",,\n,,,,,,",,']
    contents = [
        rng.choice(["", "\ufeff"])
        + newline.join([header, *rng.choices(lines, k=40)])
        + suffix
        for newline in ("\n", "\r\n")
        for suffix in ("", newline, f'{newline}2020-01-01,"broken{newline}off')
    ]
    swapped_header = header.replace("home_team,away_team", '"away_team","home_team"')
    long_field = valid_line.replace("Port", '"' + "line\n" * 2500 + '"')
    contents += [
        f"{swapped_header}\n{valid_line}",
        f',{header},note\n7,{valid_line},"a\nb"\n{valid_line}\n',
        header,
    ]
    contents += [
        f"{header}\n{long_field}\n{valid_line}",
        "",
        "\n",
        f"{valid_line}\n{valid_line}",
    ]
    bad_headers = [f"{header},city", header[5:], header.upper(), f'{header},"']
    contents += [
        f"{bad_header}\r\n{lines[3]}\n\n{valid_line}\n" for bad_header in bad_headers
    ]
    files = [
        {"file_name": f"part {n:02}.csv", "content": text}
        for n, text in enumerate(contents)
    ]
    return assign_ids(files, "file_id")


def _make_aliases() -> list[dict]:
    renames = [(f"Chain {n:02}", f"CHAIN  {n + 1:02}") for n in range(11)]
    renames += [(f"Club {n}", f"Club {(n - 1) % 4 + 4}") for n in range(4, 8)]
    renames += [("Club 0", "Club 1"), ("Club 1", "Club 2"), ("Club 2", "Club 6")]
    renames += [
        ("B0", "B1"),
        ("b1", "b0"),
        ("A0", "Overruled"),
        ("a0", "C0"),
        ("A0", " a0"),
    ]
    renames += [
        ("évora", "Old Town"),
        (None, "A1"),
        ("A1", None),
        ("A2", "\xa0"),
        ("", "A3"),
    ]
    return assign_ids(
        [{"former_name": old, "new_name": new} for old, new in renames], "alias_id"
    )
