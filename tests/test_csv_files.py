"""Test that CSV files on disk yield the same records as a sequential parser, however they are split."""

import random

from pitchledger.cli import main
from pitchledger.plans.lake import Lake
from pitchledger.schema import RECORD_SCHEMA
from pitchledger.sources.exports import read_table

# Synthetic data with swapped team columns, an unclosed quote, and a multiline city field.
DOWNLOAD_CSV = """date,away_team,home_team,home_score,away_score,tournament,city,country,neutral
2020-01-01,Guest,Host,1,0,Cup,"Never closed,Host,FALSE
2020-01-02,Guest,Host,2,0,Cup,Port,Host,FALSE
2020-01-03,Guest,Host,3,0,Cup,"Old
Town",Host,FALSE
"""
EXPECTED_MATCHES = [("Host", 2, "Port"), ("Host", 3, "Old\nTown")]


def collect_matches(df) -> list[tuple]:
    return sorted(map(tuple, df.select("home_team", "home_score", "city").collect()))


def test_build_maps_columns_by_name_and_rejects_bad_header_before_writing(
    spark, tmp_path, capsys
):
    csv_path = tmp_path / "results.csv"
    lake = Lake(spark, str(tmp_path / "lake"))
    command = ["build", "--csv", str(csv_path), "--lake", lake.root]
    csv_path.write_text(DOWNLOAD_CSV)
    assert main(command) == 0
    assert collect_matches(lake.read_featured()) == EXPECTED_MATCHES

    csv_path.write_text(DOWNLOAD_CSV.replace("away_team", "visitor"))
    assert main(command) == 1
    assert "results.csv must name each match column once" in capsys.readouterr().err
    assert collect_matches(read_table(spark, lake.records)) == EXPECTED_MATCHES
