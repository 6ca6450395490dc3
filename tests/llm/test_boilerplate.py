"""Test boilerplate removal against a reference implementation with exact distinct site counts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitchledger.llm import boilerplate
from pitchledger.llm.boilerplate import BoilerplateConfig, remove_boilerplate
from tests.llm import corpus
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    configured,
    select_columns,
    collect_rows,
)


def reference_remove_boilerplate(rows: list[dict], min_sites: int) -> list[dict]:
    def trim_line(line: str) -> str:
        return line.strip(" \t\r\v\f")

    lines_per_doc = [
        [] if row["text"] is None else row["text"].split("\n") for row in rows
    ]
    sites_by_line = defaultdict(set)
    for row, lines in zip(rows, lines_per_doc):
        for line in filter(None, map(trim_line, lines)):
            sites_by_line[line] |= {row["source"]} - {None}
    expected = []
    for row, lines in zip(rows, lines_per_doc):
        retained_lines = [
            line for line in lines if len(sites_by_line[trim_line(line)]) < min_sites
        ]
        text = row["text"] and "\n".join(retained_lines)
        counts = {"n_lines": len(lines), "n_removed": len(lines) - len(retained_lines)}
        expected.append({**row, "text": text, **counts})
    return expected


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS], ids=["broadcast", "salted"])
def test_removes_lines_by_distinct_site_count_not_frequency(spark, limits):
    rows = corpus.make_edge_case_documents() + corpus.documents(
        ["Accept cookies"], first_id=9100
    )
    for n in range(60):
        lines = [
            "Accept cookies",
            corpus.prose(n, 5),
            "",
            f"menu {n % 6}",
            " Accept cookies\r",
        ]
        lines += [
            f"on {site_count} sites" for site_count in (3, 4, 5) if n % 6 < site_count
        ]
        rows.append(
            {"doc_id": n, "text": "\n".join(lines), "lang": None, "source": f"s{n % 6}"}
        )
    rows.append(
        {"doc_id": None, "text": "on 3 sites\non 5 sites", "lang": None, "source": None}
    )

    with configured(spark, limits):
        docs = corpus.with_extra_columns(corpus.table(spark, rows))
        actual = collect_rows(
            remove_boilerplate(docs, spread=BoilerplateConfig(min_sites=4))
        )
    expected = reference_remove_boilerplate(rows, 4)
    assert_same_rows(select_columns(actual, *expected[0]), expected)
    assert (
        corpus.index_by_id(actual)[0]["text"]
        == f"{corpus.prose(0, 5)}\n\nmenu 0\non 3 sites"
    )
    assert corpus.preserves_extra_columns(actual)


def test_exact_counts_correct_sketch_estimates_near_threshold(spark):
    rows = [
        {
            "doc_id": 1000 * line + n,
            "text": f"line {line}",
            "lang": None,
            "source": f"{line}.{n}",
        }
        for line, site_count in enumerate([*range(90, 110), 5, 900])
        for n in range(site_count)
    ]
    docs = corpus.table(spark, rows)
    low_precision_config = BoilerplateConfig(min_sites=100, sketch_bits=5)
    sketches = boilerplate.build_site_sketches(
        boilerplate.explode_lines(docs, "source"), low_precision_config
    )
    estimates = sorted(
        row[0] for row in sketches.select(F.hll_sketch_estimate("sketch")).collect()
    )
    assert estimates[1:-1] != list(range(90, 110))
    assert_same_rows(
        collect_rows(remove_boilerplate(docs, spread=low_precision_config)),
        reference_remove_boilerplate(rows, 100),
    )


def test_merged_sketches_estimate_union_of_crawls(spark):
    lines = boilerplate.explode_lines(
        corpus.table(spark, corpus.documents(["x"] * 6)), "source"
    )
    sketches = (
        boilerplate.build_site_sketches(lines.filter(predicate))
        for predicate in ("doc_id < 4", "doc_id > 1")
    )
    merged = boilerplate.merge_sketches(*sketches)
    assert merged.select(F.hll_sketch_estimate("sketch")).first()[0] == 6
