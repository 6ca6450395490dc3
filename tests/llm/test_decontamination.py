"""Test benchmark matching against a dynamic-programming edit distance reference."""

import random
import re
import unicodedata
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm import decontamination
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
READER = decontamination._TextHasher()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_alignment(item: list[str], words: list[str]) -> tuple[int, int]:
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        prev_column, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[row] + (word != item_word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def make_items_df(spark, texts: list[str | None]):
    return corpus.table(
        spark, [{"item_id": n, "text": t} for n, t in enumerate(texts)], ITEMS_SCHEMA
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abcd", max_size=200))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert decontamination.closest_passage(item, text) == reference_alignment(
        item, text
    )


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_finds_exactly_the_passages_within_edit_threshold(spark, block_bytes):
    rng = random.Random(3)
    items = [corpus.prose(n, length) for n, length in enumerate([4, 9, 10, 15, 24, 80])]
    items.append("la la la la la la la la la li")
    texts = []
    for doc_id in range(120):
        # Deliberately corrupt the item with roughly as many edits as the threshold allows.
        words = items[doc_id % len(items)].split()
        for _ in range(rng.randint(0, len(words) // 5 + 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(
                0, 1
            )
        prefix = corpus.prose(-doc_id, doc_id % 3 * 9)
        suffix = corpus.prose(doc_id / 3, doc_id % 2 * 9)
        texts.append(f"{prefix} {', \n'.join(words).upper()}! {suffix}")

    expected = [
        {"doc_id": doc_id, "item_id": item_id, "edits": edits, "end_word": end}
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(words_of, items))
        for edits, end in [reference_alignment(item, words_of(text))]
        if edits <= len(item) // 5
    ]
    assert 50 < len(expected) < len(texts)
    docs = corpus.table(spark, corpus.documents(texts))
    matches = decontamination.find_benchmark_matches(
        docs, make_items_df(spark, items), block_bytes=block_bytes
    )
    assert_same_rows(collect_rows(matches), expected)


def test_matches_items_across_unicode_forms_and_unspaced_scripts(spark):
    french = corpus.prose(1, 30, "fr")
    ideographs = "".join(chr(0x4E00 + 7 * n) for n in range(40))
    texts = [
        unicodedata.normalize("NFD", french),
        " ".join(f"{word[:2]}\N{SOFT HYPHEN}{word[2:]}" for word in french.split()),
        f"前言{ideographs[:20]}字{ideographs[21:]}后记",
        ideographs[::-1],
    ]
    docs = corpus.table(spark, corpus.documents(texts))
    matches = decontamination.find_benchmark_matches(
        docs, make_items_df(spark, [french, ideographs])
    )
    assert sorted(row[:3] for row in matches.collect()) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 1),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abcdefg", max_size=12), max_size=8), st.text("abcde", max_size=40)
)
def test_matcher_has_no_false_negatives(items, text):
    matcher = decontamination._Matcher(
        enumerate(" ".join(item).encode() for item in items), 0.4
    )
    matches = matcher.matches(READER(" ".join(text).encode()))
    alignments = [
        (n, *reference_alignment(item, text)) for n, item in enumerate(items) if item
    ]
    assert sorted(matches) == [
        row for row in alignments if 5 * row[1] <= 2 * len(items[row[0]])
    ]


def test_skips_verification_for_items_sharing_only_a_prefix(monkeypatch):
    items = [
        f"which of the following is {corpus.prose(n, 39)}".encode() for n in range(500)
    ]
    closest_passage_spy = Mock(wraps=decontamination.closest_passage)
    monkeypatch.setattr(decontamination, "closest_passage", closest_passage_spy)
    matcher = decontamination._Matcher(enumerate(items), 0.2)
    assert list(matcher.matches(READER(items[7]))) == [(7, 0, 44)]
    assert closest_passage_spy.call_count == 1


def test_handles_edge_case_documents_and_items(spark, tiny_limits):
    rows = corpus.make_edge_case_documents()
    suffix = " ".join(corpus.index_by_id(rows)[9007]["text"].split()[-30:])
    items = make_items_df(
        spark, [None, "", "?!", suffix, corpus.prose("no id"), suffix]
    )
    docs = corpus.with_extra_columns(corpus.table(spark, rows))
    items = corpus.with_extra_columns(items.union(items))

    report = collect_rows(decontamination.contamination_report(docs, items))
    assert len(report) == len(rows)
    item_ids_by_doc = {
        row["doc_id"]: row["item_ids"] for row in report if row["contaminated"]
    }
    assert item_ids_by_doc == {9007: [3, 5], None: [4]}
    clean_rows = (row for row in report if not row["contaminated"])
    assert {(len(row["item_ids"]), row["min_edits"]) for row in clean_rows} == {
        (0, None)
    }

    retained_rows = collect_rows(decontamination.drop_contaminated(docs, items))
    assert len(retained_rows) == len(rows) - 2 and not {9007, None} & set(
        corpus.index_by_id(retained_rows)
    )
    assert corpus.preserves_extra_columns(retained_rows)


def test_empty_benchmark_drops_no_documents(spark):
    docs = corpus.table(spark, corpus.documents(["text"]))
    assert (
        decontamination.drop_contaminated(docs, make_items_df(spark, [])).count() == 1
    )
