"""Round-trip tests for token files, using whole-text tokenization as the reference."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchledger.llm import stream_vbyte, tokenizing
from pitchledger.llm.token_files import read_token_files, write_token_files
from pitchledger.llm.tokenizing import Vocabulary
from tests.llm import corpus
from tests.support import collect_rows

EOS_TOKEN_ID = 2


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rows = corpus.sort_by_id(
        corpus.make_documents_by_language(en=30, fr=10, ru=10)
        + corpus.make_edge_case_documents()
    )
    output_dir = tmp_path_factory.mktemp("token files") / "corpus"
    docs = corpus.with_extra_columns(corpus.table(spark, rows))
    write_token_files(
        docs,
        str(output_dir),
        Vocabulary(tokenizer_path(), EOS_TOKEN_ID),
        file_tokens=1000,
    )
    return (
        output_dir,
        rows,
        reference_token_ids(tokenizer_path(), [row["text"] for row in rows]),
    )


def test_round_trip_preserves_all_documents_in_id_order(spark, written):
    output_dir, rows, expected = written
    actual = sorted(
        collect_rows(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["n_tokens"] for row in actual] == list(map(len, expected))
    assert [row["start"] for row in actual] == [0, *accumulate(map(len, expected[:-1]))]


def test_frequency_ranking_encodes_most_ids_in_one_byte(spark, written):
    output_dir, _, expected = written
    counts = Counter(token for ids in expected for token in ids)
    ranks = (
        spark.read.parquet(f"{output_dir}/ranks")
        .filter("count > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row[1:] for row in ranks] == sorted(
        counts.items(), key=lambda x: (-x[1], x[0])
    )
    file_sizes = [file.stat().st_size for file in (output_dir / "tokens").iterdir()]
    assert len(file_sizes) > 4
    assert sum(file_sizes) < 1.4 * counts.total()


def test_write_rejects_existing_output_directory(spark, written):
    vocabulary = Vocabulary(tokenizer_path(), EOS_TOKEN_ID)
    with pytest.raises(FileExistsError):
        write_token_files(corpus.table(spark, []), str(written[0]), vocabulary)


def test_read_rejects_truncated_file(spark, tmp_path):
    docs = corpus.table(spark, corpus.documents(["a few words"]))
    write_token_files(
        docs, f"{tmp_path}/out", Vocabulary(tokenizer_path(), end_id=70_000)
    )
    assert (
        read_token_files(spark, f"{tmp_path}/out").first().ids[-4:]
        == (70_000).to_bytes(4)[::-1]
    )
    (file,) = (tmp_path / "out" / "tokens").iterdir()
    # Drop the last byte to simulate a truncated file.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="wrong length"):
        read_token_files(spark, f"{tmp_path}/out").collect()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memory", [2**26, 2**10])
def test_chunked_tokenization_matches_whole_text_tokenization(
    monkeypatch, name, memory
):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", memory)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 4000)
    fragments = [*"  \n\n\t\r.,!?;:'<|aZ7é×漢\u00a0\u0085\u2003\u3000\x1c😀"]
    fragments += ["'s", "'ll", "<|endoftext|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [t.encode() for t in texts]}
    )
    tokenized = pa.concat_batches(
        tokenizing._tokenize([batch], Vocabulary(tokenizer_path(name), EOS_TOKEN_ID))
    )
    ids = [
        np.frombuffer(packed, "<u2").tolist() for packed in tokenized["ids"].to_pylist()
    ]
    assert ids == reference_token_ids(tokenizer_path(name), texts)


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trips_with_minimal_bytes(groups):
    values = [value for group in groups for value in group]
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data).tolist() == values
    assert len(control) == len(groups)
    assert len(data) == sum(max(1, (value.bit_length() + 7) // 8) for value in values)


def test_stream_vbyte_matches_published_layout():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 2**24]))
    assert control.tobytes() == bytes([0b11_10_01_00])
    assert data.tobytes() == bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1])
