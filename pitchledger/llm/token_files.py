"""Read and write a tokenized corpus as compact binary files in `doc_id` order.

Each token is stored as its corpus frequency rank, so most take a single byte, and the ranks are
encoded with Stream VByte. An output directory contains:

- `tokens/<start>.bin`, where `start` is the global offset of the file's first token.
- `ranks`, a Parquet table of `rank`, `token_id` and `count`. It is written last; a directory
  without it is incomplete and cannot be read.

The file layout is little-endian: a header (magic bytes, start offset, document count), one
`ENTRY_DTYPE` record per document, all control bytes, then all data bytes. Each document is padded
to a whole control byte so it can be decoded independently.
"""

import struct
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.arrays import (
    Batches,
    sizes_to_offsets,
    pack,
    slice_by_bytes,
    chunk_slices,
    unpack,
)
from pitchledger.llm.prefix_sums import PrefixSums
from pitchledger.llm.stream_vbyte import (
    DATA_BYTES,
    GROUP,
    decode,
    encode,
    count_control_bytes,
)
from pitchledger.llm.tokenizing import Vocabulary, tokenize
from pitchledger.scaling.scratch import materialize, scratch_scope
from pitchledger.sources import files

MAGIC = b"RANKSVB1"
HEADER_FORMAT = "<8sqq"
ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
_TOKENS_PER_BATCH = 2**19


def write_token_files(
    docs: DataFrame, output_dir: str, vocabulary: Vocabulary, file_tokens: int = 2**24
) -> None:
    """Tokenize every row and write files of up to about `file_tokens` tokens to a new directory.

    Each document ends with the end-of-text id and never spans files. Duplicate rows are all written.
    Frequency ties are broken by token id. File writes are atomic, and task retries are idempotent.
    The directory must be on a filesystem that PyArrow can write to.
    """
    spark = docs.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    fs, tokens_path = files.locate(spark, f"{output_dir}/tokens")
    fs.mkdirs(tokens_path)
    # Hadoop uses the s3a:// scheme, but PyArrow expects s3://.
    uri = (
        fs.makeQualified(tokens_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )

    with scratch_scope(spark):
        tokens = materialize(tokenize(docs, vocabulary), compression="zstd")
        counts = _token_counts(tokens, vocabulary)
        ids_by_rank = np.argsort(-counts, kind="stable")
        encoded = tokens.mapInArrow(
            partial(
                _encode,
                rank_of=np.argsort(ids_by_rank).astype("<u4"),
                id_type=vocabulary.id_type,
            ),
            "doc_id bigint, n_tokens bigint, control binary, data binary",
        )
        written_paths = (
            PrefixSums.of(tokens, "n_tokens", 8 * file_tokens)
            .attach(encoded.withColumn("tie", F.xxhash64("control", "data")), "tie")
            .withColumn("file", F.floor(F.col("start") / file_tokens))
            .groupBy("part", "file")
            .applyInArrow(lambda table: _write_file(table, uri), "path string")
        )
        written_paths.write.format("noop").mode("append").save()
    ranks = {
        "rank": np.arange(len(ids_by_rank)),
        "token_id": ids_by_rank,
        "count": counts[ids_by_rank],
    }
    spark.createDataFrame(pa.table(ranks)).coalesce(1).write.parquet(
        f"{output_dir}/ranks"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Ranks are mapped back to the original token ids, packed as little-endian uint32 values.
    """
    ranks = spark.read.parquet(f"{input_dir}/ranks").toArrow().sort_by("rank")
    contents = spark.read.format("binaryFile").load(
        f"{input_dir}/tokens", pathGlobFilter="*.bin"
    )
    return contents.select("content").mapInArrow(
        partial(_read_files, token_of=ranks["token_id"].to_numpy().astype("<u4")),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _token_counts(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    count_fn = partial(_count, size=vocabulary.size, id_type=vocabulary.id_type)
    partial_counts = tokens.select("ids").mapInArrow(
        count_fn, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary.size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count(batches: Batches, size: int, id_type: np.dtype) -> Batches:
    counts = np.zeros(size, np.int64)
    for batch in slice_by_bytes(batches, "ids", _TOKENS_PER_BATCH * id_type.itemsize):
        counts += np.bincount(unpack(batch["ids"], id_type)[0], minlength=size)
    yield pa.record_batch({"token_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _token_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of non-padding positions, with each document padded to a multiple of `GROUP`."""
    run_lengths = np.column_stack([lengths, -lengths % GROUP]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _encode(batches: Batches, rank_of: np.ndarray, id_type: np.dtype) -> Batches:
    for batch in slice_by_bytes(batches, "ids", _TOKENS_PER_BATCH * id_type.itemsize):
        lengths = batch["n_tokens"].to_numpy()
        is_token = _token_mask(lengths)
        ranks = np.zeros(len(is_token), "<u4")
        ranks[is_token] = rank_of.take(unpack(batch["ids"], id_type)[0])
        control, data = encode(ranks)
        control_offsets = sizes_to_offsets(count_control_bytes(lengths))
        data_offsets = sizes_to_offsets(DATA_BYTES.take(control))[control_offsets]
        output_batch = batch.drop_columns("ids").append_column(
            "control", pack(control, control_offsets)
        )
        yield output_batch.append_column("data", pack(data, data_offsets))


def _write_file(table: pa.Table, uri: str) -> pa.Table:
    table = table.sort_by("start")
    start = table["start"][0].as_py()
    control, _ = unpack(table["control"].combine_chunks())
    data, data_offsets = unpack(table["data"].combine_chunks())
    entries = np.empty(len(table), ENTRY_DTYPE)
    entries["doc_id"], entries["has_id"] = (
        table["doc_id"].fill_null(0),
        table["doc_id"].is_valid(),
    )
    entries["n_tokens"], entries["data_bytes"] = table["n_tokens"], np.diff(
        data_offsets
    )

    fs, tokens_dir = FileSystem.from_uri(uri)
    temp_path = f"{tokens_dir}/.{uuid.uuid4().hex}.part"
    path = f"{tokens_dir}/{start:020d}.bin"
    header = struct.pack(HEADER_FORMAT, MAGIC, start, len(table))
    with fs.open_output_stream(temp_path) as file:
        for section in (header, entries.tobytes(), control, data):
            file.write(section)
    fs.move(temp_path, path)
    return pa.table({"path": [path]})


def _read_files(batches: Batches, token_of: np.ndarray) -> Batches:
    for batch in batches:
        for content in batch["content"]:
            yield from _read_file(content.as_buffer(), token_of)


def _read_file(content: pa.Buffer, token_of: np.ndarray) -> Batches:
    magic, start, num_docs = struct.unpack_from(HEADER_FORMAT, content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    entries = np.frombuffer(
        content, ENTRY_DTYPE, num_docs, struct.calcsize(HEADER_FORMAT)
    )
    body = np.frombuffer(
        content, np.uint8, offset=struct.calcsize(HEADER_FORMAT) + entries.nbytes
    )
    lengths = entries["n_tokens"].astype(np.int64)
    starts = start + sizes_to_offsets(lengths)
    control_offsets = sizes_to_offsets(count_control_bytes(lengths))
    data_offsets = control_offsets[-1] + sizes_to_offsets(entries["data_bytes"])
    if data_offsets[-1] != len(body):
        raise ValueError(f"the token file that starts at {start} has the wrong length")

    for chunk in chunk_slices(lengths, _TOKENS_PER_BATCH):
        control = body[control_offsets[chunk.start] : control_offsets[chunk.stop]]
        ranks = decode(
            control, body[data_offsets[chunk.start] : data_offsets[chunk.stop]]
        )
        ids = token_of.take(ranks[_token_mask(lengths[chunk])])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][chunk].copy(), mask=~entries["has_id"][chunk]
                ),
                "start": starts[chunk],
                "n_tokens": lengths[chunk],
                "ids": pack(ids, sizes_to_offsets(lengths[chunk])),
            }
        )
