"""Convert texts to token ids using a `tokenizers` file.

The library spends most of its time re-encoding repeated words. Byte-level BPE tokens never cross
certain boundaries, so texts are split there, each distinct piece is encoded once and cached per
task, and the ids are concatenated. The result is identical to encoding the whole text. Other
tokenizer types fall back to encoding whole texts.
"""

import json
import os
import string
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pitchledger.llm.arrays import (
    SPACE,
    Batches,
    sizes_to_offsets,
    pack,
    slice_by_bytes,
    chunk_slices,
    unpack,
)
from pitchledger.llm.rows import doc_id, text_bytes

# The piece cache only pays off when a task processes a lot of text, so small splits are coalesced.
_DOCUMENTS_PER_TASK = 50_000
_MOST_SPLITS_PER_TASK = 8
_SLICE_BYTES = 6 * 2**20
_CALL_BYTES = 2**13
_MEMORY_BYTES = 64 * 2**20

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_STOP_BYTES = b".,!?;:\n"
# UTF-8 leading bytes that cannot start whitespace; Unicode spaces begin with C2 or E1 to E3.
_WORD_START_BYTES = bytes([*_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


class Vocabulary:
    """A tokenizer definition and end-of-text id, serialized to executors with the job."""

    def __init__(self, path: str, end_id: int) -> None:
        if not 0 <= end_id < 2**24:
            raise ValueError("the end id must be between 0 and 2 ** 24")
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and `ids`, packed as `vocabulary.id_type` values.

    No truncation or padding is applied. Only the end-of-text id is appended, so an empty text
    produces just that id.
    """
    texts = docs.select(doc_id(), text_bytes())
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        docs.count() // _DOCUMENTS_PER_TASK,
        texts.rdd.getNumPartitions() // _MOST_SPLITS_PER_TASK,
    )
    return texts.coalesce(num_partitions).mapInArrow(
        partial(_tokenize, vocabulary=vocabulary),
        "doc_id bigint, n_tokens bigint, ids binary",
    )


def _tokenize(batches: Batches, vocabulary: Vocabulary) -> Batches:
    # Default to single-threaded tokenization because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = (
        _PieceEncoder
        if _supports_splitting(json.loads(vocabulary.definition))
        else _TextEncoder
    )
    encoder = encoder_cls(tokenizer, vocabulary.id_type)
    for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        offsets = offsets + np.arange(len(offsets))
        columns = [batch["doc_id"], np.diff(offsets), pack(ids, offsets)]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])
    # Release memory because the worker process is reused for other tasks.
    del encoder
    pa.default_memory_pool().release_unused()


def _supports_splitting(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose added tokens are all split-safe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(map(_is_split_safe, definition["added_tokens"]))
    )


def _is_split_safe(added_token: dict) -> bool:
    content = added_token["content"].encode()
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return not (
        is_context_sensitive
        or content[0] in _WORD_START_BYTES
        or {SPACE, *_STOP_BYTES} & set(content)
    )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids = [self._ids(text.as_py().decode(errors="replace")) for text in texts]
        return np.concatenate(ids), sizes_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


class _PieceEncoder(_TextEncoder):
    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        super().__init__(tokenizer, id_type)
        self._known = pa.record_batch([pa.array([], pa.binary())] * 2, ["piece", "ids"])
        # Byte-level tokens have one character per byte; added tokens are plain text.
        lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [lengths.get(n, 0) for n in range(max(lengths) + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        pieces = pack(data, split_points).dictionary_encode()
        ids, offsets = unpack(
            self._ids_of_distinct(pieces.dictionary).take(pieces.indices), "u1"
        )
        text_starts = (
            offsets[np.searchsorted(split_points, text_offsets)]
            // self._id_type.itemsize
        )
        return ids.view(self._id_type), text_starts

    def _ids_of_distinct(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent pieces tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
        piece_indices = (
            pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )

        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        chunks = chunk_slices(pc.binary_length(uncached).to_numpy(), _CALL_BYTES)
        self._known = pa.concat_batches(
            [self._known, *(self._learn(uncached[chunk]) for chunk in chunks)]
        )
        return self._known["ids"].take(cache_indices)

    def _learn(self, pieces: pa.Array) -> pa.RecordBatch:
        """Encode pieces in one tokenizer call, then split the ids per piece using token byte lengths."""
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        ids = self._ids(texts)
        byte_offsets = sizes_to_offsets(pc.binary_length(pa.array(texts)).to_numpy())
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.record_batch([pieces, pack(ids, offsets)], ["piece", "ids"])


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans and where both sides can be tokenized independently.

    Within a text, these are: before a space that precedes a word, on both sides of a line feed that
    precedes a word, and between a letter or digit and one of `_STOP_BYTES`.
    """
    raw = data.tobytes()

    def match_bytes(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(n in byte_values for n in range(256))), bool
        )

    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    precedes_word = (match_bytes(_WORD_START_BYTES) & ~is_split[:-1])[1:]
    line_feed = precedes_word & (data[:-1] == ord("\n"))
    is_split[: len(precedes_word)] |= line_feed | precedes_word & (data[:-1] == SPACE)
    is_split[1 : len(data)] |= (
        line_feed | match_bytes(_ALPHANUMERIC)[:-1] & match_bytes(_STOP_BYTES)[1:]
    )
    return np.flatnonzero(is_split)
