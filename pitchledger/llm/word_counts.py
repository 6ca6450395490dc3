"""Exact word counts for a corpus of any size, and encoding of texts as frequent-word sequences.

Text is split on ASCII whitespace, with A to Z lowercased. Every text ends with an end-of-text
token, stored as the empty string. The frequent words (the *head*) are shipped to every task. The
rest (the *tail*) are looked up with a join, where no counted word is frequent enough to cause skew.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.arrays import Batches, sizes_to_offsets, pack, slice_by_bytes
from pitchledger.llm.rows import doc_id, text
from pitchledger.scaling.joins import salted_join
from pitchledger.scaling.scratch import materialize

SYMBOL_DTYPE = np.dtype("<u2")
# Together with `head_words`, this bounds the size of the head in bytes.
_MAX_HEAD_WORD_LENGTH = 64
_SLICE_BYTES = 8 * 2**20
_COUNTED_WORDS = 1_000_000


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts, split into a `head` (sorted by descending count) and a `tail`.

    `tokens` and `distinct` are the total and distinct token counts. The first `symbols` head words
    each get their own symbol ID. All other words, including unseen ones, share the next ID, the
    *rare* symbol.
    """

    tokens: int
    distinct: int
    head: pa.Table
    tail: DataFrame
    symbols: int

    @classmethod
    def of(cls, docs: DataFrame, symbols: int = 2**15, head_words: int = 2**19) -> Self:
        """Count all tokens in `docs`. Words that occur only once always go to the tail."""
        if symbols > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError("too many symbols")
        partial_counts = docs.select(text()).mapInArrow(_count, "word string, n bigint")
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))

        # Find the head cutoff from a histogram of a few hundred buckets to avoid a global sort.
        head_eligible = (F.col("n") > 1) & (
            F.octet_length("word") <= _MAX_HEAD_WORD_LENGTH
        )
        bucket = F.when(head_eligible, F.floor(8 * F.log2("n"))).otherwise(0)
        histogram = sorted(
            counts.groupBy(bucket).agg(F.count("*"), F.sum("n")).collect(), reverse=True
        )
        bucket_ids, word_counts, token_counts = (
            np.array(histogram, np.int64).reshape(-1, 3).T
        )
        max_tail_bucket = int(
            bucket_ids[np.cumsum(word_counts) > head_words].max(initial=0)
        )
        head = counts.filter(bucket > max_tail_bucket).toArrow()
        return cls(
            tokens=int(token_counts.sum()),
            distinct=int(word_counts.sum()),
            head=head.sort_by([("n", "descending"), ("word", "ascending")]),
            tail=counts.filter(bucket <= max_tail_bucket),
            symbols=min(symbols, len(head)),
        )

    def symbol_counts(self) -> np.ndarray:
        """Return the token count for each symbol, with the rare symbol last."""
        frequent_counts = self.head["n"].to_numpy()[: self.symbols]
        return np.append(frequent_counts, self.tokens - frequent_counts.sum())

    def sequences(self, docs: DataFrame) -> DataFrame:
        """Materialize each row's `doc_id`, packed `symbols` and the columns `with_sums` needs."""
        encode = partial(_encode, head=self.head, symbols=self.symbols)
        schema = (
            "doc_id bigint, text_hash bigint, symbols binary, n_tokens bigint, n_rare bigint, "
            "log_counts double, rare_log_counts double, tail array<string>"
        )
        texts = docs.select(doc_id(), F.xxhash64(text()).alias("text_hash"), text())
        return materialize(texts.mapInArrow(encode, schema))

    def with_sums(self, sequences: DataFrame, df: DataFrame) -> DataFrame:
        """Add tail words to the sums in `df`, the materialized `sequences` with extra columns.

        In the result, `n_known` is the number of tokens that have a corpus count c. `log_counts`
        and `rare_log_counts` sum log10(c + 1) over all tokens and rare tokens respectively.
        """
        occurrences = sequences.select(
            "doc_id", "text_hash", F.posexplode("tail").alias("place", "word")
        ).select("doc_id", "text_hash", "word", (F.col("place") == 0).alias("first"))
        # Duplicate rows land in the same group, so divide its sums by the number of copies.
        num_copies = F.count_if("first")
        tail_sums = (
            salted_join(occurrences, self.tail, ["word"])
            .groupBy(
                F.col("doc_id").alias("tail_id"), F.col("text_hash").alias("tail_hash")
            )
            .agg(
                (F.count_if(F.col("n").isNull()) / num_copies)
                .cast("bigint")
                .alias("n_unknown"),
                (F.sum(F.log10(F.col("n") + 1)) / num_copies).alias("of_tail"),
            )
        )
        join_condition = F.expr("doc_id <=> tail_id AND text_hash = tail_hash")
        joined = df.join(tail_sums, join_condition, "left").fillna(
            0, ["n_unknown", "of_tail"]
        )
        return joined.withColumns(
            {
                "n_known": F.col("n_tokens") - F.col("n_unknown"),
                "log_counts": F.col("log_counts") + F.col("of_tail"),
                "rare_log_counts": F.col("rare_log_counts") + F.col("of_tail"),
            }
        )


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Splitting on trailing whitespace yields the empty end-of-text token."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    trimmed = pc.ascii_ltrim_whitespace(pc.ascii_lower(texts))
    suffix = pc.if_else(pc.equal(trimmed, empty), empty, space)
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffix, empty)
    )


def _count(batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["word", "n"])
            .to_batches()
        )

    buffer = []
    for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
        batch_counts = _tokens(batch["text"]).flatten().value_counts()
        buffer.append(pa.RecordBatch.from_struct_array(batch_counts))
        if sum(map(len, buffer)) > _COUNTED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _encode(batches: Batches, head: pa.Table, symbols: int) -> Batches:
    words = head["word"]
    log_counts = np.append(np.log10(head["n"].to_numpy() + 1), 0)
    for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
        token_lists = _tokens(batch["text"])
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        ranks = pc.index_in(tokens, words).fill_null(len(words)).to_numpy()
        is_rare = ranks >= symbols
        in_tail = ranks == len(words)
        token_log_counts = log_counts.take(ranks)
        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        tail_offsets = sizes_to_offsets(sum_per_text(in_tail, dtype=np.int64))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "symbols": pack(
                    np.minimum(ranks, symbols).astype(SYMBOL_DTYPE), offsets
                ),
                "n_tokens": np.diff(offsets).astype(np.int64),
                "n_rare": sum_per_text(is_rare, dtype=np.int64),
                "log_counts": sum_per_text(token_log_counts),
                "rare_log_counts": sum_per_text(token_log_counts * is_rare),
                "tail": pa.ListArray.from_arrays(tail_offsets, tokens.filter(in_tail)),
            }
        )
