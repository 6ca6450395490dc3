"""Score texts with a hidden Markov language model trained on the corpus itself."""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.arrays import Batches, unpack
from pitchledger.llm.hmm import HiddenMarkovModel, HmmTrainingConfig
from pitchledger.llm.model_files import read_parameters, write_parameters
from pitchledger.llm.word_counts import SYMBOL_DTYPE, WordCounts

_MODEL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["tokens", "distinct", "symbols"], pa.int64()),
        "head_words": pa.list_(pa.string()),
        "head_counts": pa.list_(pa.int64()),
        "initial": pa.list_(pa.float64()),
        **dict.fromkeys(["transitions", "emissions"], pa.list_(pa.list_(pa.float64()))),
    }
)


@dataclass(frozen=True)
class TextModel:
    """HMM language model whose states emit either a frequent word or a shared rare-word symbol.

    The rare symbol's probability is split among the rare words by count, with add-one smoothing.
    All out-of-vocabulary words are treated as a single word with count 0.
    """

    words: WordCounts
    chain: HiddenMarkovModel

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by `write`."""
        params = read_parameters(spark, folder)
        tail_df = spark.read.parquet(f"{folder}/tail")
        head_words = pa.array(params["head_words"], pa.string())
        head = pa.table({"word": head_words, "n": params["head_counts"]})
        word_counts = WordCounts(
            params["tokens"], params["distinct"], head, tail_df, params["symbols"]
        )
        matrices = np.stack(params["transitions"]), np.stack(params["emissions"])
        return cls(word_counts, HiddenMarkovModel(params["initial"], *matrices))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. Rare words are unbounded, so they get their own table."""
        self.words.tail.write.parquet(f"{folder}/tail")
        write_parameters(
            spark,
            folder,
            _MODEL_SCHEMA,
            tokens=self.words.tokens,
            distinct=self.words.distinct,
            symbols=self.words.symbols,
            head_words=self.words.head["word"].to_numpy(),
            head_counts=self.words.head["n"].to_numpy(),
            initial=self.chain.initial,
            transitions=self.chain.transitions.tolist(),
            emissions=self.chain.emissions.tolist(),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `score` and `unigram_score` per row.

        `score` is the log10 probability of the text, including its end-of-text token.
        `unigram_score` is the same under a unigram baseline with add-one smoothing. An empty text
        has only the end-of-text token. Duplicate rows are scored individually. A model trained on
        no data scores every text 0.
        """
        return self._score_sequences(self.words.sequences(docs))

    def _score_sequences(self, sequences_df: DataFrame) -> DataFrame:
        word_counts = self.words
        passthrough_fields = [
            f"{name} {dtype}"
            for name, dtype in sequences_df.drop("tail", "symbols").dtypes
        ]
        likelihoods_df = sequences_df.drop("tail").mapInArrow(
            partial(_with_likelihood, chain=self.chain),
            ", ".join([*passthrough_fields, "of_symbols double"]),
        )
        log_total = math.log10(word_counts.tokens + word_counts.distinct + 1)
        log_rare_total = math.log10(
            word_counts.symbol_counts()[-1]
            + word_counts.distinct
            - word_counts.symbols
            + 1
        )
        rare_log_prob = F.col("rare_log_counts") - F.col("n_rare") * log_rare_total
        return word_counts.with_sums(sequences_df, likelihoods_df).select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("of_symbols") + rare_log_prob).alias("score"),
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias(
                "unigram_score"
            ),
        )


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    config: HmmTrainingConfig = HmmTrainingConfig(),
) -> tuple[TextModel, DataFrame]:
    """Fit a model on rows matching `train_filter`, a predicate on `doc_id`, and score all rows.

    The texts are scanned twice: once to count words, and once to materialize the sequences reused
    by the training iterations and by scoring. See `TextModel.score` for the output columns.
    """
    word_counts = WordCounts.of(docs.filter(train_filter))
    sequences_df = word_counts.sequences(docs)
    hmm = HiddenMarkovModel.fit(
        sequences_df.filter(train_filter), word_counts.symbol_counts(), config
    )
    model = TextModel(word_counts, hmm)
    return model, model._score_sequences(sequences_df)


def _with_likelihood(batches: Batches, chain: HiddenMarkovModel) -> Batches:
    for batch in batches:
        log_likelihoods = chain.log10_likelihoods(
            *unpack(batch["symbols"], SYMBOL_DTYPE)
        )
        yield batch.drop_columns("symbols").append_column(
            "of_symbols", pa.array(log_likelihoods)
        )
