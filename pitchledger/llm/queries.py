"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `benchmark` (item_id, text). Output files go to a temporary directory under
`spark.checkpoint.dir`; to keep them, call the operator directly with your own output directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.boilerplate import remove_boilerplate
from pitchledger.llm.decontamination import contamination_report
from pitchledger.llm.domains import DomainClassifier
from pitchledger.llm.exact_dedup import find_exact_duplicates
from pitchledger.llm.language import LanguageModel
from pitchledger.llm.lm_scoring import fit_and_score
from pitchledger.llm.mixing import MixtureConfig, compute_sampling_rates
from pitchledger.llm.quality import QualityModel
from pitchledger.llm.rows import text_bytes
from pitchledger.llm.sharding import write_shards
from pitchledger.llm.simhash import find_near_duplicate_groups
from pitchledger.llm.token_files import read_token_files, write_token_files
from pitchledger.llm.tokenizing import Vocabulary
from pitchledger.scaling.scratch import new_scratch_path

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
# The mixture uses languages as domains; each weight is a target fraction of the tokens.
DOMAIN = "lang"
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(one_in=4)
    return (
        LanguageModel.fit(docs.filter(~held_out))
        .identify(docs)
        .select(
            "doc_id", held_out, F.col("nearest").alias("lang_pred"), "score", "rejected"
        )
    )


def token_file_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's offset and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        Vocabulary(tokenizer_path, END_ID),
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(read_table(spark, sf_dir, "documents"), site="source")
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality and toxicity, and flag whether to keep it."""
    docs = read_table(spark, sf_dir, "documents")
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).score(docs)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    docs = read_table(spark, sf_dir, "documents")
    items = read_table(spark, sf_dir, "benchmark")
    return contamination_report(docs, items)


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates that achieve the target domain weights."""
    docs = read_table(spark, sf_dir, "documents")
    return compute_sampling_rates(
        docs, DomainClassifier.fit(docs, DOMAIN), MixtureConfig(DOMAIN_WEIGHTS)
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the id retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text with a language model, holding out a seventh of the texts from training."""
    held_out = _is_held_out(one_in=7)
    model, scores = fit_and_score(read_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.words.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def shard_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write size-balanced shards, read them back and return each document's location and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out(one_in: int) -> Column:
    bucket = F.crc32(F.col("doc_id").cast("string")) % one_in
    return bucket.eqNullSafe(2).alias("held_out")
