"""Build balanced training shards from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--work WORK]

Each stage consumes the full output of the previous one. All stages preserve the document schema
except the last, which adds the `size`, `shard` and `slot` columns.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchledger.llm.decontamination import drop_contaminated
from pitchledger.llm.domains import DomainClassifier
from pitchledger.llm.mixing import MixtureConfig, resample_to_mixture
from pitchledger.llm.quality import QualityModel
from pitchledger.llm.queries import DOMAIN, DOMAIN_WEIGHTS, SHARDS, read_table
from pitchledger.llm.resuming import load_or_compute
from pitchledger.llm.sharding import assign_shards
from pitchledger.llm.simhash import drop_near_duplicates
from pitchledger.scaling.scratch import RollingTable
from pitchledger.session import create_session
from pitchledger.sources import files

_log = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are blank, or low quality or toxic with probability above 0.5."""
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains. Upsampling is disabled so duplicates don't return."""
    return resample_to_mixture(
        docs,
        DomainClassifier.fit(docs, DOMAIN),
        MixtureConfig(DOMAIN_WEIGHTS, max_rate=1),
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("domain_mixing", mix_domains),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, which must also contain `labels` and `benchmark`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read by the
    next, so losing an executor only requires recomputing the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingTable()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like `run`, but persist each stage's output in `work` and skip completed stages.

    Changing the input files, weights or shard count starts a new run in a separate subdirectory.
    After any other change to a stage, use a new `work` directory. Nothing in `work` is deleted.
    """
    input_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    run_dir = f"{work}/{files.fingerprint(spark, input_paths, DOMAIN, DOMAIN_WEIGHTS, SHARDS)}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        _log.info("%s leaves %d documents", name, docs.count())
    return docs


def main() -> None:
    """Run the pipeline and write the output partitioned by shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work", help="a folder for each stage's result, to resume after a stop"
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    _log.setLevel(logging.INFO)

    run_pipeline = (
        partial(run_resumably, work=arguments.work) if arguments.work else run
    )
    shards = run_pipeline(create_session(), arguments.tables).sortWithinPartitions(
        "shard", "slot"
    )
    shards.write.partitionBy("shard").parquet(arguments.output, compression="zstd")


if __name__ == "__main__":
    main()
