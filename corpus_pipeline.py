"""Pipeline that turns raw documents into a tokenized training data mix.

Usage: spark-submit corpus_pipeline.py INPUT_FOLDER

The input folder contains the `documents`, `labels` and `benchmark` tables. Each stage's output is written to shared
storage as Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.decontamination import decontaminate
from tickerlake.llm.frames import use_small_batches
from tickerlake.llm.mixing import mix
from tickerlake.llm.quality import drop_low_quality, learn_quality_rules
from tickerlake.llm.queries import (
    compute_default_sampling_rates,
    write_and_checksum_tokens,
)
from tickerlake.llm.simhash import drop_near_duplicates
from tickerlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tickerlake.session import build_session
from tickerlake.sources import files
from tickerlake.sources.workspace import new_scratch_path

log = logging.getLogger("corpus_pipeline")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with no text."""
    use_small_batches(spark)
    return drop_low_quality(docs, learn_quality_rules(docs, LABELS.read(spark, sf_dir)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest ID, even if that row is repeated."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Documents with no text are kept."""
    use_small_batches(spark)
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source (including null) to its share of the default mix. Copies keep their ID."""
    return mix(docs, compute_default_sampling_rates(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates and empty texts, to a new token store and read back per-row metadata."""
    path = new_scratch_path(spark)
    log.info("writing the token store to %s", path)
    return write_and_checksum_tokens(docs, path)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the final stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = files.join(scratch_dir, name)
        result_df.write.parquet(path)
        log.info("wrote the result of %s to %s", name, path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "input", help="the folder with the documents, labels and benchmark tables"
    )
    input_folder = parser.parse_args().input
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_pipeline(build_session(), input_folder).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
