"""Queries that run each corpus operator on a full table in `sf_dir`, returning one row per document or page."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tickerlake.llm import mixing
from tickerlake.llm.decontamination import find_contamination
from tickerlake.llm.frames import use_small_batches
from tickerlake.llm.html_text import extract_text
from tickerlake.llm.language_id import identify_languages, learn_profiles
from tickerlake.llm.lm_scoring import score_documents, train_language_model
from tickerlake.llm.quality import apply_quality_rules, learn_quality_rules
from tickerlake.llm.simhash import near_duplicate_groups
from tickerlake.llm.suffix_dedup import remove_duplicate_substrings
from tickerlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tickerlake.llm.token_store import read_tokens, write_tokens
from tickerlake.llm.token_trees import count_tokens
from tickerlake.sources.workspace import new_scratch_path

# Default data mix: weights cycled across sources, mix size relative to the corpus, and maximum repeats per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
# End-of-sequence token appended to each document.
EOS_TOKEN_ID = 2


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document counts and a hash of the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(DOCUMENTS.read(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents whose matching tiles cover at least half of a benchmark item, and identify that item."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, sf_dir), BENCHMARK.read(spark, sf_dir)
    )
    return contamination.withColumn(
        "n_tiles", coalesce(array_size("tiles"), lit(0))
    ).drop("tiles")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = DOCUMENTS.read(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    docs = DOCUMENTS.read(spark, sf_dir)
    mix_plan = mixing.with_copy_counts(
        docs, compute_default_sampling_rates(docs)
    ).withColumn("size", mixing.word_count(col("text")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(PAGES.read(spark, sf_dir)).select("page_id", "url", "text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    docs = DOCUMENTS.read(spark, sf_dir)
    results = apply_quality_rules(
        docs, learn_quality_rules(docs, LABELS.read(spark, sf_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum `doc_id` in its near-duplicate group."""
    groups = near_duplicate_groups(DOCUMENTS.read(spark, sf_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to a new store in the shared scratch directory and read back a per-document summary."""
    return write_and_checksum_tokens(
        DOCUMENTS.read(spark, sf_dir), new_scratch_path(spark)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    use_small_batches(spark)
    return count_tokens(DOCUMENTS.read(spark, sf_dir)).select("doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on six sevenths of the documents."""
    use_small_batches(spark)
    docs = DOCUMENTS.read(spark, sf_dir)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.total_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def compute_default_sampling_rates(docs: DataFrame) -> DataFrame:
    """Compute the per-source sampling rates for the default mix."""
    weighted_sources = mixing.with_cycled_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(weighted_sources, MIX_SHARE, MAX_REPEATS)


def write_and_checksum_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write a token store, read it back and compute the CRC-32 of each document's ids as little-endian uint32."""

    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids],
            pa.int64(),
        )

    use_small_batches(docs.sparkSession)
    write_tokens(docs, path, EOS_TOKEN_ID)
    ids_crc32 = arrow_udf(compute_checksums, "bigint")("ids").alias("ids_crc32")
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", ids_crc32
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
