"""Test that operators that shuffle recover from executor loss, which drops shuffle output and cached blocks."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows
from tickerlake.llm import queries

# Delay in seconds before each simulated loss. Limited to three because Spark aborts a stage on its fourth failure.
PAUSES = (0.4, 0.4, 0.8)


def simulate_executor_loss(spark: SparkSession) -> None:
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    stop_event = threading.Event()

    def inject_executor_losses() -> None:
        for delay in PAUSES:
            if not stop_event.wait(delay):
                simulate_executor_loss(spark)

    thread = threading.Thread(target=inject_executor_losses)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.simhash_groups,
        queries.stored_tokens,
        queries.language_model_scores,
    ],
)
def test_results_unchanged_by_executor_loss_during_and_after_run(
    spark, sample_tables, query
):
    expected = query(spark, sample_tables).toArrow()
    with losing_executors(spark):
        result_df = query(spark, sample_tables)
        assert_same_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
