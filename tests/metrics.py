"""Capture Spark SQL metrics for the queries executed in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class RowCount(NamedTuple):
    operator: str
    rows: int


@contextmanager
def counted(
    spark: SparkSession, operator: str, metric: str
) -> Iterator[list[RowCount]]:
    """Yield a list populated on exit with each matching operator's description and metric value, if nonzero."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    counts = []
    first_execution_id = get_next_execution_id()
    yield counts
    for execution_id in range(first_execution_id, get_next_execution_id()):
        entries = status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values, nodes = (
            dict(entry.split(" -> ") for entry in entries if entry),
            status_store.planGraph(execution_id).allNodes(),
        )
        for node in (
            node for node in as_java(nodes) if node.name().startswith(operator)
        ):
            accumulator_ids = (
                str(node_metric.accumulatorId())
                for node_metric in as_java(node.metrics())
                if node_metric.name() == metric
            )
            if n_rows := sum(
                int(metric_values.get(acc_id, "0").replace(",", ""))
                for acc_id in accumulator_ids
            ):
                counts.append(RowCount(node.desc(), n_rows))
