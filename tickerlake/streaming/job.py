"""Helpers for running a streaming job and reading its output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerlake.sources import files
from tickerlake.sources.layers import Layer
from tickerlake.sources.tables import ParquetTable


@dataclass(frozen=True)
class StreamJob:
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str) -> StreamingQuery:
        """Start a query that polls for new files every `interval` (e.g. '5 minutes') until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def get_checkpoint_location(output: Layer, name: str) -> str:
    """Return the job's checkpoint path, placed under the output root so that checkpoint and data stay together."""
    return files.join(output.root, "progress", name)


def build_merge_job(
    stream_df: DataFrame,
    output: Layer,
    table: ParquetTable,
    merge_batch: Callable[[DataFrame], None],
) -> StreamJob:
    """Build a foreachBatch job. `merge_batch` must be idempotent, as Spark may replay the last batch on restart."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: merge_batch(batch_df))
        .option(
            "checkpointLocation",
            get_checkpoint_location(output, table.path.rsplit("/", 1)[1]),
        )
    )
    return StreamJob(
        writer, lambda: table.read() if table.has_data_files() else table.no_rows()
    )
