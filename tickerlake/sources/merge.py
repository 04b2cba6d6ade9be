"""Merge rows into a stored table by key.

New keys are appended, and only partitions in which an existing row changes are rewritten. Merges are idempotent: each
one first diffs against the existing data, so a rerun after a success or a failure at any point yields the same table.
"""

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from tickerlake.operators.changes import (
    CHANGE_TYPE,
    INSERTED,
    detect_changes,
    split_by_key_overlap,
    with_changes_applied,
)
from tickerlake.sources.tables import ParquetTable
from tickerlake.sources.workspace import materialize

log = logging.getLogger(__name__)

# Repartition before writing if files would average fewer rows than this, allowing a few small files per partition.
MIN_ROWS_PER_FILE = 20_000
MAX_SMALL_FILES_PER_PARTITION = 4


def get_pending_changes(
    table: ParquetTable, incoming: DataFrame, newer_by: Sequence[str] = ()
) -> DataFrame:
    """Return the incoming rows that would result in an insert or update.

    Only the affected partitions are read. For a bucketed table, only the key range where a ticker's existing and
    incoming rows overlap is shuffled and compared.
    """
    table.recover()
    incoming = materialize(incoming.select(*table.schema))
    existing = table.read(table.partitions_of(incoming))
    if not table.partitioning.bucketed_by:
        return materialize(
            detect_changes(existing, incoming, table.key, newer_by=newer_by)
        )
    existing, _ = split_by_key_overlap(existing, incoming, table.key)
    overlapping, inserts = split_by_key_overlap(incoming, existing, table.key)
    changes = detect_changes(existing, overlapping, table.key, newer_by=newer_by)
    return materialize(
        changes.unionByName(inserts.withColumn(CHANGE_TYPE, lit(INSERTED)))
    )


def apply_changes(table: ParquetTable, changes: DataFrame) -> None:
    """Write `changes` to the table. They must be materialized so that they no longer depend on the table's files."""
    partition = table.partition()
    only_inserts = bool_and(col(CHANGE_TYPE) == INSERTED)
    affected = changes.groupBy(partition).agg(only_inserts).collect()
    to_rewrite = [name for name, is_insert_only in affected if not is_insert_only]
    if table.partitioning.depth and not table.partitioning.gathered:
        _rewrite_partitions(
            table, to_rewrite, changes.filter(col(CHANGE_TYPE) != INSERTED)
        )
        _append(table, changes.filter(col(CHANGE_TYPE) == INSERTED))
    else:
        needs_rewrite = partition.isin(to_rewrite)
        if to_rewrite:
            merged = with_changes_applied(
                table.read(to_rewrite), changes.filter(needs_rewrite), table.key
            )
            table.replace_partitions(to_rewrite, merged)
        if len(to_rewrite) < len(affected):
            table.append(changes.filter(~needs_rewrite))
    log.info(
        "merged into %d partitions of %s, rewriting %d",
        len(affected),
        table.path,
        len(to_rewrite),
    )


def _rewrite_partitions(
    table: ParquetTable, partitions: list[str], changes: DataFrame
) -> None:
    """Rewrite `partitions` with `changes` applied.

    Rows outside the changed key ranges are copied without a shuffle, unless their files need compaction.
    """
    if not partitions:
        return
    versions = table.versions()
    files_by_partition = {
        partition: versions.get(partition, []) for partition in partitions
    }
    existing = table.read_files(files_by_partition)
    if _needs_compaction(
        existing.count(), sum(map(len, files_by_partition.values())), len(partitions)
    ):
        table.replace_partitions(
            partitions, with_changes_applied(existing, changes, table.key)
        )
    else:
        overlapping, unaffected = split_by_key_overlap(existing, changes, table.key)
        merged = table.gathered(with_changes_applied(overlapping, changes, table.key))
        table.replace_partitions(
            partitions, unaffected.unionByName(merged), gather=False
        )


def _append(table: ParquetTable, rows: DataFrame) -> None:
    """Append rows, repartitioning only if their current distribution would produce too many small files."""
    task_assignments = rows.select(
        table.partition().alias("partition"), spark_partition_id().alias("task")
    )
    rows_per_file = task_assignments.groupBy("partition", "task").count()
    row_count, *counts = rows_per_file.agg(
        F.sum("count"), count("*"), count_distinct("partition")
    ).first()
    if row_count:
        table.append(rows, gather=_needs_compaction(row_count, *counts))


def _needs_compaction(row_count: int, file_count: int, partition_count: int) -> bool:
    return (
        file_count
        > MAX_SMALL_FILES_PER_PARTITION * partition_count
        + row_count / MIN_ROWS_PER_FILE
    )


def upsert(
    table: ParquetTable, incoming: DataFrame, newer_by: Sequence[str] = ()
) -> None:
    """Insert new keys and update existing rows.

    If `newer_by` is given, a row is updated only when the incoming row compares greater on those columns.
    """
    if _needs_initial_load(table):
        table.overwrite(incoming)
    else:
        apply_changes(table, get_pending_changes(table, incoming, newer_by))


def synchronise(
    table: ParquetTable,
    incoming: DataFrame,
    scope: Callable[[DataFrame], DataFrame] = lambda df: df,
    partitions: Collection[str] | None = None,
) -> None:
    """Upsert `incoming` and delete rows selected by `scope` that are missing from it. Other rows are unchanged.

    If the scope is known to fall within certain `partitions`, pass them to prune the read.
    """
    if _needs_initial_load(table):
        table.overwrite(incoming)
    else:
        changes = detect_changes(
            scope(table.read(partitions)), incoming, table.key, delete_missing=True
        )
        apply_changes(table, materialize(changes))


def _needs_initial_load(table: ParquetTable) -> bool:
    """Run table recovery, then return True if the table's first write has not completed."""
    table.recover()
    return not (table.has_data_files() and table.is_written())
