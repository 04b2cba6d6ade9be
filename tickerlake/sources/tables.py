"""A data lake table: a plain Parquet directory with a declared schema, optionally partitioned by period and ticker.

Any engine can read the directory. Concurrent writers are not supported.
"""

import itertools
import json
import logging
import random
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, pmod

from tickerlake.errors import IncompleteOutputError
from tickerlake.sources import files, schemas

log = logging.getLogger(__name__)

WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Session config key for the bucket count used when a table is created or fully overwritten.
BUCKETS_CONF_KEY = "spark.tickerlake.buckets"
DEFAULT_BUCKETS = 8

# Roughly one to two million bars, given that Spark adds the file open cost to each file's size.
COPIED_BYTES_PER_TASK = 20 * 2**20
_FILE_OPEN_COST_BYTES = 4 * 2**20

_BUCKET_PREFIX = "bucket_of_"


def get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_CONF_KEY, str(DEFAULT_BUCKETS)))


@dataclass(frozen=True)
class Partitioning:
    """Partition layout: by period (a column name and its SQL expression), then by the hash bucket of a column.

    Bucket directories are named like `bucket_of_8=3`, so a merge can infer the bucket count from the stored table.
    If `gathered` is set, rows are rebalanced into a few evenly sized files per partition. Otherwise each task writes
    its own files, which suits data that is already shuffled by the bucket column.
    """

    period: tuple[str, str] | None = None
    bucketed_by: str | None = None
    gathered: bool = True

    def columns(self, num_buckets: int) -> dict[str, Column]:
        columns = {self.period[0]: expr(self.period[1])} if self.period else {}
        if self.bucketed_by:
            columns[f"{_BUCKET_PREFIX}{num_buckets}"] = pmod(
                F.hash(self.bucketed_by), lit(num_buckets)
            )
        return columns

    @property
    def depth(self) -> int:
        return bool(self.period) + bool(self.bucketed_by)


UNPARTITIONED = Partitioning(gathered=False)
BY_YEAR = Partitioning(("year", "year"))
BY_SYMBOL = Partitioning(bucketed_by="symbol")
BY_TICKER = Partitioning(bucketed_by="ticker")
TRADING_YEAR = "trade_year", "year(trade_date)"
TRADING_MONTH = "trade_month", "year(trade_date) * 100 + month(trade_date)"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with partitions identified by relative path. If unpartitioned, its only partition is ''."""

    spark: SparkSession
    path: str
    schema: schemas.Schema
    key: tuple[str, ...] = ()
    partitioning: Partitioning = UNPARTITIONED
    compression: str = WRITE_OPTIONS["compression"]

    def partition(self) -> Column:
        """Return an expression for each row's partition path."""
        columns = self._partition_columns(self.path)
        return concat_ws(
            "/",
            *(
                concat(lit(f"{name}="), value.cast("string"))
                for name, value in columns.items()
            ),
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths of `df`, at most one per calendar month and bucket."""
        if not self.partitioning.depth:
            return [""]
        return [row[0] for row in df.select(self.partition()).distinct().collect()]

    def bucket_count(self) -> int:
        """Return the bucket count of the stored table."""
        return self._buckets_in(self._first_names(self.path, self.partitioning.depth))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition columns to avoid writing many small files."""
        columns = self._partition_columns(self.path)
        return df.withColumns(columns).hint("rebalance", *columns).select(*df.columns)

    def versions(self) -> dict[str, list[str]]:
        """Return each partition's file names, which act as its version because every write creates new ones."""
        self.require_complete()
        return self._file_names(self.path)

    def is_written(self) -> bool:
        return files.exists(self.spark, files.join(self.path, "_SUCCESS"))

    def require_complete(self) -> None:
        if self._unfinished_replacements():
            raise IncompleteOutputError(
                f"a merge into {self.path} was interrupted; run it again to complete it"
            )
        if not self.is_written():
            raise IncompleteOutputError(f"{self.path} is missing or only half written")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, read only those and skip file listing for the rest."""
        self.require_complete()
        partition_dirs = (
            [""] if partitions is None else self._existing(self.path, partitions)
        )
        return self._scan(self.path, partition_dirs)

    def read_files(
        self, files_by_partition: Mapping[str, Collection[str]]
    ) -> DataFrame:
        """Read a subset of the files listed by `versions`, keeping tasks small enough to copy the data.

        A partitioned write sorts each task's rows, which takes gigabytes for a full-sized split. Spark spreads each
        scan across all cores, so the files are divided into enough separate scans to keep the tasks small.
        """
        self.require_complete()
        paths = sorted(
            f"{partition}/{name}".lstrip("/")
            for partition, names in files_by_partition.items()
            for name in names
        )
        sizes = (
            files.size(self.spark, files.join(self.path, path)) + _FILE_OPEN_COST_BYTES
            for path in paths
        )
        group_bytes = COPIED_BYTES_PER_TASK * self.spark.sparkContext.defaultParallelism
        groups = defaultdict(list)
        for path, cumulative_bytes in zip(
            paths, itertools.accumulate(sizes), strict=True
        ):
            groups[cumulative_bytes // group_bytes].append(path)
        return reduce(
            DataFrame.union,
            (self._scan(self.path, group) for group in groups.values() or [[]]),
        )

    def overwrite(self, df: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` must not be derived from this table."""
        self.recover()
        columns = self.partitioning.columns(num_buckets or get_bucket_count(self.spark))
        self._writer(df, columns).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)
        if not self.has_data_files():
            # Readers that infer the schema need one data file even when there are no rows.
            self._empty_partition("/".join(f"{name}=0" for name in columns))
        log.info("wrote %s", self.path)
        return self.read()

    def append(self, df: DataFrame, gather: bool = True) -> None:
        # A unique attempt ID prevents the commit from picking up task output left behind by a killed writer.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df, self._partition_columns(self.path), gather).mode(
            "append"
        )
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path
        )

    def overwrite_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite whole partitions with `df`, which must not be derived from this table. Rerun if interrupted."""
        partitions_to_clear = set(partitions) - set(self.partitions_of(df))
        self._swap_in(
            self._writer(df, self._partition_columns(self.path)), partitions_to_clear
        )

    def replace_all(self, df: DataFrame) -> None:
        """Replace an unpartitioned table with the same crash safety as `replace_partitions`."""
        self.replace_partitions([""], df)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, gather: bool = True
    ) -> None:
        """Replace whole partitions with `df`, which may be derived from this table.

        The rows are first staged in a journal next to the table. A failure during staging leaves the table untouched,
        and after a later failure `recover` replays the journal, so no stored rows can be lost.
        """
        entry = files.OwnedFolder(self.spark, self._journal)
        self._writer(df, self._partition_columns(self.path), gather).parquet(
            files.join(entry.path, "rows")
        )
        files.write_text(
            self.spark,
            files.join(entry.path, "pending"),
            json.dumps(sorted(partitions)),
        )
        self._apply(entry.path, partitions)
        entry.remove()

    def recover(self) -> None:
        """Complete any interrupted replacements. Their journal directories are left for their owners to clean up."""
        for entry, partitions in self._unfinished_replacements().items():
            self._apply(entry, partitions)
            log.warning(
                "completed an interrupted merge into %s; %s is no longer needed",
                self.path,
                entry,
            )

    def has_data_files(self) -> bool:
        return bool(self._entries(self.path))

    def no_rows(self) -> DataFrame:
        columns = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in self.schema.items()
        )
        return self.spark.range(0).select(*columns)

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"

    def _unfinished_replacements(self) -> dict[str, list[str]]:
        entries = (
            files.join(self._journal, name)
            for name in files.list_child_names(self.spark, self._journal)
        )
        pending = {
            entry: files.read_text(self.spark, files.join(entry, "pending"))
            for entry in entries
        }
        return {
            entry: json.loads(partitions)
            for entry, partitions in pending.items()
            if partitions
        }

    def _apply(self, entry: str, partitions: Collection[str]) -> None:
        """Apply a journal entry: overwrite each partition from its last staged file, then move in the other files.

        A marker is written before the first move, because repeating the overwrite would delete the moved files.
        """
        staging_dir = files.join(entry, "rows")
        marker = files.join(entry, "replaced")
        staged_files = self._file_names(staging_dir)
        if not files.exists(self.spark, marker):
            last_files = [
                f"{partition}/{names[-1]}".lstrip("/")
                for partition, names in staged_files.items()
            ]
            writer = self._writer(
                self._scan(staging_dir, last_files),
                self._partition_columns(staging_dir),
                gather=False,
            )
            self._swap_in(writer, set(partitions) - {"", *staged_files})
            files.write_text(self.spark, marker, "")
        for path in (
            f"{partition}/{name}"
            for partition, names in staged_files.items()
            for name in names[:-1]
        ):
            files.move(
                self.spark, files.join(staging_dir, path), files.join(self.path, path)
            )
        files.write_text(self.spark, files.join(entry, "pending"), "")

    def _file_names(self, root: str) -> dict[str, list[str]]:
        def split_path(path: str) -> list[str]:
            return [segment for segment in path.split("/") if segment]

        files_by_partition = defaultdict(list)
        root_depth = len(split_path(files.qualify_path(self.spark, root)))
        for file in sorted(self._scan(root, [""]).inputFiles()):
            *partition_dirs, name = map(unquote, split_path(file)[root_depth:])
            files_by_partition["/".join(partition_dirs)].append(name)
        return dict(files_by_partition)

    def _swap_in(
        self, writer: DataFrameWriter, partitions_to_clear: Collection[str]
    ) -> None:
        mode = "dynamic" if self.partitioning.depth else "static"
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
            self.path
        )
        for partition in partitions_to_clear:
            self._empty_partition(partition)

    def _scan(self, root: str, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return self.no_rows()
        reader = self.spark.read.schema(schemas.to_ddl(self.schema)).option(
            "basePath", root
        )
        return reader.parquet(
            *(files.join(root, path) for path in relative_paths)
        ).select(*self.schema)

    def _writer(
        self,
        df: DataFrame,
        partition_columns: dict[str, Column],
        gather: bool | None = None,
    ) -> DataFrameWriter:
        """Cast `df` to the declared schema and return a writer partitioned by `partition_columns`."""
        df = df.select(
            *(col(name).cast(data_type) for name, data_type in self.schema.items())
        )
        options = {**WRITE_OPTIONS, "compression": self.compression}
        if not partition_columns:
            return df.write.options(**options)
        df = df.withColumns(partition_columns)
        if self.partitioning.gathered if gather is None else gather:
            df = df.hint("rebalance", *partition_columns)
        return df.write.options(**options).partitionBy(*partition_columns)

    def _partition_columns(self, root: str) -> dict[str, Column]:
        """Return the partition columns for the data under `root`. Raise ValueError if the stored layout differs."""
        if not self.partitioning.depth:
            return {}
        stored_columns = self._first_names(root, self.partitioning.depth)
        columns = self.partitioning.columns(self._buckets_in(stored_columns))
        if stored_columns and stored_columns != list(columns):
            raise ValueError(
                f"{root} is not partitioned by {' and '.join(columns)}; write it anew"
            )
        return columns

    def _first_names(self, directory: str, depth: int) -> list[str]:
        """Return the column names in the first partition's path, or an empty list if there are no partitions."""
        for entry in self._entries(directory):
            if depth == 1:
                return [entry.partition("=")[0]]
            if nested_names := self._first_names(
                files.join(directory, entry), depth - 1
            ):
                return [entry.partition("=")[0], *nested_names]
        return []

    def _buckets_in(self, column_names: list[str]) -> int:
        count = column_names[-1].removeprefix(_BUCKET_PREFIX) if column_names else ""
        return int(count) if count.isdigit() else get_bucket_count(self.spark)

    def _entries(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_child_names(self.spark, directory)
            if not name.startswith(("_", "."))
        ]

    def _existing(self, root: str, partitions: Collection[str]) -> list[str]:
        """Return the subset of `partitions` that exist, using one directory listing per period."""
        periods = {partition.rpartition("/")[0] for partition in partitions}
        listings = {
            period: self._entries(files.join(root, period)) for period in periods
        }
        stored_partitions = {
            f"{period}/{name}".lstrip("/")
            for period, names in listings.items()
            for name in names
        }
        return sorted(set(partitions) & (stored_partitions | {""}))

    def _empty_partition(self, partition: str) -> None:
        partition_columns = (
            segment.partition("=")[0] for segment in partition.split("/")
        )
        self.no_rows().drop(*partition_columns).write.mode("overwrite").parquet(
            files.join(self.path, partition)
        )
