"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tickerlake.llm.arrays import BLOCK_BYTES, iter_block_slices

NUM_SALTS = 1024
MAX_BROADCAST_BYTES = 16 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class PortableBroadcast:
    """A broadcast variable serialized with its class definitions, so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Any:
        """Deserialize a task-local copy of the value."""
        return pickle.loads(self._broadcast.value)

    def destroy(self) -> None:
        self._broadcast.destroy()


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 8 MB, unless the session already has a size configured.

    A batch of 10,000 documents leaves a Python worker little memory for a tokenizer or a model.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even if their `doc_id` is null or duplicated.

    Rows with the same key have the same text.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))
    return F.struct(doc_id.alias("doc"), xxhash64("text").alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to texts in blocks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in iter_block_slices(texts, block_bytes)
        )

    return arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column,
    lookup_bytes: float = math.inf,
) -> DataFrame:
    """Perform a null-safe inner join of `df` and `lookup_df` on `key`, tolerating skewed keys in `df`.

    The lookup table is broadcast if it is known to be small. Otherwise `df` is salted by `salt_by`, and each lookup
    row is replicated only for the salts that occur with its key; this reads `df` twice. Lookup columns replace
    existing columns of the same name.
    """
    lookup_col, salt_col, lookup_salt_col = (
        unique_column_name(df, name) for name in ("found", "salt", "found_salt")
    )
    lookup_structs = lookup_df.select(F.struct(*lookup_df.columns).alias(lookup_col))
    join_condition = col(key).eqNullSafe(col(lookup_col)[key])
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        joined = df.join(broadcast(lookup_structs), join_condition)
    else:
        salted = df.withColumn(salt_col, pmod(xxhash64(salt_by), lit(NUM_SALTS)))
        salted_lookup = (
            salted.select(key, col(salt_col).alias(lookup_salt_col))
            .distinct()
            .join(lookup_structs, join_condition)
            .drop(key)
        )
        joined = salted.join(
            salted_lookup, join_condition & (col(salt_col) == col(lookup_salt_col))
        )
    new_columns = {
        name: col(lookup_col)[name] for name in lookup_df.columns if name != key
    }
    return joined.withColumns(new_columns).drop(lookup_col, salt_col, lookup_salt_col)
