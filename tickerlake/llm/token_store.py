"""ORC storage for a tokenized corpus, sorted by document id.

A store is a directory with two ORC tables:

- `tokens`: one file per shard and one row per document, with `doc_id`, `shard`, the `offset` of its first token in
  the shard, `n_tokens` and `ids`. ORC stores all of these with integer run-length encoding, in stripes that tasks
  read independently. Row indexes and Bloom filters on `doc_id` let readers skip stripes and row groups.
- `shards`: one row per shard, with its document id range, its size and the global offset (`start`) of its first token.
  It is written last, and a store without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from tickerlake.errors import IncompleteOutputError
from tickerlake.llm.arrays import build_list_array, iter_text_blocks
from tickerlake.llm.frames import total_text_bytes, sanitize_text
from tickerlake.llm.pretokens import PieceEncoder, broadcast_tokenizer
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.sources import files

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"


def write_tokens(
    docs_df: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_bytes: int = 80 << 20,
    stripe_bytes: int = 8 << 20,
    index_stride: int = 1_000,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the store. Fails if one already exists at `path`.

    Each shard covers about `shard_bytes` of text, and the row index has one entry per `index_stride` documents.
    A null or empty text encodes to just `end_id`. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by the hash of their text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
    shard_count = max(
        spark.sparkContext.defaultParallelism,
        -(-total_text_bytes(texts_df) // shard_bytes),
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    # Duplicate rows can go in any order, so salt with the source partition id to spread a hot key across shards.
    partitioned_df = texts_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(shard_count, *sort_keys, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    sharded_df = sorted_df.select(
        "doc_id", spark_partition_id().alias("shard"), sanitize_text().alias("text")
    )
    encode = partial(
        _encode_shard,
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        end_id=end_id,
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sharded_df.mapInArrow(encode, TOKENS_SCHEMA).write.options(**orc_options).orc(
        files.join(path, "tokens")
    )

    shards_df = (
        _read_table(spark, path, "tokens", TOKENS_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("start", shard_start).write.orc(files.join(path, "shards"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's documents as `doc_id`, `start` (the global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC reader, which uses the file metadata to skip row groups.
    """
    shard_starts_df = broadcast_if_small(
        read_shards(spark, path).select("shard", "start")
    )
    joined_df = _read_table(spark, path, "tokens", TOKENS_SCHEMA).join(
        shard_starts_df, "shard"
    )
    return joined_df.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's shard metadata table."""
    return _read_table(spark, path, "shards", SHARDS_SCHEMA)


def _read_table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    if not files.exists(spark, files.join(path, name, "_SUCCESS")):
        raise IncompleteOutputError(f"{path} has no complete {name} table")
    return spark.read.schema(schema).orc(files.join(path, name))


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(tokenizer.value)
    tokens_written = 0
    for block in iter_text_blocks(batches, 4 << 20):
        pretokens = encoder.encode(block["text"])
        offsets = pretokens.ids.offsets.to_numpy()[pretokens.firsts]
        token_ids = np.insert(pretokens.ids.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "shard": block["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_list_array(token_ids, offsets),
            }
        )
        tokens_written += len(token_ids)
