import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
    generate_edge_case_text,
)
from tickerlake.errors import IncompleteOutputError
from tickerlake.llm import pretokens, queries
from tickerlake.llm.pretokens import PieceEncoder
from tickerlake.llm.tables import DOCUMENTS
from tickerlake.llm.token_store import read_shards, read_tokens, write_tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(pretokens, "MAX_CACHE_BYTES", 20_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = PieceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    for texts in [
        [""],
        [" "],
        *([generate_edge_case_text(rng, 25) for _ in range(300)] for _ in range(20)),
    ]:
        pieces = encoder.encode(pa.array(texts))
        for text, start, stop in zip(texts, pieces.firsts, pieces.firsts[1:]):
            assert (
                pieces.ids[start:stop].flatten().to_pylist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        "twin",
        "twin",
        "same id",
        "no id",
    ]
    ids = [*range(100, 90, -1), -5, -5, -5, None]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=ids,
        **make_conflicting_columns(len(texts), "shard start ids"),
    )
    write_tokens(docs, str(tmp_path), end_id=2)
    rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert [row.doc_id for row in rows] == [None, *sorted(ids[:-1])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert {(row.doc_id, *row.ids) for row in rows} == {
        (doc_id, *encode(text), 2) for doc_id, text in zip(ids, texts)
    }
    shards = read_shards(spark, str(tmp_path)).collect()
    assert sum(shard.n_tokens for shard in shards) == sum(row.n_tokens for row in rows)
    orc_table = pa.concat_tables(
        map(orc.read_table, sorted(tmp_path.glob("tokens/*.orc")))
    )
    assert orc_table["ids"].to_pylist() == [row.ids for row in rows]


def test_identical_rows_are_distributed_across_shards(spark, tmp_path, encode):
    texts = ["first", *["twin"] * 2_000, "last"]
    docs = make_documents_df(spark, texts, partitions=16, doc_id=[1, *[2] * 2_000, 3])
    write_tokens(docs, str(tmp_path), end_id=2, shard_bytes=1_000)
    assert (
        max(shard.n_docs for shard in read_shards(spark, str(tmp_path)).collect()) < 500
    )
    rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.ids for row in rows] == [[*encode(text), 2] for text in texts]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, configure
):
    texts = [generate_prose(seed, 30) for seed in range(100)] * 400
    docs = make_documents_df(spark, texts, doc_id=range(0, 2 * len(texts), 2))
    write_tokens(docs, str(tmp_path), end_id=2, stripe_bytes=64 << 10)
    stripe_counts = [
        orc.ORCFile(file).nstripes for file in tmp_path.glob("tokens/*.orc")
    ]
    assert sum(stripe_counts) > len(stripe_counts)

    def count_scanned_rows(condition: str) -> int:
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).filter(condition)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 5000") <= 1_000
    # Only a Bloom filter can rule out an odd-numbered id that falls within a row group's min/max range.
    assert (
        min(count_scanned_rows("doc_id = 5001"), count_scanned_rows("doc_id = 41001"))
        == 0
    )
    assert read_tokens(spark, str(tmp_path)).filter("doc_id = 5000").count() == 1
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    assert spark.read.orc(str(tmp_path / "tokens")).selectExpr(
        "spark_partition_id()"
    ).distinct().count() > len(stripe_counts)


def test_missing_empty_and_existing_store(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        read_tokens(spark, str(tmp_path))
    write_tokens(make_documents_df(spark, []), str(tmp_path), end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(make_documents_df(spark, ["late"]), str(tmp_path), end_id=2)


def test_query_matches_tokenizer(spark, sample_tables, encode):
    expected, start = [], 0
    for doc in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables)):
        ids = [*encode(doc.text), 2]
        expected.append(
            (
                doc.doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert collect_sorted_by_id(queries.stored_tokens(spark, sample_tables)) == expected
