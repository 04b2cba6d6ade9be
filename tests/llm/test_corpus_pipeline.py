from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tickerlake.llm.frames import use_small_batches
from tickerlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tickerlake.sources.schemas import to_ddl


def write_corpus(spark, data_dir, docs=(), labels=(), benchmark_items=()) -> str:
    for table, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        spark.createDataFrame(list(rows), to_ddl(table.schema)).coalesce(
            2
        ).write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    benchmark_item = generate_prose(99, 30)
    clean = {doc_id: generate_prose(doc_id, 120) for doc_id in range(12)} | {
        12: generate_prose(12, 30_000),
        None: generate_prose(13, 120),
    }
    # Simulate low-quality documents with deliberately corrupted synthetic text.
    low_quality = {
        doc_id: generate_prose(doc_id, 120).replace(" ", "$$$ ")
        for doc_id in range(20, 28)
    }
    duplicates = {50: clean[0], 51: clean[1].upper(), 52: clean[12] + " more"}
    contaminated = {60: f"{generate_prose(60, 80)} {benchmark_item}"}
    texts = (
        clean
        | low_quality
        | dict(enumerate(EDGE_CASE_TEXTS, 30))
        | duplicates
        | contaminated
    )
    rows = [
        (doc_id, text, None, "web" if (doc_id or 0) % 2 else None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in [*range(6), *range(20, 26)]]
    data_dir = write_corpus(
        spark, tmp_path, rows + rows[:1], labels, [(1, benchmark_item)]
    )

    docs, id_counts_by_stage = (
        DOCUMENTS.read(spark, data_dir).selectExpr(
            "*", "'mine' AS key", "'mine' AS row"
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == [*DOCUMENTS.schema, "key", "row"]
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    assert id_counts_by_stage[0] == Counter([0, *clean, *duplicates, *contaminated])
    assert id_counts_by_stage[1] == Counter([*clean, *contaminated])
    assert id_counts_by_stage[2] == Counter([*clean])
    assert (
        set(id_counts_by_stage[3]) == set(clean)
        and max(id_counts_by_stage[3].values()) == 2
    )
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    stored_rows = docs.orderBy("start").collect()
    assert [row.n_tokens for row in stored_rows] == [
        len(encode(texts[row.doc_id])) + 1 for row in stored_rows
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


@pytest.mark.parametrize("is_empty", [True, False])
def test_pipeline_runs_end_to_end(spark, tmp_path, sample_tables, is_empty):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path) if is_empty else sample_tables
    )
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.isEmpty() == is_empty


def test_uses_small_arrow_batches_unless_size_is_configured(spark):
    def get_max_batch_rows(session) -> int:
        use_small_batches(session)
        texts_df = session.range(0, 300, 1, 1).selectExpr("repeat('x', 100000) AS text")
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n bigint",
        )
        return max(row.n for row in sizes_df.collect())

    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        get_max_batch_rows(spark.newSession()) < 100
        and get_max_batch_rows(configured_session) == 300
    )
