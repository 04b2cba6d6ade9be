"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and batch replays."""

import random
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.interruptions import list_data_files, find_rewritten_folders, stopped_at
from tests.odd_market import odd_market
from tests.rows import (
    at,
    make_bar,
    make_daily_bars,
    make_quote,
    collect_sorted_tuples,
    write_parquet_file,
    write_tables,
)
from tickerlake.errors import MissingInputError
from tickerlake.plans.extract import extract_bronze
from tickerlake.plans.transform import build_silver
from tickerlake.registry import QUERIES
from tickerlake.sources.inputs import BRONZE_TABLES, STOCK_BARS
from tickerlake.sources.layers import Layer
from tickerlake.sources.tables import BUCKETS_CONF_KEY
from tickerlake.streaming import facts, prices, queries

STREAMED_TABLES = ("stock_bars", "dividend_payments", "price_downloads")
NUM_BATCHES = 3


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    write_parquet_file(
        tmp_path / "inbox" / "company_facts.parquet",
        "company_facts",
        odd_market()["company_facts"],
    )
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def write_input_batch(input_dir: Path, number: int, **rows: list[tuple]) -> None:
    """Atomically add a file to each table by writing it under a name that Spark ignores, then renaming it."""
    for table, table_rows in rows.items():
        staging_path = input_dir / f"{table}.parquet" / "_unfinished"
        write_parquet_file(staging_path, table, table_rows)
        staging_path.rename(staging_path.with_name(f"delivery-{number}.parquet"))


def make_market_batch(number: int) -> dict[str, list[tuple]]:
    rows = {table: odd_market()[table] for table in STREAMED_TABLES}
    return {
        table: random.Random(5).sample(table_rows, len(table_rows))[number::NUM_BATCHES]
        for table, table_rows in rows.items()
    }


def delete_last_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after writing a batch, so that Spark replays it."""
    last_commit = max(
        Path(output_dir).glob("progress/*/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "stream_price_landing",
        "stream_sector_turnover",
        "stream_yearly_volatility",
        "stream_annual_tsr",
        "stream_fetch_monitor",
    ],
)
def test_output_matches_reference_sql_after_processing_available_input(
    spark, configure, inbox, output, name
):
    configure({BUCKETS_CONF_KEY: "2"})
    write_input_batch(inbox, 0, **make_market_batch(0))
    assert_same_rows(
        QUERIES[name](spark, str(inbox), output), run_reference_sql(name, inbox)
    )

    delete_last_commit(output)
    for batch_number in range(1, NUM_BATCHES):
        write_input_batch(inbox, batch_number, **make_market_batch(batch_number))
    assert_same_rows(
        QUERIES[name](spark, str(inbox), output, files_per_batch=1),
        run_reference_sql(name, inbox),
    )

    files_before = list_data_files(output)
    QUERIES[name](spark, str(inbox), output)
    assert list_data_files(output) == files_before


def test_each_qualifying_move_emits_exactly_one_immutable_alert(spark, inbox, output):
    previous_alerts = set()
    for batch_number in range(NUM_BATCHES + 1):
        write_input_batch(
            inbox, batch_number, **make_market_batch(batch_number % NUM_BATCHES)
        )
        alerts = collect_sorted_tuples(
            queries.stream_price_move_alerts(spark, str(inbox), output)
        )
        qualifying_moves = {
            tuple(row.values())
            for row in run_reference_sql("qualifying_price_moves", inbox).to_pylist()
        }
        assert previous_alerts <= set(alerts) <= qualifying_moves
        assert [alert[:3] for alert in alerts] == sorted(
            {move[:3] for move in qualifying_moves}
        )
        previous_alerts = set(alerts)
        delete_last_commit(output)
    assert {alert[2] for alert in previous_alerts} == {"up", "down"}


@pytest.mark.parametrize(
    "query", [queries.stream_sector_turnover, queries.stream_yearly_volatility]
)
def test_correction_retracts_rows_despite_mid_batch_failure(
    spark, inbox, output, query
):
    bars = make_daily_bars("E0", "2023-12-29", [10.0, 11.0])
    write_input_batch(inbox, 0, stock_bars=bars)
    assert not query(spark, str(inbox), output).isEmpty()

    write_input_batch(
        inbox,
        1,
        stock_bars=[
            make_bar(ticker, day, None, fetched="2026-04-02")
            for ticker, day, *_ in bars
        ],
    )
    with stopped_at(facts, "synchronise"):
        query(spark, str(inbox), output)
    write_input_batch(inbox, 2, stock_bars=bars)
    assert query(spark, str(inbox), output).isEmpty()


def test_running_stream_processes_new_files_as_they_arrive(spark, inbox, output):
    write_input_batch(
        inbox,
        0,
        stock_bars=[make_bar("A", "2026-01-02", None, fetched="2026-04-01 09:59:59")],
    )
    job = prices.build_fetch_monitor_job(
        STOCK_BARS.stream(spark, str(inbox)), Layer(spark, output)
    )
    streaming_query = job.start("200 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert collect_sorted_tuples(job.result()) == [
            (at("2026-04-01 09:00"), 1, 1, 1, 89)
        ]
        write_input_batch(
            inbox,
            1,
            stock_bars=[make_bar("A", "2026-04-01", 1.0, fetched="2026-04-01 09:00")],
        )
        while streaming_query.lastProgress.batchId < 1:
            streaming_query.processAllAvailable()
        assert collect_sorted_tuples(job.result()) == [
            (at("2026-04-01 09:00"), 2, 1, 1, 89)
        ]
    finally:
        streaming_query.stop()


@pytest.mark.parametrize(
    "name",
    ["stream_price_landing", "stream_sector_turnover", "stream_yearly_volatility"],
)
def test_refetching_one_ticker_rewrites_only_its_bucket(spark, inbox, output, name):
    def ingest_and_verify(number: int, tickers: str) -> None:
        days = [at("2023-12-29"), at("2024-01-02")]
        fetched_at = at(f"2024-02-0{number}")
        bars = [
            make_bar(ticker, day, float(number + day.day), fetched=fetched_at)
            for ticker in tickers
            for day in days
        ]
        downloads = [
            (number, fetched_at, day, [make_quote(ticker, 1.0) for ticker in tickers])
            for day in days
        ]
        write_input_batch(inbox, number, stock_bars=bars, price_downloads=downloads)
        assert_same_rows(
            QUERIES[name](spark, str(inbox), output), run_reference_sql(name, inbox)
        )

    def get_bucket_names(directories) -> set[str]:
        return {
            directory.name
            for directory in directories
            if directory.name.startswith("bucket")
        }

    ingest_and_verify(1, "ABCDEFGH")
    files_before = list_data_files(output)
    ingest_and_verify(2, "A")
    assert (
        len(get_bucket_names(find_rewritten_folders(output, files_before)))
        == 1
        < len(get_bucket_names(file.parent for file in files_before))
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_missing_input_raises(spark, inbox, output, name):
    with pytest.raises(MissingInputError):
        QUERIES[name](spark, str(inbox), output)


@pytest.fixture(scope="module")
def bronze_root(spark, odd_tables, tmp_path_factory) -> str:
    """Build a bronze root by batch-extracting a subset of the downloads, then streaming all of them into it."""
    initial_input_dir = write_tables(
        tmp_path_factory.mktemp("early"), **odd_market() | make_market_batch(0)
    )
    root = extract_bronze(
        spark, initial_input_dir, str(tmp_path_factory.mktemp("bronze"))
    ).root
    queries.stream_price_landing(spark, odd_tables, root)
    return root


def test_batch_extract_landing_stream_and_silver_build_share_bronze_root(
    spark, odd_tables, bronze_root, tmp_path
):
    expected = run_reference_sql("stream_price_landing", odd_tables).drop_columns(
        "fetched_at"
    )
    assert_same_rows(
        build_silver(spark, bronze_root, str(tmp_path)).prices.read(), expected
    )


def test_downstream_streaming_jobs_match_reference_sql_on_bronze_root(
    spark, bronze_root, tmp_path
):
    for table in BRONZE_TABLES:
        table.read(spark, bronze_root).write.parquet(f"{tmp_path}/{table.name}.parquet")
    for name in (
        "stream_sector_turnover",
        "stream_yearly_volatility",
        "stream_annual_tsr",
        "stream_fetch_monitor",
    ):
        assert run_reference_sql(name, tmp_path).num_rows > 0
        assert_same_rows(
            QUERIES[name](spark, bronze_root), run_reference_sql(name, tmp_path)
        )
    assert_same_rows(
        queries.stream_price_move_alerts(spark, bronze_root),
        run_reference_sql("qualifying_price_moves", tmp_path),
    )
