"""Tests for query plan properties that drive cost at scale: shuffles, column pruning, filter pushdown and broadcasts."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows, run_reference_sql
from tests.metrics import counted
from tests.rows import at, make_daily_bars, make_members_page, weekdays
from tickerlake.analytics import indexes
from tickerlake.bronze.prices import extract_landed_bars
from tickerlake.bronze.wide import WIDE_DOWNLOADS_SCHEMA, unpivot_quotes
from tickerlake.operators import skew
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.registry import QUERIES
from tickerlake.settings import DEFAULT_WINDOW
from tickerlake.sources.inputs import PRICE_DOWNLOADS

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "daily_log_returns",
        "yearly_volatility",
        "year_to_date_returns",
        "monthly_bars",
        "rolling_price_statistics",
        "ewma_volatility",
        "max_drawdown",
        "historical_value_at_risk",
        "price_spike_repair",
        "volume_spikes",
    ],
)
def test_per_ticker_metrics_use_one_shuffle_and_no_python_udfs(
    spark, sample_tables, name
):
    operators = get_plan_operators(QUERIES[name](spark, sample_tables))
    assert operators.count("Exchange") == 1
    assert not [
        operator for operator in operators if re.search("Python|Pandas|Arrow", operator)
    ]


@pytest.mark.parametrize("name", ["trailing_dividend_yield", "reinvested_total_return"])
def test_payments_are_combined_with_bars_without_a_join_or_reshuffling_bars(
    spark, sample_tables, name
):
    operators = get_plan_operators(QUERIES[name](spark, sample_tables))
    _, bar_operators, payment_operators = " ".join(operators).split("Scan")
    assert bar_operators.count("Exchange") == 1
    assert "Exchange" not in payment_operators.split("Union")[1]
    assert not [operator for operator in operators if "Join" in operator]


@pytest.mark.parametrize("name", ["daily_log_returns", "best_tsr", "market_beta"])
def test_return_queries_prune_open_price_and_volume_columns(spark, sample_tables, name):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)", get_query_plan(QUERIES[name](spark, sample_tables))
        )
    )
    assert (
        "close_price" in read_schemas
        and "open_price" not in read_schemas
        and "volume" not in read_schemas
    )


def test_landing_pushes_down_date_filter_and_drops_superseded_quotes_before_the_shuffle(
    spark, sample_tables
):
    landed_df = extract_landed_bars(
        PRICE_DOWNLOADS.read(spark, sample_tables), DEFAULT_WINDOW
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(trade_date.*GreaterThanOrEqual\(trade_date",
        get_query_plan(landed_df),
    )
    operators = get_plan_operators(landed_df)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_top_n_queries_apply_the_limit_before_the_shuffle(spark, sample_tables):
    assert "TakeOrderedAndProject" in get_plan_operators(
        QUERIES["best_tsr"](spark, sample_tables)
    )
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(QUERIES["daily_top_movers"](spark, sample_tables))
    )


@pytest.mark.parametrize(
    "name", ["sector_dividend_share", "sector_index_levels", "yearly_tsr_extremes"]
)
def test_company_table_is_not_broadcast_without_a_size_check(
    spark, sample_tables, name
):
    assert "BroadcastExchange" not in get_plan_operators(
        QUERIES[name](spark, sample_tables)
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_the_row_limit(spark, max_rows, join):
    assert join in get_plan_operators(
        spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
    )


def test_daily_snapshots_do_not_cause_join_fan_out_in_member_returns(spark, tables):
    days = weekdays("2024-01-01", 60)
    pages = [
        (i, "daily", day, make_members_page("AB"[: 1 + i % 2]))
        for i, day in enumerate(days)
    ]
    bars = [
        row
        for ticker in "AB"
        for row in make_daily_bars(ticker, "2024-01-01", [1.0] * len(days))
    ]
    with counted(spark, "", "number of output rows") as metrics:
        QUERIES["index_member_returns"](
            spark, tables(listing_pages=pages, stock_bars=bars)
        ).collect()
    assert max(metric.rows for metric in metrics) <= len(bars)
    assert sum("Join" in metric.operator for metric in metrics) == 1


def test_lookalike_candidate_generation_shuffles_by_tile_once(spark, sample_tables):
    with counted(spark, "Exchange", "shuffle records written") as shuffles:
        QUERIES["approx_lookalike_tickers"](spark, sample_tables)
    assert sum("band" in shuffle.operator for shuffle in shuffles) == 1


@pytest.fixture
def crowded_market(tables, configure, monkeypatch) -> str:
    """Write 2,000 bars and configure a target of 100 rows per task with only two shuffle partitions."""
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    series = (
        make_daily_bars(f"T{i}", "2023-12-28", [1.0, 2.0, 4.0, 3.0, 5.0 + i])
        for i in range(400)
    )
    return tables(stock_bars=[row for bars in series for row in bars])


def get_max_partition_rows(df: DataFrame) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_ewma_volatility_sorts_twice_in_bounded_partitions(spark, crowded_market):
    result_df = QUERIES["ewma_volatility"](spark, crowded_market)
    assert get_plan_operators(result_df).count("Sort") == 2
    assert get_max_partition_rows(result_df) <= 200
    assert_same_rows(result_df, run_reference_sql("ewma_volatility", crowded_market))


def test_daily_returns_of_many_indexes_are_aggregated_in_bounded_partitions(
    spark, tables, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(indexes, "INDEXES_PER_TASK", 5)
    fetches = [
        (at("2023-12-01"), make_members_page("AB")),
        (at("2024-01-02"), make_members_page("BCD")),
    ] * 100
    pages = [(i, f"index{i // 2}", *fetch) for i, fetch in enumerate(fetches)]
    bars = [
        row
        for ticker in "ABC"
        for row in make_daily_bars(ticker, "2024-01-01", [1.0, float(ord(ticker)), 3.0])
    ]
    input_dir = tables(listing_pages=pages, stock_bars=bars)
    result_df = QUERIES["index_member_returns"](spark, input_dir)
    assert "Exchange HashAggregate HashAggregate" in " ".join(
        get_plan_operators(result_df)
    )
    assert get_max_partition_rows(result_df) <= 30
    assert_same_rows(result_df, run_reference_sql("index_member_returns", input_dir))


def test_year_to_date_returns_are_sorted_in_bounded_partitions(spark, crowded_market):
    result_df = QUERIES["year_to_date_returns"](spark, crowded_market)
    assert get_plan_operators(result_df).count("Exchange") == 1
    assert get_max_partition_rows(result_df) <= 200
    assert_same_rows(
        result_df, run_reference_sql("year_to_date_returns", crowded_market)
    )


def test_wide_downloads_are_shuffled_as_series_into_bounded_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    days = weekdays("2024-01-01", 5)
    ticker_ids = range(400)
    headers = [
        [f"T{ticker_id}", field]
        for field in ("Volume", "High", "Close", "Open")
        for ticker_id in ticker_ids
    ]
    data = [
        [
            str(ticker_id * factor + day.day)
            for factor in (1, 2, 3, 4)
            for ticker_id in ticker_ids
        ]
        for day in days
    ]
    download_row = 1, headers, [str(day) for day in days], data
    quotes_df = unpivot_quotes(
        spark.createDataFrame([download_row, download_row], WIDE_DOWNLOADS_SCHEMA),
        DEFAULT_WINDOW,
    )
    with counted(spark, "Exchange", "shuffle records written") as shuffles:
        rows = quotes_df.collect()
    assert sorted(rows) == sorted(
        (
            1,
            f"T{ticker_id}",
            day,
            *(ticker_id * factor + day.day for factor in (4, 3, 1)),
        )
        for ticker_id in ticker_ids
        for day in days
    )
    assert [shuffle.rows for shuffle in shuffles] == [2 * len(ticker_ids)]
    assert get_max_partition_rows(quotes_df) <= 200
