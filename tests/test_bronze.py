"""Tests for the bronze extraction jobs. All pages, profiles and fetch failures are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.rows import (
    INF,
    NAN,
    at,
    make_member_row,
    make_members_page,
    make_payment,
    make_profile,
    make_quote,
    collect_sorted_tuples,
)
from tickerlake.bronze import queries
from tickerlake.bronze.wide import land_wide_downloads
from tickerlake.operators import skew
from tickerlake.settings import LoadWindow

URL = "https://lists.example/index"
EARLY, LATE = at("2026-04-01"), at("2026-04-02")


def test_listing_extract_preserves_row_position_and_strips_markup(spark, tables):
    rows = (
        make_member_row("SHORT")
        + make_member_row(
            "<b> brk.b.c </b>", "A &amp;amp; B<sup>[1]</sup>", "", "x", "ignored"
        )
        * 2
    )
    input_dir = tables(
        listing_pages=[
            (1, URL, EARLY, make_members_page([], rows)),
            (2, URL, LATE, None),
        ]
    )
    expected_member = "brk-b-c", "A &amp; B[1]", "", "x"
    assert collect_sorted_tuples(queries.listing_extract(spark, input_dir)) == [
        (1, 2, *expected_member),
        (1, 3, *expected_member),
    ]


def test_price_landing_keeps_latest_quote_by_fetch_time_then_download_id_then_position(
    spark, tables
):
    trade_date = at("2024-05-02")
    downloads = [
        (9, EARLY, trade_date, [make_quote("TIME", 1.0)]),
        (
            1,
            LATE,
            trade_date,
            [
                make_quote("TIME", NAN, open_price=INF, volume=None),
                make_quote("ID", 1.0),
            ],
        ),
        (
            2,
            LATE,
            trade_date,
            [
                make_quote("ID", -2.0),
                make_quote("PLACE", 1.0),
                None,
                make_quote(None, 5.0),
                make_quote("PLACE", 0.0),
            ],
        ),
    ]
    prices_df = queries.price_landing(spark, tables(price_downloads=downloads * 2))
    assert collect_sorted_tuples(prices_df) == [
        ("ID", trade_date, 10, -2, 100),
        ("PLACE", trade_date, 10, 0, 100),
        ("TIME", trade_date, None, None, None),
    ]


def test_price_landing_includes_start_date_and_excludes_run_date(spark, tables):
    downloads = [
        (1, LATE, at(f"2024-05-0{day}"), [make_quote("A", float(day))])
        for day in range(1, 6)
    ]
    window = LoadWindow(date(2024, 5, 2), at("2024-05-04 23:00"))
    prices_df = queries.price_landing(
        spark, tables(price_downloads=downloads), window=window
    )
    assert collect_sorted_tuples(prices_df, "close_price") == [(2,), (3,)]


def test_wide_downloads_are_unpivoted_using_their_own_headers(spark, tmp_path):
    special_char_ticker = 'a.`,"\n'
    first_download = {
        "download_id": 1,
        "columns": [
            ["A", "Close"],
            [special_char_ticker, "Volume"],
            ["A", "Open"],
            ["A", "High"],
            ["A", "Volume"],
        ],
        "index": ["2022-12-31", "2023-01-01", "2026-04-14T00:00:00.000", "2026-04-15"],
        "data": [
            [1] * 5,
            [0.1 + 0.2, 2**53 + 1, "Infinity", 9, 100.0],
            [None] * 5,
            [1] * 5,
        ],
    }
    second_download = {
        "download_id": 2,
        "columns": [["A", "close"]],
        "index": ["2023-01-01"],
        "data": [[-2]],
    }
    (tmp_path / "wide").mkdir()
    (tmp_path / "wide" / "downloads.json").write_text(
        "\n".join(map(json.dumps, [first_download, second_download, first_download]))
    )
    assert collect_sorted_tuples(
        land_wide_downloads(spark, f"{tmp_path}/wide", f"{tmp_path}/long")
    ) == [
        (1, "A", at("2023-01-01"), None, 0.1 + 0.2, 100),
        (1, "A", at("2026-04-14"), None, None, None),
        (1, special_char_ticker, at("2023-01-01"), None, None, 2**53 + 1),
        (1, special_char_ticker, at("2026-04-14"), None, None, None),
        (2, "A", at("2023-01-01"), None, -2, None),
    ]


@pytest.mark.parametrize("rows_per_task", [1, skew.ROWS_PER_TASK])
def test_ragged_and_overlapping_wide_records_load_without_duplicates(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    days = ["2024-01-01", "2024-01-02"]
    wide_tables = [
        (
            [["A", "Close"], None, ["B", "Low"], [None, "Open"], ["A", "CLOSE"], []],
            days,
            [[1, 9, 9, 9, 2, 9, 9]],
        ),
        (
            [["A", "Open"], ["A", "Open"], ["a"], ["A", "Volume"]],
            days[:1],
            [[3, "NaN"]],
        ),
        ([["C", "Open"]], days, None),
        ([["D", "Open"]], ["2020-01-01"], [[1]]),
        ([], days, [[], []]),
        (None, days, [[1], [1]]),
    ]
    records = [
        {"download_id": 1, "columns": columns, "index": index, "data": data}
        for columns, index, data in wide_tables
    ]
    (tmp_path / "wide").mkdir()
    (tmp_path / "wide" / "downloads.json").write_text(
        "\n".join(map(json.dumps, records))
    )
    assert collect_sorted_tuples(
        land_wide_downloads(spark, f"{tmp_path}/wide", f"{tmp_path}/long")
    ) == [
        (1, "A", at("2024-01-01"), 3, 2, None),
        (1, "A", at("2024-01-02"), None, None, None),
        (1, "B", at("2024-01-01"), None, None, None),
        (1, "B", at("2024-01-02"), None, None, None),
        (1, "a", at("2024-01-01"), None, None, None),
    ]


def test_missing_fields_in_latest_valid_profile_are_filled_from_latest_listing(
    spark, tables
):
    profiles = [
        make_profile(
            1, "A", "2026-01-01", shortName="Outdated", sector="Outdated", marketCap=1
        ),
        make_profile(
            2,
            "A",
            "2026-02-01",
            shortName="N/A",
            industry="",
            marketCap="7",
            profitMargins="12%",
        ),
        (3, "A", LATE, '{"shortName": "Cut off'),
        make_profile(
            4, "UNLISTED", "2026-01-01", shortName=" Spaced ", profitMargins="0.5"
        ),
    ]
    pages = [
        (2, URL, EARLY, make_members_page([], make_member_row("A", "a", "b", "c"))),
        (1, URL, LATE, make_members_page("AB")),
    ]
    filled_df = queries.company_gap_fill(
        spark, tables(company_profiles=profiles, listing_pages=pages)
    )
    assert collect_sorted_tuples(filled_df) == [
        (
            "A",
            "A Inc.",
            "Listed sector",
            "",
            7,
            None,
            "A Inc.",
            "Listed sector",
            "Listed sub-sector",
        ),
        ("UNLISTED", " Spaced ", None, None, None, 0.5, None, None, None),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_dividend_landing_uses_new_york_time_for_load_window_and_dates(
    spark, tables, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    timestamps = [
        "2023-01-01 04:59",
        "2023-01-01 05:00",
        "2024-07-02 03:59",
        "2026-04-15 16:00",
        "2026-04-15 16:01",
    ]
    histories = [
        (1, "A", EARLY, [make_payment(timestamp, 1.0) for timestamp in timestamps]),
        (2, "A", LATE, None),
    ]
    dividends_df = queries.dividend_landing(spark, tables(dividend_histories=histories))
    assert collect_sorted_tuples(dividends_df, "dividend_date") == [
        ("2023-01-01",),
        ("2024-07-01",),
        ("2026-04-15",),
    ]


def test_rejected_records_are_quarantined_with_reason(spark, tables, tmp_path):
    input_dir = tables(
        listing_pages=[
            (1, URL, LATE, "<h1>Not found</h1>"),
            (2, URL, LATE, make_members_page("A", make_member_row("SHORT"))),
        ],
        price_downloads=[
            (3, LATE, EARLY, None),
            (4, LATE, EARLY, [make_quote("A", 1.0), {"volume": 5}]),
            (5, LATE, EARLY, []),
        ],
        company_profiles=[(6, "A", LATE, "[]")],
        dividend_histories=[
            (7, "A", LATE, [make_payment(None, 2.0), make_payment("1999-01-01", 2.0)])
        ],
    )
    queries.landing_rejects(spark, input_dir, str(tmp_path))
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/quarantine/*")) == [
        ("company_profiles", 6, "not_object", None, "[]"),
        ("dividend_histories", 7, "bad_payment", 0, '{"amount":2.0}'),
        ("listing_pages", 1, "no_table", None, "<h1>Not found</h1>"),
        ("listing_pages", 2, "short_row", 2, "<td>SHORT</td>"),
        ("price_downloads", 3, "failed_fetch", None, None),
        ("price_downloads", 4, "no_ticker", 1, '{"volume":5}'),
    ]


@pytest.mark.parametrize(
    "run_time", [datetime(2022, 1, 1), datetime(2024, 1, 1, tzinfo=UTC)]
)
def test_load_window_rejects_invalid_run_time(run_time):
    with pytest.raises(ValueError, match="run_time"):
        LoadWindow(date(2023, 1, 1), run_time)
