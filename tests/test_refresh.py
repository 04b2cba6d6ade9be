"""Tests for incremental refresh of a published lake and for protecting its gold tables from other lakes."""

from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.interruptions import list_data_files, find_rewritten_folders, stopped_at
from tests.rows import (
    at,
    make_bar,
    make_daily_bars,
    make_company,
    make_payment,
    make_profile,
    make_quote,
    collect_sorted_tuples,
    write_tables,
)
from tickerlake.cli import main
from tickerlake.errors import (
    TableOwnershipError,
    IncompleteOutputError,
    TableExistsError,
)
from tickerlake.gold import layer
from tickerlake.gold.reports import REPORT_DEFINITIONS, answer
from tickerlake.plans import summaries
from tickerlake.plans.medallion import refresh_medallion
from tickerlake.plans.publish import publish_gold
from tickerlake.plans.transform import build_silver
from tickerlake.registry import QUERIES
from tickerlake.sources.tables import ParquetTable


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    fetched_at = at("2026-04-14")
    close_by_date = {"2024-01-02": 14.0, "2025-01-02": 7.0}
    return write_tables(
        tmp_path_factory.mktemp("input"),
        stock_bars=[
            *make_daily_bars("A", "2023-12-28", [8.0, 9.0, 10.0, 11.0]),
            make_bar("B", "2024-01-02", 4.0),
        ],
        dividend_payments=[
            ("A", "2023-06-01", 1.0),
            ("A", "2024-06-03", 1.0),
            ("B", "2024-06-03", 1.0),
        ],
        company_facts=[
            make_company("A", "M", "m", name="A Inc."),
            make_company("B", "N", "n"),
        ],
        price_downloads=[
            (1, fetched_at, at(day), [make_quote("A", close)])
            for day, close in close_by_date.items()
        ],
        dividend_refetches=[
            (1, "B", fetched_at, [make_payment("2024-06-03 04:00", 2.0)])
        ],
        company_profiles=[
            make_profile(1, "A", "2026-01-01", sector="Before"),
            make_profile(2, "NO-PRICES", "2026-01-01"),
        ],
    )


@pytest.fixture(scope="module")
def live(spark, folder, tmp_path_factory) -> layer.GoldLayer:
    root = tmp_path_factory.mktemp("live")
    return publish_gold(
        spark,
        build_silver(spark, folder, f"{root}/silver").root,
        f"{root}/gold",
        schema="live",
    )


def test_refresh_resumes_after_silver_and_gold_interruptions_and_applies_only_changes(
    spark, folder, tmp_path
):
    silver = build_silver(spark, folder, f"{tmp_path}/silver")
    gold = publish_gold(spark, silver.root, f"{tmp_path}/gold", schema="refreshed")
    price_files, sub_sector_files = (
        list_data_files(gold.location(table))
        for table in (layer.PRICES, layer.SUB_SECTORS)
    )

    def refresh() -> layer.GoldLayer:
        return refresh_medallion(
            spark, folder, silver.root, gold.root, schema="refreshed"
        )

    with stopped_at(
        ParquetTable,
        "_apply",
        lambda table, *_: table in (silver.dividends, silver.companies),
    ):
        refresh()
    with stopped_at(
        layer.GoldLayer, "publish", lambda _, table, *args: table == layer.TSR
    ):
        refresh()
    yearly_summary_df = summaries.gold_years(refresh())
    assert collect_sorted_tuples(
        yearly_summary_df,
        "ticker",
        "year",
        "traded_value",
        "tsr",
        "company_name",
        "sector_id",
        "sub_sector_id",
    ) == [
        ("A", 2023, 1_700, 0.25, "A Inc.", 3, 100),
        ("A", 2024, 2_400, 0.5, "A Inc.", 3, 100),
        ("A", 2025, 700, None, "A Inc.", 3, 100),
        ("B", 2024, 400, 0.5, None, 2, 101),
    ]
    assert collect_sorted_tuples(gold.read(layer.BRIDGE)) == [
        (2, 101),
        (3, 100),
        (4, 102),
    ]
    assert [row.year for row in gold.calendar().collect()] == [
        2023,
        2023,
        2024,
        2024,
        2025,
    ]
    rewritten_dirs = find_rewritten_folders(gold.location(layer.PRICES), price_files)
    assert sorted(path.parent.name for path in rewritten_dirs) == [
        "trade_year=2024",
        "trade_year=2025",
    ]
    assert find_rewritten_folders(gold.location(layer.SUB_SECTORS), sub_sector_files)

    files_after_refresh = list_data_files(tmp_path)
    root_args = f"--silver={silver.root}", f"--gold={gold.root}"
    assert (
        main(
            [
                "update",
                f"--input={folder}",
                *root_args,
                "--schema=new_session",
                "--run-time=2026-04-15T12:00",
            ]
        )
        == 0
    )
    assert list_data_files(tmp_path) == files_after_refresh


@pytest.mark.parametrize("question", REPORT_DEFINITIONS)
def test_report_matches_reference_and_reads_only_gold_files(live, folder, question):
    report_df = answer(live, question)
    assert_same_rows(report_df, run_reference_sql(question, folder), ordered=True)
    assert all(live.root in file for file in report_df.inputFiles())


@pytest.mark.parametrize(
    "name", ["daily_stock_metrics", "gold_publish", "medallion_run"]
)
def test_queries_do_not_overwrite_existing_tables_by_default(spark, live, folder, name):
    published_files = live.read(layer.PRICES).inputFiles()
    with pytest.raises(TableExistsError):
        QUERIES[name](spark, folder, schema="live")
    assert live.read(layer.PRICES).inputFiles() == published_files


def test_table_is_overwritten_only_when_replace_is_set(spark, folder, tmp_path):
    command = ["query", "company_year_scorecard", f"--input={folder}"]
    command += [f"--set=gold_root={tmp_path}", "--set=schema=own"]
    assert [main(command), main(command), main([*command, "--set=replace=true"])] == [
        0,
        1,
        0,
    ]


def test_attach_and_refresh_reject_tables_owned_by_another_lake(
    spark, live, folder, tmp_path
):
    silver_root = str(Path(live.root).with_name("silver"))
    with pytest.raises(IncompleteOutputError):
        refresh_medallion(spark, folder, silver_root, str(tmp_path), schema="other")
    other_gold = publish_gold(spark, silver_root, str(tmp_path), schema="other")
    silver_files = list_data_files(silver_root)
    with pytest.raises(TableOwnershipError):
        layer.GoldLayer(spark, other_gold.root, "live").attach()
    with pytest.raises(TableOwnershipError):
        refresh_medallion(spark, folder, silver_root, other_gold.root, schema="live")
    assert list_data_files(silver_root) == silver_files
