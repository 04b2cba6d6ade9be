"""Tests for the medallion pipeline and its three stages: ordering, restarts, validation and output files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.interruptions import list_data_files, stopped_at
from tests.odd_market import odd_market
from tests.rows import at, make_bar, collect_sorted_tuples
from tickerlake.errors import (
    IncompleteOutputError,
    MissingMembersTableError,
    TableExistsError,
)
from tickerlake.gold import layer
from tickerlake.plans import medallion, summaries
from tickerlake.plans.extract import extract_bronze
from tickerlake.plans.medallion import run_medallion
from tickerlake.plans.publish import publish_gold
from tickerlake.plans.transform import build_silver
from tickerlake.settings import LoadWindow
from tickerlake.sources.layers import BronzeLayer, SilverLayer
from tickerlake.sources.tables import ParquetTable


@pytest.fixture
def roots(tmp_path) -> list[str]:
    return [str(tmp_path / name) for name in ("bronze", "silver", "gold")]


@pytest.fixture(scope="module")
def silver_root(spark, odd_tables, tmp_path_factory) -> str:
    return build_silver(spark, odd_tables, str(tmp_path_factory.mktemp("silver"))).root


def test_run_resumed_after_failure_in_each_stage_matches_uninterrupted_run(
    spark, odd_tables, roots
):
    bronze, silver, gold = roots

    def run_pipeline() -> layer.GoldLayer:
        return run_medallion(spark, odd_tables, *roots, schema="restarted")

    with stopped_at(
        ParquetTable, "overwrite", lambda table, _: table.path.endswith("dividend_data")
    ) as exc_info:
        run_pipeline()
    assert exc_info.value.stage == "bronze"
    assert not Path(silver).exists()
    with pytest.raises(IncompleteOutputError):
        build_silver(spark, bronze, silver)

    with stopped_at(
        ParquetTable,
        "overwrite",
        lambda table, _: table.path.endswith("annual_tsr_fact"),
    ) as exc_info:
        run_pipeline()
    assert exc_info.value.stage == "silver"
    with pytest.raises(IncompleteOutputError):
        publish_gold(spark, silver, gold)
    assert not Path(gold).exists()
    bronze_files = list_data_files(bronze)

    with stopped_at(
        layer.GoldLayer, "publish", lambda _, table, df: table == layer.TSR
    ) as exc_info:
        run_pipeline()
    assert exc_info.value.stage == "gold"
    silver_files = list_data_files(silver)

    assert_same_rows(
        summaries.gold_returns(run_pipeline()),
        run_reference_sql("medallion_run", odd_tables),
    )
    assert (list_data_files(bronze), list_data_files(silver)) == (
        bronze_files,
        silver_files,
    )

    assert_same_rows(
        summaries.gold_returns(run_pipeline()),
        run_reference_sql("medallion_run", odd_tables),
    )
    assert list_data_files(bronze).isdisjoint(bronze_files)
    assert_same_rows(
        summaries.bronze_coverage(BronzeLayer(spark, bronze)),
        run_reference_sql("bronze_extract", odd_tables),
    )


def test_restart_with_different_load_window_rebuilds_bronze(spark, odd_tables, roots):
    bronze_files_per_run = []
    for run_time in ("2026-04-15", "2025-01-01"):
        with stopped_at(medallion, "build_silver"):
            run_medallion(spark, odd_tables, *roots, LoadWindow(run_time=at(run_time)))
        bronze_files_per_run.append(list_data_files(roots[0]))
    assert bronze_files_per_run[0].isdisjoint(bronze_files_per_run[1])


def test_extract_writes_nothing_when_no_page_has_members_table(spark, tables, roots):
    # Synthetic error page.
    input_dir = tables(
        listing_pages=[
            (1, "https://lists.example/index", at("2026-01-01"), "<h1>Moved</h1>")
        ]
    )
    with pytest.raises(MissingMembersTableError):
        extract_bronze(spark, input_dir, roots[0])
    assert not Path(roots[0]).exists()


@pytest.mark.parametrize("stage", [extract_bronze, build_silver, publish_gold])
@pytest.mark.parametrize("relative", [".", "inside", ".."])
def test_stages_reject_overlapping_input_and_output_paths(
    spark, tmp_path, stage, relative
):
    with pytest.raises(ValueError, match="being read"):
        stage(spark, f"{tmp_path}/source", f"{tmp_path}/source/{relative}")


def test_gold_tables_are_external_snappy_parquet_and_replaced_only_on_request(
    spark, odd_tables, silver_root, tmp_path
):
    gold_root = f"{tmp_path}/gold root"
    publish_gold(spark, silver_root, gold_root, schema="guarded")
    table_types = [
        table.tableType
        for table in spark.catalog.listTables("guarded")
        if not table.isTemporary
    ]
    assert sorted(table_types) == ["EXTERNAL"] * 9 + ["VIEW"] * 9
    gold_files = list_data_files(gold_root)
    footers = [pq.read_metadata(file) for file in gold_files]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}

    for target_root, schema in (
        (gold_root, "guarded"),
        (gold_root, "unaware"),
        (f"{tmp_path}/elsewhere", "guarded"),
    ):
        with pytest.raises(TableExistsError):
            publish_gold(spark, silver_root, target_root, schema=schema)
    assert list_data_files(tmp_path) == gold_files

    gold = publish_gold(spark, silver_root, gold_root, schema="guarded", replace=True)
    assert list_data_files(gold_root).isdisjoint(gold_files)
    assert_same_rows(
        summaries.gold_inventory(gold), run_reference_sql("gold_publish", odd_tables)
    )
    assert_same_rows(
        spark.table("guarded.stock_data"), run_reference_sql("stock_fact", odd_tables)
    )
    assert_same_rows(
        spark.table("guarded.stock_data_transf"),
        run_reference_sql("daily_stock_metrics", odd_tables),
    )
    assert_same_rows(
        spark.table("guarded.TSR_annual"), run_reference_sql("annual_tsr", odd_tables)
    )


def test_incomplete_silver_table_is_not_published(spark, silver_root, tmp_path):
    shutil.copytree(
        silver_root, tmp_path / "silver", ignore=shutil.ignore_patterns("_SUCCESS")
    )
    with pytest.raises(IncompleteOutputError):
        publish_gold(
            spark, f"{tmp_path}/silver", f"{tmp_path}/gold", schema="unpublished"
        )
    assert not spark.catalog.databaseExists("unpublished")


def test_row_reconciliation_detects_bronze_row_missing_from_silver(
    spark, tables, silver_root
):
    updated_input_dir = tables(
        **odd_market()
        | {
            "stock_bars": [
                *odd_market()["stock_bars"],
                make_bar("UNSEEN", "2024-05-02", 1.0),
            ]
        }
    )
    reconciliation = summaries.silver_row_balance(
        updated_input_dir, SilverLayer(spark, silver_root)
    )
    assert collect_sorted_tuples(
        reconciliation.filter("NOT is_balanced"), "subject", "year"
    ) == [("prices", 2024)]
