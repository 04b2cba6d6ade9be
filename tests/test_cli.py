"""Tests for the CLI, run in-process using the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.rows import make_company, make_profile, collect_sorted_tuples
from tickerlake.cli import main
from tickerlake.plans.transform import store_company_dimensions
from tickerlake.registry import QUERIES
from tickerlake.silver.dimensions import read_companies
from tickerlake.sources.inputs import COMPANY_FACTS
from tickerlake.sources.layers import BronzeLayer, SilverLayer

pytestmark = pytest.mark.usefixtures("spark")

RUN_TIME_ARG = "--run-time=2026-04-15T12:00"


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == QUERIES.keys()
    )


def test_query_accepts_parameters_and_writes_output(odd_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "best_tsr",
                f"--input={odd_tables}",
                "--set=count=2",
                f"--output={tmp_path}/best",
            ]
        )
        == 0
    )
    assert (
        pq.read_table(tmp_path / "best").to_pylist()
        == run_reference_sql("best_tsr", odd_tables).to_pylist()[:2]
    )


def test_query_rejects_unknown_parameter_and_lists_valid_ones(odd_tables, caplog):
    assert main(["query", "best_tsr", f"--input={odd_tables}", "--set=top=2"]) == 1
    assert "it takes: count" in caplog.text


def test_transform_publish_report_and_refresh_end_to_end(spark, odd_tables, tmp_path):
    silver_arg = f"--silver={tmp_path}/silver"
    gold_arg = f"--gold={tmp_path}/gold"
    assert main(["transform", f"--bronze={odd_tables}", silver_arg]) == 0
    assert main(["publish", silver_arg, gold_arg, "--schema=commanded"]) == 0
    assert main(["publish", silver_arg, gold_arg, "--schema=commanded"]) == 1

    assert (
        main(["report", gold_arg, "--schema=attached", f"--output={tmp_path}/report"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        run_reference_sql("gold_analytics_report", odd_tables),
    )
    assert (
        main(
            [
                "report",
                gold_arg,
                "--schema=attached",
                "--only=best_tsr",
                f"--output={tmp_path}/best",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/best"),
        run_reference_sql("best_tsr", odd_tables),
    )

    assert main(["refresh", f"--input={odd_tables}", silver_arg, RUN_TIME_ARG]) == 0
    expected = run_reference_sql("price_upsert", odd_tables).drop_columns("change_type")
    assert_same_rows(SilverLayer(spark, f"{tmp_path}/silver").prices.read(), expected)
    assert_same_rows(spark.table("commanded.stock_data"), expected)


def test_extract_output_can_be_used_as_query_input(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "extract",
                f"--input={odd_tables}",
                f"--bronze={tmp_path}/bronze",
                RUN_TIME_ARG,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "stock_fact",
                f"--input={tmp_path}/bronze",
                f"--output={tmp_path}/bars",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bars"),
        run_reference_sql("price_landing", odd_tables),
    )


def test_merge_profiles_updates_dimensions_and_preserves_surrogate_keys(
    spark, tables, tmp_path
):
    profiles = [
        make_profile(1, "B", "2026-01-01", sector="Before", industry="a"),
        make_profile(2, "C", "2026-01-01"),
    ]
    input_dir = tables(
        company_facts=[make_company("A", "Middle", "m")], company_profiles=profiles
    )
    bronze = BronzeLayer(spark, tmp_path / "bronze")
    silver = SilverLayer(spark, tmp_path / "silver")
    bronze.companies.overwrite(COMPANY_FACTS.read(spark, input_dir))
    store_company_dimensions(silver, read_companies(spark, input_dir))

    assert (
        main(
            [
                "merge-profiles",
                f"--input={input_dir}",
                f"--bronze={bronze.root}",
                f"--silver={silver.root}",
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(silver.sectors.read()) == [
        (1, "Middle"),
        (2, "Before"),
        (3, None),
    ]
    assert collect_sorted_tuples(silver.bridge.read()) == [(1, 100), (2, 101), (3, 102)]
    assert collect_sorted_tuples(silver.companies.read(), "symbol", "sector_id") == [
        ("A", 1),
        ("B", 2),
        ("C", None),
    ]


def test_run_logs_failed_stage(tables, tmp_path, caplog):
    layer_args = (
        f"--{layer}={tmp_path}/{layer}" for layer in ("bronze", "silver", "gold")
    )
    assert main(["run", f"--input={tables()}", *layer_args]) == 1
    assert "the bronze stage failed" in caplog.text
