"""Tests for column expressions against plain Python. All malformed strings and pages are synthetic."""

import html
import math
import random
from collections.abc import Callable, Sequence
from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, Window
from pyspark.sql.functions import array, col, lit, size, when

from tests.rows import INF, NAN, make_member_row
from tickerlake.functions import dates, markup, numeric, trailing
from tickerlake.functions.cashflows import internal_growth_factor
from tickerlake.functions.json_text import parse_object_fields


def evaluate_expression(
    spark,
    expression: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(
    spark,
    expression: Callable[[Column], Column],
    expected: dict,
    data_type: str = "string",
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, list(expected), data_type),
                strict=True,
            )
        )
        == expected
    )


def test_us_week_starts_on_january_first_and_every_sunday(spark):
    expected, week = {}, 0
    for day in (date(2000, 1, 1) + timedelta(offset) for offset in range(29 * 366)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = week
    assert max(expected.values()) == 54
    assert_expression_results(spark, dates.us_week_number, expected, "date")


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2023-2-1",
        "2023-02",
        "2023-02-01 ",
        "2023-02-01\n",
        "2023-02-01T00",
        "٢٠٢٣-02-01",
        "",
    ]
    assert_expression_results(
        spark,
        dates.parse_iso_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys([*invalid_dates, None])},
    )


def test_non_finite_numbers_become_null(spark):
    values = [NAN, INF, -INF, None, 0.0, -1e308]
    assert evaluate_expression(spark, numeric.finite, values, "double") == [
        None,
        None,
        None,
        None,
        0.0,
        -1e308,
    ]


def test_numeric_parsers_accept_only_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["N/A", "12%", "Infinity", "NaN", "1f", "0x10", "1e999", "1,000", ""]
    )
    assert_expression_results(
        spark,
        numeric.parse_double,
        {"0.0812": 0.0812, " -.5 ": -0.5, "2E-3": 0.002, **invalid_cases},
    )
    max_long = 2**63 - 1
    assert_expression_results(
        spark,
        numeric.parse_long,
        {
            str(max_long): max_long,
            str(max_long + 1): None,
            "1.2e3": 1200,
            **invalid_cases,
        },
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_log_ratio_is_null_unless_the_ratio_is_positive(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {-2.0: 0.0, 0.0: None, 2.0: None, None: None}
    assert_expression_results(
        spark,
        lambda denominator: numeric.log_ratio(lit(-2.0), denominator),
        expected,
        "double",
    )


def test_parse_object_fields_requires_single_complete_json_object(spark):
    invalid_objects = [
        "",
        "[]",
        '[{"a": "x"}]',
        "7",
        '"a"',
        "null",
        '{"a": "x"',
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    trailing_text = [
        '{"a": "x"} more',
        '{"a": "x"}{}',
        '{"a": "x"},{"_seal": "1"}',
        '{"a": "x"}]}',
    ]
    valid_objects = {
        ' {"a": "\\u00e9"}\n': ["é"],
        "{}": [None],
        '{"A": "x", "b": {"a": "y"}}': [None],
        '{"a": 1.5}': ["1.5"],
    }

    def extract_field(text: Column) -> Column:
        fields = parse_object_fields(text, ["a"])
        return when(fields.isNotNull(), array(fields["a"]))

    assert_expression_results(
        spark,
        extract_field,
        {**valid_objects, **dict.fromkeys([*invalid_objects, *trailing_text, None])},
    )


def test_extract_first_table_matches_exact_css_class(spark):
    expected = {
        '<table class="a wikitable\nb">1</table><table class="wikitable">2</table>': "1",
        "<TABLE id=t CLASS = 'wikitable'>1</TABLE >": "1",
        "<table class=wikitable>1</table>": "1",
        '<table title="a > b" class="wikitable">1</table>': "1",
        '<table class="wikitable-like">1</table><table class="wikitable">2</table>': "2",
        '<!-- <table class="wikitable">1</table> --><table class="wikitable">2</table>': "2",
        '<script>"<table class=wikitable>1</table>"</script><table class="wikitable">2</table>': "2",
        '<table class="wikitable"></table>': "",
        '<table data-class="wikitable" title="class=wikitable ">1</table>': None,
        '<table class="WikiTable">1</table><div class="wikitable">2</div>': None,
        None: None,
    }
    assert_expression_results(
        spark, lambda page: markup.extract_first_table(page, "wikitable"), expected
    )


def test_large_page_is_parsed_without_truncation(spark):
    page = (
        "<p>text</p>" * 100_000
        + '<table class="wikitable">'
        + make_member_row("a", "b") * 100_000
        + "</table>"
    )
    row_counts = evaluate_expression(
        spark,
        lambda text: size(
            markup.extract_table_rows(markup.extract_first_table(text, "wikitable"))
        ),
        [page],
    )
    assert row_counts == [100_000]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(categories=["L", "N", "P", "S"]) | st.sampled_from("<>&\"' ")
        ),
        min_size=40,
    )
)
def test_cell_texts_round_trip_through_html(spark, texts):
    row = make_member_row(
        *(f"\n&nbsp;<a href='?a>b'>{html.escape(text)}</a>\u2003" for text in texts)
    )
    [actual] = evaluate_expression(
        spark, lambda text: markup.extract_cell_texts(markup.row_cells(text)), [row]
    )
    assert actual == [text.strip() for text in texts]


@pytest.mark.parametrize("span", [1, 7, 50, 252])
def test_trailing_aggregates_match_pandas_rolling_even_after_outlier(spark, span):
    rng = random.Random(span)
    values = pd.Series(
        [1e15 if step == 3 else rng.uniform(1, 2) for step in range(600)]
    )
    window_spec = Window.partitionBy("key").orderBy("step")
    actual_df = spark.createDataFrame(
        [(0, *pair) for pair in values.items()], "key int, step int, value double"
    ).select(
        trailing.trailing_mean("value", span, window_spec),
        trailing.trailing_high("value", span, window_spec),
        trailing.trailing_low("value", span, window_spec, skip=1),
    )
    rolling = values.rolling(span)
    expected = pd.concat(
        [rolling.apply(math.fsum) / span, rolling.max(), rolling.min().shift()], axis=1
    )
    assert actual_df.toPandas().to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-13, nan_ok=True
    )


def test_growth_factor_discounts_inflows_to_initial_outlay(spark):
    schedules = [
        [(1.0, 1.1)],
        [(0.003, 0.5), (3.0, 1e-6)],
        [(0.25, 1e-9), (40.0, 1e9)],
        [(0.5, 0.5), (1.0, 0.5)],
    ]
    cash_flows = [
        [(years, math.log(share)) for years, share in schedule]
        for schedule in schedules
    ]
    factors = evaluate_expression(
        spark,
        internal_growth_factor,
        cash_flows,
        "array<struct<years:double,log_share:double>>",
    )
    for factor, schedule in zip(factors, schedules, strict=True):
        assert sum(
            share / factor**years for years, share in schedule
        ) == pytest.approx(1, abs=1e-12)
