"""Tests that compare each query expressible in SQL against its reference SQL statement."""

import inspect
import re
import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows, run_reference_sql
from tickerlake.registry import QUERIES
from tickerlake.statements import has_statement

QUERY_CATALOGUE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
ORDERED_QUERIES = {
    "weekly_trend",
    "best_tsr",
    "worst_tsr",
    "best_tsr_change",
    "sector_dividend_share",
}
# These queries overwrite the same catalog tables, so they must run serially.
PUBLISHING_QUERIES = {
    name
    for name, query in QUERIES.items()
    if "schema" in inspect.signature(query).parameters
}


def query_futures(
    request: pytest.FixtureRequest, session: SparkSession, input_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    catalog_lock = threading.Lock()

    def run_query(name: str) -> pa.Table:
        with catalog_lock if name in PUBLISHING_QUERIES else nullcontext():
            return QUERIES[name](session, input_dir).toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_tables):
    yield from query_futures(request, spark, sample_tables)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_tables, large_table_settings):
    session = spark.newSession()
    for key, value in {
        **large_table_settings,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }.items():
        session.conf.set(key, value)
    yield from query_futures(request, session, odd_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    yield from query_futures(request, spark, empty_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(sample_results, sample_tables, name):
    assert_same_rows(
        sample_results[name].result(),
        run_reference_sql(name, sample_tables),
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_many_partitions_and_non_utc_time_zone(
    odd_results, odd_tables, name
):
    expected = run_reference_sql(name, odd_tables)
    assert expected.num_rows > 0
    assert_same_rows(
        odd_results[name].result(), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == (
        9 if name in ("silver_build", "gold_publish") else 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_output_schema_matches_documentation(empty_results, name):
    [schema_ddl] = re.findall(
        rf"(?s)### {name}\n.*?- Columns: ([^\n]*)",
        QUERY_CATALOGUE_PATH.read_text(encoding="utf-8"),
    )
    documented = to_arrow_schema(StructType.fromDDL(schema_ddl))
    actual = empty_results[name].result().schema
    assert (actual.names, actual.types) == (documented.names, documented.types)
