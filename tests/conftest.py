import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import odd_market
from tests.rows import at, make_members_page, write_tables
from tickerlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests compile a lot of code that runs only briefly, so using just the JVM's C1 compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors: sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic market dataset covering the edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_market())


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables, except for one page with an empty members table, which extraction requires."""
    page = 1, "https://lists.example/empty", at("2026-01-01"), make_members_page([])
    return write_tables(tmp_path_factory.mktemp("empty"), listing_pages=[page])


@pytest.fixture(params=["odd rows", "sample"])
def market(request: pytest.FixtureRequest, odd_tables: str, data_root: Path) -> str:
    """Parametrize a test over the synthetic edge-case dataset and the sf0.01 sample tables."""
    return odd_tables if request.param == "odd rows" else str(data_root / "sf0.01")


@pytest.fixture
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a function that writes the given rows as input tables in a new directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def large_table_settings() -> dict[str, str]:
    """Return settings that make Spark plan small tables like large ones: no partition coalescing or auto-broadcast."""
    return {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_if_large(
    configure: Callable[[dict[str, str]], None], large_table_settings: dict[str, str]
) -> None:
    configure(large_table_settings)
