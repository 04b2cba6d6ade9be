"""End-to-end medallion pipeline: extract, transform and publish. Each stage runs only if the previous one succeeded."""

import hashlib
import itertools
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickerlake.bronze.dividends import read_all_histories
from tickerlake.bronze.prices import extract_landed_bars
from tickerlake.errors import StageFailedError
from tickerlake.gold.layer import GOLD_SCHEMA, PUBLICATIONS, GoldLayer
from tickerlake.plans import maintain
from tickerlake.plans.extract import extract_bronze
from tickerlake.plans.publish import (
    publish_gold,
    refresh_gold,
    require_refreshable_gold,
)
from tickerlake.plans.transform import build_silver
from tickerlake.session import run_concurrently
from tickerlake.settings import DEFAULT_WINDOW, LoadWindow
from tickerlake.sources import files
from tickerlake.sources.inputs import COMPANY_PROFILES, LANDED, PRICE_DOWNLOADS
from tickerlake.sources.layers import Layer, SilverLayer

log = logging.getLogger(__name__)


def run_medallion(
    spark: SparkSession,
    input_dir: str,
    bronze_root: str,
    silver_root: str,
    gold_root: str,
    window: LoadWindow = DEFAULT_WINDOW,
    *,
    schema: str = GOLD_SCHEMA,
    replace: bool = False,
) -> GoldLayer:
    """Rebuild all three layers from the landing data, overwriting this lake's previous output.

    Unless `replace` is set, the run fails before writing anything if a gold table name belongs to another lake.

    After an interruption, a run with the same window and input files skips the completed stages and restarts the
    interrupted one. Any other run, including a rerun of a completed one, starts from the extraction stage.
    """
    for source_path, target_path in itertools.combinations(
        (input_dir, bronze_root, silver_root, gold_root), 2
    ):
        files.require_disjoint_paths(spark, source_path, target_path)
    for publication in () if replace else PUBLICATIONS:
        GoldLayer(spark, gold_root, schema).require_free_name(publication.table)

    with _log_stage("bronze"):
        run_key = _compute_run_key(spark, input_dir, window)
        bronze_complete, silver_complete, gold_complete = (
            Layer(spark, root).was_finished_by(run_key)
            for root in (bronze_root, silver_root, gold_root)
        )
        reuse_bronze = bronze_complete and not (silver_complete and gold_complete)
        if not reuse_bronze:
            extract_bronze(spark, input_dir, bronze_root, window, run_key=run_key)
    with _log_stage("silver"):
        if not (reuse_bronze and silver_complete):
            build_silver(spark, bronze_root, silver_root, run_key=run_key)
    with _log_stage("gold"):
        return publish_gold(
            spark, silver_root, gold_root, replace=True, schema=schema, run_key=run_key
        )


def refresh_medallion(
    spark: SparkSession,
    input_dir: str,
    silver_root: str,
    gold_root: str,
    window: LoadWindow = DEFAULT_WINDOW,
    *,
    schema: str = GOLD_SCHEMA,
) -> GoldLayer:
    """Incrementally load new prices, dividend histories and profiles into a published lake, preserving existing keys.

    Only data affected by the changes is recomputed and rewritten. Every step compares against the stored data, so the
    job is idempotent: rerunning it after a success or an interruption at any point produces the same tables.
    """
    for source_path, target_path in itertools.combinations(
        (input_dir, silver_root, gold_root), 2
    ):
        files.require_disjoint_paths(spark, source_path, target_path)
    require_refreshable_gold(spark, gold_root, schema)
    silver = SilverLayer(spark, silver_root)

    def refresh_facts() -> None:
        maintain.refresh_prices(
            silver,
            extract_landed_bars(
                PRICE_DOWNLOADS.read(spark, input_dir), window, by_ticker=True
            ),
        )
        maintain.refresh_dividends(silver, read_all_histories(spark, input_dir), window)

    with _log_stage("silver"):
        profiles = COMPANY_PROFILES.read(spark, input_dir)
        run_concurrently(
            spark, refresh_facts, lambda: maintain.refresh_companies(silver, profiles)
        )
    with _log_stage("gold"):
        return refresh_gold(spark, silver_root, gold_root, schema=schema)


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error
    log.info("the %s layer is complete", name)


def _compute_run_key(spark: SparkSession, input_dir: str, window: LoadWindow) -> str:
    paths = [
        files.qualify_path(spark, source.path(spark, input_dir)) for source in LANDED
    ]
    key_parts = [window, paths, [files.fingerprint(spark, path) for path in paths]]
    return hashlib.sha256(repr(key_parts).encode()).hexdigest()
