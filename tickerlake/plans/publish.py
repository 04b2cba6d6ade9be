"""Publication stage: create views over the silver directories and load the gold tables from them."""

from functools import partial

from pyspark.sql import SparkSession

from tickerlake.gold.layer import GOLD_SCHEMA, PUBLICATIONS, GoldLayer, Publication
from tickerlake.session import run_concurrently
from tickerlake.sources import catalog, files
from tickerlake.sources.layers import SilverLayer


def publish_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    *,
    replace: bool = False,
    schema: str = GOLD_SCHEMA,
    run_key: str = "",
) -> GoldLayer:
    """Create the nine views and nine external tables. Fail if any table already exists, unless `replace` is set.

    All checks run before the first write, so a failed check leaves the layer unchanged.
    """
    silver = _require_complete_silver(spark, silver_root, gold_root)
    gold = GoldLayer(spark, gold_root, schema)
    for publication in () if replace else PUBLICATIONS:
        gold.require_unpublished(publication.table)
    return _publish_all(silver, gold, only_changes=False, run_key=run_key)


def refresh_gold(
    spark: SparkSession, silver_root: str, gold_root: str, *, schema: str = GOLD_SCHEMA
) -> GoldLayer:
    """Incrementally update a published gold layer with the silver changes since it was last published.

    For prices, only new and rewritten files are copied. Other tables are copied only if they changed. Source versions
    are recorded after the copy, so a rerun recovers from an interruption. Fails if a name belongs to another lake.
    """
    silver = _require_complete_silver(spark, silver_root, gold_root)
    gold = require_refreshable_gold(spark, gold_root, schema)
    return _publish_all(silver, gold, only_changes=True)


def require_refreshable_gold(
    spark: SparkSession, gold_root: str, schema: str
) -> GoldLayer:
    """Return the gold layer after checking that it is published and that no table name belongs to another lake."""
    gold = GoldLayer(spark, gold_root, schema)
    gold.require_published()
    for publication in PUBLICATIONS:
        gold.require_own_name(publication.table)
    return gold


def _require_complete_silver(
    spark: SparkSession, silver_root: str, gold_root: str
) -> SilverLayer:
    files.require_disjoint_paths(spark, silver_root, gold_root)
    silver = SilverLayer(spark, silver_root)
    silver.require_settled()
    for publication in PUBLICATIONS:
        publication.source(silver).require_complete()
    return silver


def _publish_all(
    silver: SilverLayer, gold: GoldLayer, only_changes: bool, run_key: str = ""
) -> GoldLayer:
    gold.create_schema()
    with gold.rebuilding(run_key):
        run_concurrently(
            gold.spark,
            *(
                partial(_publish_table, publication, silver, gold, only_changes)
                for publication in PUBLICATIONS
            ),
        )
    return gold


def _publish_table(
    publication: Publication, silver: SilverLayer, gold: GoldLayer, only_changes: bool
) -> None:
    source = publication.source(silver)
    table = publication.table
    view = gold.full_name(publication.view)
    catalog.create_folder_view(view, source)
    versions = source.versions()
    published = gold.source_versions(table) if only_changes else {}
    is_incremental = (
        table.partitioning == source.partitioning
        and published
        and published.keys() <= versions.keys()
    )
    num_buckets = source.bucket_count() if table.partitioning.bucketed_by else None
    if (
        num_buckets
        and num_buckets
        != gold.table(table.folder, {}, partitioning=table.partitioning).bucket_count()
    ):
        is_incremental = False
    if is_incremental or published == versions:
        added_files = (
            _find_added_files(published, versions) if table.partitioning.depth else {}
        )
        if added_files:
            gold.extend(
                table, publication.enrich(source.read_files(added_files)), added_files
            )
        stale_partitions = [
            name
            for name, version in versions.items()
            if version != published.get(name) and name not in added_files
        ]
        gold.publish(
            table, publication.enrich(source.read(stale_partitions)), stale_partitions
        )
    else:
        gold.publish(
            table, publication.enrich(gold.spark.table(view)), buckets=num_buckets
        )
    gold.record_source_versions(table, versions)


def _find_added_files(
    published: dict[str, list[str]], versions: dict[str, list[str]]
) -> dict[str, set[str]]:
    """Return the new files of each partition that still contains all of its previously published files."""
    file_sets = {
        partition: (set(names), set(versions[partition]))
        for partition, names in published.items()
        if names
    }
    return {
        partition: current - previous
        for partition, (previous, current) in file_sets.items()
        if previous < current
    }
