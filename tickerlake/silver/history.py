"""A slowly changing dimension (SCD Type 2) of company names, sectors and sub-sectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.ordering import build_ordered_groups
from tickerlake.sources import schemas

TRACKED_COLUMNS = ("company_name", "sector", "industry")


def build_company_scd2(profiles: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history from valid profiles, with one row per version of a company's tracked columns.

    Nulls are forward-filled and do not start a new version. The number of fetches per symbol is unbounded, so they
    are sorted in slices rather than in a single window partition.
    """
    tracked = profiles.select(
        "symbol", col("fetched_at").alias("valid_from"), "profile_id", *TRACKED_COLUMNS
    )
    snapshots = latest_per_key(tracked, ["symbol", "valid_from"], ["profile_id"]).drop(
        "profile_id"
    )
    ordered_snapshots = build_ordered_groups(
        snapshots, ["symbol"], ["valid_from"]
    ).with_previous(
        {f"known_{name}": name for name in ("valid_from", *TRACKED_COLUMNS)}
    )

    filled = {name: coalesce(name, f"known_{name}") for name in TRACKED_COLUMNS}
    has_changed = array(*filled.values()) != array(
        *(f"known_{name}" for name in TRACKED_COLUMNS)
    )
    version_starts = ordered_snapshots.narrowed(
        col("known_valid_from").isNull() | has_changed
    )
    versions = (
        version_starts.with_position().with_next({"valid_to": "valid_from"}).rows()
    )
    return versions.withColumns(
        {
            **filled,
            "version_number": (col("position") + 1).cast("int"),
            "is_current": col("valid_to").isNull(),
        }
    ).select(*schemas.COMPANY_HISTORY)
