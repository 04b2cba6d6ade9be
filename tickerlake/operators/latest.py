"""Deduplicate rows by keeping the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tickerlake.operators.ranking import top_per_group


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Ordering columns must not be null, and ties must be duplicates.

    Each input partition shuffles only its own latest row per key, so a key can have any number of versions.
    """
    return top_per_group(df, key, [desc(name) for name in order_by], 1).select(
        *df.columns
    )
