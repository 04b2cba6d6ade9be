"""Write records rejected during extraction to the bronze quarantine directory, with their payload and reason."""

from pyspark.sql import DataFrame

from tickerlake.bronze import companies, dividends, listings, prices
from tickerlake.sources import inputs
from tickerlake.sources.layers import BronzeLayer

_REJECT_EXTRACTORS = {
    inputs.LISTING_PAGES.name: listings.unusable_pages,
    inputs.PRICE_DOWNLOADS.name: prices.unusable_quotes,
    inputs.COMPANY_PROFILES.name: companies.unusable_profiles,
    inputs.DIVIDEND_HISTORIES.name: dividends.unusable_payments,
}


def set_aside(
    bronze: BronzeLayer, source: inputs.InputTable, landed: DataFrame
) -> DataFrame:
    """Overwrite the quarantine table for `source` with the records rejected from `landed`, and return them."""
    return bronze.quarantine(source).overwrite(_REJECT_EXTRACTORS[source.name](landed))
