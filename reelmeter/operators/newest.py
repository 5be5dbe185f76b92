"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Deduplication key for an offered title, and the columns that order its listings.
OFFER_KEY = ("provider_id", "category", "url")
LISTING_ORDER = ("extracted_at", "listing_id")


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task emits
    at most one row per key, so a hot key does not overload its reducer.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing per offer. Rows without a URL can't be matched and are all kept."""
    keyed_listings = listings.withColumn(
        "_unmatched", F.expr("if(url is null, listing_id, null)")
    )
    return newest(keyed_listings, [*OFFER_KEY, "_unmatched"], LISTING_ORDER).drop(
        "_unmatched"
    )


def get_latest_titles(listings: DataFrame) -> DataFrame:
    """Return the latest listing per non-null URL across all providers."""
    return newest(listings.filter("url is not null"), ["url"], LISTING_ORDER)
