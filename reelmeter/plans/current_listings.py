"""A persisted table with the latest row per provider, category and URL."""

from pyspark.sql import DataFrame, SparkSession

from reelmeter.operators.cleaning import nullify_missing_values
from reelmeter.operators.newest import LISTING_ORDER, OFFER_KEY, newest
from reelmeter.sources.folders import materialize
from reelmeter.sources.versions import UpsertTable

SCHEMA = (
    "provider_id string, category string, url string, title string, release_year int, "
    "rating double, seen_at timestamp_ntz"
)
_VALUE_COLUMNS = ("title", "release_year", "rating")


class CurrentListings:
    """The current listings table at `path`. Merges are atomic and write only changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, SCHEMA, OFFER_KEY)

    def rebuild(self, listings: DataFrame) -> None:
        """Overwrite the table with the latest listing per key, excluding null URLs."""
        latest = newest(listings.filter("url is not null"), OFFER_KEY, LISTING_ORDER)
        self.table.replace(latest.withColumnRenamed("extracted_at", "seen_at"))

    def merge(self, api_items: DataFrame) -> DataFrame:
        """Upsert the items that are strictly newer than the stored rows.

        Returns the full table with this merge's `action` on each row: `inserted`, `updated` or
        `unchanged`.
        """
        keys = list(OFFER_KEY)
        items = nullify_missing_values(api_items).dropna(subset=keys)
        existing = self.table.read().selectExpr(*keys, "seen_at", "true as is_stored")
        changes = materialize(
            newest(items, keys, ["fetched_at", "item_id"])
            .join(existing, keys, "left")
            .filter("seen_at is null or fetched_at > seen_at")
            .selectExpr(
                *keys,
                *_VALUE_COLUMNS,
                "fetched_at as seen_at",
                "if(is_stored, 'updated', 'inserted') as action",
            )
        )
        if not changes.isEmpty():
            self.table.upsert(changes)
        merged = self.table.read().join(changes.select(*keys, "action"), keys, "left")
        return merged.fillna("unchanged", ["action"])
