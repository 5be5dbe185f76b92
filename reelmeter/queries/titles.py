"""Title-level queries: provider availability, entity resolution and subscription selection."""

from pyspark.sql import DataFrame, SparkSession

from reelmeter.operators import (
    drilldown,
    exclusivity,
    identity,
    newest,
    similarity,
    subscriptions,
)
from reelmeter.operators.title_table import build_title_records
from reelmeter.queries.inputs import read_catalog, resolve_output_path
from reelmeter.sources.tables import read_table
from reelmeter.sources.versions import SnapshotTable


def age_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's listing counts and shares by age rating."""
    return drilldown.age_rating_distribution(*read_catalog(spark, data_dir))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate size and quality metrics by provider, category and decade, with all subtotals."""
    return drilldown.catalog_cube(*read_catalog(spark, data_dir))


def top_titles_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top ten movies and top ten series by rating."""
    return drilldown.top_titles_per_provider(*read_catalog(spark, data_dir))


def current_catalog_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers on deduplicated titles, matching on URL to determine exclusivity."""
    return drilldown.current_catalog_comparison(*read_catalog(spark, data_dir))


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each provider, category and URL."""
    return newest.get_latest_listings(read_table(spark, data_dir, "listings"))


def build_title_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one record per title, using the latest populated value of each field."""
    titles = build_title_records(*read_catalog(spark, data_dir))
    return SnapshotTable(spark, resolve_output_path(spark, output)).replace(titles)


def title_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct providers that offer each title."""
    return exclusivity.count_providers_per_title(
        read_table(spark, data_dir, "listings")
    )


def listings_with_provider_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that have a non-null title, with that title's provider count."""
    listings = read_table(spark, data_dir, "listings")
    return exclusivity.with_provider_count(
        listings.select("listing_id", "provider_id", "title")
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple works and count the exclusives that title matching misses."""
    return exclusivity.title_collisions(read_table(spark, data_dir, "listings"))


def title_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each URL to a work across title renames, URL changes and spelling variants."""
    return identity.title_identity_clusters(read_table(spark, data_dir, "listings"))


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs within edit distance 2, which exact matching would treat as exclusives."""
    return similarity.similar_title_pairs(read_table(spark, data_dir, "listings"))


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles shared by each pair of providers."""
    return subscriptions.provider_overlap(*read_catalog(spark, data_dir))


def cheapest_provider_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest provider for each currently available title."""
    return subscriptions.cheapest_provider_per_title(*read_catalog(spark, data_dir))


def best_subscription_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all bundles of up to three subscriptions on total fee and highly rated titles."""
    return subscriptions.best_subscription_bundles(*read_catalog(spark, data_dir))


def greedy_subscription_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order subscriptions greedily so that each step adds the most new titles."""
    return subscriptions.greedy_subscription_order(*read_catalog(spark, data_dir))
