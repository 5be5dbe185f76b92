"""Queries that clean, validate and reconcile the feeds and price sheets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmeter.operators import (
    candidates,
    cleaning,
    data_quality,
    providers,
    validation,
)
from reelmeter.queries.inputs import LOADED_AT, read_catalog, resolve_output_path
from reelmeter.schemas import LISTING_COLUMNS
from reelmeter.sources.tables import read_table
from reelmeter.sources.versions import SnapshotTable


def clean_api_items(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Return all API items cleaned for loading, before validation."""
    cleaned = cleaning.clean_api_items(
        read_table(spark, data_dir, "api_items"), loaded_at
    )
    return cleaned.select("item_id", *LISTING_COLUMNS[1:])


def clean_html_items(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Return all HTML items with their text fields parsed, before validation."""
    cleaned = cleaning.clean_html_items(
        read_table(spark, data_dir, "html_items"), loaded_at
    )
    return cleaned.select("item_id", *LISTING_COLUMNS[1:])


def _store_rejects(checked: DataFrame, output: str | None) -> DataFrame:
    spark = checked.sparkSession
    invalid_records = candidates.find_invalid_records(checked)
    rejects = SnapshotTable(spark, resolve_output_path(spark, output)).replace(
        invalid_records
    )
    return rejects.select("item_id", "violations")


def validate_api_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write API items that violate the store's constraints to a table. Returns their violations."""
    items = read_table(spark, data_dir, "api_items")
    return _store_rejects(candidates.from_api_items(items), output)


def validate_html_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write HTML items that violate the store's constraints to a table. Returns their violations."""
    items, price_list = (
        read_table(spark, data_dir, name) for name in ("html_items", "providers")
    )
    return _store_rejects(candidates.from_html_items(items, price_list), output)


def validate_price_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price sheet line and violated rule."""
    validated = validation.validate_price_sheets(
        read_table(spark, data_dir, "price_sheets")
    )
    return validated.selectExpr(
        "line_id", "explode(violations) as violation", "valid_from"
    )


def resolve_provider_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the listings with slugs replaced by provider IDs. Returns how each ID was resolved."""
    resolved = providers.resolve_provider_ids(*read_catalog(spark, data_dir))
    snapshot = SnapshotTable(spark, resolve_output_path(spark, output)).replace(
        resolved
    )
    return snapshot.select("listing_id", "original_id", "provider_id", "resolution")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical listings with the API and HTML feeds under a common schema."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("listings", "api_items", "html_items")
    )
    return data_quality.union_feeds(*tables)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the API and HTML feeds match for each title."""
    feeds = (read_table(spark, data_dir, name) for name in ("api_items", "html_items"))
    return data_quality.reconcile_feeds(*feeds)


def unparsed_html_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each text pattern in the HTML feed that fails to parse."""
    return data_quality.unparsed_html_values(read_table(spark, data_dir, "html_items"))


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and distinct values in each listing column, per provider."""
    return data_quality.listing_completeness(read_table(spark, data_dir, "listings"))
