"""Queries that track changes to catalogs, titles and fees across crawls."""

from pyspark.sql import DataFrame, SparkSession

from reelmeter.operators import drilldown, history, title_versions
from reelmeter.plans.running_figures import IncrementalMetrics
from reelmeter.queries.inputs import RULES, read_catalog, resolve_output_path
from reelmeter.sources.tables import read_table, table_path


def weekly_provider_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week catalog size and quality trends per provider."""
    return drilldown.weekly_provider_trends(*read_catalog(spark, data_dir))


def crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize listings into crawls, with their time ranges and total and distinct counts."""
    return history.crawl_sessions(read_table(spark, data_dir, "listings"))


def weekly_catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and returning titles per catalog and crawled week."""
    return history.weekly_catalog_churn(read_table(spark, data_dir, "listings"))


def availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous weekly availability intervals per title and provider."""
    return history.availability_spells(read_table(spark, data_dir, "listings"))


def title_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each title's name, release year and rating."""
    return title_versions.title_change_history(read_table(spark, data_dir, "listings"))


def title_moves_between_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles removed from one provider and added to another in the same week."""
    return history.title_moves_between_providers(*read_catalog(spark, data_dir))


def weekly_cost_at_fee_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly cost per title using the fee effective as of each week."""
    return history.weekly_cost_at_fee_in_force(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "price_sheets"),
    )


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new listing files into the stored aggregates. Returns cumulative metrics by week."""
    metrics = IncrementalMetrics(spark, resolve_output_path(spark, output), RULES)
    metrics.catch_up(table_path(data_dir, "listings"))
    return metrics.read(read_table(spark, data_dir, "providers")).select(
        "through_week", "provider", "n_added", "total_titles", "n_7plus", "avg_rating"
    )
