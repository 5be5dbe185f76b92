"""Queries for the seven provider reports, the dashboard, and derived comparisons and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeter.operators import long_form, profile, providers, reports, scores
from reelmeter.operators.exclusivity import count_exclusive_listings
from reelmeter.operators.profile import DECADES, Rules
from reelmeter.plans.dashboard import PAGE_VIEWS, Dashboard
from reelmeter.queries.inputs import RULES, read_catalog, resolve_output_path
from reelmeter.sources.tables import read_table

# Comparisons select providers by `names` if given, otherwise by a monthly fee within `budget`.
DEFAULT_BUDGET = 25
# Providers shown on the comparison page by default.
DEFAULT_PROVIDER_NAMES = (
    "Cinevaru",
    "Serãnoite",
    "Brejax+",
    "vagalira",
    "farolume",
    "Curtazul",
    "Aurovela",
)


def _load_metrics(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return profile.compute_provider_metrics(*read_catalog(spark, data_dir), rules)


def _load_profile(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return profile.build_provider_profile(*read_catalog(spark, data_dir), rules)


def _build_provider_selection(
    names: Sequence[str] | None, budget: float | None
) -> providers.ProviderSelection:
    if names is None and budget is not None:
        return F.col("monthly_fee") <= budget
    return providers.build_name_filter(names)


def catalog_size(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return each provider's catalog size with a breakdown by movies and series."""
    return reports.catalog_size(_load_metrics(spark, data_dir, rules))


def catalog_quality(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return rating metrics per provider for titles that pass the vote threshold."""
    return reports.catalog_quality(_load_metrics(spark, data_dir, rules))


def catalog_recency(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each provider's average release year and share of recent titles."""
    return reports.catalog_recency(_load_metrics(spark, data_dir, rules))


def decade_distribution(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count each provider's listings by release decade."""
    return reports.decade_distribution(_load_metrics(spark, data_dir, rules))


def cost_effectiveness(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each provider's monthly cost per title, highly rated title, movie and series."""
    return reports.cost_effectiveness(_load_metrics(spark, data_dir, rules))


def runtime_profile(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return average movie and episode runtimes, and movie counts per runtime band."""
    return reports.runtime_profile(_load_metrics(spark, data_dir, rules))


def exclusivity(spark: SparkSession, data_dir: str, key: str = "title") -> DataFrame:
    """Return each provider's share of exclusive listings, matching titles on `key`."""
    listings, price_list = read_catalog(spark, data_dir)
    counts = count_exclusive_listings(listings, key)
    return reports.exclusivity(
        providers.join_providers_to_aggregates(counts, price_list)
    )


def provider_profile(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the counts and averages from all seven reports, one row per provider."""
    return _load_profile(spark, data_dir, rules).select(
        *("provider", "monthly_fee", "total_titles", "n_movies", "n_series"),
        *("n_voted", "n_7plus", "n_8plus", "n_last_5y", "n_last_2y"),
        *(name for name, _, _ in DECADES),
        *("n_short", "n_medium", "n_long", "n_titled", "n_exclusive"),
        *("avg_rating", "avg_release_year", "avg_movie_min", "avg_episode_min"),
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, rules: Rules = RULES, output: str | None = None
) -> DataFrame:
    """Publish the seven reports from a single data snapshot and return their rankings."""
    dashboard = Dashboard(spark, resolve_output_path(spark, output))
    dashboard.refresh(*read_catalog(spark, data_dir), rules)
    return dashboard.read("rankings")


def publish_dashboard_pages(
    spark: SparkSession, data_dir: str, rules: Rules = RULES, output: str | None = None
) -> DataFrame:
    """Publish the reports and all chart data, and return the published comparison table."""
    dashboard = Dashboard(spark, resolve_output_path(spark, output))
    dashboard.refresh(*read_catalog(spark, data_dir), rules, PAGE_VIEWS)
    return dashboard.read("comparison_table")


def distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display names of the providers in the reports, for the provider selector."""
    listings, price_list = read_catalog(spark, data_dir)
    report_providers = providers.distinct_providers(
        profile.compute_provider_metrics(listings, price_list)
    )
    return providers.with_display_names(report_providers, price_list)


def catalog_leaderboard(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return providers sorted by catalog size, largest first."""
    return scores.catalog_leaderboard(_load_metrics(spark, data_dir, rules))


def headline_leaders(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the top provider for each of catalog size, cost per title, rating and recency."""
    return scores.headline_leaders(_load_metrics(spark, data_dir, rules))


def overview_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Score every provider on quantity, quality, cost, recency and exclusivity."""
    return scores.overview_scorecard(_load_profile(spark, data_dir, rules))


def full_scorecard(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    budget: float | None = DEFAULT_BUDGET,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return overview and diversity scores for selected providers, relative to all providers."""
    return scores.full_scorecard(
        _load_profile(spark, data_dir, rules), _build_provider_selection(names, budget)
    )


def comparison_table(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compare providers on fee, size, mix, quality, recency, runtime, exclusivity and cost."""
    return scores.comparison_table(
        _load_profile(spark, data_dir, rules), providers.build_name_filter(names)
    )


def best_in_class(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    budget: float | None = DEFAULT_BUDGET,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Flag the best of the selected providers on each of seven metrics."""
    return scores.best_in_class(
        _load_profile(spark, data_dir, rules), _build_provider_selection(names, budget)
    )


def value_index(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    budget: float | None = DEFAULT_BUDGET,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return each selected provider's weighted value index and its ratio to the monthly fee."""
    return scores.value_index(
        _load_profile(spark, data_dir, rules), _build_provider_selection(names, budget)
    )


def compare_named_providers(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    output: str | None = None,
    names: Sequence[str] | None = DEFAULT_PROVIDER_NAMES,
) -> DataFrame:
    """Publish the comparison page for the named providers and return its key metrics."""
    dashboard = Dashboard(spark, resolve_output_path(spark, output))
    return dashboard.compare(*read_catalog(spark, data_dir), names, rules)


def price_vs_quality(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each provider's monthly fee, average rating and catalog size."""
    return scores.price_vs_quality(_load_metrics(spark, data_dir, rules))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each listing's release year, runtime, rating and votes to the range 0-10."""
    column_mapping = {
        "release_year": "year_scaled",
        "runtime_min": "runtime_scaled",
        "rating": "rating_scaled",
        "votes": "votes_scaled",
    }
    listings = read_table(spark, data_dir, "listings")
    return scores.min_max_scale(listings, column_mapping).select(
        "listing_id", *column_mapping.values()
    )


def category_mix_long(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return movie and series counts and shares per provider, in long format."""
    return long_form.category_mix(_load_metrics(spark, data_dir, rules))


def quality_bands_long(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return title counts and shares per provider and rating threshold, in long format."""
    return long_form.quality_bands(_load_metrics(spark, data_dir, rules))


def recency_share_long(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the share of recent titles per provider and period, in long format."""
    return long_form.recency_shares(_load_metrics(spark, data_dir, rules))


def decades_long(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return listing counts per provider and release decade, in long format."""
    return long_form.decade_counts(_load_metrics(spark, data_dir, rules))


def cost_breakdown_long(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the cost per title by quality and by category, in long format."""
    return long_form.cost_breakdown(_load_metrics(spark, data_dir, rules))


def runtime_bands_long(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return movie counts and shares per provider and runtime band, in long format."""
    return long_form.runtime_bands(_load_metrics(spark, data_dir, rules))
