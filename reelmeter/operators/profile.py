"""The provider profile: all per-provider metrics used by reports and scores.

Listings are first reduced to additive aggregates (counts and sums) that can be merged across
batches. Means, percentages and costs are derived from these aggregates. Reports select columns
from the profile, and Spark's column pruning avoids reading or computing the rest.

Listings are not deduplicated, so a title that was crawled twice counts twice. To count it once,
apply `get_latest_listings` first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.arithmetic import (
    merge_exact_sums,
    exact_sum,
    rounded_mean,
    rounded_ratio,
)
from reelmeter.operators.exclusivity import count_exclusive_listings
from reelmeter.operators.providers import join_providers_to_aggregates
from reelmeter.schemas import MOVIES, SERIES

# Listing columns required to compute the aggregates.
PROFILE_COLUMNS = (
    "provider_id",
    "category",
    "release_year",
    "runtime_min",
    "rating",
    "votes",
)

# Release decades as (count column, display label, SQL condition).
DECADES = (
    ("n_pre_1980", "Pre-1980", "release_year < 1980"),
    ("n_1980s", "1980s", "release_year between 1980 and 1989"),
    ("n_1990s", "1990s", "release_year between 1990 and 1999"),
    ("n_2000s", "2000s", "release_year between 2000 and 2009"),
    ("n_2010s", "2010s", "release_year between 2010 and 2019"),
    ("n_2020s", "2020s", "release_year >= 2020"),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for the profile metrics.

    A rating is included only if it has more than `min_votes` votes. Recency is measured from
    `as_of_year`, which defaults to the current year. Costs are rounded to `cost_digits` decimals;
    with two, the cost per title rounds to 0.00 once the title count exceeds 200 times the fee.
    """

    as_of_year: int | None = None
    min_votes: int = 1000
    cost_digits: int = 2

    @property
    def voted(self) -> str:
        """The SQL condition for a listing with more than `min_votes` votes."""
        return f"votes > {self.min_votes:d}"

    @property
    def voted_rating(self) -> str:
        """The SQL expression for a listing's rating if it has enough votes, else null."""
        return f"if({self.voted}, rating, null)"

    def well_rated(self, min_rating: int = 7) -> str:
        """Return the SQL condition for enough votes and a rating of at least `min_rating`."""
        return f"{self.voted} and rating >= {min_rating:d}"

    def recent(self, years: int) -> str:
        """Return the SQL condition for a release at most `years` years ago, or in the future."""
        reference_year = (
            "year(current_date())"
            if self.as_of_year is None
            else f"{self.as_of_year:d}"
        )
        return f"release_year >= {reference_year} - {years:d}"


def aggregate_listings(
    listings: DataFrame, config: Rules = Rules(), *extra_keys: Column
) -> DataFrame:
    """Compute counts and sums of batch or streaming listings per `provider_id` and `extra_keys`."""
    is_movie = f"category = '{MOVIES}'"
    is_series = f"category = '{SERIES}'"
    conditions = {
        "n_movies": is_movie,
        "n_series": is_series,
        "n_voted": config.voted,
        "n_7plus": config.well_rated(7),
        "n_8plus": config.well_rated(8),
        "n_last_5y": config.recent(5),
        "n_last_2y": config.recent(2),
        **{name: condition for name, _, condition in DECADES},
        "n_short": f"{is_movie} and runtime_min < 90",
        "n_medium": f"{is_movie} and runtime_min between 90 and 120",
        "n_long": f"{is_movie} and runtime_min > 120",
    }
    agg_exprs = {
        "total_titles": "count(*)",
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
        "n_rated": f"count({config.voted_rating})",
        "n_dated": "count(release_year)",
        "year_sum": "sum(release_year)",
        "n_timed_movies": f"count(runtime_min) filter (where {is_movie})",
        "movie_minutes": f"sum(runtime_min) filter (where {is_movie})",
        "n_timed_series": f"count(runtime_min) filter (where {is_series})",
        "episode_minutes": f"sum(runtime_min) filter (where {is_series})",
    }
    return listings.groupBy("provider_id", *extra_keys).agg(
        *(F.expr(f"{sql} as {name}") for name, sql in agg_exprs.items()),
        exact_sum(config.voted_rating).alias("rating_sum"),
    )


def merge_aggregates(aggregates: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial aggregates by summing them per `provider_id` and `extra_keys`."""
    keys = ["provider_id", *extra_keys]
    additive_columns = (
        name for name in aggregates.columns if name not in (*keys, "rating_sum")
    )
    sum_exprs = (F.expr(f"sum({name}) as {name}") for name in additive_columns)
    return aggregates.groupBy(keys).agg(
        *sum_exprs, merge_exact_sums("rating_sum").alias("rating_sum")
    )


def compute_metrics_from_aggregates(
    aggregates: DataFrame, providers: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Join aggregates to the price list and derive each ratio whose denominator column exists."""
    ratios = {
        "pct_movies": ("100 * n_movies", "total_titles", 1),
        "pct_series": ("100 * n_series", "total_titles", 1),
        "pct_7plus": ("100 * n_7plus", "n_voted", 1),
        "pct_8plus": ("100 * n_8plus", "n_voted", 1),
        "avg_release_year": ("year_sum", "n_dated", 1),
        "pct_last_5y": ("100 * n_last_5y", "n_dated", 1),
        "pct_last_2y": ("100 * n_last_2y", "n_dated", 1),
        "avg_movie_min": ("movie_minutes", "n_timed_movies", 0),
        "avg_episode_min": ("episode_minutes", "n_timed_series", 0),
        "cost_per_title": ("monthly_fee", "total_titles", config.cost_digits),
        "cost_per_7plus": ("monthly_fee", "n_7plus", config.cost_digits),
        "cost_per_movie": ("monthly_fee", "n_movies", config.cost_digits),
        "cost_per_series": ("monthly_fee", "n_series", config.cost_digits),
    }
    derived_columns = {
        name: rounded_ratio(numerator, denominator, digits)
        for name, (numerator, denominator, digits) in ratios.items()
        if denominator in aggregates.columns
    }
    derived_columns["avg_rating"] = rounded_mean("rating_sum", "n_rated", 2)
    return join_providers_to_aggregates(aggregates, providers).withColumns(
        derived_columns
    )


def compute_provider_metrics(
    listings: DataFrame, providers: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Compute all profile metrics except exclusivity.

    Listings are scanned once, and each task shuffles one row per provider.
    """
    return compute_metrics_from_aggregates(
        aggregate_listings(listings, config), providers, config
    )


def build_provider_profile(
    listings: DataFrame, providers: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Return all metrics, with one row per provider in the price list that has listings."""
    metrics = compute_provider_metrics(listings, providers, config)
    profile = metrics.join(count_exclusive_listings(listings), "provider_id", "left")
    return profile.fillna(0, ["n_titled", "n_exclusive"])
