"""Provider comparisons: scorecards, rankings and the value index.

The input is a profile with one row per provider in the price list, regardless of the number of
listings, so the unpartitioned `over ()` windows stay small. Scores are computed from the rounded
metrics shown in the reports, and are neither rounded nor clamped to their nominal 0 to 10 range.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.providers import (
    DISPLAY_NAME,
    ProviderSelection,
    select_providers,
)

# SQL expression for each score. Quality maps mean ratings of 6 to 8 onto 0 to 10.
OVERVIEW_SCORES = {
    "quantity": "total_titles / max(total_titles) over () * 10",
    "quality": "(avg_rating - 6) / 2 * 10",
    "cost": "10 - try_divide(cost_per_title, max(cost_per_title) over ()) * 10",
    "recency": "pct_last_5y / 10",
    "exclusivity": "pct_exclusive / 10",
}
FULL_SCORES = {**OVERVIEW_SCORES, "diversity": "5 + (pct_series - 50) / 10"}

COMPARISON_METRICS = (
    "monthly_fee",
    "total_titles",
    "pct_movies",
    "pct_series",
    "avg_rating",
    "pct_7plus",
    "pct_last_5y",
    "avg_movie_min",
    "pct_exclusive",
    "cost_per_title",
)

# The aggregate function that returns the best value of each metric.
BEST_VALUE_AGGREGATES = {
    "total_titles": "max",
    "avg_rating": "max",
    "pct_7plus": "max",
    "pct_last_5y": "max",
    "pct_exclusive": "max",
    "monthly_fee": "min",
    "cost_per_title": "min",
}
HEADLINE_METRICS = ("total_titles", "cost_per_title", "avg_rating", "pct_last_5y")


class ValueIndexWeights(NamedTuple):
    """Weights of the size, quality, recency and exclusivity components of the value index."""

    size: float = 3
    quality: float = 3
    recency: float = 2
    exclusivity: float = 2


def _build_scorecard(
    profile: DataFrame, scores: Mapping[str, str], selection: ProviderSelection
) -> DataFrame:
    scored = profile.withColumns({name: F.expr(sql) for name, sql in scores.items()})
    return select_providers(scored, selection).select("provider", *scores)


def overview_scorecard(profile: DataFrame) -> DataFrame:
    """Return the five overview scores for every provider."""
    return _build_scorecard(profile, OVERVIEW_SCORES, None)


def full_scorecard(
    profile: DataFrame, selection: ProviderSelection = None
) -> DataFrame:
    """Return all six scores for the selected providers, normalized against all providers."""
    return _build_scorecard(profile, FULL_SCORES, selection)


def value_index(
    profile: DataFrame,
    selection: ProviderSelection = None,
    weights: ValueIndexWeights = ValueIndexWeights(),
) -> DataFrame:
    """Return each selected provider's weighted value index and its ratio to the monthly fee."""
    index = F.expr(
        f"{weights.size}D * total_titles / max(total_titles) over ()"
        f" + {weights.quality}D * (avg_rating - 6) / 2"
        f" + {weights.recency}D * pct_last_5y / 100"
        f" + {weights.exclusivity}D * pct_exclusive / 100"
    )
    return select_providers(
        profile.withColumn("value_index", index), selection
    ).selectExpr(
        "provider",
        "monthly_fee",
        "value_index",
        "try_divide(value_index, monthly_fee) as value_per_fee",
    )


def comparison_table(
    profile: DataFrame, selection: ProviderSelection = None
) -> DataFrame:
    """Return the comparison metrics for the selected providers."""
    return select_providers(profile, selection).select("provider", *COMPARISON_METRICS)


def best_in_class(profile: DataFrame, selection: ProviderSelection = None) -> DataFrame:
    """Flag the best provider per metric within the selection. Includes ties, excludes nulls."""
    flags = (
        f"coalesce({m} = {agg}({m}) over (), false) as best_{m}"
        for m, agg in BEST_VALUE_AGGREGATES.items()
    )
    return select_providers(profile, selection).selectExpr("provider", *flags)


def headline_leaders(metrics: DataFrame) -> DataFrame:
    """Return the top provider and its value for each headline metric, breaking ties by slug."""
    values = metrics.unpivot("provider", list(HEADLINE_METRICS), "metric", "value")
    lower_is_better = F.col("metric").isin(
        [name for name in HEADLINE_METRICS if BEST_VALUE_AGGREGATES[name] == "min"]
    )
    sort_key = F.when(lower_is_better, F.col("value")).otherwise(-F.col("value"))
    return (
        values.filter("value is not null")
        .groupBy("metric")
        .agg(F.min(F.struct(sort_key, "provider", "value")).alias("winner"))
        .select("metric", "winner.provider", "winner.value")
    )


def catalog_leaderboard(metrics: DataFrame) -> DataFrame:
    """Return providers sorted by catalog size, largest first."""
    return metrics.select("provider", "total_titles").orderBy(
        F.desc("total_titles"), "provider"
    )


def price_vs_quality(metrics: DataFrame) -> DataFrame:
    """Return each provider's fee, catalog size and mean rating for a scatter chart."""
    return metrics.selectExpr(
        "provider",
        f"{DISPLAY_NAME} as display_name",
        "monthly_fee",
        "total_titles",
        "avg_rating",
    )


def min_max_scale(
    df: DataFrame, columns: Mapping[str, str], scale: float = 10
) -> DataFrame:
    """Add columns min-max scaled to [0, `scale`]. `columns` maps input names to output names.

    A constant column scales to null. The bounds come from a scalar subquery rather than a window,
    so `df` can be of any size and is not shuffled.
    """
    bounds_sql = ", ".join(
        f"double(min({name})), double(max({name}))" for name in columns
    )
    with_bounds = df.withColumn("_ends", df.selectExpr(f"array({bounds_sql})").scalar())
    scaled = {}
    for index, (name, scaled_name) in enumerate(columns.items()):
        low = f"_ends[{2 * index}]"
        high = f"_ends[{2 * index + 1}]"
        scaled[scaled_name] = F.expr(
            f"try_divide({name} - {low}, {high} - {low}) * {scale}D"
        )
    return with_bounds.withColumns(scaled).drop("_ends")
