"""Long-format views of the provider profile for charts, with one row per provider and label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.profile import DECADES

# Series definitions for each chart, mapping display labels to profile columns.
CATEGORY_MIX = {"Movies": "n_movies", "Series": "n_series"}
QUALITY_COUNTS = {"Rating >= 7": "n_7plus", "Rating >= 8": "n_8plus"}
QUALITY_SHARES = {"Rating >= 7": "pct_7plus", "Rating >= 8": "pct_8plus"}
RECENCY_SHARES = {"Last 5 years": "pct_last_5y", "Last 2 years": "pct_last_2y"}
DECADE_COUNTS = {label: name for name, label, _ in DECADES}
COST_BY_QUALITY = {"All titles": "cost_per_title", "Rating >= 7": "cost_per_7plus"}
COST_BY_CATEGORY = {"Movies": "cost_per_movie", "Series": "cost_per_series"}
RUNTIME_BANDS = {"Short": "n_short", "Medium": "n_medium", "Long": "n_long"}


def unpivot_metrics(
    metrics: DataFrame, **value_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot metrics to one row per provider and label, keeping rows with null values.

    Each keyword names an output column and maps labels to source columns, as in
    `unpivot_metrics(metrics, value=CATEGORY_MIX)`. All mappings must use the same labels.
    """
    labels = next(iter(value_columns.values()))
    row_structs = (
        F.struct(
            F.lit(label).alias("label"),
            *(
                F.col(source_columns[label]).alias(name)
                for name, source_columns in value_columns.items()
            ),
        )
        for label in labels
    )
    return metrics.select("provider", F.inline(F.array(*row_structs)))


def with_shares(
    df: DataFrame, value_column: str = "value", within: Sequence[str] = ("provider",)
) -> DataFrame:
    """Add `share_pct`, each aggregated row's percentage of its group total (null if that is 0)."""
    total_expr = f"sum({value_column}) over (partition by {', '.join(within)})"
    return df.selectExpr(
        "*", f"try_divide(100 * {value_column}, {total_expr}) as share_pct"
    )


def category_mix(metrics: DataFrame) -> DataFrame:
    """Return movie and series counts with their shares."""
    return with_shares(unpivot_metrics(metrics, value=CATEGORY_MIX))


def quality_bands(metrics: DataFrame) -> DataFrame:
    """Return the count and percentage of listings meeting each rating threshold. Bands overlap."""
    return unpivot_metrics(metrics, n_titles=QUALITY_COUNTS, pct_titles=QUALITY_SHARES)


def recency_shares(metrics: DataFrame) -> DataFrame:
    """Return the percentage of listings released within each lookback period."""
    return unpivot_metrics(metrics, value=RECENCY_SHARES)


def decade_counts(metrics: DataFrame) -> DataFrame:
    """Return listing counts per release decade."""
    return unpivot_metrics(metrics, value=DECADE_COUNTS)


def cost_breakdown(metrics: DataFrame) -> DataFrame:
    """Return the cost per title by quality and by category."""
    return unpivot_metrics(metrics, value=COST_BY_QUALITY | COST_BY_CATEGORY)


def runtime_bands(metrics: DataFrame) -> DataFrame:
    """Return movie counts and shares per runtime band."""
    return with_shares(unpivot_metrics(metrics, value=RUNTIME_BANDS))
