"""Provider lookups, ID resolution and filtering based on the price list."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.skew import salted_join

# A provider filter: slugs, a condition on the report's columns, or None for all providers.
ProviderSelection = Iterable[str] | Column | None

# SQL expression for a provider's display name in the price list, falling back to its slug.
DISPLAY_NAME = "coalesce(display_name, provider)"


def join_providers_to_aggregates(
    aggregates: DataFrame, providers: DataFrame
) -> DataFrame:
    """Add slug, fee and display name to aggregated rows, dropping unknown provider codes."""
    return aggregates.join(providers, "provider_id")


def attach_providers(
    df: DataFrame, providers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the price list to a DataFrame of any size.

    Triggers a count of the price list and broadcasts it if it is small.
    """
    return salted_join(
        df, providers, ["provider_id"], how, lookup_rows=providers.count()
    )


def resolve_provider_ids(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Replace slugs in `provider_id` with provider codes, the join key used by reports.

    Adds `original_id` and its `resolution`: `code`, `slug` or `unknown`. If a value is both a code
    and another provider's slug, the code takes precedence.
    """
    codes = providers.selectExpr(
        "provider_id", "provider_id as _code", "'code' as _kind"
    )
    slugs = providers.selectExpr("provider", "provider_id", "'slug'").toDF(
        *codes.columns
    )
    id_lookup = codes.union(slugs.join(providers, "provider_id", "left_anti"))
    joined = salted_join(
        df, id_lookup, ["provider_id"], "left", lookup_rows=2 * providers.count()
    )
    resolved_columns = {
        "provider_id": F.expr("coalesce(_code, provider_id)"),
        "original_id": F.expr("provider_id"),
        "resolution": F.expr("coalesce(_kind, 'unknown')"),
    }
    return joined.withColumns(resolved_columns).select(
        *dict.fromkeys([*df.columns, *resolved_columns])
    )


def slugs_to_codes(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Replace the web feed's provider slugs with codes, leaving unknown slugs unchanged."""
    slug_lookup = providers.select("provider", "provider_id").toDF(
        "provider_id", "_code"
    )
    joined = attach_providers(df, slug_lookup, "left")
    resolved = joined.withColumn("provider_id", F.expr("coalesce(_code, provider_id)"))
    return resolved.selectExpr(*df.columns)


def with_display_names(report: DataFrame, providers: DataFrame) -> DataFrame:
    """Replace slugs in a report's `provider` column with display names where available."""
    name_lookup = providers.selectExpr("provider", "display_name as _name")
    joined = report.join(name_lookup, "provider", "left")
    return joined.withColumn("provider", F.coalesce("_name", "provider")).select(
        report.columns
    )


def select_providers(
    report: DataFrame, selection: ProviderSelection = None
) -> DataFrame:
    """Filter a report to the selected providers. An empty selection returns no rows."""
    if selection is None:
        return report
    if isinstance(selection, Column):
        return report.filter(selection)
    slugs = [selection] if isinstance(selection, str) else list(selection)
    return report.filter(F.col("provider").isin(slugs))


def build_name_filter(names: Iterable[str] | None) -> ProviderSelection:
    """Build a filter that matches providers by exact display name. None selects all providers."""
    if names is None:
        return None
    return F.expr(DISPLAY_NAME).isin([names] if isinstance(names, str) else list(names))


def distinct_providers(report: DataFrame) -> DataFrame:
    """Return the distinct providers in a report, for use as selector options."""
    return report.select("provider").distinct()
