"""Upsert manually edited price sheets into the store's providers table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.newest import newest
from reelmeter.operators.validation import validate_price_sheets
from reelmeter.schemas import PROVIDER_COLUMNS
from reelmeter.sources.folders import materialize
from reelmeter.sources.store import CatalogStore
from reelmeter.sources.versions import SnapshotTable


def get_rejected_lines_table(store: CatalogStore) -> SnapshotTable:
    """Return the table of lines rejected by the last merge, with their `violations`."""
    return SnapshotTable(store.spark, f"{store.root}/refused_price_lines")


def upsert_provider_fees(store: CatalogStore, price_sheets: DataFrame) -> DataFrame:
    """Upsert the latest valid line per provider ID, updating fees and inserting new providers.

    Returns all providers, each with an `action`: `inserted`, `updated` or `unchanged`.
    The providers table is not rewritten if nothing changed.
    """
    providers = store.providers()
    validated_lines = materialize(_validate_price_lines(price_sheets, providers))
    get_rejected_lines_table(store).replace(
        validated_lines.filter("violations is not null")
    )

    updates = validated_lines.filter("violations is null").selectExpr(
        "provider_id", "provider as new_slug", "monthly_fee as new_fee"
    )
    merged = materialize(
        providers.join(updates, "provider_id", "full").selectExpr(
            "provider_id",
            "coalesce(provider, new_slug) as provider",
            "if(new_slug is null, monthly_fee, new_fee) as monthly_fee",
            "display_name",
            "case when provider is null then 'inserted'"
            " when new_slug is not null and new_fee is distinct from monthly_fee then 'updated'"
            " else 'unchanged' end as action",
        )
    )
    if not merged.filter("action != 'unchanged'").isEmpty():
        store.replace_providers(merged.select(*PROVIDER_COLUMNS))
    return merged


def _validate_price_lines(price_sheets: DataFrame, providers: DataFrame) -> DataFrame:
    """Return all invalid lines and the latest valid line per provider ID.

    A new provider is rejected if its slug conflicts with an existing or another new provider.
    """
    validated = validate_price_sheets(price_sheets)
    existing_ids = providers.selectExpr("provider_id", "true as is_known")
    latest = newest(
        validated.filter("violations is null"), ["provider_id"], ["valid_from"]
    )
    updates = latest.join(existing_ids, "provider_id", "left")
    new_slugs = updates.filter("is_known is null").select("provider")
    slug_counts = (
        new_slugs.union(providers.select("provider")).groupBy("provider").count()
    )
    validated_updates = updates.join(slug_counts, "provider", "left").withColumn(
        "violations",
        F.expr("if(is_known is null and count > 1, array('provider_taken'), null)"),
    )
    return validated.filter("violations is not null").unionByName(
        validated_updates.select(validated.columns)
    )
