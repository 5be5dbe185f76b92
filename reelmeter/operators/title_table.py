"""Consolidate all listings of a title into a single record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.text import strip
from reelmeter.operators.newest import LISTING_ORDER
from reelmeter.operators.providers import attach_providers, resolve_provider_ids


def build_title_records(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per URL, with its providers in `listed_by`.

    Blank strings count as missing, so an incomplete newer listing never erases a value. `rating`
    and `votes` come from the same listing. Runs as a single aggregation, with partial aggregation
    before the shuffle.
    """

    def latest_value(value: Column | str, is_present: Column) -> Column:
        return F.max_by(value, F.when(is_present, F.struct(*LISTING_ORDER)))

    def latest_non_blank(name: str) -> Column:
        return latest_value(name, strip(name) != "").alias(name)

    def latest_non_null(name: str) -> Column:
        return latest_value(name, F.isnotnull(name)).alias(name)

    resolved = resolve_provider_ids(listings.filter("url is not null"), providers)
    with_providers = attach_providers(
        resolved, providers.select("provider_id", "provider"), "left"
    )
    return with_providers.groupBy("url").agg(
        latest_non_blank("category"),
        latest_non_blank("title"),
        latest_non_null("release_year"),
        latest_non_null("runtime_min"),
        latest_non_null("rating"),
        latest_value("votes", F.isnotnull("rating")).alias("votes"),
        latest_non_blank("age_rating"),
        latest_non_blank("synopsis"),
        F.sort_array(F.collect_set("provider")).alias("listed_by"),
    )
