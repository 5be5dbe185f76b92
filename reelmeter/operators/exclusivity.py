"""Title exclusivity metrics, based on the number of providers that offer each title.

Every `provider_id` counts as a provider, even if it is missing from the price list. Titles are
matched by exact text, so remakes collide; use `key="url"` to distinguish them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.arithmetic import percent
from reelmeter.operators.skew import salted_join
from reelmeter.schemas import CATEGORIES
from reelmeter.sources.folders import materialize


def count_providers_per_title(listings: DataFrame, key: str = "title") -> DataFrame:
    """Count distinct providers per title. Null titles are grouped into a single row."""
    return listings.groupBy(key).agg(
        F.countDistinct("provider_id").alias("n_providers")
    )


def with_provider_count(listings: DataFrame, key: str = "title") -> DataFrame:
    """Add `n_providers` and `is_exclusive` to each listing, dropping rows with a null `key`."""
    titled_listings = listings.filter(F.isnotnull(key))
    counts = materialize(
        titled_listings.groupBy(key).agg(
            F.countDistinct("provider_id").alias("n_providers"),
            F.count("*").alias("_rows"),
        )
    )
    joined = salted_join(
        titled_listings, counts, [key], lookup_rows=counts.count(), counted_in="_rows"
    )
    return joined.selectExpr(
        *listings.columns, "n_providers", "n_providers = 1 as is_exclusive"
    )


def count_exclusive_listings(listings: DataFrame, key: str = "title") -> DataFrame:
    """Count listings with a title per `provider_id`, and how many of them are exclusive.

    Pre-aggregating by title and provider limits each window partition to one row per provider,
    even for a hot title, and avoids a join back to the listings.
    """
    offers = listings.filter(F.isnotnull(key)).groupBy(key, "provider_id").count()
    return (
        offers.selectExpr(
            "*", f"count(*) over (partition by {key}) = 1 as is_exclusive"
        )
        .groupBy("provider_id")
        .agg(
            F.expr("sum(if(is_exclusive, count, 0)) as n_exclusive"),
            F.expr("sum(count) as n_titled"),
        )
        .withColumn("pct_exclusive", percent("n_exclusive", "n_titled"))
    )


def title_collisions(listings: DataFrame) -> DataFrame:
    """Find titles shared by multiple works, each identified by title, category and release year.

    `n_hidden_exclusives` counts single-provider works whose title appears on multiple providers.
    """
    offers = (
        listings.filter("title is not null and release_year is not null")
        .filter(F.col("category").isin(*CATEGORIES))
        .select("title", "category", "release_year", "provider_id")
        .distinct()
    )
    offer_counts = offers.groupingSets(
        [["title", "category", "release_year"], ["title", "provider_id"]],
        *offers.columns,
    ).agg(F.count("*").alias("n_offers"))
    return (
        offer_counts.groupBy("title")
        .agg(
            F.expr("count(release_year) as n_works"),
            F.expr("count(provider_id) as n_providers"),
            F.expr("min(release_year) as first_year"),
            F.expr("max(release_year) as last_year"),
            F.expr(
                "if(count(provider_id) = 1, 0, count_if(release_year is not null and n_offers = 1))"
                " as n_hidden_exclusives"
            ),
        )
        .filter("n_works > 1")
    )
