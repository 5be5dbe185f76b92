"""Provider drill-down reports by age rating, category, decade, week and title."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.arithmetic import (
    merge_exact_sums,
    exact_mean,
    exact_sum,
    mean_from_sum,
)
from reelmeter.functions.times import truncate_to_week
from reelmeter.operators.long_form import with_shares
from reelmeter.operators.newest import LISTING_ORDER, OFFER_KEY, newest
from reelmeter.operators.profile import DECADES, Rules
from reelmeter.operators.providers import (
    attach_providers,
    join_providers_to_aggregates,
    resolve_provider_ids,
)
from reelmeter.schemas import CATEGORIES


def age_rating_distribution(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's listing count and share per raw age rating, including null."""
    counts = listings.groupBy("provider_id", "age_rating").agg(
        F.count("*").alias("n_listings")
    )
    provider_counts = join_providers_to_aggregates(counts, providers).select(
        "provider", "age_rating", "n_listings"
    )
    return with_shares(provider_counts, "n_listings")


def catalog_cube(
    listings: DataFrame, providers: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Build a cube of catalog size and average rating by provider, category and decade.

    Null marks a rolled-up dimension. A cube with a distinct count would shuffle every URL eight
    times, so URLs are instead counted per set of cube cells, and each set is rolled up once.
    """
    dimensions = ["provider", "category", "decade"]
    decade_cases = " ".join(
        f"when {condition} then '{label}'" for _, label, condition in DECADES
    )
    enriched = attach_providers(listings, providers).selectExpr(
        "*", f"case {decade_cases} else 'Unknown' end as decade"
    )
    measures = (
        enriched.groupBy(dimensions)
        .agg(
            F.expr("count(*) as n_listings"),
            F.expr(f"count({config.voted_rating}) as n_rated"),
            exact_sum(config.voted_rating).alias("rating_sum"),
        )
        .cube(dimensions)
        .agg(
            F.expr("sum(n_listings) as n_listings"),
            mean_from_sum(merge_exact_sums("rating_sum"), F.sum("n_rated")).alias(
                "avg_rating"
            ),
        )
        .withColumn("cell", F.struct(dimensions))
    )
    subtotals = ", ".join(
        f"struct({', '.join(fields)})"
        for fields in product(
            *((f"cell.{name}", f"string(null) as {name}") for name in dimensions)
        )
    )
    rollup_cells_expr = (
        f"array_distinct(flatten(transform(cells, cell -> array({subtotals}))))"
    )
    url_counts = (
        enriched.filter("url is not null")
        .select("url", *dimensions)
        .distinct()
        .groupBy("url")
        .agg(F.sort_array(F.collect_list(F.struct(dimensions))).alias("cells"))
        .groupBy("cells")
        .count()
        .selectExpr(f"explode({rollup_cells_expr}) as cell", "count")
        .groupBy("cell")
        .agg(F.sum("count").alias("n_urls"))
    )
    return measures.join(url_counts, "cell", "left").selectExpr(
        *dimensions, "n_listings", "coalesce(n_urls, 0) as n_urls", "avg_rating"
    )


def weekly_provider_trends(
    listings: DataFrame, providers: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Return each provider's weekly distinct URL count, mean rating, size change and size rank."""
    weekly_metrics = (
        listings.filter("extracted_at is not null")
        .groupBy("provider_id", truncate_to_week("extracted_at").alias("week"))
        .agg(
            F.countDistinct("url").alias("n_urls"),
            exact_mean(config.voted_rating).alias("avg_rating"),
        )
    )
    return join_providers_to_aggregates(weekly_metrics, providers).selectExpr(
        "provider",
        "week",
        "n_urls",
        "avg_rating",
        "n_urls - lag(n_urls) over (partition by provider order by week) as urls_change",
        "rank() over (partition by week order by n_urls desc) as size_rank",
    )


def top_titles_per_provider(
    listings: DataFrame, providers: DataFrame, config: Rules = Rules(), top_n: int = 10
) -> DataFrame:
    """Return each provider's top-rated movies and series, based on their latest listing.

    Spark keeps only `top_n` rows per provider and category in each task before the shuffle.
    """
    valid_listings = listings.filter(
        F.isnotnull("url") & F.col("category").isin(*CATEGORIES)
    )
    rated = newest(valid_listings, OFFER_KEY, LISTING_ORDER).filter(
        f"{config.voted} and rating is not null"
    )
    position = F.expr(
        "row_number() over (partition by provider_id, category"
        " order by rating desc, votes desc, url)"
    )
    top_titles = rated.withColumn("position", position).filter(
        F.col("position") <= top_n
    )
    return join_providers_to_aggregates(top_titles, providers).select(
        "provider", "category", "position", "url", "title", "rating", "votes"
    )


def current_catalog_comparison(
    listings: DataFrame, providers: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Compare providers by distinct URLs, including rows whose `provider_id` is their slug."""
    resolved = resolve_provider_ids(listings.filter("url is not null"), providers)
    offers = (
        resolved.filter("resolution != 'unknown'")
        .groupBy("provider_id", "url")
        .agg(
            F.count("*").alias("n_listings"),
            F.max_by(F.expr(config.voted_rating), F.struct(*LISTING_ORDER)).alias(
                "rating"
            ),
        )
        .selectExpr("*", "count(*) over (partition by url) = 1 as is_exclusive")
    )
    totals = offers.groupBy("provider_id").agg(
        F.expr("sum(n_listings) as n_listings"),
        F.expr("count(*) as n_titles"),
        exact_mean("rating").alias("avg_rating"),
        F.expr("count_if(is_exclusive) as n_exclusive"),
    )
    return join_providers_to_aggregates(totals, providers).selectExpr(
        "provider",
        "n_listings",
        "n_titles",
        "avg_rating",
        "n_exclusive",
        "double(monthly_fee) / n_titles as cost_per_title",
    )


def store_inventory(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Summarize stored listings for every `provider_id` in the listings or the price list."""
    listing_stats = listings.groupBy("provider_id").agg(
        F.expr("count(*) as n_listings"),
        F.expr("min(extracted_at) as first_extracted_at"),
        F.expr("max(extracted_at) as last_extracted_at"),
    )
    known_providers = providers.select("provider_id", "provider", "monthly_fee")
    return known_providers.join(listing_stats, "provider_id", "full").fillna(
        0, ["n_listings"]
    )
