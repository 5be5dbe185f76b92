"""Recommend substitutes from other providers for exclusive titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.models.features import standardise_features, synopsis_words
from reelmeter.models.neighbours import find_cross_group_neighbours
from reelmeter.operators.newest import get_latest_titles
from reelmeter.operators.providers import (
    join_providers_to_aggregates,
    resolve_provider_ids,
)
from reelmeter.operators.skew import salted_join
from reelmeter.sources.folders import materialize

# Numeric title features and their weights in the distance metric.
_FEATURE_WEIGHTS = {
    "if(release_year between 1880 and 2200, release_year, null)": 1.0,
    "if(runtime_min > 0, ln(runtime_min), null)": 1.0,
    "if(rating between 0 and 10, rating, null)": 1.0,
}
# The synopsis terms carry the same weight as the three numeric features combined.
_SYNOPSIS_WEIGHT = 3**0.5


def recommend_similar_titles(
    listings: DataFrame, providers: DataFrame, top: int = 3
) -> DataFrame:
    """Recommend `top` similar titles from other providers for each URL exclusive to one provider.

    Similarity is based on `build_title_vectors`. `substitute_provider` is the cheapest other
    provider of the substitute. Rows stored under a provider's slug are attributed to that provider.
    """
    titles = materialize(
        get_titles_with_providers(listings, providers), free_shuffles=True
    )
    neighbours = find_cross_group_neighbours(build_title_vectors(titles), top)
    nearest = neighbours.toDF("url", "position", "substitute_url", "distance")
    exclusives = titles.selectExpr("url", "title", "offered_by[0] as provider")
    substitutes = titles.selectExpr(
        "url as substitute_url", "title as substitute_title", "offered_by"
    )
    recommendations = nearest.join(exclusives, "url")
    return (
        salted_join(
            recommendations, substitutes, ["substitute_url"], lookup_rows=titles.count()
        )
        .withColumn(
            "substitute_provider", F.expr("get(array_remove(offered_by, provider), 0)")
        )
        .selectExpr(
            "url",
            "title",
            "provider",
            "position",
            "substitute_url",
            "substitute_title",
            "substitute_provider",
            "round(distance, 4) as distance",
        )
    )


def get_titles_with_providers(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the latest listing per URL with its provider slugs in `offered_by`, cheapest first."""
    resolved_listings = resolve_provider_ids(listings, providers).filter(
        "resolution != 'unknown'"
    )
    providers_by_fee_sql = "sort_array(collect_set(struct(monthly_fee is null, monthly_fee, provider))).provider"
    offers = (
        join_providers_to_aggregates(
            resolved_listings.select("url", "provider_id").distinct(), providers
        )
        .groupBy("url")
        .agg(F.expr(providers_by_fee_sql).alias("offered_by"))
    )
    titles = get_latest_titles(resolved_listings).select(
        "url",
        "title",
        "release_year",
        "runtime_min",
        "rating",
        synopsis_words().alias("words"),
    )
    return titles.join(offers, "url")


def build_title_vectors(titles: DataFrame) -> DataFrame:
    """Build feature vectors for the neighbour search, grouping exclusive titles by provider.

    `point` holds the standardised year, runtime and rating, with missing values imputed as the
    mean. `terms` maps the hash of each synopsis word to its TF-IDF weight, so words that are rarer
    in the catalog get higher weights.
    """
    title_terms = titles.selectExpr(
        "url", "explode(transform(words, w -> xxhash64(w))) as term"
    )
    idf = title_terms.groupBy("term").agg(
        F.expr(f"ln(1 + {titles.count()} / count(*)) as weight")
    )
    # Sum in a fixed order so that identical synopses get bit-identical weights.
    sorted_terms_sql = (
        "map_from_entries(sort_array(collect_list(struct(term, weight)))) as terms"
    )
    sum_squares_sql = "(sum, weight) -> sum + weight * weight"
    normalise_sql = f"sum -> transform_values(terms, (term, w) -> w * ({_SYNOPSIS_WEIGHT}D / sqrt(sum)))"
    weights = (
        salted_join(title_terms, idf, ["term"])
        .groupBy("url")
        .agg(F.expr(sorted_terms_sql))
        .selectExpr(
            "url",
            f"aggregate(map_values(terms), 0D, {sum_squares_sql}, {normalise_sql}) as terms",
        )
    )
    # Give a title with no words a unique placeholder term, so it shares no term with any other.
    return titles.join(weights, "url", "left").select(
        F.expr("url as id"),
        F.expr("if(size(offered_by) = 1, offered_by[0], null) as group"),
        standardise_features(titles, _FEATURE_WEIGHTS).alias("point"),
        F.expr(f"coalesce(terms, map(xxhash64(url, 0), {_SYNOPSIS_WEIGHT}D)) as terms"),
    )
