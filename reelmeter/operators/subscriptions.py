"""Subscription analysis: catalog overlap, bundles and the cheapest provider per title.

URLs offered by the same providers are interchangeable here, so listings are aggregated into
provider sets with URL counts, and combinations are computed from those sets alone. Arrays only
hold providers from the price list, never listings or URLs.
"""

from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.profile import Rules
from reelmeter.operators.providers import attach_providers, join_providers_to_aggregates
from reelmeter.operators.skew import salted_join
from reelmeter.sources.folders import materialize
from reelmeter.sources.tables import create_literal_df


def count_urls_by_provider_set(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Count URLs (`n_urls`) by their exact provider set (`offered_by`, a sorted slug array)."""
    offers = attach_providers(listings.select("provider_id", "url").dropna(), providers)
    return (
        offers.select("url", "provider")
        .distinct()
        .groupBy("url")
        .agg(F.sort_array(F.collect_set("provider")).alias("offered_by"))
        .groupBy("offered_by")
        .agg(F.count("*").alias("n_urls"))
    )


def explode_provider_subsets(df: DataFrame, slugs_col: str, max_size: int) -> DataFrame:
    """Emit a row per non-empty subset (`members`) of the sorted `slugs_col`, up to `max_size`."""
    subsets = df.selectExpr(
        "*", f"explode(transform({slugs_col}, slug -> array(slug))) as members"
    )
    for size in range(1, max_size):
        candidates = f"filter({slugs_col}, slug -> size(members) = {size} and slug > array_max(members))"
        extended = f"array_append(transform({candidates}, slug -> array_append(members, slug)), members)"
        subsets = subsets.withColumn("members", F.expr(f"explode({extended})"))
    return subsets


def _count_shared_urls(provider_sets: DataFrame, max_size: int) -> DataFrame:
    """Count URLs common to all `members` (`n_shared`) for each set of up to `max_size` providers.

    A zero-count set of all providers is added so that sets with no shared URLs still get a row.
    """
    all_providers = provider_sets.selectExpr("explode(offered_by) as slug").selectExpr(
        "sort_array(collect_set(slug)) as offered_by", "0L as n_urls"
    )
    subsets = explode_provider_subsets(
        provider_sets.unionByName(all_providers), "offered_by", max_size
    )
    return subsets.groupBy("members").agg(F.sum("n_urls").alias("n_shared"))


def provider_overlap(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Return sizes, shared URL count and Jaccard similarity for each pair of non-empty catalogs."""
    counts = _count_shared_urls(
        materialize(count_urls_by_provider_set(listings, providers)), 2
    )
    catalog_size = "max(if(size(members) = 1, n_shared, null))"
    return (
        counts.selectExpr(
            "array_min(members) as provider_a",
            "array_max(members) as provider_b",
            f"{catalog_size} over (partition by array_min(members)) as n_a",
            f"{catalog_size} over (partition by array_max(members)) as n_b",
            "n_shared",
        )
        .filter("provider_a < provider_b")
        .selectExpr("*", "n_shared / (n_a + n_b - n_shared) as jaccard")
    )


def best_subscription_bundles(
    listings: DataFrame,
    providers: DataFrame,
    config: Rules = Rules(),
    max_size: int = 3,
) -> DataFrame:
    """Return each bundle's fee and well-rated URL count, and whether it is Pareto-efficient.

    A bundle's distinct URL count is computed by inclusion-exclusion over its members' overlaps.
    """
    priced = providers.filter("monthly_fee is not null")
    provider_sets = materialize(
        count_urls_by_provider_set(listings.filter(config.well_rated()), priced)
    )
    fees = priced.selectExpr("array(provider) as members", "monthly_fee")
    terms = materialize(
        _count_shared_urls(provider_sets, max_size).join(fees, "members", "left")
    )
    bundles = (
        explode_provider_subsets(
            terms.selectExpr("members as bundle"), "bundle", max_size
        )
        .join(terms, "members")
        .groupBy("bundle")
        .agg(
            F.expr("cast(sum(monthly_fee) as decimal(12,2)) as total_fee"),
            F.expr("sum(if(size(members) % 2 = 1, n_shared, -n_shared)) as n_titles"),
        )
    )
    # The window has one row per distinct price, regardless of the number of bundles or listings.
    lower_fee_window = (
        "order by total_fee rows between unbounded preceding and 1 preceding"
    )
    best_per_fee = (
        bundles.groupBy("total_fee")
        .agg(F.max("n_titles").alias("best"))
        .selectExpr("*", f"max(best) over ({lower_fee_window}) as best_for_less")
    )
    return bundles.join(best_per_fee, "total_fee").selectExpr(
        "array_join(bundle, '+') as bundle",
        "size(bundle) as n_providers",
        "total_fee",
        "n_titles",
        "n_titles = best and n_titles > coalesce(best_for_less, 0) as is_efficient",
    )


def greedy_subscription_order(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Order providers by greedy set cover: each step adds the most URLs, cheapest first on ties.

    Instead of running a job per step, each job evaluates a full candidate order. That finalizes
    all steps up to and including the first wrong one and refines the rest, so it converges in a
    few iterations.
    """
    provider_sets = count_urls_by_provider_set(listings, providers)
    offers = provider_sets.selectExpr("*", "explode(offered_by) as provider")
    offers = materialize(
        offers.join(providers.select("provider", "monthly_fee"), "provider")
    )
    candidate_order, order = None, []
    while order != candidate_order:
        candidate_order = order
        best_per_step = _collect_best_per_step(offers, candidate_order)
        order = [slug for slug, _, _ in best_per_step]

    steps, n_covered, total_fee = [], 0, Decimal(0)
    for slug, fee, n_new in best_per_step:
        if n_new:
            n_covered += n_new
            total_fee += fee or 0
            steps.append((len(steps) + 1, slug, n_new, n_covered, total_fee))
    schema = "step int, provider string, n_new bigint, n_covered bigint, total_fee decimal(12,2)"
    return create_literal_df(listings.sparkSession, schema, steps)


def _collect_best_per_step(
    offers: DataFrame, candidate_order: list[str]
) -> list[tuple[str, Decimal | None, int]]:
    """Return each step's best (slug, fee, gain), assuming earlier steps follow `candidate_order`.

    Collects one count per provider and step to the driver.
    """
    steps = "transform(offered_by, slug -> array_position(guess, slug) - 1)"
    counts = (
        offers.withColumn("guess", F.lit(candidate_order).cast("array<string>"))
        .groupBy("provider", "monthly_fee", F.expr(f"array_min({steps}) as covered_in"))
        .sum("n_urls")
        .collect()
    )
    fees = {slug: fee for slug, fee, _, _ in counts}
    remaining = sorted(fees, key=lambda slug: (fees[slug] is None, fees[slug], slug))
    best_per_step = []
    for step in range(len(fees)):
        gains = Counter()
        for slug, _, covered_in, n_urls in counts:
            gains[slug] += 0 if 0 <= covered_in < step else n_urls
        best = max(remaining, key=gains.get)
        remaining.remove(best)
        best_per_step.append((best, fees[best], gains[best]))
    return best_per_step


def cheapest_provider_per_title(
    listings: DataFrame, providers: DataFrame, max_age_hours: int = 168
) -> DataFrame:
    """Return each available URL's cheapest provider and the saving over its most expensive one.

    A URL is available if it was seen at most `max_age_hours` before that provider's latest crawl.
    """
    valid_listings = listings.filter("url is not null and extracted_at is not null")
    last_crawls = join_providers_to_aggregates(
        valid_listings.groupBy("provider_id").agg(
            F.max("extracted_at").alias("last_crawl")
        ),
        providers.filter("monthly_fee is not null"),
    )
    offers = valid_listings.groupBy("provider_id", "url").agg(
        F.max("extracted_at").alias("last_seen")
    )
    return (
        salted_join(offers, last_crawls, ["provider_id"], lookup_rows=providers.count())
        .filter(f"last_seen >= last_crawl - interval {max_age_hours:d} hours")
        .groupBy("url")
        .agg(
            F.expr("count(*) as n_providers"),
            F.expr("min_by(provider, struct(monthly_fee, provider)) as provider"),
            F.expr("min(monthly_fee) as monthly_fee"),
            F.expr(
                "cast(max(monthly_fee) - min(monthly_fee) as decimal(10,2)) as saving"
            ),
        )
    )
