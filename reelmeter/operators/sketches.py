"""Approximate aggregations that scan the listings once and shuffle only small sketches."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.times import truncate_to_week
from reelmeter.operators.providers import join_providers_to_aggregates
from reelmeter.operators.subscriptions import explode_provider_subsets
from reelmeter.sources.folders import materialize

# Sketch sizes as powers of two. The standard errors are about 0.8% and 0.6%.
_HLL_BITS = 14
_THETA_BITS = 15


def _merge_salt() -> Column:
    """Return a salt that distributes sketch merging, since every task emits a sketch per key."""
    return F.expr("spark_partition_id() div 1000 as merge_group")


def _merge_weekly_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("provider_id", "week").agg(
        F.sum("n_listings").alias("n_listings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def build_weekly_url_sketches(listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the URLs and count `n_listings` per provider and week."""
    return _merge_weekly_sketches(
        listings.filter("url is not null and extracted_at is not null")
        .select(
            "provider_id",
            truncate_to_week("extracted_at").alias("week"),
            "url",
            _merge_salt(),
        )
        .groupBy("provider_id", "week", "merge_group")
        .agg(
            F.count("*").alias("n_listings"),
            F.hll_sketch_agg(F.xxhash64("url"), _HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct URLs, merging each week's sketches across loads."""
    cumulative_sketch = (
        "hll_union_agg(sketch) over (partition by provider_id order by week)"
    )
    return _merge_weekly_sketches(sketches).selectExpr(
        "provider_id",
        "week",
        "n_listings",
        "hll_sketch_estimate(sketch) as urls_in_week",
        f"hll_sketch_estimate({cumulative_sketch}) as urls_to_date",
    )


def approx_provider_overlap(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Estimate URL union and intersection sizes for each provider pair using theta sketches."""
    per_provider = (
        listings.filter("url is not null")
        .select("provider_id", "url", _merge_salt())
        .groupBy("provider_id", "merge_group")
        .agg(F.theta_sketch_agg(F.xxhash64("url"), _THETA_BITS).alias("sketch"))
        .groupBy("provider_id")
        .agg(F.theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
    )
    sketches = materialize(
        join_providers_to_aggregates(per_provider, providers).select(
            "provider", "sketch"
        )
    )
    slugs = sketches.selectExpr("sort_array(collect_set(provider)) as slugs")
    return (
        explode_provider_subsets(slugs, "slugs", 2)
        .filter("size(members) = 2")
        .selectExpr(
            "array_min(members) as provider_a", "array_max(members) as provider_b"
        )
        .join(sketches.toDF("provider_a", "a"), "provider_a")
        .join(sketches.toDF("provider_b", "b"), "provider_b")
        .selectExpr("*", "theta_sketch_estimate(theta_intersection(a, b)) as n_both")
        .selectExpr(
            "*", f"theta_sketch_estimate(theta_union(a, b, {_THETA_BITS})) as n_either"
        )
        .selectExpr(
            "provider_a",
            "provider_b",
            "n_either",
            "least(n_both, n_either) as n_shared",
        )
    )


def approx_catalog_quantiles(
    listings: DataFrame,
    providers: DataFrame,
    measures: Sequence[str] = ("rating", "votes", "runtime_min"),
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per provider, category and measure, with rank error <= 1/`accuracy`."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = ", ".join(
        f"struct('{name}' as measure, count({name}) as n_values,"
        f" approx_percentile(double({name}), array({fractions}), {accuracy:d}) as quantiles)"
        for name in measures
    )
    groups = listings.groupBy("provider_id", "category").agg(
        F.expr(f"array({summaries}) as found")
    )
    return (
        join_providers_to_aggregates(groups, providers)
        .selectExpr("provider", "category", "inline(found)")
        .selectExpr("*", "posexplode(quantiles) as (position, value)")
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "position"))
        .select("provider", "category", "measure", "percentile", "n_values", "value")
    )


def approx_most_refetched_urls(listings: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: all URLs with at least 1/`one_in` of the listings, none under half that.

    Each Arrow batch emits only the URLs whose frequency in the batch exceeds half the threshold.
    A URL is therefore undercounted by at most `n_total / (2 * one_in)`, and the long tail of rare
    URLs is never shuffled.
    """
    cutoff_divisor = 2 * one_in

    def count_frequent_urls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, counts = pc.value_counts(batch["url"]).flatten()
            is_frequent = pc.greater(counts, batch.num_rows // cutoff_divisor)
            yield pa.record_batch(
                {"url": urls.filter(is_frequent), "n": counts.filter(is_frequent)}
            )
            yield pa.record_batch(
                {"url": pa.nulls(1, urls.type), "n": [batch.num_rows]}
            )

    summaries = (
        listings.select("url")
        .dropna()
        .mapInArrow(count_frequent_urls, "url string, n bigint")
    )
    counts = materialize(summaries.groupBy("url").agg(F.sum("n").alias("est_listings")))
    total = counts.filter("url is null").select("est_listings").scalar()
    return counts.withColumn("n_total", total).filter(
        f"url is not null and est_listings * {cutoff_divisor:d} >= n_total"
    )
