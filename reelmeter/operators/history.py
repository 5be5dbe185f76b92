"""Reports over the append-only history: crawl sessions, churn, availability, moves and fees.

Listings are aggregated per week or half hour before any window function runs, so window size is
bounded by the number of time buckets, regardless of how often a title was fetched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.times import to_epoch_seconds, truncate_to_week
from reelmeter.operators.newest import newest
from reelmeter.operators.providers import join_providers_to_aggregates
from reelmeter.operators.skew import join_summary

# A provider's movies and its series are crawled separately.
CATALOG_KEY = ("provider_id", "category")
_PARTITION_BY_CATALOG = f"partition by {', '.join(CATALOG_KEY)}"
_PARTITION_BY_URL = f"partition by url, {', '.join(CATALOG_KEY)}"
_HAS_URL_AND_TIMESTAMP = "url is not null and extracted_at is not null"


def _distinct_by_week(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of `columns` per week, for listings with a URL and timestamp."""
    return (
        listings.filter(_HAS_URL_AND_TIMESTAMP)
        .select(*columns, truncate_to_week("extracted_at").alias("week"))
        .distinct()
    )


def _collect_weeks(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group listings with a URL and timestamp by `columns` and collect their distinct `weeks`.

    The result is partitioned by `columns`.
    """
    weeks = F.collect_set(truncate_to_week("extracted_at")).alias("weeks")
    return listings.filter(_HAS_URL_AND_TIMESTAMP).groupBy(*columns).agg(weeks)


def _build_weekly_presence(listings: DataFrame) -> DataFrame:
    """Return one row per catalog, URL and week, with crawled weeks numbered per catalog.

    `crawl` is the week's sequence number, `n_crawls` the highest number, and `seen_before` the
    number of the URL's previous week in that catalog. Weeks without a crawl are not numbered, so
    they leave no gap in the sequence.
    """
    crawl_calendar = _distinct_by_week(listings, CATALOG_KEY).selectExpr(
        "*",
        f"row_number() over ({_PARTITION_BY_CATALOG} order by week) as crawl",
        f"count(*) over ({_PARTITION_BY_CATALOG}) as n_crawls",
    )
    url_weeks = _collect_weeks(listings, ["url", *CATALOG_KEY]).selectExpr(
        "*", "explode(weeks) as week"
    )
    presence = join_summary(url_weeks, crawl_calendar, [*CATALOG_KEY, "week"])
    return presence.selectExpr(
        "*", f"lag(crawl) over ({_PARTITION_BY_URL} order by crawl) as seen_before"
    )


def weekly_catalog_churn(listings: DataFrame) -> DataFrame:
    """Count each catalog's added, removed and returning URLs since its previous crawled week."""
    weekly_counts = (
        _build_weekly_presence(listings)
        .groupBy(*CATALOG_KEY, "week", "crawl")
        .agg(
            F.expr("count(*) as n_urls"),
            F.expr("count_if(seen_before = crawl - 1) as n_stayed"),
            F.expr("count_if(seen_before < crawl - 1) as n_returned"),
        )
    )
    return weekly_counts.selectExpr(
        *CATALOG_KEY,
        "week",
        "n_urls",
        "if(crawl > 1, n_urls - n_stayed, null) as n_added",
        f"lag(n_urls) over ({_PARTITION_BY_CATALOG} order by week) - n_stayed as n_removed",
        "if(crawl > 1, n_returned, null) as n_returned",
    )


def availability_spells(listings: DataFrame) -> DataFrame:
    """Find the periods of consecutive crawled weeks a URL was in a catalog (gaps and islands)."""
    island_id_expr = (
        f"crawl - row_number() over ({_PARTITION_BY_URL} order by crawl) as n_missed"
    )
    return (
        _build_weekly_presence(listings)
        .selectExpr("*", island_id_expr)
        .groupBy(*CATALOG_KEY, "url", "n_missed")
        .agg(
            F.expr("min(week) as first_week"),
            F.expr("max(week) as last_week"),
            F.expr("count(*) as n_weeks"),
            F.expr("bool_or(crawl = n_crawls) as is_current"),
        )
        .drop("n_missed")
    )


def title_moves_between_providers(
    listings: DataFrame, providers: DataFrame
) -> DataFrame:
    """Count the URLs removed from one provider and added to another in the same week.

    A change counts only if the provider was crawled in both that week and the previous one.
    """
    next_weeks_expr = "transform(weeks, week -> date_add(week, 7))"
    comparable_weeks = join_providers_to_aggregates(
        _collect_weeks(listings, ["provider_id"]), providers
    ).selectExpr(
        "provider_id",
        "provider",
        f"explode(array_intersect(weeks, {next_weeks_expr})) as week",
    )
    change_weeks_expr = f"array_except(weeks, {next_weeks_expr}) || array_except({next_weeks_expr}, weeks)"
    changes = (
        _collect_weeks(listings, ["url", "provider_id"])
        .selectExpr("*", f"explode({change_weeks_expr}) as week")
        .selectExpr(
            "url", "provider_id", "week", "array_contains(weeks, week) as joined"
        )
    )
    return (
        join_summary(changes, comparable_weeks, ["provider_id", "week"])
        .groupBy("url", "week")
        .agg(
            F.expr("sort_array(collect_set(if(joined, null, provider))) as losers"),
            F.expr("sort_array(collect_set(if(joined, provider, null))) as gainers"),
        )
        .groupBy("week", "losers", "gainers")
        .count()
        .selectExpr("*", "explode(losers) as from_provider")
        .selectExpr("*", "explode(gainers) as to_provider")
        .groupBy("week", "from_provider", "to_provider")
        .agg(F.sum("count").alias("n_titles"))
    )


def weekly_cost_at_fee_in_force(
    listings: DataFrame, price_sheets: DataFrame
) -> DataFrame:
    """Compute the fee per distinct URL for each week, using the price in effect on its Monday."""
    weekly_counts = (
        _distinct_by_week(listings, ["provider_id", "url"])
        .groupBy("provider_id", "week")
        .agg(F.count("*").alias("n_urls"))
    )
    price_periods = newest(
        price_sheets, ["provider_id", "valid_from"], ["line_id"]
    ).selectExpr(
        "provider_id as priced_id",
        "valid_from",
        "lead(valid_from) over (partition by provider_id order by valid_from) as replaced_on",
        "monthly_fee",
    )
    as_of_condition = F.expr(
        "provider_id = priced_id and valid_from <= week and (week < replaced_on) is not false"
    )
    return weekly_counts.join(price_periods, as_of_condition, "left").selectExpr(
        *weekly_counts.columns,
        "valid_from",
        "monthly_fee",
        "double(monthly_fee) / n_urls as cost_per_title",
    )


def crawl_sessions(listings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each catalog's listings, splitting on gaps longer than `max_gap_minutes`.

    Timestamps are bucketed into slots of that length, so a slot never spans two sessions. Slots
    are merged into sessions, and URLs are then counted in a regular parallel aggregation.
    """
    gap_seconds = 60 * max_gap_minutes
    slot_keys = [*CATALOG_KEY, "slot"]
    events = listings.filter("extracted_at is not null").select(
        *CATALOG_KEY,
        F.floor(to_epoch_seconds("extracted_at") / gap_seconds).alias("slot"),
        "extracted_at",
        "url",
    )
    slot_window = f"over ({_PARTITION_BY_CATALOG} order by slot)"
    is_same_session = (
        f"first_at <= lag(last_at) {slot_window} + interval {gap_seconds:d} seconds"
    )
    slots = (
        events.groupBy(slot_keys)
        .agg(
            F.expr("min(extracted_at) as first_at"),
            F.expr("max(extracted_at) as last_at"),
            F.expr("count(distinct extracted_at) as n_batches"),
        )
        .selectExpr(
            *slot_keys, "n_batches", f"if({is_same_session}, null, first_at) as start"
        )
        .selectExpr(*slot_keys, "n_batches", f"max(start) {slot_window} as started_at")
        .withColumn(
            "n_batches",
            F.expr(f"sum(n_batches) over ({_PARTITION_BY_CATALOG}, started_at)"),
        )
    )
    return (
        join_summary(events, slots, slot_keys)
        .groupBy(*CATALOG_KEY, "started_at")
        .agg(
            F.expr("max(extracted_at) as ended_at"),
            F.expr("count(*) as n_listings"),
            F.expr("max(n_batches) as n_batches"),
            F.expr("count(distinct url) as n_urls"),
        )
    )
