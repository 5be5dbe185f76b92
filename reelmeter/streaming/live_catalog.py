"""Catalog tables that follow a stream of listings.

All three are plain aggregations, so they are merged within each task before the shuffle and their
results don't depend on the order of arrival. None has a watermark: late rows count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.newest import LISTING_ORDER, OFFER_KEY
from reelmeter.operators.profile import (
    Rules,
    compute_metrics_from_aggregates,
    aggregate_listings,
)
from reelmeter.streaming.runtime import LiveTable


def live_provider_metrics(
    listings: DataFrame, providers: DataFrame, folder: str, rules: Rules = Rules()
) -> LiveTable:
    """The provider figures, from which every report but exclusivity can be drawn."""
    tallies = aggregate_listings(listings, rules)
    return LiveTable(compute_metrics_from_aggregates(tallies, providers, rules), folder)


def live_latest_listings(listings: DataFrame, folder: str) -> LiveTable:
    """One row per offered title: its newest values, and when and how often it was seen."""
    values = F.struct("listing_id", "title", "rating", "votes")
    offers = (
        listings.filter("url is not null")
        .groupBy(*OFFER_KEY)
        .agg(
            F.max_by(values, F.struct(*LISTING_ORDER)).alias("newest"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
            F.count("*").alias("n_sightings"),
        )
        .select(*OFFER_KEY, "newest.*", "first_seen_at", "last_seen_at", "n_sightings")
    )
    return LiveTable(offers, folder, OFFER_KEY)


def live_exclusive_titles(listings: DataFrame, folder: str) -> LiveTable:
    """The titles that only one provider lists. A second provider withdraws a title for good."""
    sole_provider = "if(min(provider_id) = max(provider_id), min(provider_id), null)"
    titles = (
        listings.filter("title is not null")
        .groupBy("title")
        .agg(
            F.expr(f"{sole_provider} as provider_id"), F.count("*").alias("n_listings")
        )
    )
    return LiveTable(titles, folder, ["title"], withdraw=F.isnull("provider_id"))
