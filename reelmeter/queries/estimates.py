"""Queries for sketch-based approximate aggregations and ML models trained on the listings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmeter.models import age_ratings, ratings, segments, substitutes
from reelmeter.models.features import Predictions
from reelmeter.operators import sketches
from reelmeter.queries.inputs import read_catalog, resolve_output_path
from reelmeter.sources.tables import read_table
from reelmeter.sources.versions import SnapshotTable

log = logging.getLogger(__name__)


def approx_distinct_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per provider and week. Returns weekly and cumulative distinct title estimates."""
    weekly_sketches = sketches.build_weekly_url_sketches(
        read_table(spark, data_dir, "listings")
    )
    stored_sketches = SnapshotTable(spark, resolve_output_path(spark, output)).replace(
        weekly_sketches
    )
    return sketches.estimate_distinct_titles(stored_sketches)


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of rating, votes and runtime per provider and category."""
    return sketches.approx_catalog_quantiles(*read_catalog(spark, data_dir))


def approx_provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise catalog union and intersection sizes from one sketch per provider."""
    return sketches.approx_provider_overlap(*read_catalog(spark, data_dir))


def approx_most_refetched_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that are duplicated often enough to inflate report counts."""
    return sketches.approx_most_refetched_urls(read_table(spark, data_dir, "listings"))


def _report_predictions(predictions: Predictions, output: str | None) -> DataFrame:
    spark = predictions.titles.sparkSession
    table = SnapshotTable(spark, resolve_output_path(spark, output))
    evaluation = table.replace(predictions.evaluation).first().asDict()
    log.info("Held-out evaluation %s, stored in %s", evaluation, table.current_path())
    return predictions.titles


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every title's rating. Logs and stores the test error against a mean baseline."""
    listings = read_table(spark, data_dir, "listings")
    return _report_predictions(ratings.predict_missing_ratings(listings), output)


def predict_age_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every title's age rating. Logs and stores the test accuracy against a baseline."""
    listings = read_table(spark, data_dir, "listings")
    return _report_predictions(age_ratings.predict_age_ratings(listings), output)


def title_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each title to one of eight segments. Stores their `profiles` and `provider_shares`."""
    listings = read_table(spark, data_dir, "listings")
    titles = segments.segment_titles(listings)
    shares = segments.provider_segment_shares(listings, titles)
    with SnapshotTable(
        spark, resolve_output_path(spark, output)
    ).replacing() as snapshot_dir:
        segments.segment_profiles(titles).write.parquet(f"{snapshot_dir}/profiles")
        shares.write.parquet(f"{snapshot_dir}/provider_shares")
    return titles.select("url", "segment")


def recommend_similar_titles(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Recommend the `top` most similar titles on other providers for each exclusive title."""
    return substitutes.recommend_similar_titles(*read_catalog(spark, data_dir), top)
