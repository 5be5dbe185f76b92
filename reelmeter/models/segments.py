"""Cluster titles by release year, runtime, rating and vote count to measure catalog diversity."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.models.features import standardise_features
from reelmeter.operators.long_form import with_shares
from reelmeter.operators.newest import get_latest_titles
from reelmeter.sources.folders import materialize

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 50
_METRIC_COLUMNS = ("release_year", "runtime_min", "rating", "votes")
_FEATURE_WEIGHTS = {"release_year": 1, "runtime_min": 1, "rating": 1, "ln(votes)": 1}


def segment_titles(
    listings: DataFrame, n_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign a k-means `segment` to each URL whose latest listing has all four metrics positive."""
    has_all_metrics = " and ".join(f"{name} > 0" for name in _METRIC_COLUMNS)
    titles = materialize(
        get_latest_titles(listings)
        .filter(has_all_metrics)
        .select("url", *_METRIC_COLUMNS)
    )
    if titles.isEmpty():
        return titles.withColumn("segment", F.lit(0))
    features = titles.withColumn(
        "features", array_to_vector(standardise_features(titles, _FEATURE_WEIGHTS))
    )
    k_means = KMeans(k=n_segments, seed=seed, tol=0.02, maxIter=_MAX_ITERATIONS)
    model = k_means.setPredictionCol("segment").fit(features)
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("The segments were still moving after %d passes", _MAX_ITERATIONS)
    return model.transform(features).drop("features")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return the title count and mean metrics for each segment."""
    means = (F.avg(name).alias(f"avg_{name}") for name in _METRIC_COLUMNS)
    return segments.groupBy("segment").agg(F.count("*").alias("n_titles"), *means)


def provider_segment_shares(listings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each provider's segment distribution over all segmented URLs it has ever listed."""
    offers = listings.select("provider_id", "url").distinct().join(segments, "url")
    counts = offers.groupBy("provider_id", "segment").agg(
        F.count("*").alias("n_titles")
    )
    return with_shares(counts, "n_titles", within=["provider_id"])
