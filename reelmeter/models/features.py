"""Shared model helpers: hold-out splitting, synopsis tokenization and feature standardisation."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Predictions(NamedTuple):
    """Per-title predictions (`titles`) and one row of hold-out metrics (`evaluation`)."""

    titles: DataFrame
    evaluation: DataFrame


def holdout_split(label_col: str) -> Column:
    """Split labelled rows 80/20 into `train` and `test`; assign unlabelled rows to `predict`."""
    return F.expr(
        f"if({label_col} is null, 'predict', if(listing_id % 5 = 0, 'test', 'train')) as split"
    )


def synopsis_words() -> Column:
    """Return the distinct lowercase words of the full synopsis, or an empty array if it is null."""
    text = F.lower(F.coalesce("synopsis", F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def standardise_features(df: DataFrame, feature_weights: Mapping[str, float]) -> Column:
    """Return an array of features, each centred on its mean in `df` and scaled to its weight.

    `feature_weights` maps each SQL expression to its target standard deviation. Null values and
    constant features become 0.
    """
    stats = df.selectExpr(
        *(
            f"array(avg({e}), if(min({e}) < max({e}), stddev_pop({e}), null))"
            for e in feature_weights
        )
    ).first()
    scaled = (
        (
            f"coalesce((({feature}) - ({mean!r}D)) * {weight / stddev!r}D, 0D)"
            if stddev
            else "0D"
        )
        for (feature, weight), (mean, stddev) in zip(feature_weights.items(), stats)
    )
    return F.expr(f"array({', '.join(scaled)})")
