"""Predict ratings for unrated titles."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.models.features import Predictions, holdout_split
from reelmeter.operators.newest import get_latest_titles
from reelmeter.sources.folders import materialize

_LOWEST, _HIGHEST = 1.0, 10.0

# Missing or implausible values become null; the model learns an offset from a null indicator.
_NUMERIC_FEATURES = {
    "fame": "if(votes >= 0, log1p(votes), null)",
    "year": "if(release_year between 1880 and 2200, release_year - 2000, null)",
    "length": "if(runtime_min > 0, ln(runtime_min), null)",
}
_CATEGORICAL_FEATURES = ["category", "age_rating", "provider_id"]


def predict_missing_ratings(listings: DataFrame) -> Predictions:
    """Compute a `predicted_rating` for the latest listing of each URL using ridge regression.

    The model has about 130 coefficients and is fitted in one pass over the training set. The
    evaluation reports the test set `rmse` and the `baseline_rmse` from predicting the mean rating.
    """
    numeric_exprs = {
        name: f"double(coalesce({sql}, 0))" for name, sql in _NUMERIC_FEATURES.items()
    }
    numeric_exprs |= {
        f"no_{name}": f"double({sql} is null)"
        for name, sql in _NUMERIC_FEATURES.items()
    }
    titles = materialize(
        get_latest_titles(listings).select(
            "url",
            holdout_split("rating"),
            "rating",
            *_CATEGORICAL_FEATURES,
            *(F.expr(f"{sql} as {name}") for name, sql in numeric_exprs.items()),
        )
    )
    mean, stddev = (
        titles.filter("split = 'train'")
        .selectExpr("avg(rating)", "std(rating)")
        .first()
    )
    baseline = F.lit((_LOWEST + _HIGHEST) / 2 if mean is None else mean)

    if stddev:
        hasher = FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=128
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, "categories"], outputCol="features"
        )
        features = assembler.transform(hasher.transform(titles))
        regression = LinearRegression(labelCol="rating", regParam=0.01, solver="normal")
        scored = regression.fit(features.filter("split = 'train'")).transform(features)
    else:
        scored = titles.withColumn("prediction", baseline)

    predictions = scored.selectExpr(
        "url",
        "split",
        "rating",
        f"greatest({_LOWEST}D, least({_HIGHEST}D, prediction)) as predicted_rating",
    )
    evaluation = (
        predictions.filter("split = 'test'")
        .withColumn("baseline", baseline)
        .selectExpr(
            "count(*) as n_test",
            "sqrt(avg(pow(predicted_rating - rating, 2))) as rmse",
            "sqrt(avg(pow(baseline - rating, 2))) as baseline_rmse",
        )
    )
    return Predictions(predictions, evaluation)
