"""Predict age ratings from synopsis text."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.models.features import Predictions, holdout_split, synopsis_words
from reelmeter.operators.newest import get_latest_titles
from reelmeter.operators.skew import salted_join
from reelmeter.sources.folders import materialize

# Brazil's age ratings; `L` is for all ages. Any other value is treated as unknown.
AGE_RATINGS = ("L", "10", "12", "14", "16", "18")


def predict_age_ratings(listings: DataFrame) -> Predictions:
    """Compute a `predicted_label` for the latest listing of each url using naive Bayes.

    The model is a DataFrame of word counts, so training is an aggregation, inference is a join,
    and there is no limit on vocabulary size.
    The evaluation reports `accuracy` on the test split and the `baseline_accuracy` of always
    predicting the majority class.
    """
    label = F.when(F.col("age_rating").isin(*AGE_RATINGS), F.col("age_rating"))
    words = F.array_append(synopsis_words(), F.concat(F.lit("category:"), "category"))
    words = F.transform(words, lambda word: F.xxhash64(word))
    titles = materialize(
        get_latest_titles(listings)
        .withColumn("label", label)
        .select("url", holdout_split("label"), "label", words.alias("words"))
    )
    train = titles.filter("split = 'train'")
    label_counts = dict(train.groupBy("label").count().collect()) or {AGE_RATINGS[0]: 1}
    labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))
    majority_label = F.lit(labels[0])

    # Ties resolve to the more frequent label.
    scores = F.array(
        *(
            F.expr(
                f"{math.log(label_counts[label])!r}D + coalesce(evidence_{label}, 0)"
            )
            for label in labels
        )
    )
    predicted_label = F.element_at(
        F.lit(labels), F.array_position(scores, F.array_max(scores)).cast("int")
    )
    predictions = titles.join(
        _compute_log_likelihoods(titles, labels), "url", "left"
    ).select("url", "split", "label", predicted_label.alias("predicted_label"))
    evaluation = (
        predictions.filter("split = 'test'")
        .withColumn("baseline", majority_label)
        .selectExpr(
            "count(*) as n_test",
            "avg(int(predicted_label = label)) as accuracy",
            "avg(int(baseline = label)) as baseline_accuracy",
        )
    )
    return Predictions(predictions, evaluation)


def _compute_log_likelihoods(titles: DataFrame, labels: list[str]) -> DataFrame:
    """Compute the log likelihood per url and label, ignoring out-of-vocabulary words."""
    title_words = titles.selectExpr("url", "split", "label", "explode(words) as word")
    word_counts = materialize(
        title_words.filter("split = 'train'")
        .groupBy("word")
        .agg(
            *(
                F.expr(f"count_if(label = '{label}') + 1 as n_{label}")
                for label in labels
            )
        )
    )
    totals = (f"coalesce(sum(n_{label}), 1)" for label in labels)
    vocab_size, *totals = word_counts.selectExpr("count(*)", *totals).first()
    log_likelihoods = (
        F.expr(f"sum(ln(n_{label} / {total})) as evidence_{label}")
        for label, total in zip(labels, totals)
    )
    in_vocab_words = salted_join(
        title_words, word_counts, ["word"], lookup_rows=vocab_size
    )
    return in_vocab_words.groupBy("url").agg(*log_likelihoods)
