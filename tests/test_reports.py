"""Tests for reports and scores, using a catalog small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmeter.functions.arithmetic import exact_mean, exact_sum, rounded_ratio
from reelmeter.operators import long_form, scores
from reelmeter.operators.exclusivity import count_exclusive_listings
from reelmeter.operators.profile import (
    Rules,
    compute_provider_metrics,
    build_provider_profile,
)
from reelmeter.operators.providers import select_providers, with_display_names
from reelmeter.sources.tables import load_providers
from tests.support import assert_same_rows, make_dataframe, listings, to_tuples

CATALOG_COLUMNS = (
    "provider_id",
    "category",
    "title",
    "release_year",
    "runtime_min",
    "rating",
    "votes",
)
CATALOG_ROWS = [
    ("nfx", "filmes", "A", 2025, 89, 8.0, 1001),
    ("nfx", "filmes", "B", 2020, 90, 7.0, 5000),
    ("nfx", "filmes", "C", 2019, 120, 9.0, 1000),
    ("nfx", "series", "D", 2023, 44, 6.9, 2000),
    ("nfx", "series", "D", 2023, 45, 6.6, 2000),
    ("nfx", "filmes", None, None, 121, None, 3000),
    ("prv", "filmes", "A", 1979, 100, 7.5, 1500),
    ("prv", "filmes", "E", 1980, None, 5.0, 1500),
    ("prv", "filmes", "e", 1999, 60, None, None),
    ("mxx", "series", "F", 2000, 30, 9.5, 10),
    ("zzz", "filmes", "B", 2010, 95, 7.0, 5000),
]
NFX = "netflix"
PRV = "amazon-prime-video"
MXX = "max"
NFX_FEE = Decimal("20.90")
PRV_FEE = Decimal("19.90")
MXX_FEE = Decimal("29.90")

# The mean rating 7.125, the cost 5.225 and the episode length 44.5 are exact rounding ties.
EXPECTED_REPORTS = {
    "catalog_size": [
        (NFX, NFX_FEE, 6, 4, 2, 66.7, 33.3),
        (PRV, PRV_FEE, 3, 3, 0, 100.0, 0.0),
        (MXX, MXX_FEE, 1, 0, 1, 0.0, 100.0),
    ],
    "catalog_quality": [
        (MXX, None, 0, 0, None, None),
        (NFX, 7.13, 2, 1, 40.0, 20.0),
        (PRV, 6.25, 1, 0, 50.0, 0.0),
    ],
    "catalog_recency": [
        (NFX, 2022.0, 4, 3, 80.0, 60.0),
        (MXX, 2000.0, 0, 0, 0.0, 0.0),
        (PRV, 1986.0, 0, 0, 0.0, 0.0),
    ],
    "decade_distribution": [
        (PRV, 1, 1, 1, 0, 0, 0),
        (MXX, 0, 0, 0, 1, 0, 0),
        (NFX, 0, 0, 0, 0, 1, 4),
    ],
    "cost_effectiveness": [
        (NFX, NFX_FEE, 6, 3.48, 2, 10.45, 5.23, 10.45),
        (PRV, PRV_FEE, 3, 6.63, 1, 19.9, 6.63, None),
        (MXX, MXX_FEE, 1, 29.9, 0, None, None, 29.9),
    ],
    "runtime_profile": [
        (PRV, 80, None, 1, 1, 0),
        (MXX, None, 30, 0, 0, 0),
        (NFX, 105, 45, 1, 2, 1),
    ],
    "exclusivity": [(MXX, 1, 1, 100.0), (PRV, 2, 3, 66.7), (NFX, 3, 5, 60.0)],
}


@pytest.fixture(scope="module")
def catalog(spark):
    return listings(
        spark, [dict(zip(CATALOG_COLUMNS, row)) for row in CATALOG_ROWS]
    ), load_providers(spark)


@pytest.fixture(scope="module")
def profile(catalog):
    return build_provider_profile(*catalog, Rules(as_of_year=2025))


def test_each_provider_is_scored_on_its_own_metrics(profile):
    actual = {row[0]: row[1:] for row in scores.full_scorecard(profile).collect()}
    assert actual[NFX] == pytest.approx((10, 5.65, 8.836120, 8, 6, 3.33))
    assert actual[PRV] == pytest.approx((5, 1.25, 7.782609, 0, 6.67, 0))
    assert actual[MXX] == pytest.approx((1.666667, None, 0, 0, 10, 10))


def test_provider_filter_changes_winners_but_not_scores(profile):
    (index_row,) = scores.value_index(profile, [PRV]).collect()
    assert (index_row.value_index, index_row.value_per_fee) == pytest.approx(
        (3.209, 0.1612563)
    )
    assert scores.full_scorecard(profile, [PRV]).first().quantity == 5
    winners_df = scores.best_in_class(profile, [PRV, MXX]).filter("best_total_titles")
    assert [row.provider for row in winners_df.collect()] == [PRV]


def test_value_index_uses_custom_weights(profile):
    size_only_weights = scores.ValueIndexWeights(
        size=1.5, quality=0, recency=0, exclusivity=0
    )
    assert (
        scores.value_index(profile, PRV, size_only_weights).first().value_index == 0.75
    )


@pytest.mark.parametrize(
    ("chosen", "count"), [(None, 3), ([], 0), ([MXX, "nobody"], 1)]
)
def test_selects_providers_by_slug(profile, chosen, count):
    assert select_providers(profile, chosen).count() == count


def test_metrics_respect_profile_config(catalog):
    metrics_df = compute_provider_metrics(
        *catalog, Rules(as_of_year=2001, min_votes=5, cost_digits=4)
    )
    actual = {row.provider: row for row in metrics_df.collect()}
    assert (
        actual[MXX].avg_rating,
        actual[MXX].n_last_2y,
        actual[NFX].cost_per_title,
    ) == (9.5, 1, 3.4833)


def test_recency_defaults_to_current_year(spark):
    rows = [
        {"provider_id": "nfx", "release_year": date.today().year - age}
        for age in (0, 4, 7)
    ]
    metrics = compute_provider_metrics(
        listings(spark, rows), load_providers(spark)
    ).first()
    assert (metrics.n_last_5y, metrics.n_last_2y) == (2, 1)


def test_remakes_are_exclusive_by_url_but_not_by_title(spark):
    remakes_df = listings(
        spark, [{"provider_id": p, "title": "Duna", "url": p} for p in ("a", "b")]
    )
    assert [
        row.n_exclusive for row in count_exclusive_listings(remakes_df).collect()
    ] == [0, 0]
    assert [
        row.n_exclusive for row in count_exclusive_listings(remakes_df, "url").collect()
    ] == [1, 1]


def test_unpivot_accepts_localized_labels(profile):
    long_df = long_form.unpivot_metrics(
        profile, value={"Filmes": "cost_per_movie", "Séries": "cost_per_series"}
    )
    assert to_tuples(select_providers(long_df, MXX)) == [
        (MXX, "Filmes", None),
        (MXX, "Séries", 29.9),
    ]


def test_display_name_falls_back_to_slug_for_unknown_provider(spark):
    report_df = make_dataframe(
        spark, "provider string, n int", [(MXX, 1), ("nobody", 2)]
    )
    assert_same_rows(
        with_display_names(report_df, load_providers(spark)),
        [("MAX", 1), ("nobody", 2)],
    )


def test_constant_column_scales_to_null(spark):
    df = make_dataframe(
        spark, "a int, b int", [(-(2**31), 4), (2**31 - 1, 4), (None, None)]
    )
    scaled_df = scores.min_max_scale(df, {"a": "a", "b": "b"}, scale=1)
    assert_same_rows(scaled_df, [(0, None), (1, None), (None, None)])


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        (1005, 1000, 1.01),
        (-1005, 1000, -1.01),
        (7125 * 10**12 - 1, 10**15, 7.12),
        (1, 0, None),
    ],
)
def test_ratios_are_rounded_once_half_away_from_zero(
    spark, numerator, denominator, expected
):
    df = spark.range(1).select(
        F.lit(numerator).alias("a"), F.lit(denominator).alias("b")
    )
    assert df.select(rounded_ratio("a", "b", 2)).first()[0] == expected


def test_exact_sum_uses_decimal_representation_of_doubles(spark):
    values = [0.1, 0.2, 7.12345, 6.933333333333334, -1e-7, 123456.5]
    df = make_dataframe(spark, "x double", zip([*values, None]))
    assert df.select(exact_sum("x")).first()[0] == (
        sum(Decimal(repr(x)) for x in values),
        0,
    )


def test_mean_rating_handles_extreme_values(spark):
    ratings = {
        "nfx": [1e15, 8.0],
        "prv": [5e14, 5e14],
        "mxx": [1e300, 3e300],
        "dnp": [1.5e308, 1.5e308],
        "pmp": [1e15, -1e15, 7.125 * 4, 0.0],
        "atp": [99_999_999.99, 0.02],
        "gop": [float("inf"), 1.0],
    }
    rows = [
        {"provider_id": p, "rating": r, "votes": 2000}
        for p in ratings
        for r in ratings[p]
    ]
    listings_df = listings(spark, rows)
    means = [
        500_000_000_000_004,
        5e14,
        2e300,
        1.5e308,
        7.125,
        50_000_000.005,
        float("inf"),
    ]
    unrounded_df = listings_df.groupBy("provider_id").agg(exact_mean("rating"))
    assert dict(unrounded_df.collect()) == pytest.approx(
        dict(zip(ratings, means)), rel=1e-15
    )
    metrics_df = compute_provider_metrics(listings_df, load_providers(spark)).select(
        "provider_id", "avg_rating"
    )
    rounded_means = {"pmp": 7.13, "atp": 50_000_000.01}
    assert dict(metrics_df.collect()) == dict(zip(ratings, means)) | rounded_means
