"""Tests for fuzzy title matching: shuffles, edge cases and skewed buckets."""

import re
import string
from itertools import combinations, product

import pytest

from reelmeter.operators import similarity, skew
from reelmeter.operators.similarity import similar_title_pairs
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_listing_rows,
    listings,
    get_physical_plan,
)
from tests.test_matching import brute_force_similar_pairs


def make_catalog_rows(titles):
    return make_listing_rows({"title": title, "release_year": 2020} for title in titles)


def get_final_plan(spark):
    pairs_df = similar_title_pairs(
        listings(spark, make_catalog_rows(["The Long Road", "The Lone Road"]))
    )
    assert len(pairs_df.collect()) == 1
    return get_physical_plan(pairs_df).partition("== Initial Plan ==")[0]


def capture_bucket_entries_and_candidates(spark, monkeypatch, titles, **options):
    """Return the bucket entries and candidate id pairs generated when matching `titles`."""
    generate_candidates = similarity._candidates
    captured = []

    def spy(entries_df):
        captured.extend([entries_df, generate_candidates(entries_df)])
        return captured[-1]

    monkeypatch.setattr(similarity, "_candidates", spy)
    similar_title_pairs(listings(spark, make_catalog_rows(titles)), **options)
    return captured


@pytest.mark.parametrize("crowded", [1, 500])
def test_ignores_nulls_and_deduplicates_pairs(spark, crowded):
    # These titles are synthetic test data.
    titles = [
        "The Long Road",
        "the long road",
        "The Lone Roads",
        "Short",
        "Shirt",
        "",
        None,
    ]
    groups = [("filmes", 2020), ("filmes", None), (None, 2020)]
    rows = [(1, *group, title) for group in groups for title in titles] * 2
    rows += [(2, "series", 2020, "The Long Toad"), (3, "filmes", 2021, "The Long Load")]
    df = make_dataframe(
        spark,
        "listing_id bigint, category string, release_year int, title string",
        rows,
    )
    assert_same_rows(
        similar_title_pairs(df, crowded=crowded),
        [
            ("filmes", 2020, "The Long Road", "the long road", 0),
            ("filmes", 2020, "The Lone Roads", "The Long Road", 2),
            ("filmes", 2020, "The Lone Roads", "the long road", 2),
        ],
    )


def test_deduplicates_pairs_without_extra_shuffle(spark):
    assert not re.search(
        r"Exchange hashpartitioning\(a_id#\w+, b_id#", get_final_plan(spark)
    )


def test_small_buckets_are_not_recounted(spark):
    pairs_df = similar_title_pairs(
        listings(spark, make_catalog_rows(["The Long Road", "The Lone Road"]))
    )
    assert "partial_count" not in get_physical_plan(pairs_df)


def test_unsplittable_hot_bucket_is_salted_without_losing_pairs(spark, monkeypatch):
    salt_hot_keys = skew.salt_hot_keys
    salted_results = []

    def spy(*args):
        salted_results.append(salt_hot_keys(*args))
        return salted_results[-1]

    monkeypatch.setattr(skew, "salt_hot_keys", spy)
    monkeypatch.setattr(similarity, "_PROBES_PER_SLICE", 10)
    rows = make_catalog_rows(
        f"Episode {n}" for n in [*range(120), *range(1000, 1040), *range(10000, 10020)]
    )
    pairs_df = similar_title_pairs(listings(spark, rows), crowded=8)
    assert_same_rows(pairs_df, brute_force_similar_pairs(rows))
    probes_df, _ = salted_results[-1]
    assert not probes_df.filter(f"{skew.SALT_COLUMN} > 0").isEmpty()


def test_title_substring_is_emitted_once_for_all_lengths(spark, monkeypatch):
    titles = [string.ascii_lowercase[:length] for length in range(8, 26)]
    entries_df, _ = capture_bucket_entries_and_candidates(spark, monkeypatch, titles)
    assert (
        entries_df.count()
        == entries_df.select("id", "bucket").distinct().count()
        < 8 * len(titles)
    )


def test_short_title_does_not_prevent_splitting_hot_bucket(spark, monkeypatch):
    codes = ["".join(letters) for letters in product("abc", repeat=5)]
    titles = [f"Episode {code}" for code in [*codes, "aaa"]]
    entries_df, _ = capture_bucket_entries_and_candidates(
        spark, monkeypatch, titles, crowded=30
    )
    assert (
        entries_df.filter("is_owner")
        .groupBy("bucket")
        .count()
        .filter("count > 30")
        .isEmpty()
    )


def test_title_shuffle_is_reused_for_both_sides_of_pair(spark):
    plan = get_final_plan(spark)
    id_exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning(id#" in line
    ]
    assert sorted("ReusedExchange" in line for line in id_exchanges) == [False, True]


def test_prunes_candidates_with_three_different_letters(spark, monkeypatch):
    suffixes = [
        "".join(letters) for letters in combinations(string.ascii_lowercase, 3)
    ][::13]
    titles = [f"The Long Road {suffix}" for suffix in suffixes]
    _, candidates_df = capture_bucket_entries_and_candidates(spark, monkeypatch, titles)
    assert candidates_df.count() == sum(
        bool(set(a) & set(b)) for a, b in combinations(suffixes, 2)
    )
