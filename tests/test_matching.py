"""Test entity resolution, fuzzy matching and subscription order against brute-force results."""

import random
import string
import time
import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from reelmeter.operators import skew
from reelmeter.operators.identity import connected_components
from reelmeter.operators.similarity import similar_title_pairs
from reelmeter.queries import titles
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_listing_rows,
    listings,
    records,
)


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_similar_pairs(rows):
    groups = defaultdict(set)
    for row in rows:
        if row["release_year"] is not None and len(row["title"] or "") >= 8:
            groups[row["category"], row["release_year"]].add(row["title"])
    return [
        (*blocking_key, a, b, distance)
        for blocking_key, names in groups.items()
        for a, b in combinations(sorted(names), 2)
        if (distance := edit_distance(a.lower(), b.lower())) <= 2
    ]


def find_connected_components(groups):
    """Map each node to its connected component by merging overlapping groups."""
    components = {}
    for group in groups:
        merged = frozenset(group).union(*(components.get(node, ()) for node in group))
        components |= dict.fromkeys(merged, merged)
    return components


def test_similar_title_pairs_match_brute_force_on_full_catalog(spark, any_dir):
    expected = brute_force_similar_pairs(records(any_dir, "listings"))
    assert_same_rows(titles.similar_title_pairs(spark, any_dir), expected)


@pytest.mark.parametrize("crowded", [0, 12, 10_000])
def test_finds_all_pairs_regardless_of_bucket_split_threshold(spark, crowded):
    rng = random.Random(3)
    alphabet = "aAbç\N{CLAPPER BOARD}İ "
    names = ["".join(rng.choices(alphabet, k=length)) for length in (8, 9, 10, 14)]
    while len(names) < 250:
        name = rng.choice(names)
        edit_index = rng.randrange(len(name) + 1)
        names.append(
            name[:edit_index]
            + rng.choice(["", *alphabet])
            + name[edit_index + rng.randrange(2) :]
        )
    rows = make_listing_rows({"title": name, "release_year": 2020} for name in names)
    expected = brute_force_similar_pairs(rows)
    assert len(expected) > 500
    assert_same_rows(
        similar_title_pairs(listings(spark, rows), crowded=crowded), expected
    )


@pytest.mark.parametrize(
    "template", ["{stock}{code}", "{code[0]}{code[1]}{stock}{code}"]
)
def test_matching_scales_to_many_long_titles_with_common_substring(spark, template):
    rng = random.Random(4)
    common_substring = "".join(rng.choices("abcdefgh ", k=192))
    codes = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(5000)}
    )
    names = [template.format(stock=common_substring, code=code) for code in codes]
    start = time.monotonic()
    listings_df = listings(
        spark, [{"title": name, "release_year": 2020} for name in names]
    )
    actual = (
        similar_title_pairs(listings_df)
        .select("title_a", "title_b", "distance")
        .collect()
    )
    assert time.monotonic() - start < 120

    # Codes within edit distance 2 can be made equal by deleting two characters from each.
    names_by_subsequence = defaultdict(set)
    for code, name in zip(codes, names):
        for subsequence in combinations(code, 4):
            names_by_subsequence[subsequence].add(name)
    candidate_pairs = {
        pair
        for group in names_by_subsequence.values()
        for pair in combinations(sorted(group), 2)
    }
    distances_df = make_dataframe(
        spark, "a string, b string", candidate_pairs
    ).selectExpr("*", "levenshtein(a, b) as d")
    assert actual
    assert_same_rows(actual, distances_df.filter("d <= 2"))


def test_identity_clusters_match_brute_force_on_full_catalog(spark, any_dir):
    providers_by_url = defaultdict(set)
    urls_by_match_key = defaultdict(set)
    for row in records(any_dir, "listings"):
        if row["url"] is not None:
            providers_by_url[row["url"]].add(row["provider_id"])
            text = unicodedata.normalize("NFKD", row["title"] or "").lower()
            title_key = "".join(
                c for c in text if unicodedata.category(c).startswith(("L", "Nd"))
            )
            if title_key and row["release_year"] is not None:
                urls_by_match_key[title_key, row["release_year"], row["category"]].add(
                    row["url"]
                )
    clusters = find_connected_components(
        [*urls_by_match_key.values(), *({url} for url in providers_by_url)]
    )
    expected = [
        (
            url,
            min(cluster),
            len(cluster),
            len(set().union(*map(providers_by_url.get, cluster))),
        )
        for url, cluster in clusters.items()
    ]
    assert_same_rows(titles.title_identity_clusters(spark, any_dir), expected)


def test_connected_components_with_long_chain_and_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 200)
    groups = [{f"chain {n:03}", f"chain {n + 1:03}"} for n in range(300) if n != 200]
    groups += [{f"crowd {n}" for n in range(500)}, {"crowd 7", "chain 300"}, {"alone"}]
    links = [(node, link) for link, group in enumerate(groups) for node in group]
    nodes_by_label = defaultdict(set)
    for node, label in connected_components(
        make_dataframe(spark, "node string, link int", links)
    ).collect():
        nodes_by_label[label].add(node)
    expected = set(find_connected_components(groups).values()) - {frozenset(["alone"])}
    assert set(map(frozenset, nodes_by_label.values())) == expected


def test_greedy_subscription_order_matches_brute_force_on_full_catalog(spark, any_dir):
    urls_by_provider = defaultdict(set)
    for row in records(any_dir, "listings"):
        urls_by_provider[row["provider_id"]] |= {row["url"]} - {None}

    def sort_key(provider):
        fee = provider["monthly_fee"]
        return (
            -len(urls_by_provider[provider["provider_id"]] - covered_urls),
            fee is None,
            fee,
            provider["provider"],
        )

    providers, covered_urls, total_fee, expected = (
        records(any_dir, "providers"),
        set(),
        0,
        [],
    )
    while providers and (
        new_urls := urls_by_provider[
            (best := min(providers, key=sort_key))["provider_id"]
        ]
        - covered_urls
    ):
        covered_urls |= new_urls
        total_fee += best["monthly_fee"] or 0
        expected.append(
            (
                len(expected) + 1,
                best["provider"],
                len(new_urls),
                len(covered_urls),
                total_fee,
            )
        )
    assert_same_rows(titles.greedy_subscription_order(spark, any_dir), expected)
