"""Tests for model accuracy on held-out data and neighbour search against a brute-force baseline."""

from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmeter.models import age_ratings, ratings
from reelmeter.models.age_ratings import AGE_RATINGS
from reelmeter.models.neighbours import find_cross_group_neighbours
from reelmeter.models.substitutes import (
    get_titles_with_providers,
    recommend_similar_titles,
    build_title_vectors,
)
from reelmeter.operators import skew
from reelmeter.queries import estimates
from reelmeter.sources.folders import materialize
from reelmeter.sources.tables import load_providers, read_table
from reelmeter.sources.versions import SnapshotTable
from tests.support import assert_same_rows, make_dataframe, listings, records


def load_titles_by_url(data_dir):
    rows = records(data_dir, "listings")
    rows.sort(key=lambda row: (row["extracted_at"] or datetime.min, row["listing_id"]))
    return {row["url"]: row for row in rows if row["url"] is not None}


def get_expected_split(title, label):
    return (
        "predict" if label is None else "train" if title["listing_id"] % 5 else "test"
    )


def test_predicts_rating_for_every_title(spark, any_dir):
    predictions = estimates.predict_missing_ratings(spark, any_dir).collect()
    expected = [
        (u, get_expected_split(t, t["rating"]), t["rating"])
        for u, t in load_titles_by_url(any_dir).items()
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(1 <= row.predicted_rating <= 10 for row in predictions)


def test_rating_model_beats_mean_baseline(spark, data_dir, tmp_path):
    predictions = estimates.predict_missing_ratings(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    mean = np.mean([row.rating for row in predictions if row.split == "train"])
    actual, predicted = np.array(
        [row[2:] for row in predictions if row.split == "test"]
    ).T
    rmse, baseline = (
        np.sqrt(np.mean((actual - estimate) ** 2)) for estimate in (predicted, mean)
    )
    assert rmse <= 0.9 * baseline
    metrics = SnapshotTable(spark, tmp_path).read().first()
    assert tuple(metrics) == pytest.approx((len(actual), rmse, baseline))


def test_predicts_age_rating_for_every_title(spark, any_dir):
    predictions = estimates.predict_age_ratings(spark, any_dir).collect()
    expected = []
    for url, title in load_titles_by_url(any_dir).items():
        label = title["age_rating"] if title["age_rating"] in AGE_RATINGS else None
        expected.append((url, get_expected_split(title, label), label))
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(row.predicted_label in AGE_RATINGS for row in predictions)


def test_age_rating_model_beats_majority_class_baseline(spark, data_dir, tmp_path):
    predictions = estimates.predict_age_ratings(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    ((majority_label, _),) = Counter(
        row.label for row in predictions if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.split == "test"]
    accuracy = np.mean([row.predicted_label == row.label for row in test_rows])
    baseline = np.mean([row.label == majority_label for row in test_rows])
    assert accuracy >= baseline + 0.3
    metrics = SnapshotTable(spark, tmp_path).read().first()
    assert tuple(metrics) == pytest.approx((len(test_rows), accuracy, baseline))


@pytest.mark.parametrize(
    ("predict", "column", "other_value"),
    [
        (ratings.predict_missing_ratings, "rating", 1.0),
        (age_ratings.predict_age_ratings, "age_rating", "18"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dir, predict, column, other_value
):
    listings_df = read_table(spark, data_dir, "listings")
    is_held_out = F.col("listing_id") % 5 == 0
    relabelled_df = listings_df.withColumn(
        column, F.when(is_held_out, other_value).otherwise(F.col(column))
    )
    before, after = (
        {row.url: row[-1] for row in predict(df).titles.collect()}
        for df in (listings_df, relabelled_df)
    )
    assert after == pytest.approx(before)


def load_segment_features(data_dir):
    feature_cols = ("release_year", "runtime_min", "rating", "votes")
    return {
        url: (*(title[name] for name in feature_cols[:3]), np.log(title["votes"]))
        for url, title in load_titles_by_url(data_dir).items()
        if all((title[name] or 0) > 0 for name in feature_cols)
    }


def test_assigns_segment_to_every_title_with_complete_features(spark, any_dir):
    assignments = estimates.title_segments(spark, any_dir).collect()
    features = load_segment_features(any_dir)
    assert sorted(row.url for row in assignments) == sorted(features)
    assert {row.segment for row in assignments} <= set(range(8))
    assert len({(features[url], segment) for url, segment in assignments}) == len(
        set(features.values())
    )


def test_segments_are_compact_and_summaries_are_written(spark, data_dir, tmp_path):
    assignments = dict(
        estimates.title_segments(spark, data_dir, output=str(tmp_path)).collect()
    )
    features = load_segment_features(data_dir)
    points, segments = np.array([features[url] for url in assignments]), np.array(
        list(assignments.values())
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segments == segments) >= 0.97

    snapshot_path = SnapshotTable(spark, tmp_path).current_path()
    profiles_df = spark.read.parquet(f"{snapshot_path}/profiles")
    assert_same_rows(
        profiles_df.select("segment", "n_titles"), Counter(assignments.values()).items()
    )
    shares_df = (
        spark.read.parquet(f"{snapshot_path}/provider_shares")
        .groupBy("provider_id")
        .sum("share_pct")
    )
    assert {round(total, 6) for _, total in shares_df.collect()} == {100}


def test_neighbour_search_has_high_recall_on_title_vectors(spark, data_dir):
    catalog = (read_table(spark, data_dir, name) for name in ("listings", "providers"))
    items_df = materialize(
        build_title_vectors(materialize(get_titles_with_providers(*catalog)))
    )
    rows = items_df.collect()
    index_by_term = {
        term: n for n, term in enumerate({term for row in rows for term in row.terms})
    }
    vectors = np.zeros((len(rows), len(index_by_term)))
    for vector, row in zip(vectors, rows):
        vector[[index_by_term[term] for term in row.terms]] = list(row.terms.values())
    vectors = np.hstack([vectors, [row.point for row in rows]])
    sq_norms = (vectors**2).sum(axis=1)
    groups = np.array([str(row.group) for row in rows])
    distances = np.sqrt(
        np.maximum(sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T, 0)
    )
    distances[groups[:, None] == groups] = np.inf

    actual = find_cross_group_neighbours(items_df, 3).collect()
    index_by_id = {row.id: n for n, row in enumerate(rows)}
    query_idx, neighbour_idx = (
        [index_by_id[row[name]] for row in actual] for name in ("id", "neighbour")
    )
    assert [row.distance for row in actual] == pytest.approx(
        distances[query_idx, neighbour_idx], abs=1e-6
    )
    assert (
        np.mean(
            distances[query_idx, neighbour_idx]
            <= np.sort(distances)[query_idx, 2] + 1e-9
        )
        >= 0.9
    )


def test_finds_cross_group_neighbours_despite_same_group_duplicates(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 150)
    rows = [(f"copy {n}", "a", [0.5], {7: 1.0}) for n in range(600)]
    rows += [("far", "b", [6.0], {8: 1.0}), ("shared", None, [-6.0], {})]
    schema = "id string, group string, point array<double>, terms map<bigint, double>"
    items_df = make_dataframe(spark, schema, rows)
    actual_df = (
        find_cross_group_neighbours(items_df, 3)
        .filter("id != 'far'")
        .select("rank", "neighbour")
    )
    assert_same_rows(actual_df, [(1, "far"), (2, "shared")] * 600)


ITEM_SCHEMA = "id string, group string, point array<double>, terms map<bigint, double>"


def make_random_items(n_items, groups, n_words=60):
    rng = np.random.default_rng(0)
    rows = []
    for n in range(n_items):
        terms = dict.fromkeys(rng.choice(n_words, 6, replace=False).tolist(), 0.5**0.5)
        rows.append(
            (f"item {n}", groups[n % len(groups)], rng.normal(size=3).tolist(), terms)
        )
    return rows


def check_neighbours_in_top_k(rows, actual, k):
    """Validate the results and return, per item, whether each neighbour is in the exact top `k`."""
    ids, groups, points, terms = zip(*rows)
    vocabulary = sorted({word for weights in terms for word in weights})
    vectors = np.hstack(
        [points, [[weights.get(word, 0) for word in vocabulary] for weights in terms]]
    )
    sq_norms = (vectors**2).sum(axis=1)
    group_labels = np.array([str(group) for group in groups])
    distances = np.sqrt(
        np.maximum(sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T, 0)
    )
    distances[group_labels[:, None] == group_labels] = np.inf
    kth_distances = np.sort(distances)[:, k - 1]
    index_by_id = {item_id: n for n, item_id in enumerate(ids)}

    expected_ranks = [
        (item_id, n + 1)
        for item_id, group in zip(ids, groups)
        if group
        for n in range(k)
    ]
    assert_same_rows([(row.id, row.rank) for row in actual], expected_ranks)
    assert len({(row.id, row.neighbour) for row in actual}) == len(actual)
    hits = defaultdict(list)
    for row in actual:
        distance = distances[index_by_id[row.id], index_by_id[row.neighbour]]
        assert row.distance == pytest.approx(distance, abs=1e-6)
        hits[row.id].append(distance <= kth_distances[index_by_id[row.id]] + 1e-6)
    return hits


@pytest.mark.parametrize("drift", [0, 1e-7], ids=["equal", "nearly equal"])
def test_duplicates_match_their_original_in_skewed_data(spark, drift):
    rows = make_random_items(2000, ["b", "c", "d", None])
    original_id, _, point, terms = rows[0]
    duplicates = [
        (f"copy {n}", "a", [x + n * drift for x in point], terms) for n in range(1000)
    ]
    actual = find_cross_group_neighbours(
        make_dataframe(spark, ITEM_SCHEMA, rows + duplicates), 3
    ).collect()
    nearest_by_id = {row.id: row.neighbour for row in actual if row.rank == 1}
    assert sum(
        nearest_by_id[item_id] == original_id for item_id, *_ in duplicates
    ) == len(duplicates)
    hits = check_neighbours_in_top_k(rows + duplicates, actual, 3)
    for subset in (duplicates, rows):
        assert np.mean([hits[item_id] for item_id, group, *_ in subset if group]) >= 0.9


def test_items_with_too_few_candidates_get_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr("reelmeter.models.neighbours._BLOCK", 40, raising=False)
    rows = [(*row[:3], {}) for row in make_random_items(300, ["a", "a", "b", None])]
    rows += [(f"copy {n}", *rows[2][1:]) for n in range(5)]
    actual = find_cross_group_neighbours(
        make_dataframe(spark, ITEM_SCHEMA, rows), 3, reach=1
    ).collect()
    assert all(
        all(hits) for hits in check_neighbours_in_top_k(rows, actual, 3).values()
    )


def test_neighbours_are_independent_of_partition_count(spark, settings):
    items_df = make_dataframe(
        spark,
        ITEM_SCHEMA,
        make_random_items(900, ["a"] * 7 + ["b", "c", None], n_words=30),
    )
    results = []
    for n_partitions in (1, 61):
        settings("spark.sql.shuffle.partitions", str(n_partitions))
        results.append(find_cross_group_neighbours(items_df, 1, reach=2).collect())
    assert_same_rows(*results)


def test_multi_pass_search_matches_single_pass_and_breaks_ties_by_smaller_id(
    spark, monkeypatch
):
    monkeypatch.setattr("reelmeter.models.neighbours._SPAN_ITEMS", 20)
    rows = make_random_items(400, ["a", "b", "c", None], n_words=30)
    rows += [
        (f"tied {n:02}", "a", [5.0] * 3, {100: 1.0, 101 + n: 1.0}) for n in range(60)
    ]
    items_df = make_dataframe(
        spark, ITEM_SCHEMA, [*rows, ("hub", "b", [5.0] * 3, {100: 1.0})]
    )
    single_pass = find_cross_group_neighbours(items_df, 2, reach=2).collect()
    monkeypatch.setattr("reelmeter.models.neighbours._PASS_ENTRIES", 1)
    monkeypatch.setattr("reelmeter.models.neighbours._CHUNK_ENTRIES", 50)
    multi_pass = find_cross_group_neighbours(items_df, 2, reach=2).collect()
    assert_same_rows(multi_pass, single_pass)
    hub_neighbours = [
        (row.rank, row.neighbour) for row in multi_pass if row.id == "hub"
    ]
    assert_same_rows(hub_neighbours, [(1, "tied 00"), (2, "tied 01")])


def test_recall_stays_high_when_candidate_lists_far_exceed_search_window(
    spark, monkeypatch
):
    monkeypatch.setattr("reelmeter.models.neighbours._SPAN_ITEMS", 20, raising=False)
    rows = make_random_items(3000, ["a", "b", "c", None])
    actual = find_cross_group_neighbours(
        make_dataframe(spark, ITEM_SCHEMA, rows), 2, reach=2
    ).collect()
    assert np.mean(list(check_neighbours_in_top_k(rows, actual, 2).values())) >= 0.9


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file the session has on disk."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_neighbour_search_has_bounded_shuffle_disk_usage(spark, monkeypatch):
    rng, rows = np.random.default_rng(0), []
    vocabulary = rng.integers(2**62, size=200)
    for row in make_random_items(2000, ["a", "b", "c"]):
        terms = zip(
            rng.choice(vocabulary, 20, replace=False).tolist(), rng.random(20).tolist()
        )
        rows.append((*row[:3], dict(terms)))
    items_df = make_dataframe(spark, ITEM_SCHEMA, rows)
    existing_files = get_shuffle_file_sizes(spark)
    disk_usage = []

    def track_disk_usage(action):
        def wrapper(*args):
            result = action(*args)
            disk_usage.append(
                sum(
                    n
                    for file, n in get_shuffle_file_sizes(spark).items()
                    if file not in existing_files
                )
            )
            return result

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            type(items_df), name, track_disk_usage(getattr(type(items_df), name))
        )
    assert len(find_cross_group_neighbours(items_df, 3).collect()) == 3 * len(rows)
    term_bytes = 16 * 20 * len(rows)
    assert 0 < max(disk_usage) < 12 * term_bytes
    assert disk_usage[-1] < term_bytes


@pytest.mark.parametrize("n_others", [3, 900])
def test_single_rare_shared_term_determines_substitute(spark, n_others):
    def make_title(url, provider_id, *words):
        synopsis = " ".join(["a story about", *words])
        return {"url": url, "provider_id": provider_id, "synopsis": synopsis}

    rows = [make_title(f"other {n}", "prv", f"word{n % 300}") for n in range(n_others)]
    rows += [
        make_title("asked", "nfx", "zeppelins"),
        make_title("wanted", "prv", "Zeppelins!"),
    ]
    actual_df = recommend_similar_titles(
        listings(spark, rows), load_providers(spark), top=1
    )
    assert actual_df.filter("url = 'asked'").first().substitute_url == "wanted"


def test_rare_term_in_large_vocabulary_determines_age_rating(spark):
    common_text = " ".join(f"word{n}" for n in range(70_000))
    synopses = [
        ("L", common_text),
        ("18", common_text),
        ("L", "picnic"),
        ("18", "chainsaw"),
    ]
    synopses += [(None, "a picnic"), (None, "a chainsaw")]
    rows = [
        {"url": str(n), "age_rating": a, "synopsis": s}
        for n, (a, s) in enumerate(synopses)
    ]
    actual_df = age_ratings.predict_age_ratings(listings(spark, rows)).titles.filter(
        "label is null"
    )
    assert_same_rows(
        actual_df.select("url", "predicted_label"), [("4", "L"), ("5", "18")]
    )


def test_every_exclusive_title_gets_substitutes_from_other_providers(spark, any_dir):
    providers = records(any_dir, "providers")
    slugs = {
        row[key]: row["provider"]
        for key in ("provider", "provider_id")
        for row in providers
    }
    providers_by_url = defaultdict(set)
    for row in records(any_dir, "listings"):
        if row["url"] is not None and row["provider_id"] in slugs:
            providers_by_url[row["url"]].add(slugs[row["provider_id"]])
    actual = estimates.recommend_similar_titles(spark, any_dir).collect()
    expected = [
        (url, *names, n)
        for url, names in providers_by_url.items()
        if len(names) == 1
        for n in (1, 2, 3)
    ]
    assert_same_rows(
        [(row.url, row.provider, row.position) for row in actual], expected
    )
    for row in actual:
        assert row.substitute_provider in providers_by_url[row.substitute_url] - {
            row.provider
        }


def test_substitutes_are_similar_on_attributes_not_used_as_features(spark, data_dir):
    titles = load_titles_by_url(data_dir)
    actual = estimates.recommend_similar_titles(spark, data_dir).collect()
    pairs = [(titles[row.url], titles[row.substitute_url]) for row in actual]
    assert np.mean([a["category"] == b["category"] for a, b in pairs]) > 0.8
    age_pairs = [(a["age_rating"], b["age_rating"]) for a, b in pairs]
    random_baseline = 1 / len(AGE_RATINGS)
    assert (
        np.mean([a == b for a, b in age_pairs if {a, b} <= set(AGE_RATINGS)])
        > 2 * random_baseline
    )
