"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from reelmeter import schemas
from reelmeter.operators import sketches
from reelmeter.queries import estimates, titles_sql
from reelmeter.queries.shared_sql import WEEK
from tests.support import assert_same_rows, connect_duckdb, make_dataframe, records


@pytest.fixture
def large_history(spark):
    """Return 100,000 URLs for each of two providers, half shared, split evenly over two weeks."""
    return spark.range(200_000, numPartitions=4).selectExpr(
        "if(id < 100000, 'aaa', 'bbb') as provider_id",
        "concat('https://catalog.example/t/', if(id < 100000, id, id - 50000)) as url",
        "timestamp_ntz'2025-03-03' + make_dt_interval(int(id % 2) * 7) as extracted_at",
    )


def test_weekly_and_cumulative_distinct_counts_are_within_tolerance(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(f"""
        with dated as (select *, {WEEK} as week from listings where url is not null)
        select provider_id, until, count(*) filter (week = until),
            count(distinct url) filter (week = until), count(distinct url)
        from dated join (select distinct provider_id, week as until from dated) using (provider_id)
        where week <= until group by all
        """)
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_titles(spark, any_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (n_listings, *n_urls) in expected.items():
        assert actual[key][0] == n_listings
        assert actual[key][1:] == pytest.approx(n_urls, rel=0.05, abs=2)


def test_merges_sketches_from_separate_loads(large_history):
    sketches_df = sketches.build_weekly_url_sketches(large_history)
    rows = (
        sketches.estimate_distinct_titles(sketches_df.union(sketches_df))
        .orderBy("week")
        .collect()
    )
    assert [row.n_listings for row in rows] == [100_000] * 4
    assert [row.urls_in_week for row in rows] == pytest.approx([50_000] * 4, rel=0.03)
    assert [row.urls_to_date for row in rows] == pytest.approx(
        [5e4, 5e4, 1e5, 1e5], rel=0.03
    )


def test_overlap_is_within_tolerance_for_all_provider_pairs(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(titles_sql.PROVIDER_OVERLAP).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_provider_overlap(spark, any_dir).collect()
    }
    assert len(actual) == len(exact)
    for a, b, n_a, n_b, n_shared, _ in exact:
        n_either = n_a + n_b - n_shared
        assert actual[a, b] == pytest.approx(
            (n_either, n_shared), abs=max(2, 0.04 * n_either)
        )


def test_overlap_is_within_tolerance_when_catalogs_exceed_sketch_size(
    spark, large_history
):
    providers_df = make_dataframe(
        spark, schemas.PROVIDERS, [("aaa", "a"), ("bbb", "b")]
    )
    (row,) = sketches.approx_provider_overlap(large_history, providers_df).collect()
    assert (row.n_either, row.n_shared) == pytest.approx((150_000, 50_000), abs=3000)


def test_quantiles_are_input_values_within_rank_error(spark, any_dir):
    slugs = {
        row["provider_id"]: row["provider"] for row in records(any_dir, "providers")
    }
    groups = defaultdict(list)
    for row in records(any_dir, "listings"):
        for metric in ("rating", "votes", "runtime_min"):
            if row["provider_id"] in slugs and row[metric] is not None:
                groups[slugs[row["provider_id"]], row["category"], metric].append(
                    row[metric]
                )
    actual = estimates.approx_catalog_quantiles(spark, any_dir).collect()
    expected = [
        (*key, p, len(values))
        for key, values in groups.items()
        for p in (10, 50, 90, 99)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    for row in actual:
        values = groups[row[:3]]
        assert row.value in values
        assert (
            sum(v < row.value for v in values)
            <= (row.percentile + 1) / 100 * len(values) + 1
        )
        assert (
            sum(v <= row.value for v in values)
            >= (row.percentile - 1) / 100 * len(values) - 1
        )


def assert_heavy_hitters(actual, counts, inverse_support):
    total = sum(counts.values())
    tolerance = total / inverse_support / 2
    assert {row.url for row in actual} >= {
        url for url, n in counts.items() if n >= 2 * tolerance
    }
    for url, estimate, n_total in actual:
        assert n_total == total
        assert counts[url] >= tolerance and abs(estimate - counts[url]) <= tolerance


def test_finds_most_refetched_urls(spark, any_dir):
    counts = Counter(
        row["url"] for row in records(any_dir, "listings") if row["url"] is not None
    )
    assert_heavy_hitters(
        estimates.approx_most_refetched_urls(spark, any_dir).collect(), counts, 1000
    )


def test_finds_heavy_hitter_that_is_rare_in_most_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    urls = [
        "uneven" if n < 55 or n % 20 == 0 else f"rare {n % 400}" for n in range(1000)
    ]
    history_df = make_dataframe(spark, "url string", [(url,) for url in urls])
    actual = sketches.approx_most_refetched_urls(history_df, one_in=10).collect()
    assert [row.url for row in actual] == ["uneven"]
    assert_heavy_hitters(actual, Counter(urls), 10)
