"""Tests for physical plans and for correctness under skew (one key holding a third of the rows)."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmeter.operators import candidates, skew
from reelmeter.operators.newest import get_latest_listings
from reelmeter.queries import (
    crawls,
    crawls_sql,
    history,
    history_sql,
    quality,
    quality_sql,
    reports,
    titles,
    titles_sql,
)
from reelmeter.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan

LAZY_QUERIES = [
    reports.catalog_size,
    reports.comparison_table,
    reports.full_scorecard,
    reports.min_max_scale,
    titles.catalog_cube,
    titles.listings_with_provider_count,
    titles.provider_overlap,
    titles.best_subscription_bundles,
    history.crawl_sessions,
    history.title_moves_between_providers,
    history.weekly_cost_at_fee_in_force,
    crawls.listing_coverage,
    crawls.attach_details,
    quality.clean_html_items,
    quality.reconcile_feeds,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.catalog_size, {"provider_id", "category"}),
        (reports.catalog_quality, {"provider_id", "rating", "votes"}),
        (reports.decades_long, {"provider_id", "release_year"}),
        (reports.exclusivity, {"provider_id", "title"}),
    ],
)
def test_report_scans_listings_once_with_column_pruning(
    spark, data_dir, settings, query, columns
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(query(spark, data_dir))
    (read_schema,) = re.findall(r"listings\.parquet.*ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    "query",
    [
        crawls.explode_title_list,
        crawls.flatten_title_details,
        crawls.listing_coverage,
        crawls.missing_list_pages,
        crawls.payload_schema_drift,
        crawls.popularity_rank_moves,
    ],
)
def test_each_response_body_is_parsed_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("parseJson") == 1


def test_converts_responses_to_listings_without_shuffle(spark, data_dir):
    plan = get_physical_plan(
        candidates.from_responses(read_table(spark, data_dir, "detail_responses"))
    )
    assert "Exchange" not in plan and plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "query", [titles.latest_listings, titles.top_titles_per_provider]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    shuffle_inputs = re.findall(
        r" Exchange .*\n(.*)", get_physical_plan(query(spark, data_dir))
    )
    assert shuffle_inputs
    assert all(re.search("WindowGroupLimit.*Partial", node) for node in shuffle_inputs)


def test_get_latest_listings_is_idempotent(spark, odd_dir):
    listings_df = read_table(spark, odd_dir, "listings")
    assert_same_rows(
        get_latest_listings(get_latest_listings(listings_df.repartition(5))),
        get_latest_listings(listings_df),
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key, and a lookup missing some keys."""
    skewed_df = spark.range(9000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 1)) as key"
    )
    return skewed_df, spark.range(0, 60, 2).selectExpr("id as key", "-id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 200)
    df, lookup_df = skewed
    assert_same_rows(
        skew.salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_only_hot_key_is_salted(skewed):
    salted_df, lookup_df = skew.salt_hot_keys(*skewed, ["key"], rows_per_slice=200)
    assert (
        salted_df.groupBy("key", skew.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 600
    )
    replica_counts = Counter(row.key for row in lookup_df.collect())
    assert replica_counts.pop(0) == math.ceil(salted_df.filter("key = 0").count() / 200)
    assert set(replica_counts.values()) == {1}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (history.title_change_history, history_sql.TITLE_CHANGE_HISTORY),
        (history.crawl_sessions, history_sql.CRAWL_SESSIONS),
        (history.availability_spells, history_sql.AVAILABILITY_SPELLS),
        (
            history.title_moves_between_providers,
            history_sql.TITLE_MOVES_BETWEEN_PROVIDERS,
        ),
        (crawls.popularity_rank_moves, crawls_sql.POPULARITY_RANK_MOVES),
        (crawls.attach_details, crawls_sql.ATTACH_DETAILS),
        (quality.resolve_provider_ids, quality_sql.RESOLVE_PROVIDER_IDS),
        (titles.cheapest_provider_per_title, titles_sql.CHEAPEST_PROVIDER_PER_TITLE),
        (titles.listings_with_provider_count, titles_sql.LISTINGS_WITH_PROVIDER_COUNT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_with_low_skew_threshold_and_no_broadcast(
    spark, any_dir, settings, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 6)
    settings("spark.sql.shuffle.partitions", "61")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(query(spark, any_dir), connect_duckdb(any_dir).sql(sql).fetchall())
