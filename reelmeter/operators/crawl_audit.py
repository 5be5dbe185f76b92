"""Audit the completeness of a landed crawl and identify what a restart must fetch.

A run is one pass through the list pages of a provider and category. Responses are projected to a
few small columns before any shuffle, and duplicate deliveries don't affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.markup import TITLE_FIELDS
from reelmeter.operators import api_extraction as api
from reelmeter.operators.html_extraction import (
    extract_detail_fields,
    extract_grid_links,
)
from reelmeter.operators.newest import newest
from reelmeter.operators.providers import attach_providers
from reelmeter.schemas import CATEGORIES, PAGE_SIZE
from reelmeter.session import get_shuffle_partitions

RUN_KEY = ("crawl_id", "provider_id", "category")

# Expected offsets for long runs are generated in parallel, in buckets of this size.
_OFFSET_BUCKET_SIZE = 1000


def listing_coverage(
    list_responses: DataFrame,
    providers: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Report each run's progress, based on the latest usable page at each offset.

    A run is `closed` once an empty page is returned; otherwise it resumes at `next_offset`.
    A provider and category pair with no run gets one row with a null `crawl_id`.
    """
    is_valid_path = "schema_of_variant(path) = 'STRING' and string(path) != ''"
    edges = f"try_variant_get(document, '{api.EDGES_PATH}')"
    no_edges = f"isnull({edges}) or is_variant_null({edges})"
    pages = (
        api.with_error_location(list_responses, "list")
        .withColumn("paths", api.extract_edge_paths())
        .selectExpr(
            "*",
            "location is null as usable",
            f"array_size(filter(paths, path -> {is_valid_path})) as n_titles",
            f"coalesce(array_size(paths) = 0, {no_edges}) as closes",
        )
    )
    runs = (
        newest(
            pages, [*RUN_KEY, "page_offset"], ["usable", "fetched_at", "response_id"]
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count_if(usable) as n_pages"),
            F.expr("sum(n_titles) as n_titles"),
            F.expr("bool_or(usable and closes) as closed"),
            F.expr("max(page_offset) filter (where usable) as last_offset"),
        )
    )
    expected_pairs = providers.select(
        "provider_id", F.explode(F.lit(list(categories))).alias("category")
    )
    landed_pairs = list_responses.select(expected_pairs.columns).distinct()
    missing_pairs = expected_pairs.join(
        landed_pairs, expected_pairs.columns, "left_anti"
    )
    matched_runs = attach_providers(
        runs.filter(runs.category.isin(*categories)), providers, "left_semi"
    )
    return matched_runs.unionByName(missing_pairs, allowMissingColumns=True).selectExpr(
        "provider_id",
        "category",
        "crawl_id",
        "coalesce(n_pages, 0) as n_pages",
        "coalesce(n_titles, 0) as n_titles",
        "coalesce(closed, false) as closed",
        f"if(closed, null, coalesce(last_offset + {page_size:d}, 0)) as next_offset",
    )


def missing_list_pages(
    list_responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the offsets with no usable page, up to each run's highest landed offset."""
    attempts = (
        api.with_error_location(list_responses, "list")
        .selectExpr(
            *RUN_KEY, "page_offset", "response_id", "location is null as usable"
        )
        .groupBy(*RUN_KEY, "page_offset")
        .agg(
            F.expr("count(distinct response_id) as n_attempts"),
            F.expr("max(usable) as usable"),
        )
    )
    step = _OFFSET_BUCKET_SIZE * page_size
    expected_offsets = (
        list_responses.groupBy(*RUN_KEY)
        .agg(F.expr("bigint(max(page_offset)) as last"))
        .selectExpr(*RUN_KEY, "last", f"explode(sequence(0L, last, {step})) as first")
        .repartition(
            get_shuffle_partitions(list_responses.sparkSession), *RUN_KEY, "first"
        )
        .selectExpr(
            *RUN_KEY,
            f"explode(sequence(first, least(last, first + {step - 1}), {page_size})) as at",
        )
        .selectExpr(*RUN_KEY, "int(at) as page_offset")
    )
    return (
        expected_offsets.join(attempts, [*RUN_KEY, "page_offset"], "left")
        .filter("usable is not true")
        .selectExpr(
            *RUN_KEY,
            "page_offset",
            "coalesce(n_attempts, 0) as n_attempts",
            "if(usable is null, 'not_landed', 'unusable') as reason",
        )
    )


def _find_unanswered_requests(
    requests: DataFrame, attempts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the requests for which no attempt produced a readable response.

    Uses a union and one aggregation instead of a join, so frequently requested titles (hot keys)
    are combined map-side.
    """
    return (
        requests.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("min(list_rank) as list_rank"),
            F.expr("count(distinct if(readable, null, attempt_id)) as n_attempts"),
            F.expr("max(fetched_at) as last_attempt_at"),
            F.expr("bool_or(readable) as answered"),
        )
        .filter("list_rank is not null and answered is not true")
        .drop("answered")
    )


def pending_detail_requests(
    list_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Return each run's listed paths that have no readable response, with failed attempt counts."""
    keys = [*RUN_KEY, "path"]
    requests = api.rank_listed_titles(list_responses).select(*keys, "list_rank")
    attempts = api.with_error_location(detail_responses, "detail").selectExpr(
        *keys, "response_id as attempt_id", "fetched_at", "location is null as readable"
    )
    return _find_unanswered_requests(requests, attempts, keys)


def pending_page_requests(grid_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return linked URLs for which no detail page yielded any field, with failed attempt counts.

    This covers pages that were missing, empty or rate limited ("too many requests").
    """
    links = extract_grid_links(grid_pages.select("page_id", "url", "html"))
    attempts = extract_detail_fields(
        detail_pages.select("page_id", "url", "html", "fetched_at")
    )
    return _find_unanswered_requests(
        links.selectExpr("url", "pos + 1 as list_rank"),
        attempts.selectExpr(
            "url",
            "page_id as attempt_id",
            "fetched_at",
            f"coalesce({', '.join(TITLE_FIELDS)}) is not null as readable",
        ),
        ["url"],
    )
