"""Queries that extract data from raw crawl responses and pages and audit crawl completeness."""

from pyspark.sql import DataFrame, SparkSession

from reelmeter.functions.markup import TITLE_FIELDS
from reelmeter.operators import (
    api_extraction,
    candidates,
    crawl_audit,
    html_extraction,
    popularity,
    schema_drift,
)
from reelmeter.queries.inputs import resolve_output_path
from reelmeter.sources.tables import read_raw_table, read_table
from reelmeter.sources.versions import SnapshotTable


def _read_api_crawl(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(
        read_raw_table(spark, data_dir, f"{kind}_responses")
        for kind in ("list", "detail")
    )


def explode_title_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw list responses into one row per title, with its position."""
    list_responses = read_raw_table(spark, data_dir, "list_responses")
    return api_extraction.explode_title_list(list_responses.drop("fetched_at"))


def flatten_title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parseable detail response into a raw item, before cleaning."""
    return api_extraction.flatten_title_details(
        read_raw_table(spark, data_dir, "detail_responses")
    )


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed title to the raw fields of its latest detail response to preview a load."""
    list_responses, detail_responses = _read_api_crawl(spark, data_dir)
    listed_titles = api_extraction.rank_listed_titles(list_responses).select(
        "provider_id", "category", "path", "list_rank"
    )
    return candidates.join_latest_details(listed_titles, detail_responses).select(
        *listed_titles.columns, "detail_id", "fault", *api_extraction.DETAIL_FIELDS
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed responses. Returns the reason and location of each parse error."""
    list_responses, detail_responses = _read_api_crawl(spark, data_dir)
    rejected = api_extraction.get_rejected_responses(
        list_responses, "list"
    ).unionByName(
        api_extraction.get_rejected_responses(detail_responses, "detail"),
        allowMissingColumns=True,
    )
    quarantine = SnapshotTable(spark, resolve_output_path(spark, output)).replace(
        rejected
    )
    return quarantine.select("kind", "response_id", "provider_id", "reason", "location")


def extract_grid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title links from the raw grid pages."""
    pages = read_raw_table(spark, data_dir, "grid_pages")
    return html_extraction.extract_grid_links(pages.drop("fetched_at"))


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six raw text fields from each detail page, before cleaning."""
    pages = read_raw_table(spark, data_dir, "detail_pages")
    items = html_extraction.extract_detail_fields(pages.drop("fetched_at"))
    return items.select("page_id", "provider_id", "category", *TITLE_FIELDS, "url")


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pagination progress per provider and category, with each crawl's resume offset."""
    return crawl_audit.listing_coverage(
        read_raw_table(spark, data_dir, "list_responses"),
        read_table(spark, data_dir, "providers"),
    )


def missing_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list pages that are missing or malformed."""
    return crawl_audit.missing_list_pages(
        read_raw_table(spark, data_dir, "list_responses")
    )


def pending_detail_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the API crawler's queue: listed titles without a parseable response."""
    pending = crawl_audit.pending_detail_requests(*_read_api_crawl(spark, data_dir))
    return SnapshotTable(spark, resolve_output_path(spark, output)).replace(pending)


def pending_page_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the web crawler's queue: linked titles without a usable page."""
    pending = crawl_audit.pending_page_requests(
        read_raw_table(spark, data_dir, "grid_pages"),
        read_raw_table(spark, data_dir, "detail_pages"),
    )
    return SnapshotTable(spark, resolve_output_path(spark, output)).replace(pending)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types of detail payloads per day to detect API schema drift."""
    return schema_drift.payload_schema_drift(
        read_raw_table(spark, data_dir, "detail_responses")
    )


def popularity_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's change in popularity rank between crawls, per provider."""
    return popularity.popularity_rank_moves(
        read_raw_table(spark, data_dir, "list_responses")
    )
