"""Transform landed records into candidates: cleaned, validated rows that the store can append.

A candidate has all listing columns except `listing_id`, plus `source_id` (the id of the landed
record), `violations` (null if valid) and `record` (the source fields to retain on rejection).
Batch and streaming loads share these steps.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.markup import TITLE_FIELDS
from reelmeter.operators.api_extraction import DETAIL_FIELDS, extract_detail_items
from reelmeter.operators.cleaning import clean_api_items, clean_html_items
from reelmeter.operators.filters import select_where
from reelmeter.operators.html_extraction import extract_detail_fields
from reelmeter.operators.newest import newest
from reelmeter.operators.providers import slugs_to_codes
from reelmeter.operators.skew import salted_join
from reelmeter.operators.validation import validate_listings
from reelmeter.schemas import SITE_ORIGIN
from reelmeter.sources.folders import materialize

RESPONSE_RECORD_COLUMNS = ("crawl_id", "path", "body", "fetched_at")
PAGE_RECORD_COLUMNS = (*TITLE_FIELDS, "fetched_at")


def _with_source(items: DataFrame, source_id: str, record: Sequence[str]) -> DataFrame:
    return items.selectExpr(
        "*", f"{source_id} as source_id", f"struct({', '.join(record)}) as record"
    )


def from_api_items(
    items: DataFrame,
    loaded_at: datetime | None = None,
    source_id: str = "item_id",
    record: Sequence[str] = ("*",),
) -> DataFrame:
    """Build one candidate per raw API item."""
    return validate_listings(
        clean_api_items(_with_source(items, source_id, record), loaded_at)
    )


def from_html_items(
    items: DataFrame,
    providers: DataFrame,
    loaded_at: datetime | None = None,
    source_id: str = "item_id",
    record: Sequence[str] = ("*",),
) -> DataFrame:
    """Build one candidate per raw HTML item, using the provider code so that reports include it."""
    items_with_codes = slugs_to_codes(_with_source(items, source_id, record), providers)
    return validate_listings(clean_html_items(items_with_codes, loaded_at))


def from_responses(
    detail_responses: DataFrame,
    loaded_at: datetime | None = None,
    origin: str = SITE_ORIGIN,
) -> DataFrame:
    """Build one candidate per detail response."""
    items = extract_detail_items(detail_responses, origin)
    return from_api_items(items, loaded_at, "response_id", RESPONSE_RECORD_COLUMNS)


def from_pages(
    detail_pages: DataFrame, providers: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Build one candidate per detail page."""
    items = extract_detail_fields(detail_pages)
    return from_html_items(items, providers, loaded_at, "page_id", PAGE_RECORD_COLUMNS)


def find_invalid_records(candidates: DataFrame) -> DataFrame:
    """Return the distinct records that a load would reject, with their `violations`."""
    return select_where(
        candidates, "violations is not null", "record.*", "violations"
    ).distinct()


def join_latest_details(
    listed_titles: DataFrame, detail_responses: DataFrame, origin: str = SITE_ORIGIN
) -> DataFrame:
    """Join each listed `path` to the raw item from its latest detail response across all runs.

    `detail_id` is the id of that response, or null if there is none. Responses are parsed before
    the shuffle, and `body` is retained only for those that a load would reject.
    """
    items = extract_detail_items(
        detail_responses.withColumnRenamed("response_id", "detail_id"), origin
    )
    raw_columns = (
        "detail_id",
        *RESPONSE_RECORD_COLUMNS,
        *DETAIL_FIELDS,
        "url",
        "fault",
    )
    parsed_responses = (
        from_api_items(items, source_id="detail_id", record=raw_columns)
        .select("record.*", "violations")
        .withColumn("body", F.expr("if(violations is null, null, body)"))
        .drop("violations")
    )
    latest = newest(parsed_responses, ["path"], ["fetched_at", "detail_id"])
    return salted_join(materialize(listed_titles), latest, ["path"], "left")


def join_latest_pages(links: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Join each linked `url` to the `page_id` and raw fields of its latest page (null if none).

    Text fields are extracted first to avoid shuffling the HTML.
    """
    items = extract_detail_fields(
        detail_pages.select("page_id", "url", "html", "fetched_at")
    )
    latest = newest(items, ["url"], ["fetched_at", "page_id"])
    return salted_join(materialize(links), latest, ["url"], "left")
