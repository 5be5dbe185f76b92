"""Jobs that ingest raw data into the catalog store.

Every job takes a `load_name`, which acts as an idempotency key, and a `loaded_at` timestamp to set
on the listings. Records that fail validation are written to the store's rejects table.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from reelmeter.operators import candidates
from reelmeter.operators.api_extraction import rank_listed_titles
from reelmeter.operators.html_extraction import extract_grid_links
from reelmeter.schemas import LISTING_COLUMNS, SITE_ORIGIN
from reelmeter.sources.folders import materialize
from reelmeter.sources.store import CatalogStore


def load_api_items(
    store: CatalogStore,
    items: DataFrame,
    load_name: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Clean, validate and append raw API items. Returns the new listings."""
    store.append(candidates.from_api_items(items, loaded_at), load_name)
    return store.listings(load_name)


def load_html_items(
    store: CatalogStore,
    items: DataFrame,
    load_name: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Parse, validate and append raw HTML items. Returns the new listings."""
    store.append(
        candidates.from_html_items(items, store.providers(), loaded_at), load_name
    )
    return store.listings(load_name)


def ingest_api_details(
    store: CatalogStore,
    detail_responses: DataFrame,
    load_name: str,
    loaded_at: datetime | None = None,
    origin: str = SITE_ORIGIN,
) -> DataFrame:
    """Append one listing per valid detail response. Returns the new listings."""
    store.append(
        candidates.from_responses(detail_responses, loaded_at, origin), load_name
    )
    return store.listings(load_name)


def ingest_html_details(
    store: CatalogStore,
    detail_pages: DataFrame,
    load_name: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append one listing per valid detail page. Returns the new listings."""
    store.append(
        candidates.from_pages(detail_pages, store.providers(), loaded_at), load_name
    )
    return store.listings(load_name)


def ingest_api_crawl(
    store: CatalogStore,
    list_responses: DataFrame,
    detail_responses: DataFrame,
    load_name: str,
    loaded_at: datetime | None = None,
    origin: str = SITE_ORIGIN,
) -> DataFrame:
    """Append one listing per listed title, using its latest detail response and the list's provider.

    Returns the manifest: every listed title with its `status`, which is `loaded`, `rejected` or
    `unanswered`.
    """
    listed_titles = rank_listed_titles(list_responses).select(
        "provider_id", "category", "path", "list_rank"
    )
    items = candidates.join_latest_details(listed_titles, detail_responses, origin)
    validated = candidates.from_api_items(
        items, loaded_at, "detail_id", candidates.RESPONSE_RECORD_COLUMNS
    )
    return _append_matched_candidates(
        store, validated, load_name, "path", "list_rank"
    ).selectExpr(
        *listed_titles.columns,
        "source_id as detail_id",
        "case when source_id is null then 'unanswered' when violations is null then 'loaded'"
        " else 'rejected' end as status",
        "if(violations is null, title, null) as title",
    )


def ingest_html_crawl(
    store: CatalogStore,
    grid_pages: DataFrame,
    detail_pages: DataFrame,
    load_name: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append one listing per grid link, using its latest detail page and the grid's provider.

    Returns the manifest: every link with its matching `page_id` and `title`, if any.
    """
    links = extract_grid_links(
        grid_pages.select("provider_id", "category", "url", "html")
    )
    items = candidates.join_latest_pages(links, detail_pages)
    validated = candidates.from_html_items(
        items, store.providers(), loaded_at, "page_id", candidates.PAGE_RECORD_COLUMNS
    )
    return _append_matched_candidates(store, validated, load_name).selectExpr(
        "provider_id", "category", "url", "source_id as page_id", "title"
    )


def _append_matched_candidates(
    store: CatalogStore, validated: DataFrame, load_name: str, *extra_columns: str
) -> DataFrame:
    """Append candidates with a non-null `source_id`. Returns all candidates, materialized once."""
    materialized = materialize(
        validated.selectExpr(
            *LISTING_COLUMNS[1:],
            *extra_columns,
            "source_id",
            "violations",
            "if(violations is null, null, record) as record",
        )
    )
    store.append(materialized.filter("source_id is not null"), load_name)
    return materialized
