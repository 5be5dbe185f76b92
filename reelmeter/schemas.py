"""Data model: table schemas, catalog store constraints and constants for the crawled site."""

# One row per observation of a title on a provider in a crawl.
LISTINGS = (
    "listing_id bigint, provider_id string, category string, title string, release_year int, "
    "runtime_text string, runtime_min int, rating double, votes int, age_rating string, "
    "synopsis string, url string, extracted_at timestamp_ntz"
)

# The price list. `provider_id` is the provider code and `provider` is its slug.
PROVIDERS = "provider_id string, provider string, monthly_fee decimal(10,2), display_name string"

# Manually maintained versions of the price list. Rows with the same `valid_from` form one sheet.
PRICE_SHEETS = (
    "line_id bigint, valid_from date, provider_id string, provider string, "
    "monthly_fee decimal(10,2)"
)

# Raw landing records. A record may be redelivered with the same ID; a refetch gets a new ID.
LIST_RESPONSES = (
    "response_id bigint, crawl_id bigint, provider_id string, category string, page_offset int, "
    "body string, fetched_at timestamp_ntz"
)
DETAIL_RESPONSES = (
    "response_id bigint, crawl_id bigint, provider_id string, category string, path string, "
    "body string, fetched_at timestamp_ntz"
)
PAGES = (
    "page_id bigint, provider_id string, category string, url string, html string, "
    "fetched_at timestamp_ntz"
)
API_ITEMS = (
    "item_id bigint, provider_id string, category string, title string, release_year int, "
    "runtime_min double, rating double, votes double, age_rating string, synopsis string, "
    "url string, fetched_at timestamp_ntz"
)
HTML_ITEMS = (
    "item_id bigint, provider_id string, category string, title string, year_text string, "
    "runtime_text string, rating_text string, age_rating string, synopsis string, url string, "
    "fetched_at timestamp_ntz"
)

# Raw records rejected during ingestion, with the source ID, violations and the record as JSON.
REJECTS = (
    "source_id bigint, provider_id string, category string, url string, "
    "violations array<string>, record string, extracted_at timestamp_ntz"
)

TABLES = {
    "listings": LISTINGS,
    "providers": PROVIDERS,
    "price_sheets": PRICE_SHEETS,
    "list_responses": LIST_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "grid_pages": PAGES,
    "detail_pages": PAGES,
    "api_items": API_ITEMS,
    "html_items": HTML_ITEMS,
}

# Catalog store constraints. Lengths are in Unicode code points.
LISTING_REQUIRED_COLUMNS = ("provider_id", "category")
LISTING_INTEGER_COLUMNS = ("release_year", "runtime_min", "votes")
LISTING_MAX_LENGTHS = {
    "provider_id": 50,
    "category": 20,
    "title": 200,
    "runtime_text": 50,
    "age_rating": 20,
    "url": 500,
}
PROVIDER_MAX_LENGTHS = {"provider_id": 3, "provider": 50}

# Mappings from internal column names to relational database column names.
LISTING_COLUMN_ALIASES = {
    "listing_id": "id",
    "provider_id": "provedor",
    "category": "categoria",
    "title": "titulo",
    "release_year": "ano",
    "runtime_text": "duracao",
    "runtime_min": "duracao_minutos",
    "rating": "imdb_score",
    "votes": "imdb_count",
    "age_rating": "classificacao",
    "synopsis": "sinopse",
    "url": "url",
    "extracted_at": "extract_timestamp",
}
PROVIDER_COLUMN_ALIASES = {
    "provider_id": "provedor_id",
    "provider": "provedor",
    "monthly_fee": "mensalidade",
    "display_name": "nome_exibicao",
}

# Constants for the crawled site: categories, origin and list API page size.
MOVIES = "filmes"
SERIES = "series"
CATEGORIES = (MOVIES, SERIES)
SITE_ORIGIN = "https://catalog.example"
PAGE_SIZE = 40


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's DDL schemas into an ordered mapping of column name to type."""
    return dict(field.split(" ", 1) for field in schema.split(", "))


LISTING_COLUMNS = tuple(parse_column_types(LISTINGS))
PROVIDER_COLUMNS = tuple(parse_column_types(PROVIDERS))
