"""Parse the API's list and detail responses.

Each body is parsed once, in the JVM. A response is malformed if it isn't valid JSON or has a
non-object value where an object is expected. Missing keys are not errors; they produce nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.json_values import as_number, as_string, find_first_non_object
from reelmeter.operators.filters import select_where
from reelmeter.schemas import SITE_ORIGIN

# API response schemas: the nested objects expected for each kind, and the paths to the values.
RESPONSE_KEY_PATHS = {
    "list": ("data", "popularTitles"),
    "detail": ("data", "urlV2", "node", "content", "scoring"),
}
EDGES_PATH = "$.data.popularTitles.edges"
EDGES_TYPE = "array<struct<node struct<content struct<fullPath variant>>>>"
DETAILS_PATH = "$.data.urlV2"
DETAILS_TYPE = (
    "struct<heading1 variant, node struct<content struct<originalReleaseYear variant,"
    " runtime variant, ageCertification variant, shortDescription variant,"
    " scoring struct<imdbScore variant, imdbVotes variant>>>>"
)
DETAIL_FIELDS = {
    "title": "heading1",
    "release_year": "node.content.originalReleaseYear",
    "runtime_min": "node.content.runtime",
    "rating": "node.content.scoring.imdbScore",
    "votes": "node.content.scoring.imdbVotes",
    "age_rating": "node.content.ageCertification",
    "synopsis": "node.content.shortDescription",
}

_END_SENTINEL = "end of the body, 5f0c9a7e"
_REJECTION_REASON_EXPR = "if(document is null, 'invalid_json', 'not_object')"


def with_parsed_document(responses: DataFrame) -> DataFrame:
    """Parse `body` into a `document` column, which is null unless the entire body is valid JSON.

    Spark stops parsing after the first value and ignores trailing text. To detect that, the body
    is wrapped in an array and must be followed directly by a sentinel.
    """
    parse_wrapped_sql = (
        f"""try_parse_json(concat('[', body, ',"{_END_SENTINEL}"]')) as _marked"""
    )
    is_fully_parsed = f"try_variant_get(_marked, '$[1]', 'string') = '{_END_SENTINEL}'"
    return responses.selectExpr("*", parse_wrapped_sql).selectExpr(
        "* except (_marked)",
        f"if({is_fully_parsed}, try_variant_get(_marked, '$[0]'), null) as document",
    )


def with_error_location(responses: DataFrame, kind: str) -> DataFrame:
    """Add `document` and the error `location` (null if valid) to `list` or `detail` responses."""
    location = find_first_non_object("document", RESPONSE_KEY_PATHS[kind])
    return with_parsed_document(responses).withColumn("location", location)


def get_rejected_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Return the distinct malformed `list` or `detail` responses with `reason` and `location`."""
    columns = [
        f"'{kind}' as kind",
        *responses.columns,
        f"{_REJECTION_REASON_EXPR} as reason",
        "location",
    ]
    return select_where(
        with_error_location(responses, kind), "location is not null", *columns
    ).distinct()


def extract_edge_paths() -> Column:
    """Extract each edge's path from a list `document`, or null if it has no edges array."""
    edges = f"try_variant_get(document, '{EDGES_PATH}', '{EDGES_TYPE}')"
    return F.expr(f"{edges}.node.content.fullPath")


def explode_title_list(list_responses: DataFrame) -> DataFrame:
    """Return one row per listed title, with `pos`, `path` and all response columns except `body`.

    `pos` is the zero-based index among all edges on the page, including those without a title.
    """
    passthrough_columns = [name for name in list_responses.columns if name != "body"]
    return (
        with_parsed_document(list_responses)
        .select(
            *passthrough_columns,
            F.posexplode(extract_edge_paths()).alias("pos", "path"),
        )
        .withColumn("path", as_string("path"))
        .filter("path != ''")
    )


def rank_listed_titles(list_responses: DataFrame) -> DataFrame:
    """Apply `explode_title_list` and add `list_rank`, the title's one-based popularity rank."""
    return explode_title_list(list_responses).selectExpr(
        "*", "page_offset + pos + 1 as list_rank"
    )


def build_title_url(path_column: str, origin: str = SITE_ORIGIN) -> Column:
    """Build a title's full URL from its path."""
    return F.concat(F.lit(origin), path_column)


def _with_item_columns(
    detail_responses: DataFrame, origin: str, whole_numbers: str
) -> DataFrame:
    numeric_types = {
        "release_year": whole_numbers,
        "runtime_min": "double",
        "rating": "double",
        "votes": whole_numbers,
    }
    columns = {"url": build_title_url("path", origin)}
    for name, field_path in DETAIL_FIELDS.items():
        source_column = f"details.{field_path}"
        columns[name] = (
            as_number(source_column, numeric_types[name])
            if name in numeric_types
            else as_string(source_column)
        )
    details = F.try_variant_get("document", DETAILS_PATH, DETAILS_TYPE)
    return (
        with_error_location(detail_responses, "detail")
        .withColumn("details", details)
        .withColumns(columns)
    )


def flatten_title_details(
    detail_responses: DataFrame, origin: str = SITE_ORIGIN
) -> DataFrame:
    """Flatten each valid response into a raw item. Missing or wrongly typed values become null."""
    items = _with_item_columns(detail_responses, origin, whole_numbers="bigint")
    columns = ["response_id", "provider_id", "category", *DETAIL_FIELDS, "url"]
    return select_where(items, "location is null", *columns)


def extract_detail_items(
    detail_responses: DataFrame, origin: str = SITE_ORIGIN
) -> DataFrame:
    """Add the raw item columns and `fault` (e.g. `not_object at scoring`) to every response.

    Used for loading. All numbers are parsed as doubles so that none is lost to integer overflow.
    """
    return (
        _with_item_columns(detail_responses, origin, whole_numbers="double")
        .withColumn("fault", F.expr(f"{_REJECTION_REASON_EXPR} || ' at ' || location"))
        .drop("document", "details", "location")
    )
