"""Clean raw items from either feed into the listing columns.

Cleaning is a projection that runs in the JVM. It never drops rows or fails on bad values, and
unknown columns pass through. Integers stay 64-bit until they have been validated.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from reelmeter.functions import title_values
from reelmeter.functions.arithmetic import nan_to_null, truncate
from reelmeter.functions.markup import TITLE_FIELDS
from reelmeter.functions.text import empty_to_null, strip
from reelmeter.functions.times import load_timestamp
from reelmeter.schemas import LISTING_INTEGER_COLUMNS


def nullify_missing_values(items: DataFrame) -> DataFrame:
    """Replace the API's missing-value placeholders, `""` and NaN, with null in every column."""
    cleaners = {"string": empty_to_null, "double": nan_to_null}
    return items.withColumns(
        {
            name: cleaners[dtype](name)
            for name, dtype in items.dtypes
            if dtype in cleaners
        }
    )


def strip_text(items: DataFrame, columns: Iterable[str] = TITLE_FIELDS) -> DataFrame:
    """Strip Unicode whitespace from any of `columns` that exist. Empty strings are preserved."""
    return items.withColumns(
        {name: strip(name) for name in columns if name in items.columns}
    )


def stamp_extraction(items: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set the same `extracted_at` on all rows: `loaded_at`, or the current time by default."""
    return items.withColumn("extracted_at", load_timestamp(loaded_at))


def clean_api_items(items: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Convert missing values to null, truncate the integer columns and format the runtime."""
    integer_columns = {name: truncate(name) for name in LISTING_INTEGER_COLUMNS}
    return (
        nullify_missing_values(items)
        .withColumns(integer_columns)
        .withColumn("runtime_text", title_values.format_runtime("runtime_min"))
        .transform(stamp_extraction, loaded_at)
    )


def parse_html_values(items: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Strip the text fields of HTML items and parse year, runtime, rating and votes from them.

    `legacy` reproduces three bugs in earlier loaders, for comparison with the rows they wrote:
    the string `None` becomes null, `2h` yields no runtime, and `32.3k` parses as 32299.
    """
    stripped_items = strip_text(items)
    if legacy:
        stripped_items = stripped_items.replace(
            "None", None, [name for name in TITLE_FIELDS if name in items.columns]
        )
    stripped_items = stripped_items.withColumn(
        "votes_text", title_values.votes_text("rating_text")
    )
    parsed_columns = {
        "release_year": title_values.parse_year("year_text"),
        "runtime_min": title_values.parse_runtime(
            "runtime_text", bare_hours=not legacy
        ),
        "rating": title_values.parse_rating("rating_text"),
        "votes": title_values.parse_vote_count("votes_text", exact=not legacy),
    }
    return stripped_items.withColumns(parsed_columns)


def clean_html_items(
    items: DataFrame, loaded_at: datetime | None = None, *, legacy: bool = False
) -> DataFrame:
    """Parse the text fields of HTML items into the same listing columns as the API feed."""
    return stamp_extraction(parse_html_values(items, legacy=legacy), loaded_at)
