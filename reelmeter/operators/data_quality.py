"""Data quality checks: feed reconciliation, parse failures and missing values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter import schemas
from reelmeter.functions.text import empty_to_null, strip
from reelmeter.operators.cleaning import nullify_missing_values, parse_html_values
from reelmeter.operators.newest import newest

# Columns compared between the two feeds, mapped to their mismatch flags.
_MISMATCH_LABELS = {
    "title": "title_differs",
    "release_year": "year_differs",
    "rating": "rating_differs",
}

# For each parsed HTML field: its source column and the condition that indicates a parse failure.
_PARSED_FIELDS = {
    "year": ("year_text", "release_year is null"),
    "runtime": ("runtime_text", "runtime_min is null"),
    "rating": ("rating_text", "rating is null"),
    "votes": ("rating_text", "votes_text is not null and votes is null"),
}


def union_feeds(
    listings: DataFrame, api_items: DataFrame, html_items: DataFrame
) -> DataFrame:
    """Union the stored history with both feeds, without validation or deduplication."""
    feeds = (
        ("stored", listings, "listing_id", "extracted_at"),
        ("api", nullify_missing_values(api_items), "item_id", "fetched_at"),
        ("html", parse_html_values(html_items), "item_id", "fetched_at"),
    )
    aligned_feeds = (
        df.selectExpr(
            f"'{feed}' as feed",
            f"{id_column} as source_id",
            "provider_id",
            "category",
            "title",
            "try_cast(release_year as int) as release_year",
            "rating",
            "url",
            f"{timestamp_column} as seen_at",
        )
        for feed, df, id_column, timestamp_column in feeds
    )
    return reduce(DataFrame.unionByName, aligned_feeds)


def reconcile_feeds(api_items: DataFrame, html_items: DataFrame) -> DataFrame:
    """Compare title, year and rating between the latest API and HTML items for each URL."""

    def get_latest_items(items: DataFrame, feed: str) -> DataFrame:
        items = newest(items.filter("url != ''"), ["url"], ["fetched_at", "item_id"])
        items = items.withColumn("title", empty_to_null("title"))
        return items.select("url", F.struct(*_MISMATCH_LABELS).alias(feed))

    joined_feeds = get_latest_items(nullify_missing_values(api_items), "api").join(
        get_latest_items(parse_html_values(html_items), "html"), "url", "full"
    )
    mismatch_flags = (
        f"if(api is null or html is null, null, api.{name} is distinct from html.{name}) as {flag}"
        for name, flag in _MISMATCH_LABELS.items()
    )
    status_sql = (
        "case when html is null then 'api_only' when api is null then 'html_only'"
        f" when {' or '.join(_MISMATCH_LABELS.values())} then 'differ' else 'agree' end as status"
    )
    return joined_feeds.selectExpr("*", *mismatch_flags).selectExpr(
        "url", status_sql, *_MISMATCH_LABELS.values()
    )


def unparsed_html_values(html_items: DataFrame) -> DataFrame:
    """Count the HTML feed's text values that parse to null, grouped by field and `shape`.

    `shape` is the text with each sequence of digits replaced by 9, such as `9 temporadas`.
    """
    failures_sql = ", ".join(
        f"struct('{field}' as field, if({failure_condition}, {text_column}, null) as text)"
        for field, (text_column, failure_condition) in _PARSED_FIELDS.items()
    )
    return (
        parse_html_values(html_items)
        .selectExpr("item_id", f"inline(array({failures_sql}))")
        .filter("text != ''")
        .distinct()
        .groupBy("field", F.expr("regexp_replace(text, '[0-9]+', '9') as shape"))
        .agg(F.count("*").alias("n_items"), F.min("text").alias("example"))
    )


def listing_completeness(listings: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per provider and optional column.

    Each column gets a separate aggregation that reads only that column. A single aggregation
    with ten distinct counts would expand every row ten times.
    """

    def count_values(name: str, dtype: str) -> DataFrame:
        is_blank = strip(name) == "" if dtype == "string" else F.lit(False)
        counts = (
            listings.groupBy("provider_id", name)
            .count()
            .withColumn("is_blank", is_blank)
        )
        return counts.selectExpr(
            "provider_id",
            f"'{name}' as column_name",
            f"{name} is null as is_null",
            "is_blank",
            "count",
        )

    required_columns = ("listing_id", *schemas.LISTING_REQUIRED_COLUMNS)
    column_counts = [
        count_values(*column)
        for column in listings.dtypes
        if column[0] not in required_columns
    ]
    return (
        reduce(DataFrame.union, column_counts)
        .groupBy("provider_id", "column_name")
        .agg(
            F.expr("sum(count) as n_rows"),
            F.expr("sum(if(is_null, count, 0)) as n_null"),
            F.expr("sum(if(is_blank, count, 0)) as n_blank"),
            F.expr("count_if(not is_null) as n_distinct"),
        )
        .selectExpr("*", "(n_rows - n_null - n_blank) / n_rows as filled_share")
    )
