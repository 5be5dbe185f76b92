"""Building blocks of the DuckDB statements that spell out the queries' results.

The statements are written for plainness rather than speed, over views named like the tables of a
data folder. The tests compare each query with its statement.
"""

WEEK = "date_trunc('week', extracted_at)::date"
NEWEST_FIRST = "extracted_at desc nulls last, listing_id desc"
NEWEST_ITEM_FIRST = "fetched_at desc, item_id desc"

# The mean rating of the rows with enough votes, from an exact sum.
AVG_RATING_EXPR = """(sum(rating::decimal(18, 6)) filter (votes > 1000))::double
    / nullif(count(rating) filter (votes > 1000), 0)"""


def round_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """A quotient of integers, rounded half away from zero in integer arithmetic."""
    scale = 10**digits
    units = f"(2 * abs({numerator}) * {scale} + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({units}))::double / {scale}"


def strip_whitespace_sql(text: str) -> str:
    """A text without the Unicode white space around it."""
    space = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


# The API items with nulls for their missing values, and with whole numbers.
API_VALUES = """(
    select item_id, nullif(provider_id, '') as provider_id, nullif(category, '') as category,
        nullif(title, '') as title, release_year,
        if(isnan(runtime_min), null, trunc(runtime_min)) as runtime_min,
        if(isnan(rating), null, rating) as rating,
        if(isnan(votes), null, trunc(votes)) as votes, nullif(age_rating, '') as age_rating,
        nullif(synopsis, '') as synopsis, nullif(url, '') as url, fetched_at
    from api_items
)"""

_HTML_TEXT_COLUMNS = (
    "title",
    "year_text",
    "runtime_text",
    "rating_text",
    "age_rating",
    "synopsis",
)

# The web items with stripped texts and the values that those state.
HTML_VALUES = rf"""(
    select *,
        if(regexp_full_match(bare_year, '\d+'), bare_year, null)::double as release_year,
        case
            when regexp_matches(runtime_text, '\d+h\s*\d*min') then
                60 * regexp_extract(runtime_text, '(\d+)h\s*(\d*)min', 1)::double
                + ('0' || regexp_extract(runtime_text, '(\d+)h\s*(\d*)min', 2))::double
            when regexp_matches(runtime_text, '\d+min') then
                regexp_extract(runtime_text, '(\d+)min', 1)::double
            when regexp_full_match(runtime_text, '\d+h') then 60 * rtrim(runtime_text, 'h')::double
        end as runtime_min,
        if(regexp_full_match(score, '\d+(\.\d+)?'), score, null)::double as rating,
        case when regexp_full_match(votes_text, '\d+(\.\d+)?[km]?') then
            trunc(rtrim(votes_text, 'km')::decimal(30, 8)
                * case right(votes_text, 1) when 'k' then 1000 when 'm' then 1000000 else 1 end)
        end::double as votes
    from (
        select *,
            replace(replace(year_text, '(', ''), ')', '') as bare_year,
            split_part(rating_text, ' ', 1) as score,
            lower(regexp_extract_all(rating_text, '\(([^)]*)\)', 1)[1]) as votes_text
        from (
            select * replace ({", ".join(f"{strip_whitespace_sql(name)} as {name}" for name in _HTML_TEXT_COLUMNS)})
            from html_items
        )
    )
)"""
