"""DuckDB reference SQL for the queries in `quality`."""

from reelmeter.queries.shared_sql import API_VALUES, HTML_VALUES, NEWEST_ITEM_FIRST


def _clean_items_sql(items: str) -> str:
    return f"""
    select item_id, provider_id, category, title, release_year::bigint as release_year,
        runtime_text, runtime_min::bigint as runtime_min, rating, votes::bigint as votes,
        age_rating, synopsis, url, timestamp '2025-05-01' as extracted_at
    from {items}
    """


def _violations_sql(items: str) -> str:
    return f"""
    select item_id, list(distinct rule order by rule) as violations
    from {items}, (values
        ('provider_id_null', provider_id is null),
        ('category_null', category is null),
        ('provider_id_too_long', length(provider_id) > 50),
        ('category_too_long', length(category) > 20),
        ('title_too_long', length(title) > 200),
        ('runtime_text_too_long', length(runtime_text) > 50),
        ('age_rating_too_long', length(age_rating) > 20),
        ('url_too_long', length(url) > 500),
        ('release_year_out_of_range', release_year not between -2147483648 and 2147483647),
        ('runtime_min_out_of_range', runtime_min not between -2147483648 and 2147483647),
        ('votes_out_of_range', votes not between -2147483648 and 2147483647)
    ) as rules(rule, is_broken)
    where is_broken group by item_id
    """


_API_LISTINGS = f"""(
    select *, case
        when hours > 0 and minutes > 0 then hours || 'h ' || minutes || 'min'
        when hours > 0 then hours || 'h'
        else minutes || 'min'
    end as runtime_text
    from (
        select *, floor(runtime_min / 60)::bigint as hours,
            runtime_min::bigint - 60 * hours as minutes
        from {API_VALUES}
    )
)"""

CLEAN_API_ITEMS = _clean_items_sql(_API_LISTINGS)
CLEAN_HTML_ITEMS = _clean_items_sql(HTML_VALUES)
VALIDATE_API_ITEMS = _violations_sql(_API_LISTINGS)
VALIDATE_HTML_ITEMS = _violations_sql(HTML_VALUES)

VALIDATE_PRICE_SHEETS = """
select line_id, violation, valid_from
from (
    select *,
        count(provider_id) over (partition by valid_from, provider_id) as code_uses,
        count(provider) over (partition by valid_from, provider) as slug_uses
    from price_sheets
), (values
    ('provider_id_null', provider_id is null),
    ('provider_null', provider is null),
    ('provider_id_too_long', length(provider_id) > 3),
    ('provider_too_long', length(provider) > 50),
    ('provider_id_repeated', code_uses > 1),
    ('provider_repeated', slug_uses > 1)
) as rules(violation, is_broken)
where is_broken
"""

RESOLVE_PROVIDER_IDS = """
select listing_id, listings.provider_id as original_id,
    coalesce(by_code.provider_id, by_slug.provider_id, listings.provider_id) as provider_id,
    case
        when by_code.provider_id is not null then 'code'
        when by_slug.provider_id is not null then 'slug'
        else 'unknown'
    end as resolution
from listings
    left join providers by_code on listings.provider_id = by_code.provider_id
    left join providers by_slug on listings.provider_id = by_slug.provider
"""

UNION_FEEDS = f"""
select 'stored' as feed, listing_id as source_id, provider_id, category, title, release_year,
    rating, url, extracted_at as seen_at
from listings
union all
select 'api', item_id, provider_id, category, title, release_year, rating, url, fetched_at
from {API_VALUES}
union all
select 'html', item_id, provider_id, category, title, try_cast(release_year as int), rating, url,
    fetched_at
from {HTML_VALUES}
"""


def _latest_per_url(items: str) -> str:
    return f"""(
        select url, item_id, nullif(title, '') as title, release_year, rating
        from {items} where url != ''
        qualify row_number() over (partition by url order by {NEWEST_ITEM_FIRST}) = 1
    )"""


RECONCILE_FEEDS = f"""
with api as {_latest_per_url(API_VALUES)}, html as {_latest_per_url(HTML_VALUES)}
select url, if(title_differs or year_differs or rating_differs, 'differ', 'agree') as status,
    title_differs, year_differs, rating_differs
from (
    select url,
        api.title is distinct from html.title as title_differs,
        api.release_year is distinct from html.release_year as year_differs,
        api.rating is distinct from html.rating as rating_differs
    from api join html using (url)
)
union all select url, 'api_only', null, null, null from api anti join html using (url)
union all select url, 'html_only', null, null, null from html anti join api using (url)
"""

UNPARSED_HTML_VALUES = rf"""
select field, regexp_replace(text, '\d+', '9', 'g') as shape,
    count(distinct item_id) as n_items, min(text) as example
from {HTML_VALUES}, (values
    ('year', year_text, release_year),
    ('runtime', runtime_text, runtime_min),
    ('rating', rating_text, rating),
    ('votes', if(votes_text is null, null, rating_text), votes)
) as fields(field, text, parsed)
where text != '' and parsed is null
group by all
"""
