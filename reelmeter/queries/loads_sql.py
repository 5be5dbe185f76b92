"""DuckDB SQL equivalents of the queries in `loads`.

Queries that generate new listing IDs or parse HTML have no SQL equivalent.
"""

from reelmeter.queries.crawls_sql import PARSED_DETAIL_RESPONSES, LISTED_TITLES
from reelmeter.queries.quality_sql import VALIDATE_PRICE_SHEETS
from reelmeter.queries.shared_sql import (
    API_VALUES,
    NEWEST_FIRST,
    NEWEST_ITEM_FIRST,
    round_ratio_sql,
)

_IS_LOADABLE = """(location is null and (
    length(title) > 200 or length(age_rating) > 20 or length(url) > 500
    or trunc(greatest(release_year, runtime_min, votes)) > 2147483647
    or trunc(least(release_year, runtime_min, votes)) < -2147483648
) is not true)"""

BOOTSTRAP_CATALOG_STORE = """
select provider_id, provider, monthly_fee, count(listing_id) as n_listings,
    min(extracted_at) as first_extracted_at, max(extracted_at) as last_extracted_at
from providers full join listings using (provider_id) group by all
"""

CRAWL_TO_COMPARISON = f"""
with stored as (
    select provider_id, title, rating, votes, false as is_new from listings
    union all
    select provider_id, nullif(title, ''), rating, trunc(votes), true
    from {PARSED_DETAIL_RESPONSES} where {_IS_LOADABLE}
), counted as (
    select provider, count(*) filter (is_new) as n_new, count(*) as total_titles,
        sum((rating * 1e6)::bigint) filter (votes > 1000) as millionths,
        count(rating) filter (votes > 1000) as n_rated,
        count(title) as n_titled, count(title) filter (n_providers = 1) as n_exclusive
    from (
        select *, count(distinct provider_id) over (partition by title) as n_providers from stored
    ) join providers using (provider_id)
    group by provider
)
select provider, n_new, total_titles,
    {round_ratio_sql("millionths", "1000000 * n_rated", 2)} as avg_rating,
    {round_ratio_sql("100 * n_exclusive", "n_titled", 1)} as pct_exclusive
from counted
"""

INGEST_API_CRAWL = f"""
select provider_id, category, path, list_rank, detail_id,
    case is_loadable when true then 'loaded' when false then 'rejected' else 'unanswered' end
        as status,
    if(is_loadable, nullif(title, ''), null) as title
from {LISTED_TITLES} left join (
    select path, response_id as detail_id, title, {_IS_LOADABLE} as is_loadable
    from {PARSED_DETAIL_RESPONSES} where is_newest
) using (path)
"""

UPSERT_PROVIDER_FEES = f"""
with winners as (
    select * from price_sheets anti join ({VALIDATE_PRICE_SHEETS}) using (line_id)
    qualify valid_from = max(valid_from) over (partition by provider_id)
), newcomers as (
    select * from winners anti join providers using (provider_id)
    qualify count(*) over (partition by provider) = 1
)
select provider_id, providers.provider,
    if(line_id is null, providers.monthly_fee, winners.monthly_fee) as monthly_fee, display_name,
    if(
        line_id is not null and winners.monthly_fee is distinct from providers.monthly_fee,
        'updated', 'unchanged'
    ) as action
from providers left join winners using (provider_id)
union all
select provider_id, provider, monthly_fee, null, 'inserted'
from newcomers anti join providers using (provider)
"""

MERGE_CURRENT_LISTINGS = f"""
with target as (
    select provider_id, category, url, title, release_year, rating, extracted_at as seen_at
    from listings where url is not null
    qualify row_number() over (partition by provider_id, category, url order by {NEWEST_FIRST}) = 1
), items as (
    select provider_id, category, url, title, release_year, rating, fetched_at as seen_at
    from {API_VALUES} where provider_id is not null and category is not null and url is not null
    qualify row_number() over (
        partition by provider_id, category, url order by {NEWEST_ITEM_FIRST}
    ) = 1
)
select * exclude (is_item), case
    when not is_item then 'unchanged'
    when count(*) over offer = 1 then 'inserted'
    else 'updated'
end as action
from (select *, false as is_item from target union all select *, true from items)
window offer as (partition by provider_id, category, url)
qualify row_number() over (offer order by seen_at desc nulls last, is_item) = 1
"""

REPORT_FROM_DATABASE = f"""
select * exclude (millionths, n_rated),
    {round_ratio_sql("millionths", "1000000 * n_rated", 2)} as avg_rating
from (
    select provider_id, coalesce(display_name, provider) as provider, monthly_fee,
        count(*) as total_titles, count(*) filter (category = 'filmes') as n_movies,
        count(*) filter (category = 'series') as n_series,
        sum((rating * 1e6)::bigint) filter (votes > 1000) as millionths,
        count(rating) filter (votes > 1000) as n_rated
    from listings join providers using (provider_id) group by all
)
"""
