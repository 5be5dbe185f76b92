"""DuckDB reference SQL for the queries in `titles`."""

from reelmeter.queries.shared_sql import (
    NEWEST_FIRST,
    AVG_RATING_EXPR,
    strip_whitespace_sql,
)

AGE_RATING_DISTRIBUTION = """
select provider, age_rating, count(*) as n_listings,
    100 * count(*) / sum(count(*)) over (partition by provider) as share_pct
from listings join providers using (provider_id)
group by provider, age_rating
"""

CATALOG_CUBE = f"""
select provider, category, decade, count(*) as n_listings, count(distinct url) as n_urls,
    {AVG_RATING_EXPR} as avg_rating
from (
    select *, case
        when release_year is null then 'Unknown'
        when release_year < 1980 then 'Pre-1980'
        else least(release_year // 10, 202) || '0s'
    end as decade
    from listings join providers using (provider_id)
)
group by cube (provider, category, decade)
having count(*) > 0
"""

TOP_TITLES_PER_PROVIDER = f"""
select provider, category,
    row_number() over (
        partition by provider, category order by rating desc, votes desc, url
    )::int as position,
    url, title, rating, votes
from (
    select * from listings join providers using (provider_id)
    where url is not null and category in ('filmes', 'series')
    qualify row_number() over (partition by provider, category, url order by {NEWEST_FIRST}) = 1
)
where votes > 1000 and rating is not null
qualify position <= 10
"""

CURRENT_CATALOG_COMPARISON = f"""
with credited as (
    select listings.*, provider, monthly_fee
    from listings join providers on listings.provider_id = providers.provider_id
    union all
    select listings.*, provider, monthly_fee
    from listings join providers on listings.provider_id = provider
    where listings.provider_id not in (select provider_id from providers)
), kept as (
    select *,
        count(*) over (partition by provider, url) as n_sightings,
        count(distinct provider) over (partition by url) as n_providers
    from credited where url is not null
    qualify row_number() over (partition by provider, url order by {NEWEST_FIRST}) = 1
)
select provider, sum(n_sightings)::bigint as n_listings, count(*) as n_titles,
    {AVG_RATING_EXPR} as avg_rating, count(*) filter (n_providers = 1) as n_exclusive,
    monthly_fee::double / count(*) as cost_per_title
from kept group by provider, monthly_fee
"""

LATEST_LISTINGS = f"""
select * from listings
qualify url is null
    or row_number() over (partition by provider_id, category, url order by {NEWEST_FIRST}) = 1
"""

TITLE_PROVIDER_COUNTS = """
select title, count(distinct provider_id) as n_providers from listings group by title
"""

LISTINGS_WITH_PROVIDER_COUNT = f"""
select listing_id, provider_id, title, n_providers, n_providers = 1 as is_exclusive
from listings join ({TITLE_PROVIDER_COUNTS}) using (title)
"""

TITLE_COLLISIONS = """
with used as (
    select *, count(distinct provider_id) over (partition by title) as n_providers
    from listings
    where title is not null and release_year is not null and category in ('filmes', 'series')
), works as (
    select title, category, release_year, n_providers, count(distinct provider_id) as n_own
    from used group by all
)
select title, count(*) as n_works, n_providers,
    min(release_year) as first_year, max(release_year) as last_year,
    count(*) filter (n_own = 1 and n_providers > 1) as n_hidden_exclusives
from works group by title, n_providers having count(*) > 1
"""

PROVIDER_OVERLAP = """
with catalogs as (
    select provider, list(distinct url) as urls
    from listings join providers using (provider_id)
    where url is not null group by provider
)
select a.provider as provider_a, b.provider as provider_b, len(a.urls) as n_a, len(b.urls) as n_b,
    n_a + n_b - list_unique(a.urls || b.urls)::bigint as n_shared,
    n_shared / (n_a + n_b - n_shared) as jaccard
from catalogs a join catalogs b on a.provider < b.provider
"""

CHEAPEST_PROVIDER_PER_TITLE = """
select url, count(distinct provider) as n_providers,
    first(provider order by monthly_fee, provider) as provider, min(monthly_fee) as monthly_fee,
    (max(monthly_fee) - min(monthly_fee))::decimal(10, 2) as saving
from (
    select * from listings join providers using (provider_id)
    where url is not null and extracted_at is not null and monthly_fee is not null
    qualify extracted_at >= max(extracted_at) over (partition by provider) - interval 168 hours
)
group by url
"""

BEST_SUBSCRIPTION_BUNDLES = """
with recursive offers as (
    select distinct provider, monthly_fee, url
    from listings join providers using (provider_id)
    where url is not null and rating >= 7 and votes > 1000 and monthly_fee is not null
), priced as (
    select distinct provider, monthly_fee from offers
), sets(members, total_fee) as (
    select [provider], monthly_fee::decimal(12, 2) from priced
    union all
    select members || [provider], (total_fee + monthly_fee)::decimal(12, 2)
    from sets join priced on provider > members[-1] where len(members) < 3
), bundles as (
    select array_to_string(members, '+') as bundle, len(members)::int as n_providers, total_fee,
        count(distinct url) as n_titles
    from (select *, unnest(members) as provider from sets) join offers using (provider)
    group by all
)
select *, not exists (
    select 1 from bundles better
    where better.total_fee <= bundles.total_fee and better.n_titles >= bundles.n_titles
        and (better.total_fee < bundles.total_fee or better.n_titles > bundles.n_titles)
) as is_efficient
from bundles
"""


def _latest_value(column: str, condition: str) -> str:
    return f"first({column} order by {NEWEST_FIRST}) filter ({condition}) as {column}"


def _latest_non_blank_text(column: str) -> str:
    return _latest_value(column, f"{strip_whitespace_sql(column)} != ''")


BUILD_TITLE_TABLE = f"""
select url, {_latest_non_blank_text("category")}, {_latest_non_blank_text("title")},
    {_latest_value("release_year", "release_year is not null")},
    {_latest_value("runtime_min", "runtime_min is not null")},
    {_latest_value("rating", "rating is not null")}, {_latest_value("votes", "rating is not null")},
    {_latest_non_blank_text("age_rating")}, {_latest_non_blank_text("synopsis")},
    list_sort(list_distinct(list(coalesce(by_code.provider, by_slug.provider)))) as listed_by
from listings
    left join providers as by_code on listings.provider_id = by_code.provider_id
    left join providers as by_slug on listings.provider_id = by_slug.provider
where url is not null group by url
"""
