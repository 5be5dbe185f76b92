"""DuckDB SQL equivalents of the queries in `history`."""

from reelmeter.queries.shared_sql import AVG_RATING_EXPR, WEEK, round_ratio_sql

_SEEN_CTE = f"""seen as (
    select distinct provider_id, category, url, {WEEK} as week
    from listings where url is not null and extracted_at is not null
)"""

WEEKLY_PROVIDER_TRENDS = f"""
select *,
    n_urls - lag(n_urls) over (partition by provider order by week) as urls_change,
    rank() over (partition by week order by n_urls desc)::int as size_rank
from (
    select provider, {WEEK} as week, count(distinct url) as n_urls, {AVG_RATING_EXPR} as avg_rating
    from listings join providers using (provider_id)
    where extracted_at is not null group by all
)
"""

CRAWL_SESSIONS = """
with marked as (
    select *, (extracted_at - lag(extracted_at) over w > interval 30 minutes) is true as starts
    from listings where extracted_at is not null
    window w as (partition by provider_id, category order by extracted_at)
), numbered as (
    select *, sum(starts::int) over (partition by provider_id, category order by extracted_at) as n
    from marked
)
select provider_id, category, min(extracted_at) as started_at, max(extracted_at) as ended_at,
    count(*) as n_listings, count(distinct extracted_at) as n_batches,
    count(distinct url) as n_urls
from numbered group by provider_id, category, n
"""

WEEKLY_CATALOG_CHURN = f"""
with {_SEEN_CTE}, weeks as (
    select provider_id, category, week, list(url) as urls from seen group by all
), compared as (
    select *, lag(urls) over w as previous,
        flatten(list(urls) over (w rows between unbounded preceding and 1 preceding)) as earlier
    from weeks window w as (partition by provider_id, category order by week)
)
select provider_id, category, week, len(urls) as n_urls,
    list_unique(urls || previous)::bigint - len(previous) as n_added,
    if(previous is null, null, list_unique(urls || previous)::bigint - len(urls)) as n_removed,
    n_added - (list_unique(urls || earlier)::bigint - list_unique(earlier)::bigint) as n_returned
from compared
"""

AVAILABILITY_SPELLS = f"""
with {_SEEN_CTE}, numbered as (
    select *,
        dense_rank() over (partition by provider_id, category order by week)
            - rank() over (partition by provider_id, category, url order by week) as spell,
        max(week) over (partition by provider_id, category) as last_crawl
    from seen
)
select provider_id, category, url, min(week) as first_week, max(week) as last_week,
    count(*) as n_weeks, max(week) = max(last_crawl) as is_current
from numbered group by provider_id, category, url, spell
"""

TITLE_CHANGE_HISTORY = """
with marked as (
    select *, row_number() over w = 1
        or title is distinct from lag(title) over w
        or release_year is distinct from lag(release_year) over w
        or rating is distinct from lag(rating) over w as starts
    from listings where url is not null and extracted_at is not null
    window w as (partition by url order by extracted_at, listing_id)
), numbered as (
    select *,
        sum(starts::int) over (partition by url order by extracted_at, listing_id)::int as version
    from marked
)
select url, version, title, release_year, rating, min(extracted_at) as valid_from,
    lead(min(extracted_at)) over (partition by url order by version) as valid_to,
    count(*) as n_listings
from numbered group by url, version, title, release_year, rating
"""

TITLE_MOVES_BETWEEN_PROVIDERS = f"""
with {_SEEN_CTE}, offers as (
    select distinct provider, url, week from seen join providers using (provider_id)
), offers_before as (
    select provider, url, week + 7 as week from offers
), compared as (
    select provider, week from offers intersect select provider, week from offers_before
), gone as (
    select * from (from offers_before except from offers) semi join compared using (provider, week)
), come as (
    select * from (from offers except from offers_before) semi join compared using (provider, week)
)
select week, gone.provider as from_provider, come.provider as to_provider, count(*) as n_titles
from gone join come using (url, week) group by all
"""

WEEKLY_COST_AT_FEE_IN_FORCE = f"""
with {_SEEN_CTE}, weeks as (
    select provider_id, week, count(distinct url) as n_urls from seen group by all
)
select weeks.*, valid_from, monthly_fee, monthly_fee::double / n_urls as cost_per_title
from weeks left join price_sheets
    on weeks.provider_id = price_sheets.provider_id and valid_from <= week
qualify row_number() over (
    partition by weeks.provider_id, week order by valid_from desc, line_id desc
) = 1
"""

INCREMENTAL_REPORT_REFRESH = f"""
with dated as (
    select *, coalesce({WEEK}, min({WEEK}) over ()) as week from listings
), totals as (
    select through_week, provider, count(*) filter (week = through_week) as n_added,
        count(*) as total_titles, count(*) filter (rating >= 7 and votes > 1000) as n_7plus,
        sum((rating * 1e6)::bigint) filter (votes > 1000) as millionths,
        count(rating) filter (votes > 1000) as n_rated
    from dated join providers using (provider_id)
        join (select distinct week as through_week from dated) on week <= through_week
    group by all
)
select through_week, provider, n_added, total_titles, n_7plus,
    {round_ratio_sql("millionths", "1000000 * n_rated", 2)} as avg_rating
from totals
"""
