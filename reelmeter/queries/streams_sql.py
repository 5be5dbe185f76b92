"""DuckDB reference SQL for the final output of the `streams` queries, over their full input."""

from reelmeter.queries.crawls_sql import PARSED_DETAIL_RESPONSES, LISTED_TITLES
from reelmeter.queries.reports_sql import PROVIDER_PROFILE
from reelmeter.queries.shared_sql import NEWEST_FIRST

STREAM_CATALOG_REPORT = f"""
select provider, total_titles, n_movies, n_series, n_7plus, n_last_5y, avg_rating
from ({PROVIDER_PROFILE})
"""

STREAM_LATEST_LISTINGS = f"""
select provider_id, category, url, listing_id, title, rating, votes,
    min(extracted_at) over offer as first_seen_at, max(extracted_at) over offer as last_seen_at,
    count(*) over offer as n_sightings
from listings where url is not null
window offer as (partition by provider_id, category, url)
qualify row_number() over (offer order by {NEWEST_FIRST}) = 1
"""

STREAM_EXCLUSIVITY = """
select title, any_value(provider_id) as provider_id, count(*) as n_listings
from listings where title is not null
group by title having count(distinct provider_id) = 1
"""

STREAM_CRAWL_HEALTH = f"""
select provider_id, date_trunc('hour', fetched_at) as hour_start,
    count(distinct response_id) as n_responses,
    count(distinct response_id)
        filter (json_type(doc, '$.data.urlV2') is distinct from 'OBJECT') as n_failed,
    n_failed / n_responses as failure_rate
from {PARSED_DETAIL_RESPONSES} group by provider_id, hour_start
"""

STREAM_DETAIL_LATENCY = f"""
select listed.response_id, listed.path, listed.fetched_at as listed_at,
    min(date_diff('second', listed.fetched_at, answer.fetched_at)) as wait_seconds,
    wait_seconds is null as timed_out
from {LISTED_TITLES} listed left join detail_responses answer
    on listed.crawl_id = answer.crawl_id and listed.path = answer.path
    and answer.fetched_at between listed.fetched_at and listed.fetched_at + interval 600 seconds
group by listed.response_id, listed.path, listed.fetched_at
"""
