"""DuckDB SQL equivalents of the queries in `crawls` that parse JSON."""

_CONTENT_PATH = "$.data.urlV2.node.content"
_EDGES_PATH = "$.data.popularTitles.edges"


def _json_string(json_column: str, path: str) -> str:
    return f"if(json_type({json_column}, '{path}') = 'VARCHAR', {json_column} ->> '{path}', null)"


def _json_number(path: str) -> str:
    is_number = f"json_type(doc, '{path}') in ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, doc ->> '{path}', null)::double"


def _with_parse_errors(table: str, *keys: str) -> str:
    paths = {
        key: ".".join(["$", *keys[:depth]]) for depth, key in enumerate(["$", *keys])
    }
    when_clauses = " ".join(
        f"when json_type(doc, '{p}') != 'OBJECT' then '{k}'" for k, p in paths.items()
    )
    return f"""(
        select *, case when doc is null then '$' {when_clauses} end as location,
            if(doc is null, 'invalid_json', 'not_object') as reason
        from (select *, if(json_valid(body), body, null) as doc from {table})
    )"""


_PARSED_LIST_RESPONSES = _with_parse_errors("list_responses", "data", "popularTitles")

# All detail responses with their extracted fields and any parse error.
PARSED_DETAIL_RESPONSES = f"""(
    select *,
        {_json_string("doc", "$.data.urlV2.heading1")} as title,
        {_json_number(f"{_CONTENT_PATH}.originalReleaseYear")} as release_year,
        {_json_number(f"{_CONTENT_PATH}.runtime")} as runtime_min,
        {_json_number(f"{_CONTENT_PATH}.scoring.imdbScore")} as rating,
        {_json_number(f"{_CONTENT_PATH}.scoring.imdbVotes")} as votes,
        {_json_string("doc", f"{_CONTENT_PATH}.ageCertification")} as age_rating,
        {_json_string("doc", f"{_CONTENT_PATH}.shortDescription")} as synopsis,
        'https://catalog.example' || path as url,
        row_number() over (
            partition by path order by fetched_at desc, response_id desc
        ) = 1 as is_newest
    from {_with_parse_errors("detail_responses", "data", "urlV2", "node", "content", "scoring")}
)"""

# One row per title in each list response.
LISTED_TITLES = f"""(
    select *, page_offset + pos + 1 as list_rank
    from (
        select *, {_json_string("edge", "$.node.content.fullPath")} as path
        from (
            select * exclude (body, doc, edges),
                unnest(edges) as edge, (generate_subscripts(edges, 1) - 1)::int as pos
            from (select *, json_extract(doc, '{_EDGES_PATH}[*]') as edges from {_PARSED_LIST_RESPONSES})
        )
    )
    where path != ''
)"""

EXPLODE_TITLE_LIST = f"""
select response_id, crawl_id, provider_id, category, page_offset, pos, path from {LISTED_TITLES}
"""

FLATTEN_TITLE_DETAILS = f"""
select response_id, provider_id, category, title,
    try_cast(trunc(release_year) as bigint) as release_year, runtime_min, rating,
    try_cast(trunc(votes) as bigint) as votes, age_rating, synopsis, url
from {PARSED_DETAIL_RESPONSES} where location is null
"""

ATTACH_DETAILS = f"""
select listed.provider_id, listed.category, path, list_rank, answer.response_id as detail_id,
    answer.reason || ' at ' || answer.location as fault,
    title, release_year, runtime_min, rating, votes, age_rating, synopsis
from {LISTED_TITLES} listed left join (from {PARSED_DETAIL_RESPONSES} where is_newest) answer using (path)
"""

REJECTED_RESPONSES = f"""
select 'list' as kind, response_id, provider_id, reason, location
from {_PARSED_LIST_RESPONSES} where location is not null
union
select 'detail', response_id, provider_id, reason, location
from {PARSED_DETAIL_RESPONSES} where location is not null
"""

LISTING_COVERAGE = f"""
with pages as (
    select *, coalesce(json_extract(doc, '{_EDGES_PATH}')::varchar, 'null') in ('null', '[]') as closes
    from {_PARSED_LIST_RESPONSES} left join (
        select response_id, count(distinct pos) as n_titles from {LISTED_TITLES} group by all
    ) using (response_id)
    where location is null
    qualify row_number() over (
        partition by crawl_id, provider_id, category, page_offset
        order by fetched_at desc, response_id desc
    ) = 1
)
select provider_id, category, crawl_id, count(page_offset) as n_pages,
    coalesce(sum(n_titles), 0)::bigint as n_titles, bool_or(closes) is true as closed,
    case when closed then null when n_pages = 0 then 0 else max(page_offset) + 40 end as next_offset
from (select provider_id, unnest(['filmes', 'series']) as category from providers)
    left join (select distinct crawl_id, provider_id, category from list_responses)
        using (provider_id, category)
    left join pages using (crawl_id, provider_id, category)
group by provider_id, category, crawl_id
"""

MISSING_LIST_PAGES = f"""
select crawl_id, provider_id, category, page_offset, count(distinct response_id) as n_attempts,
    if(n_attempts = 0, 'not_landed', 'unusable') as reason
from (
    select crawl_id, provider_id, category,
        unnest(generate_series(0, max(page_offset), 40))::int as page_offset
    from list_responses group by crawl_id, provider_id, category
) left join {_PARSED_LIST_RESPONSES} using (crawl_id, provider_id, category, page_offset)
group by crawl_id, provider_id, category, page_offset
having count(response_id) filter (location is null) = 0
"""

_REQUESTS = f"""(
    select crawl_id, provider_id, category, path, min(list_rank) as list_rank
    from {LISTED_TITLES} group by all
)"""

PENDING_DETAIL_REQUESTS = f"""
select crawl_id, provider_id, category, path, list_rank,
    count(distinct response_id) as n_attempts, max(fetched_at) as last_attempt_at
from {_REQUESTS} left join {PARSED_DETAIL_RESPONSES} using (crawl_id, provider_id, category, path)
group by all
having count(response_id) filter (location is null) = 0
"""

POPULARITY_RANK_MOVES = f"""
select provider_id, category, crawl_id, path, list_rank,
    lag(list_rank) over (
        partition by provider_id, category, path order by started_at, crawl_id
    ) as previous_rank,
    previous_rank - list_rank as places_gained
from {_REQUESTS} join (
    select crawl_id, provider_id, category, min(fetched_at) as started_at
    from list_responses group by all
) using (crawl_id, provider_id, category)
"""
