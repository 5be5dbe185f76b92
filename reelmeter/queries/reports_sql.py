"""DuckDB reference SQL for the queries in `reports`."""

from reelmeter.queries.reports import DEFAULT_PROVIDER_NAMES
from reelmeter.queries.shared_sql import round_ratio_sql

PROFILE_CTE = f"""
with counted as (
    select provider, coalesce(display_name, provider) as display_name, monthly_fee,
        (monthly_fee * 100)::bigint as cents,
        count(*) as total_titles,
        count(*) filter (category = 'filmes') as n_movies,
        count(*) filter (category = 'series') as n_series,
        count(*) filter (votes > 1000) as n_voted,
        count(*) filter (votes > 1000 and rating >= 7) as n_7plus,
        count(*) filter (votes > 1000 and rating >= 8) as n_8plus,
        count(*) filter (release_year >= 2020) as n_last_5y,
        count(*) filter (release_year >= 2023) as n_last_2y,
        count(*) filter (release_year < 1980) as n_pre_1980,
        count(*) filter (release_year // 10 = 198) as n_1980s,
        count(*) filter (release_year // 10 = 199) as n_1990s,
        count(*) filter (release_year // 10 = 200) as n_2000s,
        count(*) filter (release_year // 10 = 201) as n_2010s,
        count(*) filter (release_year >= 2020) as n_2020s,
        count(*) filter (category = 'filmes' and runtime_min < 90) as n_short,
        count(*) filter (category = 'filmes' and runtime_min between 90 and 120) as n_medium,
        count(*) filter (category = 'filmes' and runtime_min > 120) as n_long,
        count(title) as n_titled,
        count(title) filter (n_providers = 1) as n_exclusive,
        sum((rating * 1e6)::bigint) filter (votes > 1000) as millionths,
        count(rating) filter (votes > 1000) as n_rated,
        sum(release_year) as years,
        count(release_year) as n_dated,
        sum(runtime_min) filter (category = 'filmes') as movie_minutes,
        count(runtime_min) filter (category = 'filmes') as n_timed_movies,
        sum(runtime_min) filter (category = 'series') as episode_minutes,
        count(runtime_min) filter (category = 'series') as n_timed_series
    from (
        select *, count(distinct provider_id) over (partition by title) as n_providers
        from listings
    ) join providers using (provider_id)
    group by all
), profile as (
    select *,
        {round_ratio_sql("100 * n_movies", "total_titles", 1)} as pct_movies,
        {round_ratio_sql("100 * n_series", "total_titles", 1)} as pct_series,
        {round_ratio_sql("millionths", "1000000 * n_rated", 2)} as avg_rating,
        {round_ratio_sql("100 * n_7plus", "n_voted", 1)} as pct_7plus,
        {round_ratio_sql("100 * n_8plus", "n_voted", 1)} as pct_8plus,
        {round_ratio_sql("years", "n_dated", 1)} as avg_release_year,
        {round_ratio_sql("100 * n_last_5y", "n_dated", 1)} as pct_last_5y,
        {round_ratio_sql("100 * n_last_2y", "n_dated", 1)} as pct_last_2y,
        {round_ratio_sql("movie_minutes", "n_timed_movies", 0)} as avg_movie_min,
        {round_ratio_sql("episode_minutes", "n_timed_series", 0)} as avg_episode_min,
        {round_ratio_sql("cents", "100 * total_titles", 2)} as cost_per_title,
        {round_ratio_sql("cents", "100 * n_7plus", 2)} as cost_per_7plus,
        {round_ratio_sql("cents", "100 * n_movies", 2)} as cost_per_movie,
        {round_ratio_sql("cents", "100 * n_series", 2)} as cost_per_series,
        {round_ratio_sql("100 * n_exclusive", "n_titled", 1)} as pct_exclusive
    from counted
)
"""

CATALOG_SIZE = f"""{PROFILE_CTE}
select provider, monthly_fee, total_titles, n_movies, n_series, pct_movies, pct_series
from profile order by total_titles desc, provider
"""

CATALOG_QUALITY = f"""{PROFILE_CTE}
select provider, avg_rating, n_7plus, n_8plus, pct_7plus, pct_8plus
from profile order by avg_rating desc nulls first, provider
"""

CATALOG_RECENCY = f"""{PROFILE_CTE}
select provider, avg_release_year, n_last_5y, n_last_2y, pct_last_5y, pct_last_2y
from profile order by avg_release_year desc nulls first, provider
"""

DECADE_DISTRIBUTION = f"""{PROFILE_CTE}
select provider, n_pre_1980, n_1980s, n_1990s, n_2000s, n_2010s, n_2020s
from profile order by provider
"""

COST_EFFECTIVENESS = f"""{PROFILE_CTE}
select provider, monthly_fee, total_titles, cost_per_title, n_7plus, cost_per_7plus,
    cost_per_movie, cost_per_series
from profile order by cost_per_title nulls last, provider
"""

RUNTIME_PROFILE = f"""{PROFILE_CTE}
select provider, avg_movie_min, avg_episode_min, n_short, n_medium, n_long
from profile order by provider
"""

EXCLUSIVITY = f"""{PROFILE_CTE}
select provider, n_exclusive, n_titled, pct_exclusive
from profile where n_titled > 0 order by pct_exclusive desc, provider
"""

PROVIDER_PROFILE = f"""{PROFILE_CTE}
select provider, monthly_fee, total_titles, n_movies, n_series, n_voted, n_7plus, n_8plus,
    n_last_5y, n_last_2y, n_pre_1980, n_1980s, n_1990s, n_2000s, n_2010s, n_2020s,
    n_short, n_medium, n_long, n_titled, n_exclusive,
    avg_rating, avg_release_year, avg_movie_min, avg_episode_min
from profile
"""

REFRESH_DASHBOARD = f"""{PROFILE_CTE}
select report,
    row_number() over (
        partition by report order by direction * coalesce(value, 1e300), profile.provider
    )::int as position,
    display_name as provider, value
from profile, (values
    ('catalog_size', total_titles::double, -1),
    ('catalog_quality', avg_rating, -1),
    ('catalog_recency', avg_release_year, -1),
    ('cost_effectiveness', cost_per_title, 1),
    ('exclusivity', pct_exclusive, -1),
    ('runtime_profile', avg_movie_min, 0),
    ('decade_distribution', n_2020s, 0)
) as reports(report, value, direction)
where report != 'exclusivity' or n_titled > 0
"""

_COMPARISON_COLUMNS = """monthly_fee, total_titles, pct_movies, pct_series, avg_rating, pct_7plus,
    pct_last_5y, avg_movie_min, pct_exclusive, cost_per_title"""

COMPARISON_TABLE = f"{PROFILE_CTE} select provider, {_COMPARISON_COLUMNS} from profile"

PUBLISH_DASHBOARD_PAGES = f"""{PROFILE_CTE}
select display_name as provider, {_COMPARISON_COLUMNS} from profile
"""

DISTINCT_PROVIDERS = f"{PROFILE_CTE} select display_name as provider from profile"

CATALOG_LEADERBOARD = f"""{PROFILE_CTE}
select provider, total_titles from profile order by total_titles desc, provider
"""

HEADLINE_LEADERS = f"""{PROFILE_CTE}
select metric, provider, value
from profile, (values
    ('total_titles', total_titles::double, -1),
    ('cost_per_title', cost_per_title, 1),
    ('avg_rating', avg_rating, -1),
    ('pct_last_5y', pct_last_5y, -1)
) as metrics(metric, value, direction)
where value is not null
qualify row_number() over (partition by metric order by direction * value, provider) = 1
"""

_SCORE_COLUMNS = """total_titles / (select max(total_titles) from profile) * 10 as quantity,
    (avg_rating - 6) / 2 * 10 as quality,
    10 - cost_per_title / (select nullif(max(cost_per_title), 0) from profile) * 10 as cost,
    pct_last_5y / 10 as recency,
    pct_exclusive / 10 as exclusivity"""

OVERVIEW_SCORECARD = f"{PROFILE_CTE} select provider, {_SCORE_COLUMNS} from profile"

FULL_SCORECARD = f"""{PROFILE_CTE}
select provider, {_SCORE_COLUMNS}, 5 + (pct_series - 50) / 10 as diversity
from profile where monthly_fee <= 25
"""

BEST_IN_CLASS = f"""{PROFILE_CTE}
select provider,
    (total_titles = max(total_titles) over ()) is true as best_total_titles,
    (avg_rating = max(avg_rating) over ()) is true as best_avg_rating,
    (pct_7plus = max(pct_7plus) over ()) is true as best_pct_7plus,
    (pct_last_5y = max(pct_last_5y) over ()) is true as best_pct_last_5y,
    (pct_exclusive = max(pct_exclusive) over ()) is true as best_pct_exclusive,
    (monthly_fee = min(monthly_fee) over ()) is true as best_monthly_fee,
    (cost_per_title = min(cost_per_title) over ()) is true as best_cost_per_title
from profile where monthly_fee <= 25
"""

VALUE_INDEX = f"""{PROFILE_CTE}
select provider, monthly_fee, value_index, value_index / nullif(monthly_fee, 0) as value_per_fee
from (
    select *, 3 * total_titles / max(total_titles) over () + 3 * (avg_rating - 6) / 2
        + 2 * pct_last_5y / 100 + 2 * pct_exclusive / 100 as value_index
    from profile
)
where monthly_fee <= 25
"""

COMPARE_NAMED_PROVIDERS = f"""{PROFILE_CTE}
select provider_id, scored.display_name as provider, total_titles, avg_rating, pct_last_5y,
    pct_exclusive, total_titles / most * 10 as quantity,
    3 * total_titles / most + 3 * (avg_rating - 6) / 2
        + 2 * pct_last_5y / 100 + 2 * pct_exclusive / 100 as value_index,
    (avg_rating = max(avg_rating) over ()) is true as best_avg_rating
from (select *, max(total_titles) over () as most from profile) as scored
    join providers using (provider)
where scored.display_name in {DEFAULT_PROVIDER_NAMES}
"""

PRICE_VS_QUALITY = f"""{PROFILE_CTE}
select provider, display_name, monthly_fee, total_titles, avg_rating from profile
"""


def _min_max_scale_sql(column: str) -> str:
    min_expr = f"min({column}::double) over ()"
    max_expr = f"max({column}::double) over ()"
    return f"({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0) * 10"


MIN_MAX_SCALE = f"""
select listing_id,
    {_min_max_scale_sql("release_year")} as year_scaled,
    {_min_max_scale_sql("runtime_min")} as runtime_scaled,
    {_min_max_scale_sql("rating")} as rating_scaled,
    {_min_max_scale_sql("votes")} as votes_scaled
from listings
"""

CATEGORY_MIX_LONG = f"""{PROFILE_CTE}
select provider, label, value, 100 * value / nullif(n_movies + n_series, 0) as share_pct
from profile, (values ('Movies', n_movies), ('Series', n_series)) as series(label, value)
"""

QUALITY_BANDS_LONG = f"""{PROFILE_CTE}
select provider, series.*
from profile, (values
    ('Rating >= 7', n_7plus, pct_7plus), ('Rating >= 8', n_8plus, pct_8plus)
) as series(label, n_titles, pct_titles)
"""

RECENCY_SHARE_LONG = f"""{PROFILE_CTE}
select provider, series.*
from profile, (values
    ('Last 5 years', pct_last_5y), ('Last 2 years', pct_last_2y)
) as series(label, value)
"""

DECADES_LONG = f"""{PROFILE_CTE}
select provider, series.*
from profile, (values
    ('Pre-1980', n_pre_1980), ('1980s', n_1980s), ('1990s', n_1990s),
    ('2000s', n_2000s), ('2010s', n_2010s), ('2020s', n_2020s)
) as series(label, value)
"""

COST_BREAKDOWN_LONG = f"""{PROFILE_CTE}
select provider, series.*
from profile, (values
    ('All titles', cost_per_title), ('Rating >= 7', cost_per_7plus),
    ('Movies', cost_per_movie), ('Series', cost_per_series)
) as series(label, value)
"""

RUNTIME_BANDS_LONG = f"""{PROFILE_CTE}
select provider, label, value, 100 * value / nullif(n_short + n_medium + n_long, 0) as share_pct
from profile, (values
    ('Short', n_short), ('Medium', n_medium), ('Long', n_long)
) as series(label, value)
"""
