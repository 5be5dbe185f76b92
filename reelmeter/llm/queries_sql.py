"""DuckDB reference SQL over a `documents` view, for the parts of `queries` that SQL can express."""

_WORDS_CTE = r"""
texts as materialized (
    select row_number() over () as number, doc_id, coalesce(text, '') as body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words
    from documents
),
words as (
    select number, doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
)"""

_WINDOWS_CTE = """
windows as (
    select *, if(count(*) over ahead = {size}, string_agg(word, ' ') over ahead, null) as phrase
    from words
    window ahead as (
        partition by number order by place rows between current row and {size} - 1 following
    )
),
flagged as (select *, (phrase is not null and {is_repeat}) is true as is_repeat from windows),
covered as (
    select number, place, word, bool_or(is_repeat) over (
        partition by number order by place rows {size} - 1 preceding
    ) as is_covered
    from flagged
)"""

# The quality report columns that don't depend on the configured rules.
BASE_QUALITY_COUNTS = rf"""
with {_WORDS_CTE},
{_WINDOWS_CTE.format(size=8, is_repeat="count(*) over (partition by number, phrase) > 1")},
repeats as (select number, count(*) as n_covered from covered where is_covered group by number),
counted as (
    select *, coalesce(n_covered, 0) as n_repeat_words, len(words) as n_words,
        [line for line in string_split(body, chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from texts left join repeats using (number)
)
select doc_id, n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    n_repeat_words,
    n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from counted"""

REPEATED_PASSAGES = f"""
with {_WORDS_CTE},
{_WINDOWS_CTE.format(size=13, is_repeat="min(doc_id) over (partition by phrase) < doc_id")},
kept as (
    select number, count(*) as n_kept, string_agg(word, ' ' order by place) as kept
    from covered where not is_covered group by number
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(kept, '')) as kept_sha256
from texts left join kept using (number)"""
