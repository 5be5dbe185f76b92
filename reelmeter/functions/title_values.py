"""Conversions between the site's display strings for a title and typed values.

Unparseable strings become null. Out-of-range numbers stay out of range, so that validation can
reject their rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's runtime formats, in order of precedence. Only ASCII digits match.
HOURS_AND_MINUTES_PATTERN = r"(?U)(?<![0-9])([0-9]+)h\s*([0-9]*)min"
MINUTES_ONLY_PATTERN = r"(?<![0-9])([0-9]+)min"
HOURS_ONLY_PATTERN = r"\A([0-9]+)h\z"

# The site's number formats: `2016`, and `6.4 (552)`, `6.4 (5.6k)` or `6.4 (1.2m)`. Digits beyond
# the sixth decimal place amount to less than one vote and are ignored.
YEAR_PATTERN = r"\A([0-9]+)\z"
RATING_PATTERN = r"\A([0-9]+(?:\.[0-9]+)?)(?: |\z)"
FIRST_PARENTHESES_PATTERN = r"\A[^(]*\(([^)]*)\)"
VOTE_COUNT_PATTERN = r"\A([0-9]++(?:\.[0-9]{1,6})?)[0-9]*+[kKmM]?\z"


def _regexp_extract_or_null(text: str, pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}', {group}), '')"


def format_runtime(minutes: str) -> Column:
    """Format whole minutes as `2h 30min`, `2h`, `45min` or `0min`.

    Hours are floored and only positive parts are shown, so -5 gives `55min`.
    """
    hours_part = f"string({minutes} div 60) || 'h'"
    minutes_part = f"string(pmod({minutes}, 60)) || 'min'"
    return F.expr(
        f"case when {minutes} < 60 then {minutes_part} when {minutes} % 60 = 0 then {hours_part}"
        f" else {hours_part} || ' ' || {minutes_part} end"
    )


def parse_runtime(text: str, *, bare_hours: bool = True) -> Column:
    """Parse a runtime like `1h 37min` or `45min` into minutes. `bare_hours` also allows `2h`."""
    hours, minutes = (
        _regexp_extract_or_null(text, HOURS_AND_MINUTES_PATTERN, group)
        for group in (1, 2)
    )
    candidates = [
        f"60 * double({hours}) + coalesce(double({minutes}), 0)",
        f"double({_regexp_extract_or_null(text, MINUTES_ONLY_PATTERN)})",
    ]
    if bare_hours:
        candidates.append(
            f"60 * double({_regexp_extract_or_null(text, HOURS_ONLY_PATTERN)})"
        )
    return F.expr(f"floor(coalesce({', '.join(candidates)}))")


def parse_year(text: str) -> Column:
    """Parse the year from a string like `(2016)`."""
    without_parens = f"replace(replace({text}, '('), ')')"
    return F.expr(
        f"floor(double({_regexp_extract_or_null(without_parens, YEAR_PATTERN)}))"
    )


def parse_rating(text: str) -> Column:
    """Parse the rating from a string like `6.4 (5.6k)`."""
    return F.expr(f"double({_regexp_extract_or_null(text, RATING_PATTERN)})")


def votes_text(text: str) -> Column:
    """Return the first parenthesized part of a string like `6.4 (5.6k)`, or null if absent."""
    return F.expr(
        f"get(regexp_extract_all({text}, r'{FIRST_PARENTHESES_PATTERN}', 1), 0)"
    )


def parse_vote_count(text: str, *, exact: bool = True) -> Column:
    """Parse an integer vote count from a string like `552`, `5.6k` or `1.2M`.

    The suffix is parsed as a decimal exponent, so `32.3k` is 32300. With `exact=False` it is
    applied by floating-point multiplication, which gives 32299.
    """
    mantissa = _regexp_extract_or_null(text, VOTE_COUNT_PATTERN)
    suffix = f"right({text}, 1)"
    exponent = f"if({suffix} in ('k', 'K'), 'e3', if({suffix} in ('m', 'M'), 'e6', ''))"
    if exact:
        return F.expr(f"floor(double({mantissa} || {exponent}))")
    return F.expr(f"floor(double({mantissa}) * double('1' || {exponent}))")
