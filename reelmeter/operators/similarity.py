"""Exact edit-distance self-join that finds near-duplicate titles without comparing all pairs.

Two edits leave one of a title's three segments intact (Li, Deng, Wang and Feng, "Pass-Join", 2011),
so titles are compared only within the `bucket` of a shared segment. Common phrases produce
oversized buckets. Within those, the edits must lie in the unmatched remainder (`rest`), so it is
segmented recursively until the buckets are small.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators import skew
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize

MAX_DISTANCE = 2
_N_SEGMENTS = MAX_DISTANCE + 1
_ENTRY_COLUMNS = ("id", "parity", "min_extra", "max_extra")
_PROBES_PER_SLICE = 1000

# Possible offsets of a shorter title's segment in a title that is `extra` characters longer: each
# edit before the segment can shift it by one, and at most `segment` edits precede it.
_SEGMENT_SHIFTS = [
    [
        (segment, shift)
        for segment in range(_N_SEGMENTS)
        for shift in range(-segment, segment + 1)
        if abs(extra - shift) <= MAX_DISTANCE - segment
    ]
    for extra in range(MAX_DISTANCE + 1)
]

# Each character flips one of 64 bits, so an edit changes at most two. Comparing these masks prunes
# most candidates at a fraction of the cost of computing the edit distance. The code point selects
# the bit, so that consecutive letters of an alphabet don't collide.
_PARITY_MASK_EXPR = (
    "aggregate(regexp_extract_all(folded, '(?s).', 0), 0L,"
    " (bits, letter) -> bits ^ shiftleft(1L, ascii(letter)))"
)


def similar_title_pairs(
    listings: DataFrame, min_length: int = 8, crowded: int = 500
) -> DataFrame:
    """Return all title pairs with the same category and year within two edits, ignoring case.

    `crowded` is the size threshold above which a bucket is split again instead of being processed
    by one task. It trades comparisons against passes and never changes the result.
    """
    titles = materialize(
        listings.filter(f"release_year is not null and length(title) >= {min_length:d}")
        .select("category", "release_year", "title")
        .distinct()
        .selectExpr(
            "*", "lower(title) as folded", "monotonically_increasing_id() as id"
        )
        .selectExpr("*", f"{_PARITY_MASK_EXPR} as parity")
    )
    # A title is indexed in the buckets of its own segments (`is_owner`). Each of its entries also
    # probes for indexed titles that are `min_extra` to `max_extra` characters shorter.
    entries = titles.selectExpr(
        "id",
        "parity",
        "0 as min_extra",
        f"{MAX_DISTANCE} as max_extra",
        "true as is_owner",
        "folded as rest",
        "xxhash64(category, release_year) as bucket",
    )
    final_entries = []
    while entries is not None:
        ready, entries = _split_oversized_buckets(_bucket_by_segment(entries), crowded)
        final_entries.append(ready)

    # Both joins use the same columns with id as the only join key, so they share one shuffle.
    # Titles grow with the catalog and are never broadcast.
    title_lookup = titles.select("id", "category", "release_year", "title").hint(
        "merge"
    )
    same_group = "a.category = b.category and a.release_year = b.release_year"
    distance = f"levenshtein(lower(a.title), lower(b.title), {MAX_DISTANCE})"
    return (
        _candidates(reduce(DataFrame.union, final_entries))
        .join(title_lookup.alias("a"), F.expr("a_id = a.id"))
        .join(title_lookup.alias("b"), F.expr("b_id = b.id"))
        .selectExpr(
            "a.category",
            "a.release_year",
            "least(a.title, b.title) as title_a",
            "greatest(a.title, b.title) as title_b",
            f"case when {same_group} then {distance} end as distance",
        )
        .filter("distance >= 0")
    )


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Explode each entry into one bucket per substring of `rest` that may be an indexed segment.

    A segment has the same width for three consecutive indexed lengths. These share buckets, and
    the substrings for the longest include those for the others, so one entry covers all three.
    """
    shifts_sql = ", ".join(
        f"array({', '.join(map(str, pairs))})" for pairs in _SEGMENT_SHIFTS
    )
    start = f"int(segment * (length(rest) - extra) div {_N_SEGMENTS})"
    end = f"int((segment + 1) * (length(rest) - extra) div {_N_SEGMENTS})"
    substr_args = f"{start} + shift + 1, {end} - {start}"
    # How many more characters an indexed title can lose before its segment gets narrower.
    slack = f"(length(rest) - extra + segment) % {_N_SEGMENTS}"
    return (
        entries.selectExpr("*", "explode(sequence(min_extra, max_extra)) as extra")
        .selectExpr("*", f"inline(array({shifts_sql})[extra]) as (segment, shift)")
        .filter(f"extra = min_extra or {slack} = {_N_SEGMENTS - 1}")
        .filter(
            f"extra <= length(rest) and {start} + shift >= 0 and {end} + shift <= length(rest)"
        )
        .selectExpr(
            "id",
            "parity",
            "extra as min_extra",
            f"least(max_extra, extra + {slack}) as max_extra",
            "is_owner and extra = 0 and shift = 0 as is_owner",
            f"overlay(rest, '', {substr_args}) as rest",
            f"xxhash64(bucket, segment, substr(rest, {substr_args})) as bucket",
        )
    )


def _split_oversized_buckets(
    entries: DataFrame, crowded: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries that are ready to compare and those to segment again, if any.

    The former have an `in_crowd` flag marking oversized buckets. The latter have their bucket's
    common prefix and suffix trimmed from `rest`.
    """
    oversized_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.expr("count(*) as size"), F.expr("bool_or(is_owner) as has_owner"))
        .filter(f"size > {crowded:d}")
        .selectExpr("bucket", "has_owner and size > 1 as has_pairs")
    )
    n_oversized, n_with_pairs = oversized_buckets.selectExpr(
        "count(*)", "count_if(has_pairs)"
    ).first()
    flagged = skew.salted_join(
        entries, oversized_buckets, ["bucket"], "left", lookup_rows=n_oversized
    )
    small = flagged.filter("has_pairs is null").selectExpr(
        "bucket", "id", "parity", "is_owner", "false as in_crowd"
    )
    if not n_with_pairs:
        return small, None

    # Spark would coalesce these few rows into one task, unaware of the fan-out that follows.
    oversized = flagged.filter("has_pairs").drop("has_pairs")
    oversized = oversized.repartition(
        get_shuffle_partitions(entries.sparkSession), "id"
    )
    oversized = materialize(oversized.distinct())
    # Indexed entries too short to segment keep their bucket, as do the probes that may match them.
    is_short_indexed = f"is_owner and length(rest) < {_N_SEGMENTS}"
    unsplittable = oversized.filter(
        f"length(rest) - max_extra < {_N_SEGMENTS}"
    ).selectExpr(
        "bucket", "id", "parity", f"{is_short_indexed} as is_owner", "true as in_crowd"
    )
    splittable = oversized.filter(f"length(rest) - min_extra >= {_N_SEGMENTS}")
    affix_lengths = splittable.groupBy("bucket").agg(
        F.expr(f"{_common_prefix_length('rest')} as head"),
        F.expr(f"{_common_prefix_length('reverse(rest)')} as tail"),
        F.expr("min(length(rest)) as shortest"),
    )
    trim_sql = "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
    trimmed = skew.salted_join(
        splittable, affix_lengths, ["bucket"], lookup_rows=n_with_pairs
    )
    trimmed = trimmed.selectExpr(
        *_ENTRY_COLUMNS, "is_owner", f"{trim_sql} as rest", "bucket"
    )
    return small.union(unsplittable), trimmed


def _common_prefix_length(text: str) -> str:
    """Build a SQL aggregate for a group's common prefix length, from its min and max strings."""
    min_chars, max_chars = (
        f"regexp_extract_all({agg}({text}), '(?s).', 0)" for agg in ("min", "max")
    )
    matches = (
        f"array_append(zip_with({min_chars}, {max_chars}, (a, b) -> a <=> b), false)"
    )
    return f"int(array_position({matches}, false)) - 1"


def _candidates(entries: DataFrame) -> DataFrame:
    """Return the distinct id pairs that share a bucket, salting buckets that remain oversized."""
    small = entries.filter("not in_crowd")
    oversized = entries.filter("in_crowd")
    salted = skew.salt_hot_keys(
        oversized, oversized.filter("is_owner"), ["bucket"], _PROBES_PER_SLICE
    )
    pairs = _join_candidate_pairs(small, small.filter("is_owner"), ["bucket"])
    return _deduplicate_pairs(
        pairs.union(_join_candidate_pairs(*salted, ["bucket", skew.SALT_COLUMN]))
    )


def _join_candidate_pairs(
    probes: DataFrame, indexed: DataFrame, keys: list[str]
) -> DataFrame:
    """Join probes to indexed entries on `keys`, returning id pairs that pass the parity filter."""
    indexed = indexed.selectExpr(*keys, "id as owner", "parity as owner_parity")
    # Spark estimates both sides from the titles, not the exploded entries, and might broadcast one.
    return (
        probes.join(indexed.hint("merge"), keys)
        .filter("if(is_owner, id < owner, id != owner)")
        .filter(f"bit_count(parity ^ owner_parity) <= {2 * MAX_DISTANCE}")
        .selectExpr("least(id, owner) as a_id", "greatest(id, owner) as b_id")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs using the shuffle and sort that the later join on `a_id` needs anyway."""
    return (
        pairs.selectExpr(
            "*", "lag(b_id) over (partition by a_id order by b_id) as previous"
        )
        .filter("b_id is distinct from previous")
        .drop("previous")
    )
