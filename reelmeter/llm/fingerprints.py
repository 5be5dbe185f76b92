"""SimHash fingerprints (Charikar, 2002) and Hamming neighbour search with permuted block tables.

This module uses only built-in Spark functions, so everything runs in the JVM.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.llm.columns import words
from reelmeter.operators.skew import join_summary
from reelmeter.sources.folders import materialize

FINGERPRINT_BITS = 64

# Longer terms are rarer and more informative, so weight terms by length, up to a cap.
_WEIGHT_BY_LENGTH = "least(octet_length(term), 24)"


def simhash(texts: DataFrame, shingle_words: int, weight: str = "1") -> DataFrame:
    """Replace the `text` column, which must be non-null, with a 64-bit SimHash `fingerprint`.

    Each `term` is a shingle of `shingle_words` consecutive words joined by spaces. Its `weight` is
    added for the bits set in its XXH64 hash and subtracted for the others. Bits with a positive
    total are set. Text shorter than a shingle is a single term, and text with no words hashes to 0.

    Weights are aggregated map-side, so only one row per text is shuffled. Duplicate rows are
    aggregated together, which preserves the sign of each total, and are restored afterwards.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    passthrough_cols = [name for name in texts.columns if name != "text"]
    keys = [f"key_{index}" for index in range(len(passthrough_cols))]
    shingle_starts = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    term_words = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    terms = (
        texts.select(*passthrough_cols, "text")
        .toDF(*keys, "text")
        .selectExpr(*keys, "xxhash64(text) as text_hash", f"{words('text')} as words")
        .selectExpr("*", f"explode({shingle_starts}) as start")
        .selectExpr("* except (words)", f"concat_ws(' ', {term_words}) as term")
        .selectExpr(
            "*",
            "xxhash64(term) as hash",
            f"bigint(if(term = '', 0, {weight})) as weight",
        )
    )
    bit_sums = (
        f"sum((shiftright(hash, {bit}) & 1) * weight)"
        for bit in range(FINGERPRINT_BITS)
    )
    bits = (
        f"if(2 * {total} > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit, total in enumerate(bit_sums)
    )
    return (
        terms.groupBy(*keys, "text_hash")
        .agg(
            F.expr(f"{' | '.join(bits)} as fingerprint"),
            F.expr("count_if(start = 0) as n_rows"),
        )
        .transform(_replicate_rows)
        .select(*keys, "fingerprint")
        .toDF(*passthrough_cols, "fingerprint")
    )


def _replicate_rows(rows: DataFrame, step: int = 1 << 16) -> DataFrame:
    """Repeat each row `n_rows` times, exploding in two steps to keep the arrays small."""
    return rows.selectExpr(
        "*", f"explode(sequence(1L, n_rows, {step})) as first"
    ).selectExpr("*", f"explode(sequence(first, least(first + {step - 1}, n_rows)))")


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 2, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a bigint SimHash `fingerprint` for each document.

    Terms are lowercased shingles, weighted by length and frequency within the document. No corpus
    statistics are used, so identical texts get the same fingerprint in every run.

    Long texts are not truncated. Null or blank text hashes to 0, and tied bits resolve to 0.
    Duplicate rows and nulls in `keep` columns are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(*keep, F.expr("lower(coalesce(text, '')) as text"))
    return simhash(texts, shingle_words, _WEIGHT_BY_LENGTH)


def fingerprint_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return F.expr(f"1D - bit_count({left} ^ {right}) / {FINGERPRINT_BITS}D")


def as_hex(fingerprint: str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.expr(f"lower(lpad(hex({fingerprint}), 16, '0'))")


def find_hamming_neighbours(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 2048
) -> DataFrame:
    """Return each distinct `fingerprint` with its `neighbours` within Hamming distance `radius`.

    Fingerprints are split into `n_blocks` blocks, and neighbours differ in at most `radius` of
    them. One table is built for each choice of `n_blocks - radius` prefix blocks (Manku, Jain and
    Das Sarma, 2007), and only fingerprints with the same prefix are compared. The search is exact.

    The defaults give 20 tables with prefixes of about 32 bits, enough for billions of documents.
    Skewed buckets are split into tiles of about `tile_size` fingerprints, and tile pairs are
    distributed across tasks. Fingerprint pairs are never expanded into rows. Neighbours are sorted;
    null fingerprints and those with no neighbours are omitted.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < n_blocks <= {FINGERPRINT_BITS}")
    masks = f"array({', '.join(f'{mask}L' for mask in _build_prefix_masks(radius, n_blocks))})"
    entries = (
        materialize(fingerprints.select("fingerprint").dropna().distinct())
        .selectExpr("fingerprint", f"posexplode({masks}) as (table_id, mask)")
        .selectExpr("fingerprint", "table_id", "fingerprint & mask as lead")
    )
    candidate_buckets = (
        entries.groupBy("table_id", "lead")
        .count()
        .filter("count > 1")
        .selectExpr("table_id", "lead", f"ceil(count / {tile_size}) as n_tiles")
    )
    tiles = (
        join_summary(entries, candidate_buckets, ["table_id", "lead"])
        .withColumn("tile", F.expr("pmod(xxhash64(fingerprint), n_tiles)"))
        .groupBy("table_id", "lead", "n_tiles", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tile_pairs = (
        tiles.selectExpr("*", "explode(sequence(0L, n_tiles - 1)) as partner")
        .groupBy(
            "table_id",
            "lead",
            F.least("tile", "partner"),
            F.greatest("tile", "partner"),
        )
        .agg(F.collect_list("members").alias("sides"))
    )
    # Neighbours can share a prefix in several tables. Deduplicate by keeping only the first table.
    is_neighbour = (
        f"bit_count(fingerprint ^ other) between 1 and {radius} and not "
        f"exists(slice({masks}, 1, table_id), mask -> (fingerprint ^ other) & mask = 0)"
    )
    return (
        tile_pairs.selectExpr(
            "table_id", "sides", "posexplode(sides) as (side, members)"
        )
        .selectExpr(
            "table_id",
            "sides[size(sides) - 1 - side] as others",
            "explode(members) as fingerprint",
        )
        .selectExpr("fingerprint", f"filter(others, other -> {is_neighbour}) as found")
        .groupBy("fingerprint")
        .agg(F.expr("sort_array(flatten(collect_list(found))) as neighbours"))
        .filter("size(neighbours) > 0")
    )


def _build_prefix_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask per table that selects the prefix bits of its permutation."""
    bounds = [
        1 << (FINGERPRINT_BITS * block // n_blocks) for block in range(n_blocks + 1)
    ]
    block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    masks = (
        sum(prefix_blocks)
        for prefix_blocks in combinations(block_masks, n_blocks - radius)
    )
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]
