"""Data skew helpers that keep shuffles balanced when a few keys hold most of the rows.

Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregated
side doesn't. These helpers salt the hot keys explicitly.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize

SALT_COLUMN = "_slice"
ROWS_PER_SLICE = 50_000

# Only broadcast tables that are known to have at most this many rows.
MAX_BROADCAST_ROWS = 100_000


def _find_hot_keys(counts: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return the hash and salt bucket count (`_slices`) of each key that needs multiple buckets.

    The result is capped at `MAX_BROADCAST_ROWS` keys. Any key beyond the cap holds less than
    1/`MAX_BROADCAST_ROWS` of the rows and is joined unsalted. The bucket size grows when the total
    number of buckets would exceed the same cap.
    """
    hot_keys = (
        counts.filter(f"count > {rows_per_slice}")
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_BROADCAST_ROWS)
    )
    slice_size = (
        f"greatest({rows_per_slice}, sum(count) / {MAX_BROADCAST_ROWS}) as slice_size"
    )
    return (
        hot_keys.selectExpr("collect_list(struct(_key, count)) as hottest", slice_size)
        .selectExpr("inline(hottest)", "slice_size")
        .selectExpr("_key", "ceil(count / slice_size) as _slices")
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int | None = None,
    counted_in: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides, to be used as a join key along with `keys`.

    A hot key's `rows` are distributed across salt buckets, and its `lookup` rows are replicated to
    each bucket. Other keys get salt 0. The salt depends only on a row's values and its input
    partition, so it is deterministic across task retries.

    Rows are counted per key, unless `counted_in` names a lookup column with precomputed counts.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    if counted_in is None:
        counts = rows.groupBy(key_hash).count()
    else:
        counts = lookup.select(key_hash, F.col(counted_in).alias("count"))
    hot_keys = F.broadcast(_find_hot_keys(counts, rows_per_slice or ROWS_PER_SLICE))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.withColumn("_key", F.xxhash64(*keys)).join(hot_keys, "_key", "left")
        return joined.selectExpr(
            "* except (_key, _slices)", f"{salt_sql} as {SALT_COLUMN}"
        )

    hashed_salt = (
        "if(_slices is null, 0, pmod(xxhash64(spark_partition_id(), *), _slices))"
    )
    exploded_salts = "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    return add_salt(rows, hashed_salt), add_salt(lookup, exploded_salts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, using an inner, left, semi or anti join.

    Pass the lookup's row count or an upper bound as `lookup_rows`, if known. A small lookup is
    then broadcast, and `rows` is not shuffled. Otherwise `rows` is read twice, once to find the
    hot keys, so materialize it if it is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
    if lookup_rows is not None and lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    rows, lookup = salt_hot_keys(rows, lookup, keys, counted_in=counted_in)
    return rows.join(lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a usually small summary, materializing and counting the summary first.

    Otherwise Spark would only know the summary's size after shuffling `rows`.
    """
    summary = materialize(summary)
    return salted_join(rows, summary, keys, how, lookup_rows=summary.count())


def range_partition_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_chunks: int | None = None,
) -> DataFrame:
    """Add a `chunk` partition id that splits a hot key's rows into contiguous `order_by` ranges.

    A window over `keys` and `chunk` then needs no further shuffle and has no oversized partition.
    Chunks depend on sampled range bounds, so materialize the result before reusing it.
    """
    # Pin the partition count: a hot key compresses so well that Spark would coalesce its chunks.
    n_chunks = n_chunks or get_shuffle_partitions(rows.sparkSession)
    return (
        rows.repartitionByRange(n_chunks, F.xxhash64(*keys), *order_by)
        .withColumn("chunk", F.spark_partition_id())
        .repartitionById(n_chunks, "chunk")
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` does no map-side deduplication. Running this first keeps every copy
    of a heavily duplicated record from being shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
