"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Each document group is assigned to the shard whose residual capacity has the highest dot product
with the group's size vector (Panigrahy, Talwar, Uyeda and Wieder, 2011). The heuristic is
sequential, so it runs in two phases: the few large groups are assigned first, then the rest are
hashed into buckets (the `lot` column) that each fill their own share of the remaining capacity.
"""

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.llm.columns import words
from reelmeter.llm.numbering import add_row_numbers
from reelmeter.operators.skew import salted_join
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize

_SIZE_COLUMNS = ("size", "n_tokens", "n_rows")
# Groups above this fraction of a shard in any dimension are large, which bounds their number.
_LARGE_GROUP_SHARE = 1 / 256
# Approximate number of small groups assigned per shard in each round.
_GROUPS_PER_ROUND = 8
_ASSIGNMENT_SCHEMA = (
    "key bigint, slice bigint, shard int, size bigint, n_tokens bigint, n_rows bigint"
)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    n_tokens: Column | None = None,
    carry: tuple[Column, ...] = (),
    lot_size: int = 20_000,
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `n_tokens`, `shard`, `slot` and `carry` columns.

    `size` is the text length in UTF-8 bytes plus a separator, so null text has size 1. `n_tokens`
    defaults to the word count; if a column is given, its nulls count as 0. `slot` is the zero-based
    position within a shard, ordered by `doc_id` with nulls first.

    Documents with the same `group_key` (the text by default) share a shard. A group is split only
    if it exceeds a whole shard in bytes, since balancing would otherwise be impossible. Bytes take
    priority when large groups prevent balancing all three dimensions.

    Duplicate rows each get their own slot, and a single text is never split, even if it exceeds a
    shard. Other columns are dropped unless in `carry`. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there is at least one shard")
    text_sql = "coalesce(text, '')"
    n_tokens = F.expr(f"size({words(text_sql)})") if n_tokens is None else n_tokens
    doc_sizes_df = materialize(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.expr(f"octet_length({text_sql}) + 1L as size"),
            F.coalesce(n_tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
            F.lit(1).alias("n_rows"),
            F.xxhash64(F.expr(text_sql) if group_key is None else group_key).alias(
                "key"
            ),
            F.monotonically_increasing_id().alias("number"),
            F.struct(*carry).alias("carried"),
        )
    )
    capacity = (
        np.array(doc_sizes_df.agg(*_sum_size_columns()).first(), float) / n_shards
    )
    doc_sizes_df = _split_oversized_groups(doc_sizes_df, capacity[0], n_shards)
    groups_df = materialize(
        doc_sizes_df.groupBy("key", "slice").agg(*_sum_size_columns())
    )
    assignments_df = _assign_groups_to_shards(
        groups_df, capacity, n_shards, lot_size
    ).select("key", "slice", "shard")
    sharded_df = salted_join(doc_sizes_df, assignments_df, ["key", "slice"])
    return add_row_numbers(
        materialize(sharded_df), "shard", ["doc_id", "number"], "slot"
    ).select("doc_id", "size", "n_tokens", "shard", "slot", "carried.*")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    group_key: Column | None = None,
    n_tokens: Column | None = None,
) -> None:
    """Shard `docs` with `assign_shards` and write Parquet to `shard=<n>` in a new `output_dir`.

    Multiple tasks write each shard. Reading its files in name order yields rows in `slot` order.
    All columns and duplicate rows are preserved, except that existing `shard` and `slot` columns
    are replaced. Empty shards have no partition directory.
    """
    # Carry only row ids through packing. Materialize them so they are stable across task retries.
    row_id_col = f"number_{uuid.uuid4().hex}"
    indexed_df = materialize(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    assignments_df = assign_shards(
        indexed_df, n_shards, group_key, n_tokens, carry=(F.col(row_id_col),)
    )
    (
        indexed_df.drop("shard", "slot")
        .join(assignments_df.select(row_id_col, "shard", "slot"), row_id_col)
        .drop(row_id_col)
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _sum_size_columns() -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) as {name}") for name in _SIZE_COLUMNS]


def _split_oversized_groups(
    df: DataFrame, shard_bytes: float, n_shards: int
) -> DataFrame:
    """Add a `slice` column that splits each group larger than a shard into small subgroups."""
    oversized_df = (
        df.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > shard_bytes)
        .select(
            "key",
            F.ceil(F.col("size") / (shard_bytes * _LARGE_GROUP_SHARE / 2)).alias(
                "n_slices"
            ),
        )
    )
    return (
        salted_join(
            df, materialize(oversized_df), ["key"], "left", lookup_rows=n_shards
        )
        .withColumn("slice", F.expr("pmod(xxhash64(number), coalesce(n_slices, 1))"))
        .drop("n_slices")
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, capacity: np.ndarray, n_shards: int, lot_size: int
) -> DataFrame:
    """Return the groups with their assigned `shard`."""
    scale = np.where(capacity > 0, capacity, 1)
    is_large = (
        F.greatest(*(F.col(name) / size for name, size in zip(_SIZE_COLUMNS, scale)))
        > _LARGE_GROUP_SHARE
    )

    def assign_in_buckets(
        df: DataFrame, n_buckets: int, free_capacity: np.ndarray, round_size: float
    ) -> DataFrame:
        def assign_bucket(bucket: pa.Table) -> pa.Table:
            bucket = bucket.sort_by(
                [(name, "descending") for name in ("size", "key", "slice")]
            )
            sizes = (
                np.column_stack([bucket[name].to_numpy() for name in _SIZE_COLUMNS])
                / scale
            )
            # Break ties differently per bucket so small errors don't accumulate in the same shards.
            shards = np.roll(
                np.arange(n_shards, dtype=np.int32), bucket["lot"][0].as_py()
            )
            assigned_shards = shards[
                assign_bins_by_dot_product(sizes, free_capacity[shards], round_size)
            ]
            return bucket.drop_columns("lot").append_column(
                "shard", pa.array(assigned_shards)
            )

        return (
            df.withColumn("lot", F.expr(f"pmod(xxhash64(key, slice), {n_buckets})"))
            .repartition(get_shuffle_partitions(groups_df.sparkSession), "lot")
            .groupBy("lot")
            .applyInArrow(assign_bucket, _ASSIGNMENT_SCHEMA)
        )

    initial_capacity = np.ones((n_shards, len(_SIZE_COLUMNS)))
    large_groups_df = materialize(
        assign_in_buckets(groups_df.filter(is_large), 1, initial_capacity, math.inf)
    )
    free_capacity = initial_capacity.copy()
    for shard, *used_capacity in (
        large_groups_df.groupBy("shard").agg(*_sum_size_columns()).collect()
    ):
        free_capacity[shard] -= np.array(used_capacity) / scale
    n_buckets = max(1, math.ceil(capacity[-1] * n_shards / lot_size))
    return large_groups_df.union(
        assign_in_buckets(
            groups_df.filter(~is_large),
            n_buckets,
            free_capacity,
            _GROUPS_PER_ROUND * n_shards,
        )
    )


def assign_bins_by_dot_product(
    sizes: np.ndarray, free_capacity: np.ndarray, round_size: float
) -> np.ndarray:
    """Return a bin for each row of `sizes`, filling bins in proportion to `free_capacity`.

    Rows are expected largest first and are assigned in rounds that each span the range of sizes.
    Each round adds its share to the residual capacities, so a bin's shortfall in one round favors
    rows that offset it in the next. The first dimension takes priority: only bins with enough
    capacity in it are eligible, falling back to those with the most.
    """
    shares = np.maximum(free_capacity, 1e-12)
    shares /= shares.sum(axis=0)
    residual = np.zeros_like(shares)
    primary_capacity = shares[:, 0] * sizes[:, 0].sum()
    bins = np.empty(len(sizes), np.int32)
    n_rounds = max(1, math.ceil(len(sizes) / round_size))
    for round_index in range(n_rounds):
        residual += shares * sizes[round_index::n_rounds].sum(axis=0)
        for index in range(round_index, len(sizes), n_rounds):
            size = sizes[index]
            is_eligible = primary_capacity >= min(size[0], primary_capacity.max())
            bins[index] = best_bin = np.where(
                is_eligible, residual @ size, -np.inf
            ).argmax()
            residual[best_bin] -= size
            primary_capacity[best_bin] -= size[0]
    return bins
