"""Distributed row numbering for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmeter.operators.skew import range_partition_hot_keys, salted_join
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize


def add_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number within each `key`, ordered by `order_by`.

    Null keys form their own group. Rows are range-partitioned into chunks and numbered within each.
    Only a chunk's last key can continue into later chunks, so one count per chunk is enough to
    compute the offsets that make the numbering contiguous.
    """
    keyed = df.withColumn("_group", F.struct(key))
    chunk_window = Window.partitionBy("chunk", "_group").orderBy(*order_by)
    chunks = materialize(
        range_partition_hot_keys(keyed, ["_group"], ["_group", *order_by]).withColumn(
            output_col, F.row_number().over(chunk_window).cast("bigint") - 1
        )
    )
    sort_key = f"struct(xxhash64(_group), _group, {output_col} + 1 as n_rows)"
    chunk_bounds = chunks.groupBy("chunk").agg(
        F.expr(f"min({sort_key}) as head"), F.expr(f"max({sort_key}) as tail")
    )
    # Offset each chunk's first key by that key's row count in the earlier chunks that end with it.
    boundary_counts = chunk_bounds.selectExpr(
        "chunk",
        "stack(2, head._group, false, 0L, tail._group, true, tail.n_rows)"
        " as (_group, is_tail, n_rows)",
    )
    cumulative_window = Window.partitionBy("_group").orderBy("chunk", "is_tail")
    offsets = (
        boundary_counts.withColumn("_before", F.sum("n_rows").over(cumulative_window))
        .filter("not is_tail")
        .select("chunk", "_group", "_before")
    )
    n_chunks = get_shuffle_partitions(df.sparkSession)
    return (
        salted_join(chunks, offsets, ["chunk", "_group"], "left", lookup_rows=n_chunks)
        .withColumn(output_col, F.expr(f"{output_col} + coalesce(_before, 0)"))
        .select(*df.columns, output_col)
    )
