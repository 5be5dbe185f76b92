"""Pack tokenized documents into training sequences, splitting only those too long to fit in one.

`split_into_pieces` splits the documents, `pack_pieces` assigns the pieces to sequences, and
`assemble_sequences` concatenates their token ids.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.llm import bin_completion
from reelmeter.llm.fragments import ID_TYPE
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split documents into one row per piece, with `doc_id`, `piece`, `start`, `length` and `ids`.

    All pieces but a document's first have exactly `capacity` ids. Null or empty ids yield no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    id_size = ID_TYPE.itemsize
    ends = f"sequence(pmod(n_tokens - 1, {capacity}) + 1, n_tokens, {capacity})"
    return (
        tokenized.selectExpr("doc_id", "ids", f"length(ids) div {id_size} as n_tokens")
        .selectExpr(
            "doc_id",
            "ids",
            f"posexplode(if(n_tokens > 0, {ends}, null)) as (piece, stop)",
        )
        .withColumn("start", F.expr(f"greatest(stop - {capacity}, 0)"))
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "stop - start as length",
            f"substring(ids, int({id_size} * start + 1), int({id_size} * (stop - start))) as ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_size: int = 20_000,
    steps_per_piece: int = 40,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding a `sequence_id` and a contiguous `offset` to each row.

    Full-length pieces each get their own sequence. The rest are hash-partitioned into groups of
    about `group_size`, so each group reflects the corpus's length distribution regardless of skew.
    Each group is packed by a branch-and-bound search limited to `steps_per_piece` steps per piece,
    and the result is never worse than best fit. Only lengths are passed to the search.

    Duplicate rows are placed separately, and rows of equal length are interchangeable. Other
    columns pass through, including nulls, but existing `sequence_id` and `offset` columns are
    replaced. Drop `ids` first if only the layout is needed. A `length` that is null or not between
    1 and `capacity` raises an error. Empty input produces empty output.
    """
    length_check = f"assert_true(length between 1 and {capacity}, 'a piece must fit a sequence') is null"
    # Materialize the row ids so they stay stable when a downstream task is retried.
    rows = materialize(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) as row",
            f"if({length_check}, bigint(length), null) as length",
            "monotonically_increasing_id() as number",
        )
    )
    short_pieces = rows.filter(f"length < {capacity}")
    n_groups = max(1, math.ceil(short_pieces.count() / group_size))

    def assign_sequences(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("number"), capacity, steps_per_piece)

    assignments = (
        short_pieces.selectExpr(
            "number", "length", f"pmod(xxhash64(number), {n_groups}) as lot"
        )
        .repartition(get_shuffle_partitions(pieces.sparkSession), "lot")
        .groupBy("lot")
        .applyInArrow(
            assign_sequences, "number bigint, sequence_id bigint, offset bigint"
        )
    )
    return (
        rows.filter(f"length = {capacity}")
        .selectExpr("row.*", "number as sequence_id", "0L as offset")
        .union(
            short_pieces.join(assignments, "number").select(
                "row.*", "sequence_id", "offset"
            )
        )
    )


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Assign one group's pieces to sequences. A sequence's id is the row id of its first piece."""
    lengths = group["length"].to_numpy().tolist()
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(group["number"].to_numpy().tolist(), lengths):
        row_ids_by_length[length].append(row_id)
    row_ids, sequence_ids, offsets = [], [], []
    for bin_lengths in bin_completion.pack_bins(
        lengths, capacity, steps_per_piece * len(lengths)
    ):
        sequence_id = row_ids_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            row_ids.append(row_ids_by_length[length].pop())
            sequence_ids.append(sequence_id)
            offsets.append(offset)
            offset += length
    return pa.table({"number": row_ids, "sequence_id": sequence_ids, "offset": offsets})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded `ids` and its pieces' `doc_ids` and `offsets`."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) as pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (done, ids) -> concat(done, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )
