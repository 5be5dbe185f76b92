"""Approximate nearest-neighbour search over sparse terms and a few numeric features.

Identical items are deduplicated before the search. Items that share a term form a posting list
(the `line` column), sorted along a Z-order curve over their points with a different shift for each
term (Liao, Lopez and Leutenegger, 2001). An item's candidates are the items from other groups just
before and after it. A rare term therefore pairs all of its items, while a common term pairs those
that are also numerically close. Exact distances are computed for all candidate pairs, and an item
with too few candidates falls back to a brute-force search of all items outside its group.
As the dataset grows, more items fall between two near neighbours in a list. Each item therefore
also scans a window (`span`) that grows with the item count, and adds the nearest as candidates.

Pairs far outnumber items, so distances are computed in the task that generates the pairs, and only
each item's nearest are emitted. Posting lists are searched in passes, each freeing its disk space.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.models.line_chunk import CANDIDATES_SCHEMA, search_chunk
from reelmeter.operators.skew import range_partition_hot_keys, salted_join
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize

# Posting lists that contain every item, to find nearest neighbours that share no term.
_COMMON_LINES = 2
# Bits per coordinate in the Z-order value, and the extent of the curve along each axis.
_Z_ORDER_BITS = 10
_Z_ORDER_UNITS = 32
# Items with fewer candidates than this per requested neighbour fall back to brute force.
_MIN_CANDIDATES = 10
# Approximate number of items per block in the brute-force search.
_BLOCK = 500
# Approximate posting lists per item in a pass; more are added to reach the target entry count.
_LINES_PER_PASS = 3
_PASS_ENTRIES = 300_000
# Approximate maximum number of entries per task.
_CHUNK_ENTRIES = 50_000
# `span` equals `reach` up to this item count, then grows with the count raised to this exponent.
_SPAN_ITEMS = 10_000
_SPAN_EXPONENT = 2 / 3

_VECTOR_EXPR = "struct(content, ids, side, point, terms, square)"

_materialize_and_free_shuffles = partial(materialize, free_shuffles=True)


def find_cross_group_neighbours(items: DataFrame, k: int, reach: int = 16) -> DataFrame:
    """Find `k` neighbours outside each grouped item's own group, or all of them if fewer exist.

    `items` has a unique `id`, a `group` (null if ungrouped), a `point` (an array of up to five
    doubles with roughly unit variance) and `terms` (a map from bigint to weight). The result has
    `id`, `rank`, `neighbour` and the Euclidean `distance` over point and terms combined.

    The search is approximate; a larger `reach` along the posting lists improves recall. Duplicates
    and items in the same group don't count towards `reach`. Ties are broken by the smaller id, and
    the result doesn't depend on how the posting lists are partitioned.
    """
    sorted_terms = F.expr("map_from_entries(sort_array(map_entries(terms)))")
    content_hash = F.expr("unhex(sha2(to_json(struct(group, point, terms)), 256))")
    items = _materialize_and_free_shuffles(
        items.withColumn("terms", sorted_terms).withColumn("content", content_hash)
    )
    unique_items = _materialize_and_free_shuffles(_deduplicate_items(items, k))
    n_unique, n_dims = unique_items.selectExpr(
        "count(*)", "coalesce(max(size(point)), 1)"
    ).first()

    covered_items = find_candidate_neighbours(unique_items, n_dims, reach, k).filter(
        "served"
    )
    pairs = covered_items.selectExpr("number", "inline(nearest)")
    neighbour_ids = unique_items.selectExpr("number as partner", "ids")
    distances = (
        salted_join(pairs, neighbour_ids, ["partner"], lookup_rows=n_unique)
        .join(unique_items.select("number", "content"), "number")
        .select("content", "ids", "distance")
    )
    fallback_items = _materialize_and_free_shuffles(
        unique_items.filter("side is not null").join(
            covered_items, "number", "left_anti"
        )
    )
    if not fallback_items.isEmpty():
        distances = distances.unionByName(
            _brute_force_distances(fallback_items, unique_items, n_unique, n_dims)
        )
    nearest = _materialize_and_free_shuffles(_select_top_k(distances, k))

    query_items = items.filter("group is not null").select("id", "content")
    neighbours = salted_join(
        query_items, nearest, ["content"], lookup_rows=n_unique * k
    )
    return neighbours.select("id", "rank", "neighbour", "distance")


def _deduplicate_items(items: DataFrame, k: int) -> DataFrame:
    """Deduplicate items by `content`, keeping the `k` smallest `ids` of each set of duplicates.

    Items are numbered in order of their smallest id, so `number` also works as a tiebreaker.
    """
    row_number = F.expr("row_number() over (partition by content order by id)")
    shared_columns = (F.first(name).alias(name) for name in ("group", "point", "terms"))
    return (
        items.withColumn("turn", row_number)
        .filter(f"turn <= {k:d}")
        .groupBy("content")
        .agg(F.expr("sort_array(collect_list(id)) as ids"), *shared_columns)
        .orderBy(F.expr("ids[0]"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() as number",
            "if(group is null, null, xxhash64(group)) as side",
            "aggregate(map_values(terms), 0D, (sum, weight) -> sum + weight * weight) as square",
        )
    )


def find_candidate_neighbours(
    items: DataFrame, n_dims: int, reach: int, k: int
) -> DataFrame:
    """Return the `k` `nearest` candidates for each grouped item, keyed by `number`.

    In each of its posting lists, a grouped item is paired with the next `reach` items outside its
    group in both directions. A pair counts for both items. `served` marks items with enough
    candidates; the remaining items keep all of their candidates in `partners`.
    """
    common_line_exprs = (f"xxhash64({line})" for line in range(_COMMON_LINES))
    lines_sql = f"concat(map_keys(terms), array({', '.join(common_line_exprs)}))"
    entries = items.selectExpr("*", f"explode({lines_sql}) as line").selectExpr(
        "line",
        f"{_z_order_sql(n_dims)} as place",
        "xxhash64(ids[0], line) as tie",
        "number",
        "side",
        "side is not null as asks",
    )
    n_items = items.count()
    span = math.ceil(reach * max(1, n_items / _SPAN_ITEMS) ** _SPAN_EXPONENT)
    n_passes = max(
        1, math.ceil(entries.count() / max(_LINES_PER_PASS * n_items, _PASS_ENTRIES))
    )
    pass_key = F.pmod("line", F.lit(n_passes))
    pass_sizes = dict(entries.groupBy(pass_key).count().collect())
    pass_results = []
    for pass_index in range(n_passes):
        pass_entries = entries.filter(pass_key == pass_index)
        pass_results.append(
            _merge_candidates(
                _search_lines(
                    pass_entries, pass_sizes.get(pass_index, 0), items, reach, span, k
                ),
                k,
            )
        )
    return _merge_candidates(reduce(DataFrame.union, pass_results), k)


def _search_lines(
    entries: DataFrame, n_entries: int, items: DataFrame, reach: int, span: int, k: int
) -> DataFrame:
    """Find candidates per chunk. An item is sent to a chunk once, with its entries in `stops`."""
    n_chunks = max(
        get_shuffle_partitions(items.sparkSession),
        math.ceil(n_entries / _CHUNK_ENTRIES),
    )
    chunks = _materialize_and_free_shuffles(
        range_partition_hot_keys(entries, ["line"], ["place", "tie"], n_chunks)
    )
    vectors = items.selectExpr(
        "number",
        "xxhash64(side) as side",
        "side is not null as has_group",
        "point",
        "map_keys(terms) as terms",
        "map_values(terms) as weights",
        "square",
    )
    search = partial(
        search_chunk, reach=reach, span=span, k=k, enough=_MIN_CANDIDATES * k
    )
    return (
        _add_chunk_overlap(chunks, n_chunks, span)
        .repartition(n_chunks, "number")
        .groupBy("number", "chunk")
        .agg(F.expr("collect_list(struct(line, place, tie, asks)) as stops"))
        .join(vectors.hint("shuffle_hash"), "number")
        .repartitionById(n_chunks, "chunk")
        .mapInArrow(search, CANDIDATES_SCHEMA)
    )


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidates from multiple chunks or passes into one materialized row per item."""
    sortable_pairs_sql = (
        "transform(nearest, x -> struct(rint(x.distance * 1e9), x as pair))"
    )
    merged = candidates.groupBy("number").agg(
        F.expr("flatten(collect_list(nearest)) as nearest"),
        F.expr("bool_or(served) as served"),
        F.expr("array_distinct(flatten(collect_list(partners))) as partners"),
    )
    has_enough_candidates = f"served or size(partners) >= {_MIN_CANDIDATES * k:d}"
    return _materialize_and_free_shuffles(
        merged.selectExpr(
            "number",
            f"slice(array_distinct(sort_array({sortable_pairs_sql}).pair), 1, {k:d}) as nearest",
            f"{has_enough_candidates} as served",
            f"if({has_enough_candidates}, array(), partners) as partners",
        )
    )


def _add_chunk_overlap(chunks: DataFrame, n_chunks: int, reach: int) -> DataFrame:
    """Replicate boundary entries so that each chunk can find candidates beyond its own range.

    The first `2 * reach` entries, capped at `reach` per group, include the first `reach` outside
    any given group. Since one group may fill whole chunks, these entries are copied to successive
    chunks on that side of the posting list, up to the next chunk that has as many to replicate.
    Replicas have `asks` set to false; an entry is only queried in its original chunk.
    """
    chunk_ranges = chunks.groupBy("line").agg(
        F.min("chunk").alias("low"), F.max("chunk").alias("high")
    )
    split_line_entries = salted_join(
        chunks, chunk_ranges.filter("low < high"), ["line"], lookup_rows=n_chunks
    )
    padded_chunks = chunks
    for direction, bound_column in (("asc", "low"), ("desc", "high")):
        order_by = f"place {direction}, tie {direction}"
        group_rank_sql = (
            f"row_number() over (partition by chunk, line, side order by {order_by})"
        )
        chunk_rank_sql = (
            f"row_number() over (partition by chunk, line order by {order_by})"
        )
        preceding_window = f"order by chunk {direction} range between unbounded preceding and 1 preceding"
        last_full_chunk_sql = f"last(if(turn = {2 * reach}, chunk, null), true) over (partition by line {preceding_window})"
        replicas = (
            split_line_entries.withColumn("turn", F.expr(group_rank_sql))
            .filter(f"turn <= {reach:d}")
            .withColumn("turn", F.expr(chunk_rank_sql))
            .filter(f"turn <= {2 * reach:d}")
            .withColumn(
                "goal", F.expr(f"coalesce({last_full_chunk_sql}, {bound_column})")
            )
            .withColumn(
                "chunk", F.expr("explode(array_remove(sequence(chunk, goal), chunk))")
            )
            .withColumn("asks", F.lit(False))
        )
        padded_chunks = padded_chunks.union(replicas.select(chunks.columns))
    return padded_chunks


def _brute_force_distances(
    query_items: DataFrame, items: DataFrame, n_items: int, n_dims: int
) -> DataFrame:
    """Compute the `distance` from each query item's `content` to all `ids` outside its group.

    A group's query items and the items outside it are hashed into blocks. These form the rows and
    columns of a grid whose cells are distributed across tasks.
    """
    grid_heights = query_items.groupBy("side").agg(
        F.expr(f"ceil(count(*) / {_BLOCK}) as height")
    )
    grid_widths = items.groupBy("side").agg(
        F.expr(f"ceil(({n_items} - count(*)) / {_BLOCK}) as width")
    )
    grids = materialize(grid_heights.join(grid_widths, "side").filter("width > 0"))
    grids_subquery = grids.select(
        F.collect_list(F.struct("side", "height", "width"))
    ).scalar()

    def partition_by_cell(
        df: DataFrame, alias: str, condition: str, row_sql: str, column_sql: str
    ) -> DataFrame:
        return (
            df.select(
                F.expr(f"{_VECTOR_EXPR} as {alias}"), grids_subquery.alias("grids")
            )
            .selectExpr(alias, "inline(grids)")
            .filter(condition)
            .selectExpr(alias, "side", f"{row_sql} as y", f"{column_sql} as x")
            .repartition(get_shuffle_partitions(items.sparkSession), "side", "y", "x")
        )

    hash_block_sql = "pmod(xxhash64({}.content), {})".format
    all_blocks_sql = "explode(sequence(0L, {} - 1))".format
    query_blocks = partition_by_cell(
        query_items,
        "a",
        "a.side = side",
        hash_block_sql("a", "height"),
        all_blocks_sql("width"),
    )
    candidate_blocks = partition_by_cell(
        items,
        "b",
        "b.side is distinct from side",
        all_blocks_sql("height"),
        hash_block_sql("b", "width"),
    )
    return query_blocks.join(candidate_blocks, ["side", "y", "x"]).selectExpr(
        "a.content", "b.ids", f"{_distance_sql(n_dims)} as distance"
    )


def _distance_sql(n_dims: int) -> str:
    """Build SQL for the Euclidean distance between `a` and `b` over point and terms combined."""
    products = "map_values(map_zip_with(a.terms, b.terms, (term, x, y) -> coalesce(x * y, 0D)))"
    dot_product = f"aggregate({products}, 0D, (sum, product) -> sum + product)"
    return f"sqrt(greatest({_squared_point_distance_sql(n_dims)} + (a.square + b.square - 2 * {dot_product}), 0D))"


def _squared_point_distance_sql(n_dims: int) -> str:
    """Build SQL for the squared distance between the points of `a` and `b`."""
    return " + ".join(
        f"power(a.point[{axis}] - b.point[{axis}], 2)" for axis in range(n_dims)
    )


def _z_order_sql(n_dims: int) -> str:
    """Build SQL for the Z-order value of `point` on the shifted curve for `line`."""
    clip_bound = _Z_ORDER_UNITS // 4
    cells_per_unit = 2**_Z_ORDER_BITS // _Z_ORDER_UNITS
    cells = (
        f"bigint((least(greatest(point[{axis}], -{clip_bound}), {clip_bound}) + {clip_bound}) * {cells_per_unit})"
        f" + pmod(xxhash64(line, {axis}), {2 ** (_Z_ORDER_BITS - 1)})"
        for axis in range(n_dims)
    )
    # Reading a number's binary digits in base 2 ** n spreads them n bits apart.
    spread_bits = (f"bigint(conv(bin({cell}), {2**n_dims}, 10))" for cell in cells)
    return " | ".join(
        f"shiftleft({bits}, {axis})" for axis, bits in enumerate(spread_bits)
    )


def _select_top_k(distances: DataFrame, k: int) -> DataFrame:
    """Select the `k` nearest candidate `ids` for each `content`."""
    # Round so that floating-point error doesn't break ties between equidistant items.
    order_by = "round(distance, 9), neighbour"
    rank_sql = f"row_number() over (partition by content order by {order_by}) as rank"
    return (
        distances.selectExpr("content", "explode(ids) as neighbour", "distance")
        .selectExpr("*", rank_sql)
        .filter(f"rank <= {k:d}")
    )
