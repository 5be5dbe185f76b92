"""Near-duplicate detection using a self-join on a binary trie of SimHash fingerprints.

Spark traverses the top of the trie as a DataFrame of node pairs, down to subtrees of bounded size.
Each remaining subtree pair is then traversed to the leaves within one task. Exact duplicates share
a leaf and oversized nodes are split further, so neither causes task skew.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmeter.llm.columns import ascii_lower, select_texts, nest_row
from reelmeter.llm.fingerprints import FINGERPRINT_BITS, simhash
from reelmeter.llm.hamming_trie import find_connected_keys
from reelmeter.operators.identity import connected_components
from reelmeter.operators.skew import salted_join
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import materialize

# Number of trie levels that Spark descends per iteration.
_STRIDE_BITS = 4
_MAX_SUBTREE_SIZE = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    subtree_size: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `fingerprint` and `component_id`.

    Fingerprints cover all shingles of the text, with A-Z lowercased. Documents are connected if
    their fingerprints differ in at most `max_distance` bits, and `component_id` is the minimum
    `doc_id` in the connected component. Texts with no words hash to 0 and are matched normally.
    Rows with a null `doc_id` are matched too, but `component_id` is null only if every `doc_id` in
    the component is null.

    Returns one row per input row, including duplicates. Long texts are not truncated, and other
    columns are ignored.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, subtree_size)
    return grouped.select(
        "doc_id", "fingerprint", F.col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the minimum `doc_id` in each `near_duplicate_groups` component.

    Ties on `doc_id` are broken by a hash of the row's values.
    """
    canonical_keys = (
        _group_near_duplicates(docs, shingle_words, max_distance, None)
        .select("head")
        .distinct()
    )
    rows = nest_row(docs).selectExpr(
        "row", f"{_rank('doc_id', _text_hash('row.text'))} as head"
    )
    dedup_window = Window.partitionBy("head").orderBy(F.expr("xxhash64(string(row))"))
    return (
        rows.withColumn("turn", F.row_number().over(dedup_window))
        .filter("turn = 1")
        .join(canonical_keys, "head", "left_semi")
        .select("row.*")
    )


def _text_hash(text: str) -> str:
    return f"xxhash64(coalesce({text}, ''))"


def _rank(doc_id: str, text_hash: str) -> str:
    """Return a SQL sort key that identifies a document and orders null ids last."""
    return f"struct({doc_id} is null as is_unnamed, {doc_id} as doc_id, {text_hash} as text_hash)"


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, subtree_size: int | None
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `head` (its group's minimum `_rank`)."""
    texts = select_texts(docs).selectExpr(
        "doc_id", f"{_text_hash('text')} as text_hash", f"{ascii_lower('text')} as text"
    )
    fingerprints = materialize(simhash(texts, shingle_words))
    leaves = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr(f"min({_rank('doc_id', 'text_hash')}) as first")
        )
    )
    n_leaves = leaves.count()
    # Each subtree is replicated for every pair it is in, so larger corpora use larger subtrees.
    subtree_size = subtree_size or min(64 * math.isqrt(n_leaves) + 1, _MAX_SUBTREE_SIZE)
    edges = trie_self_join(leaves.select("fingerprint"), max_distance, subtree_size)
    labels = connected_components(materialize(edges)).toDF("fingerprint", "label")
    labeled = materialize(labels.join(leaves, "fingerprint"))
    min_ranks = labeled.groupBy("label").agg(F.min("first").alias("head"))
    resolved = salted_join(labeled, min_ranks, ["label"], lookup_rows=labeled.count())
    canonical_keys = leaves.join(
        resolved.select("fingerprint", "head"), "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(head, first) as head")
    return salted_join(fingerprints, canonical_keys, ["fingerprint"])


def trie_self_join(
    fingerprints: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Group distinct `fingerprint` values that are transitively connected by near matches.

    Each row assigns a fingerprint (`node`) to a group (`link`). Any two fingerprints within
    `max_distance` bits share a group. Fingerprints with no match are omitted.
    """
    subtrees, pairs = _traverse_top_levels(fingerprints, max_distance, subtree_size)
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    subtree_pairs = (
        pairs.selectExpr(
            "one", "other", "explode(array_distinct(array(one, other))) as node"
        )
        .join(subtrees, "node")
        .repartition(n_partitions, "one", "other")
        .groupBy("one", "other")
        .agg(F.collect_list("members").alias("sides"))
        .select("sides")
    )

    def match_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in batch["sides"]:
                left, *right = (side.values.to_numpy() for side in sides.values)
                nodes, roots = find_connected_keys(
                    left, right[0] if right else None, max_distance
                )
                yield pa.record_batch({"node": nodes, "link": roots})

    return subtree_pairs.mapInArrow(match_subtrees, "node bigint, link bigint")


def _traverse_top_levels(
    fingerprints: DataFrame, max_distance: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return subtrees (`node`, `members`) and their pairs (`one`, `other`) within `max_distance`.

    Each node is a struct of a `prefix` and the `mask` that selects its bits.
    """
    # With literals, Spark would constant-fold the root into a filter and lose the first join keys.
    root = "struct(id as prefix, id as mask)"
    pairs = fingerprints.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"{root} as one", f"{root} as other"
    )
    pending = fingerprints.selectExpr(
        "fingerprint", "struct(0L as prefix, 0L as mask) as node"
    )
    finalized = []
    for depth in range(_STRIDE_BITS, FINGERPRINT_BITS + 1, _STRIDE_BITS):
        mask = f"shiftleft(-1L, {FINGERPRINT_BITS - depth})"
        assigned = pending.selectExpr(
            "fingerprint",
            "node as parent",
            f"struct(fingerprint & {mask} as prefix, {mask} as mask) as node",
        )
        children = materialize(assigned.groupBy("parent", "node").count())
        n_children, max_size = children.selectExpr(
            "count(*)", "coalesce(max(count), 0)"
        ).first()
        pairs = materialize(
            _expand_node_pairs(pairs, children, n_children, max_distance)
        )
        assigned = salted_join(
            assigned, children.drop("parent"), ["node"], lookup_rows=n_children
        )
        finalized.append(
            assigned.filter(f"count <= {subtree_size}").select("fingerprint", "node")
        )
        if max_size <= subtree_size:
            break
        pending = materialize(
            assigned.filter(f"count > {subtree_size}").select("fingerprint", "node")
        )
    members = F.collect_list("fingerprint").alias("members")
    return reduce(DataFrame.union, finalized).groupBy("node").agg(members), pairs


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, n_children: int, max_distance: int
) -> DataFrame:
    """Replace each split node with its children and prune pairs that exceed `max_distance`."""
    for side in ("one", "other"):
        child_lookup = children.selectExpr(f"parent as {side}", "node as child")
        pairs = (
            salted_join(pairs, child_lookup, [side], "left", lookup_rows=n_children)
            .withColumn(side, F.coalesce("child", side))
            .filter(
                f"bit_count((one.prefix ^ other.prefix) & one.mask & other.mask) <= {max_distance}"
            )
            .select("one", "other")
        )
    return pairs.filter("one.prefix <= other.prefix")
