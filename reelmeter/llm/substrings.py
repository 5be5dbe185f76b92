"""Remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose differences produce every residue modulo its period.
Whatever a passage's offsets in two documents, both reach a cover position at the same word within
one period (Burkhardt and Kärkkäinen, 2003). Only the short *anchors* at cover positions are hashed
and shuffled. Anchors shared between documents are then extended to the full windows around them.

Occurrences are grouped by hash rather than joined pairwise. Each block of documents emits a hash
to its group only once, which limits skew: even a passage found in a third of the corpus sends just
one row per block to that group's task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmeter.llm.blocks import split_batches, mark_run_starts
from reelmeter.llm.word_block import WordBlock
from reelmeter.sources.folders import materialize

# Perfect difference covers by period (Singer, 1938).
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Anchor hashes only select candidates, so 48 bits suffice. Window hashes confirm matches with 96.
_ANCHOR_SHIFT = 16
_CHECKSUM_SHIFT = 32

_OCCURRENCE_SCHEMA = "hash bigint, check int, doc_id bigint, is_settled boolean"


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and length, chosen so that identical windows always share an anchor."""

    window: int

    @property
    def period(self) -> int:
        """The longest period for which an anchor spans at least half the window."""
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.window + 1
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each anchor."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[words.position % self.period] & words.fits(self.anchor)
        )
        return starts, words.hashes(starts, self.anchor) >> _ANCHOR_SHIFT

    def extend(self, words: WordBlock, anchor_starts: np.ndarray) -> np.ndarray:
        """Return the start indices of the windows that contain any of the given anchors."""
        is_candidate = words.covered(anchor_starts - self.period + 1, self.period)
        return np.flatnonzero(is_candidate & words.fits(self.window))


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, `n_words` and `n_removed`.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if it is
    part of `window` consecutive words that also occur in the original text of a document with a
    smaller `doc_id`. All other text is unchanged, and null text stays null.

    Rows with the same `doc_id` are treated as one document: they are not deduplicated against each
    other, and a single task processes them all. Rows with a null `doc_id` are left unchanged and
    never cause removals from other rows. Each input row produces one output row, regardless of
    text length. Other columns are ignored.
    """
    return _strip_passages(docs.select("doc_id", "text"), window).select(
        "row.*", "n_words", "n_removed"
    )


def deduplicate_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_passages`, preserving all rows and columns."""
    return _strip_passages(docs, window).select("row.*")


def _strip_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return each input as a `row` struct with deduplicated text, plus `n_words` and `n_removed`."""
    if window < 1:
        raise ValueError("a window has at least one word")
    scheme = AnchorScheme(window)
    # Rows with a null id never match; the surrogate key only prevents skew in the joins.
    keyed_df = docs.selectExpr(
        "coalesce(bigint(doc_id), xxhash64(text)) as doc_id", "struct(*) as row"
    )
    doc_exprs = ("bigint(row.doc_id) as doc_id", "string(row.text) as text")

    def find_anchor_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            words = WordBlock(block["text"])
            starts, hashes = scheme.anchors(words)
            doc_ids = block["doc_id"].to_numpy()[words.row[starts]]
            yield _build_occurrence_batch(
                hashes, np.zeros_like(hashes), doc_ids, settle_first=True
            )

    def find_window_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidate_batches = (
            batch.select(["doc_id", "text", "hashes"]).drop_null() for batch in batches
        )
        for block in split_batches(candidate_batches, "text"):
            words = WordBlock(block["text"])
            shared_anchor_starts = words.listed(*scheme.anchors(words), block["hashes"])
            starts = scheme.extend(words, shared_anchor_starts)
            checksums = words.hashes(starts, window, seed=1) >> _CHECKSUM_SHIFT
            doc_ids = block["doc_id"].to_numpy()[words.row[starts]]
            yield _build_occurrence_batch(
                words.hashes(starts, window), checksums, doc_ids, settle_first=False
            )

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def strip_passages_udf(text: pa.Array, hashes: pa.Array) -> pa.Array:
        blocks = split_batches(
            [pa.record_batch({"text": text, "hashes": hashes})], "text"
        )
        return pa.concat_arrays(
            [_strip_passages_in_block(block, window) for block in blocks]
        )

    anchors_df = (
        keyed_df.selectExpr(*doc_exprs)
        .dropna()
        .mapInArrow(find_anchor_occurrences, _OCCURRENCE_SCHEMA)
    )
    shared_anchors_df = _materialize_and_free_shuffles(
        _collect_hashes_by_document(anchors_df, "n_peers > 1")
    )
    candidates_df = keyed_df.join(shared_anchors_df.hint("merge"), "doc_id", "left")
    windows_df = candidates_df.selectExpr(*doc_exprs, "hashes").mapInArrow(
        find_window_occurrences, _OCCURRENCE_SCHEMA
    )
    return (
        keyed_df.join(
            _collect_hashes_by_document(windows_df, "doc_id > first_peer"),
            "doc_id",
            "left",
        )
        .selectExpr("row", *doc_exprs, "if(row.doc_id is null, null, hashes) as hashes")
        .select("row", strip_passages_udf("text", "hashes").alias("cut"))
        .select(F.col("row").withField("text", F.col("cut.text")).alias("row"), "cut.*")
    )


def _materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files without waiting for garbage collection."""
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def _build_occurrence_batch(
    hashes: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray, settle_first: bool
) -> pa.RecordBatch:
    """Build a batch with one row per distinct hash and document in a block.

    Only the first document with each hash needs comparing across blocks. The later ones are known
    duplicates and are marked `is_settled`. With `settle_first`, the first document of a duplicated
    hash also gets an additional settled row.
    """
    order = np.lexsort((doc_ids, checksums, hashes))
    order = order[mark_run_starts(hashes[order], checksums[order], doc_ids[order])]
    is_settled = ~mark_run_starts(hashes[order], checksums[order])
    if settle_first:
        first_occurrences = order[:-1][is_settled[1:] & ~is_settled[:-1]]
        order = np.concatenate([order, first_occurrences])
        is_settled = np.concatenate([is_settled, np.ones(len(first_occurrences), bool)])
    # Restore text order so each document's rows are contiguous and compress well.
    text_order = np.argsort(order, kind="stable")
    order = order[text_order]
    is_settled = is_settled[text_order]
    columns = [
        hashes[order],
        checksums[order].astype(np.int32),
        doc_ids[order],
        is_settled,
    ]
    return pa.record_batch(columns, ["hash", "check", "doc_id", "is_settled"])


def _collect_hashes_by_document(occurrences_df: DataFrame, condition: str) -> DataFrame:
    """Collect each document's `hashes` that are settled or meet `condition` among unsettled rows."""
    hash_window = Window.partitionBy("hash", "check", "salt")
    return (
        occurrences_df.withColumn("salt", F.expr("if(is_settled, doc_id, null)"))
        .withColumn("n_peers", F.count("*").over(hash_window))
        .withColumn("first_peer", F.min("doc_id").over(hash_window))
        .filter(f"salt is not null or {condition}")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("hashes"))
    )


def _strip_passages_in_block(block: pa.RecordBatch, window: int) -> pa.StructArray:
    words = WordBlock(block["text"])
    has_duplicates = block["hashes"].is_valid().to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(words.fits(window) & has_duplicates[words.row])
    duplicate_starts = words.listed(
        starts, words.hashes(starts, window), block["hashes"]
    )
    is_removed = words.covered(duplicate_starts, window)
    n_removed = np.bincount(words.row[is_removed], minlength=len(block))
    return pa.StructArray.from_arrays(
        [words.texts_without(is_removed), words.n_words, n_removed],
        ["text", "n_words", "n_removed"],
    )
