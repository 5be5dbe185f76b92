"""Corpus jobs with their production parameters. Each takes a SparkSession and a data directory.

Each job reads `documents.parquet` from the directory and returns a compact per-document summary,
with counts and checksums instead of the full text and token ids that the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeter.llm.byte_pairs import (
    decode_documents,
    encode_documents,
    read_merge_ranks,
)
from reelmeter.llm.columns import quoted, words
from reelmeter.llm.fingerprints import as_hex
from reelmeter.llm.fragments import ID_TYPE, resolve_vocabulary_path
from reelmeter.llm.licenses import scan_licenses
from reelmeter.llm.near_duplicates import near_duplicate_groups
from reelmeter.llm.packing import split_into_pieces, pack_pieces
from reelmeter.llm.quality import BASE_RULES, evaluate_document_quality
from reelmeter.llm.sharding import assign_shards
from reelmeter.llm.substrings import remove_repeated_passages
from reelmeter.llm.token_records import read_token_records, write_token_records
from reelmeter.llm.tokenizing import tokenize
from reelmeter.sources.folders import new_scratch_path
from reelmeter.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
PASSAGE_WORDS = 13
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 16

PACKING_TOKENIZER = "byte_bpe_50k.json"
RECORD_TOKENIZER = "word_bpe_49k.json"
MERGE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# License phrases whose exact matches are counted and located in the license report.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_TOKEN_COUNT_EXPR = f"length(ids) div {ID_TYPE.itemsize} as n_tokens"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    tokenized_df = tokenize(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    pieces_df = split_into_pieces(tokenized_df, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces_df.selectExpr("* except (ids)", "crc32(ids) as ids_crc32"),
        SEQUENCE_TOKENS,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, aiming for the fewest. Return one row per piece."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices. `score` is 1 for an exact match, 0 for no match."""
    is_base_match = f"found.edits = 0 and found.phrase in ({', '.join(map(quoted, BASE_LICENSE_PHRASES))})"
    similarity_scores = (
        "transform(matches, found -> 1D - found.edits / length(found.phrase))"
    )
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", F.expr(f"filter(matches, found -> {is_base_match})"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) as n_base",
            "array_min(base.word) as first_word",
            "array_max(base.word) as last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') as base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') as labels",
            f"coalesce(array_max({similarity_scores}), 0D) as score",
            "matches",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the least `doc_id` among its near duplicates."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn("fingerprint", as_hex("fingerprint"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it passes the filter, and the rules it fails."""
    base_metrics_sql = ", ".join(quoted(rule.measure) for rule in BASE_RULES)
    return evaluate_document_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"arrays_overlap(broken_rules, array({base_metrics_sql})) as base_failed",
        "kept",
        "array_join(broken_rules, ',') as broken_rules",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(concat_ws(' ', {words('text')}), 256) as kept_sha256",
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to record files, then read them back and summarize them."""
    records_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = resolve_vocabulary_path(RECORD_TOKENIZER, tokenizer_dir)
    write_token_records(
        read_documents(spark, data_dir), records_dir, tokenizer_file, EOS_TOKEN_ID
    )
    return read_token_records(spark, records_dir).selectExpr(
        "doc_id", "start", _TOKEN_COUNT_EXPR, "crc32(ids) as ids_crc32"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, as recorded in `law`. Changing the shard count repacks them from
    scratch, so `grown_shard` cannot be predicted and is always null.
    """
    checksum = F.expr("crc32(coalesce(text, '')) as text_crc32")
    return assign_shards(
        read_documents(spark, data_dir), NUM_SHARDS, carry=(checksum,)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "n_tokens",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    ranks = read_merge_ranks(resolve_vocabulary_path(MERGE_RANKS_FILE, tokenizer_dir))
    encoded_df = encode_documents(read_documents(spark, data_dir), ranks)
    return decode_documents(encoded_df, ranks).selectExpr(
        "doc_id",
        _TOKEN_COUNT_EXPR,
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )
