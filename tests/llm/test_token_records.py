import struct
import zlib

import pytest
from pyspark import TaskContext

from reelmeter.llm import queries, token_records
from reelmeter.llm.token_records import read_token_records, write_token_records
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, documents
from tests.support import assert_same_rows

TOKENIZER = "word_bpe_49k.json"


def write(spark, rows, output_dir, **options) -> str:
    write_token_records(
        documents(spark, rows),
        str(output_dir),
        plain.tokenizer_path(TOKENIZER),
        **options,
    )
    return str(output_dir)


def test_token_ids_round_trip_in_document_order(spark, corpus_dir, corpus):
    rows = sorted(
        queries.token_records(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, [*plain.token_ids(TOKENIZER, text), 2]) for doc_id, text in corpus
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [
            (doc_id, len(ids), zlib.crc32(plain.pack_token_ids(ids)))
            for doc_id, ids in encoded
        ],
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows),
    ][:-1]


def test_binary_layout_matches_documented_format(spark, tmp_path):
    def masked_crc32(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    write(spark, [(5, None)], tmp_path, end_id=70_000)
    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBI", 5, 1, 4, 70_000)
    (record_file,), (index_file,) = tmp_path.glob("records/*.rec"), tmp_path.glob(
        "records/*.idx"
    )
    assert record_file.read_bytes() == length + masked_crc32(
        length
    ) + payload + masked_crc32(payload)
    assert index_file.read_bytes() == struct.pack("<2Q", 0, 30)


def test_shuffled_reads_return_each_record_once_in_deterministic_order(spark, tmp_path):
    output_dir = write(
        spark,
        make_edge_case_documents(),
        tmp_path / "with space & 100%",
        file_bytes=9000,
    )
    unshuffled, *shuffled = (
        read_token_records(spark, output_dir, seed).select("doc_id", "ids").collect()
        for seed in (None, 1, 1, 2)
    )
    assert_same_rows(shuffled[0], unshuffled)
    assert len(unshuffled) == len(make_edge_case_documents())
    assert unshuffled != shuffled[0] == shuffled[1] != shuffled[2]


@pytest.mark.parametrize("place", [0, 9, 20, -1, None])
def test_detects_corrupt_or_truncated_files(spark, tmp_path, place):
    output_dir = write(spark, [(1, "some words")], tmp_path)
    (record_file,) = tmp_path.glob("records/*.rec")
    # Deliberately corrupt the file by flipping one bit or truncating it.
    data = bytearray(record_file.read_bytes())
    if place is None:
        del data[-5:]
    else:
        data[place] ^= 1
    record_file.write_bytes(data)
    for seed in (None, 1):
        with pytest.raises(Exception, match="damaged or incomplete"):
            read_token_records(spark, output_dir, seed).collect()


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write_file = token_records._write_file

    def write_then_fail_first_attempt(*args):
        counts = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return counts

    monkeypatch.setattr(token_records, "_write_file", write_then_fail_first_attempt)
    output_dir = write(
        spark, [(1, "some words"), (2, "other words")], tmp_path, file_bytes=1
    )
    assert len(list(tmp_path.glob("records/*.rec"))) > 2
    assert_same_rows(
        read_token_records(spark, output_dir).select("doc_id", "start"),
        [(1, 0), (2, 2)],
    )


def test_existing_dataset_is_not_overwritten(spark, tmp_path):
    write(spark, [], tmp_path)
    with pytest.raises(FileExistsError):
        write(spark, [(2, "other words")], tmp_path)
