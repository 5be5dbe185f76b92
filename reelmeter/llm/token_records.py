"""Store token ids as length-delimited, checksummed records, with an index for random access.

A dataset is a folder with the following layout. All numbers are little-endian.

    records/<name>.rec   per document: payload length (8 bytes), checksum of those 8 bytes (4),
                         payload, checksum of the payload (4)
    records/<name>.idx   the offset of each record, followed by the file size (8 bytes each)
    manifest/            Parquet: the dataset's files, in order, with record and token counts

A payload contains the `doc_id` (8 bytes), its non-null flag (1), the byte width of each token id
(1: 2 or 4) and the token ids. Checksums are CRC-32, masked by a rotation and an addition so that
data with embedded checksums is still protected.

Each task attempt writes uniquely named files, and the manifest lists only those from the attempt
that Spark accepts. Executor loss can leave orphaned files, but never duplicate records.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmeter.llm.blocks import BLOCK_BYTES, as_list
from reelmeter.llm.columns import select_texts
from reelmeter.llm.fragments import ID_TYPE
from reelmeter.llm.tokenizing import make_batch_tokenizer
from reelmeter.session import get_shuffle_partitions
from reelmeter.sources.folders import Folder

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_FORMAT = "<q?B"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_OFFSET_TYPE = np.dtype("<u8")
# The checksum masking constant used by LevelDB and TFRecord.
_MASK_DELTA = 0xA282EAD8

_MANIFEST_SCHEMA = (
    "part int, number int, name string, n_records bigint, n_tokens bigint"
)


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize the documents and write them to a new dataset in ascending `doc_id` order.

    The writer rolls over to a new file once the current one reaches `file_bytes`. `folder` must be
    on a file system that both Spark and PyArrow can access from every executor.

    Each row becomes one record regardless of length, including duplicate rows and null texts. Null
    ids sort last, and ties are broken by a hash of the text. Other columns are ignored. Empty input
    produces no record files.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{target.path} already holds a data set")
    (target / "records").create()
    records_path = (target / "records").path
    # Tokenizing and writing share one Python worker per task.
    tokenize = make_batch_tokenizer(tokenizer_file, end_id)

    def write_partition(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batches = tokenize(text_batches)
        rows = (
            row
            for b in batches
            for row in zip(b["doc_id"].to_pylist(), as_list(b["ids"]))
        )
        for file_idx, first_row in enumerate(rows):
            name = f"tokens-{partition_id:05d}-{file_idx:03d}-{uuid.uuid4().hex}"
            counts = _write_file(
                f"{records_path}/{name}", chain([first_row], rows), file_bytes
            )
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "number": pa.array([file_idx], pa.int32()),
                }
                | {"name": [name], "n_records": [counts[0]], "n_tokens": [counts[1]]}
            )

    # Sort before tokenizing, since the texts are smaller than their token ids.
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # This unpartitioned window processes only one row per file.
    preceding_files = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    manifest = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start
    )
    with target.publishing("manifest") as path:
        manifest.write.parquet(path)


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `ids` and `start` (its token offset within the dataset).

    Without a `seed`, each file is read sequentially. With a `seed`, files are assigned to tasks in
    random order, their records are read in random order using the index, and `start` is null.
    Reading a corrupt or truncated file raises an error.
    """
    source = Folder(spark, folder)
    records_path = (source / "records").path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            path = f"{records_path}/{file['name']}"
            if seed is None:
                yield from _to_record_batches(
                    _read_sequential(path, file["n_records"], file["start"])
                )
            else:
                rng = np.random.default_rng([seed, file["part"], file["number"]])
                yield from _to_record_batches(
                    _read_by_index(path, rng.permutation(file["n_records"]))
                )

    manifest = spark.read.parquet((source / "manifest").path)
    file_order = (
        F.col("start") if seed is None else F.xxhash64("part", "number", F.lit(seed))
    )
    sort_keys = (file_order, "part", "number")
    return (
        manifest.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(read_partition, "doc_id bigint, start bigint, ids binary")
    )


def _compute_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _compute_checksum(length), payload, _compute_checksum(payload)]
    )


def _read_record(stream: pa.NativeFile, path: str) -> tuple[int | None, bytes]:
    def read_and_verify(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size or stream.read(_CHECKSUM_BYTES) != _compute_checksum(data):
            raise OSError(f"{path}.rec is damaged or incomplete")
        return data

    payload = read_and_verify(int.from_bytes(read_and_verify(_LENGTH_BYTES), "little"))
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER_BYTES)
    return doc_id if has_id else None, ids.astype(ID_TYPE).tobytes()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_file(
    path: str, documents: Iterable[tuple[int | None, bytes]], file_bytes: int
) -> tuple[int, int]:
    """Write documents until the file reaches `file_bytes`; return its record and token counts."""
    filesystem, path = _resolve_filesystem(path)
    offsets, n_tokens = [0], 0
    with filesystem.open_output_stream(
        f"{path}.rec", buffer_size=BLOCK_BYTES
    ) as stream:
        for doc_id, packed_ids in documents:
            ids = np.frombuffer(packed_ids, ID_TYPE)
            offsets.append(offsets[-1] + stream.write(_serialize_record(doc_id, ids)))
            n_tokens += len(ids)
            if offsets[-1] >= file_bytes:
                break
    with filesystem.open_output_stream(f"{path}.idx") as stream:
        stream.write(np.array(offsets, _OFFSET_TYPE))
    return len(offsets) - 1, n_tokens


def _read_sequential(path: str, n_records: int, start: int) -> Iterator[tuple]:
    filesystem, path = _resolve_filesystem(path)
    with filesystem.open_input_stream(f"{path}.rec", buffer_size=BLOCK_BYTES) as stream:
        for _ in range(n_records):
            doc_id, ids = _read_record(stream, path)
            yield doc_id, start, ids
            start += len(ids) // ID_TYPE.itemsize


def _read_by_index(path: str, indices: np.ndarray) -> Iterator[tuple]:
    filesystem, path = _resolve_filesystem(path)
    with filesystem.open_input_stream(f"{path}.idx") as stream:
        offsets = np.frombuffer(stream.read(), _OFFSET_TYPE)
    if len(offsets) != len(indices) + 1 or (offsets[1:] <= offsets[:-1]).any():
        raise OSError(f"{path}.idx is damaged or incomplete")
    with filesystem.open_input_file(f"{path}.rec") as stream:
        if offsets[0] != 0 or offsets[-1] != stream.size():
            raise OSError(f"{path}.rec or its index is damaged or incomplete")
        # Fetch each record in a single read, so it costs one request on an object store.
        for start, end in zip(offsets[indices].tolist(), offsets[indices + 1].tolist()):
            doc_id, ids = _read_record(
                pa.BufferReader(stream.read_at(end - start, start)), path
            )
            yield doc_id, None, ids


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    batch_rows, batch_bytes = [], 0
    for row in rows:
        batch_rows.append(row)
        batch_bytes += _HEADER_BYTES + len(row[-1])
        if batch_bytes >= BLOCK_BYTES:
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
