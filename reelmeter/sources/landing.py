"""Batch and streaming reads of the landing folders that hold crawled responses and pages."""

import hashlib
import math
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelmeter.sources.folders import Folder

# Up to this size a Parquet file may be one row group, which Spark reads in a single task.
_MAX_UNSPLIT_BYTES = 128 << 20
# Minimum compressed size of pages or responses that justifies a separate parsing task.
_BYTES_PER_TASK = 64 << 10
_FOOTER_BYTES = 64 << 10


@dataclass(frozen=True)
class LandingFolder:
    """A file source that reads raw records recursively from `path`.

    `schema` is one of `reelmeter.schemas`, and `file_format` is `parquet` or `json` (JSON Lines).
    Streaming reads process at most `files_per_batch` files per micro-batch.
    """

    path: str
    schema: str
    file_format: str = "parquet"
    files_per_batch: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records as a batch.

        Parsing costs far more than reading, so inputs of a few small files are repartitioned
        across the cores. Larger inputs already split into enough partitions and are not shuffled.
        """
        df = self._load(spark.read)
        parallelism = spark.sparkContext.defaultParallelism
        input_files = df.inputFiles()
        if len(input_files) >= parallelism:
            return df
        total_bytes = Folder(spark, self.path).size()
        n_partitions = min(parallelism, total_bytes // _BYTES_PER_TASK)
        if total_bytes <= _MAX_UNSPLIT_BYTES and n_partitions > len(input_files):
            return df.repartition(n_partitions)
        return df

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a stream that processes each file once, however late it arrives."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return self._load(reader.option("maxFileAge", "36500d"))

    def in_batches(self, spark: SparkSession, batches: int) -> "LandingFolder":
        """Return a copy that streams the current files in about `batches` micro-batches."""
        n_files = len(self._load(spark.read).inputFiles())
        return replace(self, files_per_batch=max(1, math.ceil(n_files / batches)))

    def _load(self, reader) -> DataFrame:
        reader = reader.format(self.file_format).schema(self.schema)
        return reader.option("recursiveFileLookup", True).load(self.path)


def replay(
    archive_df: DataFrame,
    folder: str,
    name: str = "landing",
    *,
    file_format: str = "parquet",
    batches: int = 3,
) -> LandingFolder:
    """Write an archived table unchanged to a landing folder, to backfill a job that reads it.

    `name` identifies the archive and its output subfolder. The write is skipped if that subfolder
    already exists. The returned source streams the files in about `batches` micro-batches.
    """
    spark = archive_df.sparkSession
    parent = Folder(spark, folder)
    target = parent / name
    if not target.exists():
        rows_per_file = math.ceil(archive_df.count() / batches) if batches > 1 else 0
        with parent.publishing(name) as path:
            archive_df.write.format(file_format).option(
                "maxRecordsPerFile", rows_per_file
            ).save(path)
    landing = LandingFolder(target.path, archive_df.schema.toDDL(), file_format)
    return landing.in_batches(spark, batches)


def backfill(
    spark: SparkSession, archive: LandingFolder, folder: str, batches: int = 3
) -> LandingFolder:
    """Idempotently split each Parquet file in `archive` into smaller files under `folder`.

    Files are fingerprinted by size and footer hash, so they may be moved or renamed between calls.
    Files with identical content are not deduplicated.
    """
    fingerprint_counts = Counter()
    for file in Folder(spark, archive.path).files():
        footer = Folder(spark, file.path).tail(_FOOTER_BYTES)
        fingerprint = f"{file.size}-{hashlib.sha256(footer).hexdigest()[:32]}"
        fingerprint_counts[fingerprint] += 1
        df = replace(archive, path=file.path).read(spark)
        replay(
            df,
            folder,
            f"{fingerprint}-{fingerprint_counts[fingerprint]}",
            batches=batches,
        )
    return replace(archive, path=folder).in_batches(spark, batches)
