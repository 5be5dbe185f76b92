"""Shared query helpers: default parameters, input tables and output paths."""

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmeter import schemas
from reelmeter.operators.profile import Rules
from reelmeter.sources.folders import Folder, new_scratch_path
from reelmeter.sources.landing import LandingFolder, backfill
from reelmeter.sources.store import CatalogStore
from reelmeter.sources.tables import read_table, table_path

# The data directory holds archived data, so queries use a fixed timestamp for reproducible results.
LOADED_AT = datetime(2025, 5, 1)
RULES = Rules(as_of_year=LOADED_AT.year)


def read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the listings and providers tables."""
    return read_table(spark, data_dir, "listings"), read_table(
        spark, data_dir, "providers"
    )


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def prepare_landing_folder(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output: str,
    columns: Sequence[str] | None = None,
    num_batches: int = 3,
) -> LandingFolder:
    """Expose a table as a landing folder to stream in roughly `num_batches` micro-batches.

    A directory is streamed in place, regardless of file count. A single file can't be a streaming
    source, so it is backfilled under `output`. An existing backfill is always reused because the
    stream's checkpoint is tied to the source path. If given, only `columns` are read.
    """
    column_types = schemas.parse_column_types(schemas.TABLES[table_name])
    schema = ", ".join(
        f"{column} {column_types[column]}" for column in columns or column_types
    )
    source = LandingFolder(table_path(data_dir, table_name), schema)
    backfill_dir = Folder(spark, f"{output}/landing/{table_name}")
    if backfill_dir.exists() or Folder(spark, source.path).is_file():
        return backfill(spark, source, backfill_dir.path, num_batches)
    return source.in_batches(spark, num_batches)


def build_load_name(
    spark: SparkSession, feed: str, *paths: str, at: datetime | None = None
) -> str:
    """Build a deterministic load name from the file metadata under `paths` and the load time."""
    files = [tuple(file) for path in paths for file in Folder(spark, path).files()]
    return f"{feed}-{hashlib.sha256(f'{at} {files}'.encode()).hexdigest()[:16]}"


def create_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> CatalogStore:
    """Create a store under `output`, seeded with the providers table from `data_dir`."""
    store = CatalogStore(spark, resolve_output_path(spark, output))
    store.bootstrap(read_table(spark, data_dir, "providers"))
    return store
