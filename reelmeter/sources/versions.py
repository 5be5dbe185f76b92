"""Versioned Parquet tables with atomic commits.

Each write is staged in a hidden folder, then renamed to its version number. Nothing is overwritten,
so active readers keep their snapshot; `superseded` lists the paths a retention policy may expire.
Each table supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmeter.operators.newest import newest
from reelmeter.sources.folders import Folder
from reelmeter.sources.tables import create_literal_df

_FULL = "full"
_CHANGES = "changes"


class _VersionDirectory:
    """A folder of `<version>-full` and `<version>-changes` subfolders that sort in commit order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the latest zero-based version number, or -1 if nothing has been committed."""
        names = self._folder.names()
        return int(names[-1].partition("-")[0]) if names else -1

    def superseded(self) -> list[str]:
        """Return the paths that the latest version no longer needs."""
        return self._split()[0]

    def _split(self) -> tuple[list[str], list[str]]:
        paths = [f"{self._folder.path}/{name}" for name in self._folder.names()]
        start = max(
            (index for index, path in enumerate(paths) if path.endswith(_FULL)),
            default=0,
        )
        return paths[:start], paths[start:]

    @contextmanager
    def _writing(self, commit_type: str, version: int | None) -> Iterator[str]:
        version = self.version() + 1 if version is None else version
        with self._folder.publishing(f"{version:010d}-{commit_type}") as path:
            yield path


class SnapshotTable(_VersionDirectory):
    """A table where every version is a full snapshot."""

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as a new snapshot and return it read back from storage."""
        with self.replacing(version) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(self.current_path())

    @contextmanager
    def replacing(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path for one or more tables, committed atomically as a new snapshot."""
        with self._writing(_FULL, version) as path:
            yield path

    def current_path(self) -> str:
        _, active_paths = self._split()
        if not active_paths:
            raise FileNotFoundError(
                f"nothing has been published in {self._folder.path}"
            )
        return active_paths[0]

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())


class UpsertTable(_VersionDirectory):
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads merge the changes with the latest full snapshot. Every `compact_after` upserts, the table
    is compacted into a new snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._columns = StructType.fromDDL(schema).names

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with a full snapshot of `df`."""
        with self._writing(_FULL, version) as path:
            df.select(self._columns).write.parquet(path)

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        *,
        withdraw: Column | None = None,
    ) -> None:
        """Upsert one row per key. Rows matching `withdraw` are tombstones that delete their key."""
        version = self.version() + 1 if version is None else version
        metadata = {
            "_version": F.lit(version).cast("bigint"),
            "_withdrawn": F.lit(False) if withdraw is None else withdraw,
        }
        with self._writing(_CHANGES, version) as path:
            changes_df.withColumns(metadata).select(
                *self._columns, *metadata
            ).write.parquet(path)
        _, active_paths = self._split()
        if len(active_paths) > self.compact_after:
            self.replace(self.read(), version)

    def read(self) -> DataFrame:
        _, active_paths = self._split()
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _withdrawn boolean"
        )
        if not active_paths:
            return create_literal_df(self.spark, self.schema)
        base_df = (
            reader.parquet(active_paths.pop(0))
            if active_paths[0].endswith(_FULL)
            else None
        )
        if not active_paths:
            return base_df.select(self._columns)
        changes_df = reader.parquet(*active_paths)
        df = (
            newest(changes_df, self.keys, ["_version"])
            if len(active_paths) > 1
            else changes_df
        )
        df = df.filter("not _withdrawn")
        if base_df is not None:
            df = df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))
        return df.select(self._columns)
