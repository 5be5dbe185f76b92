"""Helpers for scratch space and atomic writes on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_IGNORED_PREFIXES = ("_", ".")


class DataFile(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class Folder:
    """A path on any Hadoop-compatible file system. The `path` attribute is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def is_mounted(self) -> bool:
        """Return whether this path is on a local or mounted file system (the `file` scheme)."""
        return self._files.getScheme() == "file"

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(_IGNORED_PREFIXES))

    def files(self) -> list[DataFile]:
        """Recursively list the files that Spark would read at this path, sorted by path."""
        data_files = []
        pending = [self._location] if self.exists() else []
        while pending:
            for status in self._files.listStatus(pending.pop()):
                location = status.getPath()
                if (
                    (path := location.toString())
                    .rpartition("/")[2]
                    .startswith(_IGNORED_PREFIXES)
                ):
                    continue
                if status.isDirectory():
                    pending.append(location)
                else:
                    data_files.append(
                        DataFile(path, status.getLen(), status.getModificationTime())
                    )
        return sorted(data_files)

    def tail(self, n_bytes: int) -> bytes:
        """Read the last `n_bytes` bytes of the file at this path."""
        with closing(self._files.open(self._location)) as stream:
            stream.seek(max(0, self.size() - n_bytes))
            return bytes(stream.readAllBytes())

    def publish_as(self, target: "Folder") -> None:
        """Publish this folder atomically by renaming it to `target`."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subfolder, which is deleted on exit unless published."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._location, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path and publish it as the subfolder `name` if the block succeeds."""
        with self.draft() as staging_dir:
            yield staging_dir.path
            staging_dir.publish_as(self / name)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelmeter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/reelmeter/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the result survives executor loss.

    Spark keeps upstream shuffle files until a later garbage collection. Set `free_shuffles` to
    delete them immediately, so that they don't accumulate on disk during a long job.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if free_shuffles:
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df
