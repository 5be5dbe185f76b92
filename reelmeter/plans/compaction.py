"""Compact the small files that loads leave in the listing table."""

import math
import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmeter.operators.skew import salted_join
from reelmeter.sources.folders import Folder
from reelmeter.sources.store import CatalogStore, day_folder
from reelmeter.sources.tables import create_literal_df

TARGET_FILE_BYTES = 128 << 20

# Approximate limit on the uncompressed bytes sorted per task. File size doesn't bound this, since
# listings repeated by every crawl compress to almost nothing.
_SORT_BYTES = 256 << 20
# Per-row size in a sort, excluding string data.
_ROW_BYTES = 180

# The struct makes the join key null-safe, so listings without a timestamp still match.
_DAY_KEY = "struct(extract_date) as day"


class _FileStats(NamedTuple):
    count: int
    size: int


def compact_listings(
    store: CatalogStore, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day whose files average under half of `target_bytes`. Rows are unchanged.

    Files are replaced atomically, so an interrupted run leaves either the old or the new ones.
    Nothing is deleted; see `CatalogStore.superseded`. Returns row and file statistics per day.
    """
    before = after = _list_files_by_day(store)
    # Compacted files are smaller than their combined inputs, so a large day may need a second pass.
    while days_to_compact := {
        day: math.ceil(stats.size / target_bytes)
        for day, stats in after.items()
        if stats.count > math.ceil(2 * stats.size / target_bytes)
    }:
        _rewrite_partitions(store, days_to_compact)
        after = _list_files_by_day(store)

    counts = [(day, before[day].count, *stats) for day, stats in after.items()]
    file_stats = _read_with_day_key(
        store, "n_files_before bigint, n_files_after bigint, n_bytes bigint", counts
    )
    row_stats = (
        store.listings_by_load()
        .groupBy(F.expr(_DAY_KEY))
        .agg(
            F.count("*").alias("n_listings"),
            F.min("listing_id").alias("min_listing_id"),
            F.max("listing_id").alias("max_listing_id"),
        )
    )
    return row_stats.join(file_stats, "day").selectExpr(
        "day.extract_date", "* except (day)"
    )


def _list_files_by_day(store: CatalogStore) -> dict[str | None, _FileStats]:
    stats_by_day = {}
    for day, paths in store.folders_by_day().items():
        sizes = [
            file.size for path in paths for file in Folder(store.spark, path).files()
        ]
        stats_by_day[day] = _FileStats(len(sizes), sum(sizes))
    return stats_by_day


def _read_with_day_key(
    store: CatalogStore, schema: str, rows: list[tuple]
) -> DataFrame:
    df = create_literal_df(store.spark, f"extract_date string, {schema}", rows)
    with_date = df.withColumn("extract_date", F.col("extract_date").cast("date"))
    return with_date.selectExpr(_DAY_KEY, "* except (extract_date)")


def _filter_by_days(df: DataFrame, days: list[str | None]) -> DataFrame:
    matches_day = F.col("extract_date").cast("string").isin(list(filter(None, days)))
    return df.filter(matches_day | (F.isnull("extract_date") & F.lit(None in days)))


def _count_sort_tasks_by_day(df: DataFrame) -> dict[str | None, int]:
    """Estimate the number of tasks needed to sort each day."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_size = _ROW_BYTES + sum(
        F.zeroifnull(F.octet_length(name)) for name in string_cols
    )
    by_day = df.groupBy(F.col("extract_date").cast("string"))
    return dict(by_day.agg(F.ceil(F.sum(row_size) / _SORT_BYTES)).collect())


def _rewrite_partitions(store: CatalogStore, n_files: dict[str | None, int]) -> None:
    """Rewrite each day in `n_files` into its target number of files, each sorted by listing id."""
    listings = store.listings_by_load()
    n_sort_tasks = _count_sort_tasks_by_day(_filter_by_days(listings, list(n_files)))
    large_days = {
        day: count for day, count in n_files.items() if n_sort_tasks.get(day, 0) > count
    }
    with store.replacing_days() as target:
        if small_days := {
            day: count for day, count in n_files.items() if day not in large_days
        }:
            _repartition_and_sort(store, listings, small_days).write.partitionBy(
                "extract_date"
            ).parquet(target.path)
        _write_with_external_sort(listings, large_days, n_sort_tasks, target)


def _repartition_and_sort(
    store: CatalogStore, df: DataFrame, n_files: dict[str | None, int]
) -> DataFrame:
    """Return the rows for the days in `n_files`, with one sorted partition per output file."""
    task_ranges, n_tasks = [], 0
    for day, count in n_files.items():
        task_ranges.append((day, n_tasks, count))
        n_tasks += count
    keyed = _filter_by_days(df, list(n_files)).selectExpr("*", _DAY_KEY)
    tasks = _read_with_day_key(store, "first_task int, n_tasks int", task_ranges)
    return (
        salted_join(keyed, tasks, ["day"], lookup_rows=len(task_ranges))
        .repartitionById(
            n_tasks, F.expr("first_task + pmod(hash(listing_id), n_tasks)")
        )
        .select(df.columns)
        .sortWithinPartitions("extract_date", "listing_id")
    )


def _write_with_external_sort(
    df: DataFrame,
    n_files: dict[str | None, int],
    n_sort_tasks: dict[str | None, int],
    target: Folder,
) -> None:
    """Write files too large to sort in one task by sorting id ranges and concatenating them.

    Each day and each file is a separate job. Jobs run concurrently to keep all cores busy.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism

    def run_in_parallel(
        pool: ThreadPoolExecutor, job: Callable, items: Iterable
    ) -> None:
        jobs = [inheritable_thread_target(spark)(partial(job, item)) for item in items]
        list(pool.map(operator.call, jobs))

    def write_day(day: str | None) -> None:
        day_df = _filter_by_days(df, [day]).drop("extract_date")
        folder = day_folder(target, day)
        sorted_ranges = (
            day_df.withColumn("file", F.pmod(F.hash("listing_id"), F.lit(n_files[day])))
            .repartitionByRange(n_sort_tasks[day], "file", "listing_id")
            .sortWithinPartitions("file", "listing_id")
        )
        with folder.draft() as staging:
            sorted_ranges.write.partitionBy("file").parquet(staging.path)
            concatenate = partial(
                _concatenate_files, schema=day_df.schema, target=folder
            )
            run_in_parallel(
                file_pool, concatenate, (staging / name for name in staging.names())
            )

    with ThreadPoolExecutor(n_cores) as file_pool, ThreadPoolExecutor(
        n_cores
    ) as day_pool:
        run_in_parallel(day_pool, write_day, n_files)


def _concatenate_files(pieces: Folder, schema: StructType, target: Folder) -> None:
    """Concatenate the files in `pieces`, in filename order, into one new file in `target`."""
    # Reading the whole folder at once would order the files by size.
    parts = [
        pieces.spark.read.schema(schema).parquet(file.path) for file in pieces.files()
    ]
    with target.draft() as staging:
        reduce(DataFrame.union, parts).coalesce(1).write.parquet(staging.path)
        (name,) = staging.names()
        (staging / name).publish_as(target / name)
