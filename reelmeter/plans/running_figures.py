"""Catalog size and quality metrics, updated incrementally without rereading processed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeter import schemas
from reelmeter.functions.arithmetic import SUM_TYPE
from reelmeter.functions.times import truncate_to_week
from reelmeter.operators.profile import (
    Rules,
    merge_aggregates,
    compute_metrics_from_aggregates,
    aggregate_listings,
)
from reelmeter.sources.folders import DataFile, Folder
from reelmeter.sources.tables import conform_to_schema, create_literal_df
from reelmeter.sources.versions import SnapshotTable

_TABLE_SCHEMAS = {
    # Weekly partial aggregates for the size and quality reports.
    "tallies": (
        "provider_id string, week date, total_titles bigint, n_movies bigint, n_series bigint, "
        f"n_voted bigint, n_7plus bigint, n_8plus bigint, n_rated bigint, rating_sum {SUM_TYPE}"
    ),
    "merged_files": "path string, size bigint, modified bigint",
}


class IncrementalMetrics:
    """Partial aggregates stored at `path`, with a manifest of the processed files.

    Both are committed together, so an increment is merged and marked as processed atomically.
    Aggregates are stored per week, so late-arriving listings count toward the correct week.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()):
        self.spark = spark
        self.rules = rules
        self._versions = SnapshotTable(spark, path)

    def catch_up(self, listings_path: str) -> None:
        """Read and merge only the unprocessed Parquet files at `listings_path`.

        If a processed file was modified or deleted, its contribution to the aggregates is unknown,
        so they are fully rebuilt from the current files.
        """
        current_files = set(Folder(self.spark, listings_path).files())
        if not current_files:
            raise FileNotFoundError(f"no listing files at {listings_path}")
        processed_files = {
            DataFile(*row) for row in self._stored("merged_files").collect()
        }
        if processed_files == current_files:
            return
        is_incremental = processed_files <= current_files
        paths = sorted(
            file.path
            for file in (
                current_files - processed_files if is_incremental else current_files
            )
        )
        listings = self.spark.read.schema(schemas.LISTINGS).parquet(*paths)
        new_aggregates = aggregate_listings(
            listings, self.rules, truncate_to_week("extracted_at").alias("week")
        )
        aggregates = conform_to_schema(new_aggregates, _TABLE_SCHEMAS["tallies"])
        if is_incremental:
            aggregates = merge_aggregates(
                aggregates.union(self._stored("tallies")), "week"
            )
        manifest = create_literal_df(
            self.spark, _TABLE_SCHEMAS["merged_files"], sorted(current_files)
        )
        with self._versions.replacing() as snapshot_dir:
            aggregates.write.parquet(f"{snapshot_dir}/tallies")
            manifest.write.parquet(f"{snapshot_dir}/merged_files")

    def read(self, providers: DataFrame) -> DataFrame:
        """Return cumulative metrics per provider and `through_week`, with that week's `n_added`.

        Listings with a null timestamp are assigned to the earliest week.
        """
        aggregates = self._stored("tallies")
        weeks = aggregates.select(F.collect_set("week")).scalar()
        exploded = (
            aggregates.withColumn("weeks", weeks)
            .withColumn("week", F.expr("coalesce(week, array_min(weeks))"))
            .withColumn(
                "through_week", F.expr("explode(filter(weeks, later -> later >= week))")
            )
            .withColumn("n_added", F.expr("if(through_week = week, total_titles, 0)"))
            .drop("week", "weeks")
        )
        return compute_metrics_from_aggregates(
            merge_aggregates(exploded, "through_week"), providers, self.rules
        )

    def _stored(self, table_name: str) -> DataFrame:
        if self._versions.version() < 0:
            return create_literal_df(self.spark, _TABLE_SCHEMAS[table_name])
        path = f"{self._versions.current_path()}/{table_name}"
        return self.spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(path)
