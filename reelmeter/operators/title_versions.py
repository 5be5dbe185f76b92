"""Title history (SCD Type 2): one row per run of consecutive listings with the same values.

A window partitioned by URL would put all listings of a promoted title in one task. Instead,
listings are range-partitioned by URL and time, which splits a long history into contiguous chunks.
Unchanged listings are collapsed into runs within each chunk, and only a chunk's first and last
runs need to be reconciled with adjacent chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.newest import LISTING_ORDER
from reelmeter.operators.skew import range_partition_hot_keys
from reelmeter.sources.folders import materialize

TRACKED_COLUMNS = ("title", "release_year", "rating")


def title_change_history(
    listings: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the tracked values, validity interval and listing count per URL and `version`.

    `valid_to` is the start of the next version, or null for the current one.
    """
    runs = materialize(_compute_runs_per_chunk(listings, tracked_cols))
    is_boundary = "run = 1 or valid_to is null"
    boundary_runs = _assign_boundary_run_versions(runs.filter(is_boundary))
    first_versions = boundary_runs.filter("run = 1").select("url", "chunk", "version")
    interior_versions = (
        runs.filter(f"not ({is_boundary})")
        .join(first_versions, ["url", "chunk"])
        .withColumn("version", F.expr("version + run - 1"))
    )
    boundary_versions = boundary_runs.groupBy("url", "version", "state").agg(
        F.expr("min(valid_from) as valid_from"),
        F.expr("max_by(valid_to, chunk) as valid_to"),
        F.expr("sum(n_listings) as n_listings"),
    )
    return boundary_versions.unionByName(
        interior_versions.select(boundary_versions.columns)
    ).selectExpr(
        "url",
        "int(version) as version",
        "state.*",
        "valid_from",
        "valid_to",
        "n_listings",
    )


def _compute_runs_per_chunk(
    listings: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the runs per URL and chunk, numbered from 1. The last run has a null `valid_to`."""
    valid_listings = listings.filter("url is not null and extracted_at is not null")
    states = valid_listings.select(
        "url", *LISTING_ORDER, F.struct(*tracked_cols).alias("state")
    )
    partitioned = range_partition_hot_keys(states, ["url"], LISTING_ORDER)
    window = f"over (partition by url, chunk order by {', '.join(LISTING_ORDER)})"
    return (
        partitioned.selectExpr(
            "*",
            f"state is distinct from lag(state) {window} as starts_run",
            f"row_number() {window} as position",
            "count(*) over (partition by url, chunk) + 1 as end_position",
        )
        .filter("starts_run")
        .selectExpr(
            "url",
            "chunk",
            "state",
            f"row_number() {window} as run",
            "extracted_at as valid_from",
            f"lead(extracted_at) {window} as valid_to",
            f"coalesce(lead(position) {window}, end_position) - position as n_listings",
        )
    )


def _assign_boundary_run_versions(boundary_runs: DataFrame) -> DataFrame:
    """Assign versions to runs at chunk boundaries. A run that spans chunks keeps one version."""
    window = "over (partition by url order by chunk, run)"
    increment = (
        f"if(run > 1, run - 1, if(state is distinct from lag(state) {window}, 1, 0))"
    )
    valid_to = f"coalesce(valid_to, lead(valid_from) {window})"
    with_increments = boundary_runs.withColumns(
        {"step": F.expr(increment), "valid_to": F.expr(valid_to)}
    )
    return with_increments.withColumn("version", F.expr(f"sum(step) {window}"))
