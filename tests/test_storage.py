"""Tests that table writes are atomic when a job fails and idempotent when it is rerun."""

import math
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmeter import schemas
from reelmeter.operators import candidates
from reelmeter.plans.current_listings import CurrentListings
from reelmeter.queries import crawls, history, history_sql, quality
from reelmeter.sources.folders import Folder, get_shared_folder
from reelmeter.sources.landing import LandingFolder, replay
from reelmeter.sources.tables import read_listings, read_table
from reelmeter.sources.versions import SnapshotTable, UpsertTable
from tests.support import (
    assert_same_rows,
    deliver_partial_data,
    connect_duckdb,
    make_dataframe,
    listings,
    records,
)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def items(spark, *titles):
    rows = [(item_id, "nfx", "filmes", title) for item_id, title in enumerate(titles)]
    return candidates.from_api_items(
        make_dataframe(spark, schemas.API_ITEMS, rows), datetime(2025, 5, 1)
    )


def inject_failure_before_publish(monkeypatch, path_fragment):
    original_publish = Folder.publish_as

    def publish_or_fail(folder, target):
        if path_fragment in target.path:
            raise Stopped
        original_publish(folder, target)

    monkeypatch.setattr(Folder, "publish_as", publish_or_fail)


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    old_df = table.replace(spark.range(2))
    old_path = table.current_path()
    table.replace(spark.range(5))
    assert (old_df.count(), table.read().count(), table.superseded()) == (
        2,
        5,
        [old_path],
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, "key string, value int", ["key"], compact_after=2
    )
    expected = {}
    for changes in [
        {"a": 1, "b": 1},
        {"a": 2},
        {"b": None, "c": 3},
        {"c": None},
        {"b": 5},
        {"a": 6},
    ]:
        table.upsert(
            make_dataframe(spark, table.schema, changes.items()),
            withdraw=F.isnull("value"),
        )
        expected |= changes
        assert_same_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert len(table.superseded()) == 6


def test_failed_merge_leaves_table_unchanged(spark, odd_dir, tmp_path, monkeypatch):
    current_listings = CurrentListings(spark, tmp_path)
    current_listings.rebuild(read_table(spark, odd_dir, "listings"))
    mtimes_before = get_file_mtimes(tmp_path)
    inject_failure_before_publish(monkeypatch, "changes")
    with pytest.raises(Stopped):
        current_listings.merge(read_table(spark, odd_dir, "api_items"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_refresh_processes_each_file_once_and_merges_late_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    def refresh(parts):
        input_dir = deliver_partial_data(
            odd_dir, tmp_path / "data", parts, 3, ["listings"]
        )
        return history.incremental_report_refresh(
            spark, input_dir, str(tmp_path / "figures")
        )

    refresh(range(1))
    # Corrupt a processed file, preserving its size and mtime, so that rereading it would fail.
    processed_file = tmp_path / "data" / "listings.parquet" / "0.parquet"
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_publish(patch, "/figures/")
        refresh(range(1, 2))
    expected = (
        connect_duckdb(odd_dir).sql(history_sql.INCREMENTAL_REPORT_REFRESH).fetchall()
    )
    assert_same_rows(refresh(range(2, 3)), expected)
    mtimes_before = get_file_mtimes(tmp_path / "figures")
    assert_same_rows(refresh(range(0)), expected)
    assert get_file_mtimes(tmp_path / "figures") == mtimes_before
    assert_same_rows(refresh(range(3)), expected)


def test_read_listings_accepts_database_column_aliases(spark, odd_dir, tmp_path):
    listings_df = read_table(spark, odd_dir, "listings")
    exported_df = listings_df.toDF(
        *map(str.upper, schemas.LISTING_COLUMN_ALIASES.values())
    )
    exported_df.write.parquet(str(tmp_path / "whole"))
    exported_df.drop("titulo").write.parquet(str(tmp_path / "partial"))
    assert_same_rows(read_listings(spark, str(tmp_path / "whole")), listings_df)
    with pytest.raises(ValueError, match="titulo"):
        read_listings(spark, str(tmp_path / "partial"))


def test_rejected_records_are_stored_with_all_source_columns(spark, odd_dir, tmp_path):
    tables_by_job = {
        crawls.rejected_responses: ("list_responses", "detail_responses"),
        quality.validate_api_items: ("api_items",),
        quality.validate_html_items: ("html_items",),
    }
    for job, tables in tables_by_job.items():
        result_df = job(spark, odd_dir, output=str(tmp_path / job.__name__))
        stored_df = SnapshotTable(spark, tmp_path / job.__name__).read()
        source_dfs = [read_table(spark, odd_dir, table) for table in tables]
        match_counts = [
            stored_df.select(df.columns).intersect(df).count() for df in source_dfs
        ]
        assert all(match_counts) and sum(match_counts) == result_df.count()


def test_resolving_provider_ids_preserves_other_columns(spark, odd_dir, tmp_path):
    resolved = quality.resolve_provider_ids(
        spark, odd_dir, output=str(tmp_path)
    ).collect()
    provider_ids = {row.listing_id: row.provider_id for row in resolved}
    expected = [
        r | {"provider_id": provider_ids[r["listing_id"]]}
        for r in records(odd_dir, "listings")
    ]
    stored_df = SnapshotTable(spark, tmp_path).read().select(*schemas.LISTING_COLUMNS)
    assert_same_rows(stored_df, map(dict.values, expected))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replay_writes_every_record_unchanged(spark, odd_dir, tmp_path, file_format):
    landing = replay(
        read_table(spark, odd_dir, "detail_responses"),
        tmp_path,
        file_format=file_format,
    )
    assert_same_rows(
        landing.read(spark), map(dict.values, records(odd_dir, "detail_responses"))
    )


def test_truncated_json_line_in_landing_file_is_rejected(spark, tmp_path):
    # The second line is intentionally truncated.
    lines = [
        '{"response_id":1,"provider_id":"a","category":"b","path":"/c","body":"{}"}',
        '{"respo',
    ]
    (tmp_path / "responses.json").write_text("\n".join(lines))
    responses_df = LandingFolder(str(tmp_path), schemas.DETAIL_RESPONSES, "json").read(
        spark
    )
    validated_df = candidates.from_responses(responses_df).selectExpr(
        "source_id", "violations is null"
    )
    assert_same_rows(validated_df, [(1, True), (None, False)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
