"""Streaming results match batch results regardless of arrival order and across restarts."""

import random
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from reelmeter import schemas
from reelmeter.sources.landing import LandingFolder
from reelmeter.sources.tables import read_table
from reelmeter.streaming import crawl_monitor, live_catalog
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_listing_rows,
    to_tuples,
)


class FakeCrawler:
    """Writes Parquet files to a table's landing folder, streamed one file per micro-batch."""

    def __init__(self, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.landing = LandingFolder(str(folder), schema, files_per_batch=1)

    def land(self, rows):
        temp_path = self.folder / "_being-written"
        pq.write_table(make_arrow_table(self.landing.schema, rows), temp_path)
        temp_path.rename(self.folder / f"{time.time_ns()}.parquet")


def inject_failure_after_second_call(monkeypatch, target, method_name):
    """Fail the second micro-batch after its output is written but before Spark commits it."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args):
        original(*args)
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(target, method_name, failing_wrapper)
    return calls


def test_running_stream_retracts_exclusive_title_when_second_provider_lists_it(
    spark, tmp_path
):
    crawler = FakeCrawler(tmp_path / "landing", schemas.LISTINGS)
    view = live_catalog.live_exclusive_titles(
        crawler.landing.stream(spark), str(tmp_path / "live")
    )
    assert view.read().isEmpty()
    query = view.start(interval="100 milliseconds")
    try:
        crawler.land(make_listing_rows([{"title": "A"}, {"title": "B"}]))
        query.processAllAvailable()
        assert_same_rows(view.read(), [("A", "aaa", 1), ("B", "aaa", 1)])
        crawler.land(
            make_listing_rows([{"title": "A", "provider_id": "bbb"}, {"title": "B"}])
        )
        query.processAllAvailable()
        assert_same_rows(view.read(), [("B", "aaa", 2)])
    finally:
        query.stop()


def test_late_arriving_detail_response_clears_timeout(spark, tmp_path):
    lists = FakeCrawler(tmp_path / "lists", schemas.LIST_RESPONSES)
    details = FakeCrawler(tmp_path / "details", schemas.DETAIL_RESPONSES)
    latency = crawl_monitor.DetailLatency(
        lists.landing.stream(spark),
        details.landing.stream(spark),
        str(tmp_path / "latency"),
    )
    base_ts = datetime(2025, 4, 28, 12, 9, 59)
    body = (
        '{"data":{"popularTitles":{"edges":[{"node":{"content":{"fullPath":"/a"}}}]}}}'
    )

    def make_detail_rows(*delays):
        return [
            (n, 7, "aaa", "filmes", "/a", None, base_ts + timedelta(seconds=n))
            for n in delays
        ]

    lists.land([(1, 7, "aaa", "filmes", 0, body, base_ts)])
    details.land(make_detail_rows(-1, 601))
    assert to_tuples(latency.catch_up()) == [(1, "/a", base_ts, None, True)]
    details.land(make_detail_rows(600))
    assert to_tuples(latency.catch_up()) == [(1, "/a", base_ts, 600, False)]
    later_ts = base_ts + timedelta(seconds=590)
    lists.land([(2, 7, "aaa", "filmes", 0, body, later_ts)])
    assert_same_rows(
        latency.catch_up(),
        [(1, "/a", base_ts, 600, False), (2, "/a", later_ts, 10, False)],
    )


def test_running_streams_join_list_response_arriving_after_startup(spark, tmp_path):
    lists = FakeCrawler(tmp_path / "lists", schemas.LIST_RESPONSES)
    details = FakeCrawler(tmp_path / "details", schemas.DETAIL_RESPONSES)
    latency = crawl_monitor.DetailLatency(
        lists.landing.stream(spark),
        details.landing.stream(spark),
        str(tmp_path / "latency"),
    )
    base_ts = datetime(2025, 4, 28, 12)
    body = (
        '{"data":{"popularTitles":{"edges":[{"node":{"content":{"fullPath":"/a"}}}]}}}'
    )
    queries = latency.start("200 milliseconds")
    try:
        queries[-1].processAllAvailable()
        details.land(
            [(1, 7, "aaa", "filmes", "/a", None, base_ts + timedelta(seconds=5))]
        )
        lists.land([(1, 7, "aaa", "filmes", 0, body, base_ts)])
        # The first call may return based on a directory listing taken before the file landed.
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
        assert to_tuples(latency.read()) == [(1, "/a", base_ts, 5, False)]
    finally:
        for query in queries:
            query.stop()
