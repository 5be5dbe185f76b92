"""Streaming metrics for an API crawl. Late records update the metrics; duplicates are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmeter.functions.json_values import is_object
from reelmeter.functions.times import truncate_to_hour, to_epoch_seconds
from reelmeter.operators import api_extraction as api
from reelmeter.operators.skew import deduplicate_within_batches, salted_join
from reelmeter.sources.folders import Folder, materialize
from reelmeter.streaming.runtime import LiveTable, start_stream


def live_crawl_health(detail_responses: DataFrame, folder: str) -> LiveTable:
    """Count responses and failures (responses without title details) per provider and hour."""
    outcomes = api.with_parsed_document(detail_responses).select(
        "response_id",
        "provider_id",
        truncate_to_hour("fetched_at").alias("hour_start"),
        is_object("document", api.DETAILS_PATH).alias("succeeded"),
    )
    hourly_metrics = (
        deduplicate_within_batches(outcomes)
        .dropDuplicates(["response_id"])
        .groupBy("provider_id", "hour_start")
        .agg(
            F.expr("count(*) as n_responses"),
            F.expr("count_if(not succeeded) as n_failed"),
        )
        .selectExpr("*", "n_failed / n_responses as failure_rate")
    )
    return LiveTable(hourly_metrics, folder, ["provider_id", "hour_start"])


class DetailLatency:
    """Latency from listing a title to its detail response in that crawl, up to `timeout` seconds.

    A stream-stream join would pair every request for a promoted title with every response.
    Instead, time is split into buckets of `timeout` seconds, and one aggregation collects the
    distinct request and response epoch seconds for each path: at most `3 * timeout` per bucket.
    Requests are written to an append-only log and joined to their latencies at read time. The
    aggregation streams from that log, so each list response is parsed only once.
    """

    _KEYS = ["crawl_id", "path", "listed"]

    def __init__(
        self,
        list_responses: DataFrame,
        detail_responses: DataFrame,
        folder: str,
        timeout: int = 600,
    ):
        self._spark = list_responses.sparkSession
        self._log = Folder(self._spark, f"{folder}/requests/table")
        self._log_checkpoint = f"{folder}/requests/checkpoint"
        self._requests = api.explode_title_list(list_responses).select(
            "response_id",
            "crawl_id",
            "path",
            F.col("fetched_at").alias("listed_at"),
            to_epoch_seconds("fetched_at").alias("listed"),
        )
        self._log.create()
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=1000, maxFileAge="36500d"
        )
        request_log = reader.schema(self._requests.schema).parquet(self._log.path)
        requests = request_log.selectExpr(
            *self._KEYS, f"floor(listed / {timeout:d}) as slot"
        )
        bucket = f"floor(answered / {timeout:d})"
        responses = detail_responses.withColumn(
            "answered", to_epoch_seconds("fetched_at")
        ).selectExpr(
            "crawl_id",
            "path",
            "answered",
            f"explode(array({bucket} - 1, {bucket})) as slot",
        )
        within_timeout = f"filter(answers, answered -> answered between listed and listed + {timeout:d})"
        latencies = (
            requests.unionByName(responses, allowMissingColumns=True)
            .groupBy("crawl_id", "path", "slot")
            .agg(
                F.collect_set("listed").alias("asks"),
                F.collect_set("answered").alias("answers"),
            )
            .selectExpr("*", "explode(asks) as listed")
            .selectExpr(
                *self._KEYS, f"array_min({within_timeout}) - listed as wait_seconds"
            )
        )
        self._waits = LiveTable(latencies, f"{folder}/waits", self._KEYS)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start both queries. Without an `interval`, the request log query finishes first."""
        writer = self._requests.writeStream.format("parquet").option(
            "path", self._log.path
        )
        log_query = start_stream(self._spark, writer, self._log_checkpoint, interval)
        if not interval:
            log_query.awaitTermination()
        return [log_query, self._waits.start(interval)]

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        for query in self.start():
            query.awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return one row per list response and path.

        `timed_out` stays true until a response fetched within the timeout is ingested.
        """
        reader = self._spark.read.schema(self._requests.schema)
        requests = materialize(reader.parquet(self._log.path).distinct())
        return salted_join(requests, self._waits.read(), self._KEYS, "left").selectExpr(
            "response_id",
            "path",
            "listed_at",
            "wait_seconds",
            "wait_seconds is null as timed_out",
        )
