"""Title rank changes in the providers' popularity lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.operators.api_extraction import rank_listed_titles
from reelmeter.operators.crawl_audit import RUN_KEY
from reelmeter.operators.skew import range_partition_hot_keys, join_summary

_UNBOUNDED_FRAME = "rows between unbounded preceding and unbounded following"


def popularity_rank_moves(list_responses: DataFrame) -> DataFrame:
    """Compare each path's best rank in a run with its rank in the last prior run that listed it.

    A promoted path appears in every run, so runs are split into chunks to limit skew. Ranks are
    compared within each chunk, and only a chunk's first rank is compared with the last rank of an
    earlier chunk.
    """
    run_starts = list_responses.groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("started_at")
    )
    chunked_runs = range_partition_hot_keys(
        run_starts, ["provider_id", "category"], ["started_at", "crawl_id"]
    )
    pages = join_summary(
        list_responses.select(*RUN_KEY, "page_offset", "body"), chunked_runs, RUN_KEY
    )
    partition_by_path = "partition by path, provider_id, category"
    chunk_window = f"{partition_by_path}, chunk order by started_at, crawl_id"
    cross_chunk_window = (
        f"{partition_by_path}, if(before is null, null, chunk) order by chunk"
    )
    return (
        rank_listed_titles(pages)
        .groupBy(*RUN_KEY, "started_at", "chunk", "path")
        .agg(F.min("list_rank").alias("list_rank"))
        .selectExpr(
            "*",
            f"lag(list_rank) over ({chunk_window}) as before",
            f"last(list_rank) over ({chunk_window} {_UNBOUNDED_FRAME}) as last_rank",
        )
        .selectExpr(
            *("provider_id", "category", "crawl_id", "path", "list_rank"),
            f"coalesce(before, lag(last_rank) over ({cross_chunk_window})) as previous_rank",
        )
        .selectExpr("*", "previous_rank - list_rank as places_gained")
    )
