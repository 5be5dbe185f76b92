"""End-to-end pipeline from a landed API crawl to the published provider comparison."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.times import load_timestamp
from reelmeter.operators.profile import Rules
from reelmeter.plans.dashboard import Dashboard
from reelmeter.schemas import SITE_ORIGIN
from reelmeter.sources.landing import LandingFolder
from reelmeter.sources.store import HISTORY_LOAD, CatalogStore
from reelmeter.streaming.ingest import stream_api_ingest


def crawl_to_comparison(
    landing: LandingFolder,
    store: CatalogStore,
    loaded_at: datetime,
    *,
    providers: DataFrame | None = None,
    history: DataFrame | None = None,
    origin: str = SITE_ORIGIN,
) -> DataFrame:
    """Bootstrap the store if needed, ingest the detail responses in `landing`, and publish reports.

    `providers` and `history` seed a new store. Previously ingested files are skipped, so repeating
    the call resumes an interrupted run. Returns each provider's count of listings loaded at
    `loaded_at` (`n_new`), and its size, quality and exclusivity after the load.
    """
    store.bootstrap(providers, history)
    stream_api_ingest(landing, store, loaded_at, origin=origin).awaitTermination()
    dashboard = Dashboard(store.spark, store.dashboard_path)
    profile = dashboard.refresh(
        store.listings(), store.providers(), Rules(loaded_at.year)
    )

    load_ts = load_timestamp(loaded_at)
    new_counts = (
        store.listings_by_load()
        .filter(F.col("load") != HISTORY_LOAD)
        .filter(F.col("extract_date") == load_ts.cast("date"))
        .filter(F.col("extracted_at") == load_ts)
        .groupBy("provider_id")
        .count()
    )
    return profile.join(new_counts, "provider_id", "left").selectExpr(
        "provider",
        "coalesce(count, 0) as n_new",
        "total_titles",
        "avg_rating",
        "pct_exclusive",
    )
