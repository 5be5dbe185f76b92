"""Entity resolution for titles across renames, URL changes and spelling variants."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.text import normalize_title
from reelmeter.operators.skew import salted_join
from reelmeter.sources.folders import materialize


def title_identity_clusters(listings: DataFrame) -> DataFrame:
    """Map each URL to its cluster's canonical (minimum) URL, URL count and provider count.

    A cluster represents one work and contains the URLs transitively connected by shared match
    keys. A match key combines the result of `normalize_title`, the release year and the category.
    """
    distinct_listings = materialize(
        listings.filter("url is not null")
        .select("url", "provider_id", "category", "release_year", "title")
        .distinct()
    )
    edges = (
        distinct_listings.filter("title is not null and release_year is not null")
        .drop("provider_id")
        .distinct()
        .withColumn("name", normalize_title("title"))
        .selectExpr("url as node", "struct(name, release_year, category) as link")
    )
    labels = connected_components(materialize(edges).filter("link.name != ''"))
    url_clusters = materialize(labels.toDF("url", "work"))
    n_clustered_urls = url_clusters.count()

    # Most URLs are singleton clusters and don't need a second aggregation.
    offers = distinct_listings.select("url", "provider_id")
    clustered_offers = salted_join(
        offers, url_clusters, ["url"], lookup_rows=n_clustered_urls
    )
    cluster_stats = clustered_offers.groupBy("work").agg(
        F.expr("min(url) as work_url"),
        F.expr("count(distinct url) as n_urls"),
        F.expr("count(distinct provider_id) as n_providers"),
    )
    cluster_members = salted_join(
        url_clusters, cluster_stats, ["work"], lookup_rows=n_clustered_urls // 2
    )
    return (
        offers.groupBy("url")
        .agg(F.countDistinct("provider_id").alias("n_own_providers"))
        .join(cluster_members, "url", "left")
        .selectExpr(
            "url",
            "coalesce(work_url, url) as work_url",
            "coalesce(n_urls, 1) as n_urls",
            "coalesce(n_providers, n_own_providers) as n_providers",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` that shares a `link` with another node.

    Node pairs are never generated, so a placeholder title with a million URLs needs only a million
    rows.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every
    node with its first neighbour in a new pseudo-random order and drops links with only one label
    left. Chains of any length converge in a logarithmic number of iterations on a shrinking graph.
    """
    label_mappings, n_edges = [], edges.count()
    for seed in count():
        representatives = (
            edges.groupBy("link")
            .agg(
                _min_by_hash("node", seed).alias("leader"),
                F.expr("min(node) < max(node) as is_shared"),
            )
            .filter("is_shared")
            .drop("is_shared")
        )
        active_edges = materialize(
            salted_join(edges, representatives, ["link"], lookup_rows=n_edges // 2)
        )
        n_edges = active_edges.count()
        if n_edges == 0:
            break
        mapping = active_edges.groupBy("node").agg(
            _min_by_hash("leader", seed).alias("label")
        )
        label_mappings.append((mapping, n_edges))
        relabeled = salted_join(active_edges, mapping, ["node"], lookup_rows=n_edges)
        edges = relabeled.selectExpr("label as node", "link")

    if not label_mappings:
        return active_edges.selectExpr("node", "leader as label")
    labels, n_labels = label_mappings.pop()
    for mapping, max_mapping_rows in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        joined = salted_join(
            mapping, final_labels, ["label"], "left", lookup_rows=n_labels
        )
        labels = joined.selectExpr("node", "coalesce(final, label) as label")
        n_labels = max_mapping_rows
    return labels


def _min_by_hash(column: str, seed: int) -> Column:
    return F.expr(f"min_by({column}, struct(xxhash64({column}, {seed}), {column}))")
