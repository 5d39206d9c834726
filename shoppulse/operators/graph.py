"""Connected components of device-account links, to expose coupon-abuse rings.

Components are found with the alternating large-star / small-star edge
rewrites of Kiveris et al. ("Connected Components in MapReduce and Beyond",
SoCC 2014). Each round is a pair of grouped minimums and joins over the edge
list, so no step gathers a component or a node's neighbourhood into one task,
and the number of rounds grows with the logarithm of the component size.
The edge list is checkpointed every round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import shared_dir

DEVICE_PREFIX = "m:"
ACCOUNT_PREFIX = "u:"


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return adj.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    spokes = adj.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent (one job)."""
    two_parents = edges.groupBy("src").agg(F.count_distinct("dst").alias("k")).where(F.col("k") > 1)
    chained = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    offending = two_parents.select(F.lit(1).alias("x")).unionByName(chained.select(F.lit(1).alias("x")))
    return offending.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node.

    edges has string columns src and dst. Raises RuntimeError if the rounds run
    out, rather than returning a partial answer.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("dst"), F.greatest("src", "dst").alias("src")
    ).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        current = nxt
        if _is_star_forest(current):
            roots = current.select(F.col("dst").alias("node")).distinct().select("node", F.col("node").alias("component"))
            leaves = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            return leaves.unionByName(roots)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def device_account_clusters(links: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per device: its cluster (smallest device id), devices and accounts in it.

    links holds (mid, uid) pairs seen together; devices holds every mid. A
    device never seen with an account forms its own cluster.
    """
    edges = links.where(F.col("uid").isNotNull()).select(
        F.concat(F.lit(DEVICE_PREFIX), "mid").alias("src"), F.concat(F.lit(ACCOUNT_PREFIX), "uid").alias("dst")
    ).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(
        F.sum(F.col("node").startswith(DEVICE_PREFIX).cast("long")).alias("cluster_devices"),
        F.sum(F.col("node").startswith(ACCOUNT_PREFIX).cast("long")).alias("cluster_accounts"),
    )
    labelled = comp.where(F.col("node").startswith(DEVICE_PREFIX)).join(sizes, "component")
    mids = devices.select("mid").distinct().select("mid", F.concat(F.lit(DEVICE_PREFIX), "mid").alias("node"))
    out = mids.join(labelled, "node", "left")
    return out.select(
        "mid",
        F.coalesce(F.expr(f"substring(component, {len(DEVICE_PREFIX) + 1})"), F.col("mid")).alias("cluster_id"),
        F.coalesce("cluster_devices", F.lit(1)).cast("long").alias("cluster_devices"),
        F.coalesce("cluster_accounts", F.lit(0)).cast("long").alias("cluster_accounts"),
    )


def abuse_rings(clusters: DataFrame, alerts: DataFrame) -> DataFrame:
    """Clusters holding at least one device with a stored coupon alert.

    clusters has one row per device (mid, cluster_id, cluster_devices,
    cluster_accounts); alerts has one row per stored alert with its mid.
    """
    per_device = alerts.groupBy("mid").agg(F.count("*").alias("alerts"))
    joined = clusters.join(per_device, "mid")
    return joined.groupBy("cluster_id", "cluster_devices", "cluster_accounts").agg(
        F.count("*").alias("alerted_devices"), F.sum("alerts").cast("long").alias("alerts")
    )
