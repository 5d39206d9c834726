"""Device-account cluster query over start and action logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators.graph import device_account_clusters
from shoppulse.sources.tables import read_table


def account_device_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices grouped into clusters linked through shared accounts."""
    starts = read_table(spark, tables_dir, "app_starts", ["mid", "uid"])
    actions = read_table(spark, tables_dir, "app_actions", ["mid", "uid"])
    links = starts.unionByName(actions)
    return device_account_clusters(links, links)


def coupon_abuse_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-account clusters that contain devices with stored coupon alerts."""
    from shoppulse.operators import alerts as L
    from shoppulse.operators.graph import abuse_rings

    actions = read_table(spark, tables_dir, "app_actions", ["mid", "uid", "evid", "itemid", "ts"])
    hits = L.latest_per_minute(L.breaking_windows(L.panes(actions)))
    return abuse_rings(account_device_clusters(spark, tables_dir), hits)
