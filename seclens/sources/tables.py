"""Access to the stored input tables by name.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Column pruning and filters reach the Parquet scan because every operator selects
only what it needs from these lazily read frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = [
    "event_id", "received_at", "source_file", "ts", "src_ip", "dst_ip", "src_port", "dst_port",
    "protocol", "packet_length", "packet_type", "traffic_type", "payload", "malware_indicators",
    "anomaly_score", "alert", "attack_type", "attack_signature", "action_taken", "severity",
    "user_info", "device_info", "network_segment", "geo_location", "proxy_ip", "firewall_logs",
    "ids_alerts", "log_source",
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def attack_events(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "attack_events")


def places(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "places")


def regions(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "regions")


def place_aliases(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "place_aliases")


def ip_blocks(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "ip_blocks")


def payload_samples(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "payload_samples")
