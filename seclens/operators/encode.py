"""Event shaping and encodings as table operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclens.functions.encoders import (ONE_HOT_GROUPS, SEVERITY_CODES, ephemeral_port,
                                        indicator_columns, one_hot, ordinal)
from seclens.functions.text import city_part, city_part_sql, state_part, state_part_sql
from seclens.functions.times import event_time, event_time_sql, time_of_day

DROPPED_COLUMNS = ["user_info"]


def normalize_columns(events: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """The working shape: all columns but the user column, in input order."""
    drop = DROPPED_COLUMNS if drop is None else drop
    return events.select(*[c for c in events.columns if c not in drop])


def encode_indicator(events: DataFrame) -> DataFrame:
    """Seven exact-match 0/1 indicators."""
    return events.select("event_id", *indicator_columns())


def encode_one_hot(events: DataFrame, groups: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Each source column followed by its 0/1 columns against the baseline value."""
    groups = groups or ONE_HOT_GROUPS
    cols = []
    for src, levels in groups.items():
        cols.append(F.col(src))
        cols.extend(one_hot(src, levels))
    return events.select("event_id", *cols)


def encode_ephemeral_port(events: DataFrame) -> DataFrame:
    return events.select("event_id", ephemeral_port("src_port").alias("src_port_ephemeral"),
                         ephemeral_port("dst_port").alias("dst_port_ephemeral"))


def encode_ordinal(events: DataFrame) -> DataFrame:
    return events.select("event_id", "severity", ordinal("severity", SEVERITY_CODES).alias("severity_code"))


def split_timestamp(events: DataFrame, ts: str = "ts") -> DataFrame:
    t = event_time(ts)
    return events.select("event_id", ts, t.alias("event_time"), F.to_date(t).alias("event_date"),
                         time_of_day(t).alias("event_time_of_day"))


def split_location(events: DataFrame, col: str = "geo_location") -> DataFrame:
    return events.select("event_id", col, city_part(col).alias("city"), state_part(col).alias("state"))


# What the codes of encoded columns mean.
CODE_LABELS = {
    "alert_trigger": {1: "Alert triggered", 0: "Alert not triggered"},
    "attack_signature_pata": {1: "Pattern A", 0: "Pattern B"},
    "severity_code": {-1: "Low", 0: "Medium", 1: "High"},
    "firewall_logs": {1: "Log Data", 0: "No Log Data"},
    "ids_alerts": {1: "Alert Data", 0: "No Alert Data"},
    "log_source_firewall": {1: "Firewall", 0: "Server"},
}


def labelled_code_shares(events: DataFrame) -> DataFrame:
    """Count and share of every code of the encoded columns, with its label: pie-chart data that needs no key.

    All columns are counted in one pass; the shares are taken over these few counts.
    """
    coded = events.select(*indicator_columns(), ordinal("severity", SEVERITY_CODES).alias("severity_code"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in CODE_LABELS])
    counts = coded.select(F.inline(pairs)).where("code IS NOT NULL").groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"))
    known = [(c, code, label) for c, labels in CODE_LABELS.items() for code, label in labels.items()]
    labels = F.broadcast(events.sparkSession.createDataFrame(known, "column_name string, code int, label string"))
    return counts.join(labels, ["column_name", "code"]).select(
        "column_name", "code", "label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))).alias("share"))


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it.

_EVENT_COLUMNS_NO_USER = (
    "event_id, received_at, source_file, ts, src_ip, dst_ip, src_port, dst_port, protocol, packet_length, "
    "packet_type, traffic_type, payload, malware_indicators, anomaly_score, alert, attack_type, "
    "attack_signature, action_taken, severity, device_info, network_segment, geo_location, proxy_ip, "
    "firewall_logs, ids_alerts, log_source")

NORMALIZE_COLUMNS_SQL = f"SELECT {_EVENT_COLUMNS_NO_USER} FROM attack_events"


def _eq01(col: str, value: str) -> str:
    return f"CASE WHEN {col} = '{value}' THEN 1 ELSE 0 END"


ENCODE_INDICATOR_SQL = f"""
SELECT event_id,
       {_eq01('packet_type', 'Control')} AS packet_type_control,
       {_eq01('attack_signature', 'Known Pattern A')} AS attack_signature_pata,
       {_eq01('log_source', 'Firewall')} AS log_source_firewall,
       {_eq01('malware_indicators', 'IoC Detected')} AS malware_indicators,
       {_eq01('alert', 'Alert Triggered')} AS alert_trigger,
       {_eq01('firewall_logs', 'Log Data')} AS firewall_logs,
       {_eq01('ids_alerts', 'Alert Data')} AS ids_alerts
FROM attack_events"""

ENCODE_ONE_HOT_SQL = f"""
SELECT event_id,
       protocol, {_eq01('protocol', 'UDP')} AS protocol_udp, {_eq01('protocol', 'TCP')} AS protocol_tcp,
       traffic_type, {_eq01('traffic_type', 'DNS')} AS traffic_type_dns,
       {_eq01('traffic_type', 'HTTP')} AS traffic_type_http,
       action_taken, {_eq01('action_taken', 'Logged')} AS action_taken_logged,
       {_eq01('action_taken', 'Blocked')} AS action_taken_blocked,
       network_segment, {_eq01('network_segment', 'Segment A')} AS network_segment_sega,
       {_eq01('network_segment', 'Segment B')} AS network_segment_segb
FROM attack_events"""

ENCODE_EPHEMERAL_PORT_SQL = """
SELECT event_id,
       CASE WHEN src_port > 49151 THEN 1 ELSE 0 END AS src_port_ephemeral,
       CASE WHEN dst_port > 49151 THEN 1 ELSE 0 END AS dst_port_ephemeral
FROM attack_events"""

SEVERITY_CODE_SQL = "CASE severity WHEN 'Low' THEN -1 WHEN 'Medium' THEN 0 WHEN 'High' THEN 1 END"

ENCODE_ORDINAL_SQL = f"SELECT event_id, severity, {SEVERITY_CODE_SQL} AS severity_code FROM attack_events"

SPLIT_TIMESTAMP_SQL = f"""
SELECT event_id, ts, t AS event_time, CAST(t AS DATE) AS event_date,
       strftime(t, '%H:%M:%S.%f') AS event_time_of_day
FROM (SELECT event_id, ts, {event_time_sql()} AS t FROM attack_events)"""

SPLIT_LOCATION_SQL = f"""
SELECT event_id, geo_location, {city_part_sql()} AS city, {state_part_sql()} AS state FROM attack_events"""


LABELLED_CODE_SHARES_SQL = "SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share FROM (" + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {code} AS code, '{label}' AS label, count(*) AS n FROM ({query}) WHERE {column} = {code} HAVING count(*) > 0"
    for column, labels in CODE_LABELS.items() for query in [ENCODE_ORDINAL_SQL if column == "severity_code" else ENCODE_INDICATOR_SQL]
    for code, label in labels.items()) + ")"
