"""Categorical encoders: exact-match indicators, one-hot groups, port flags, ordinals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ports above this number are in the ephemeral (dynamic) range.
EPHEMERAL_PORT_FLOOR = 49151

# Severity levels and their ordered codes.
SEVERITY_CODES = {"Low": -1, "Medium": 0, "High": 1}


def indicator(col: Column | str, value: str) -> Column:
    """1 when ``col`` equals ``value`` exactly, else 0; null gives 0."""
    col = F.col(col) if isinstance(col, str) else col
    return col.eqNullSafe(F.lit(value)).cast("int")


def one_hot(col: str, levels: dict[str, str]) -> list[Column]:
    """One 0/1 column per listed level, named ``<col>_<suffix>``."""
    return [indicator(col, value).alias(f"{col}_{suffix}") for value, suffix in levels.items()]


def ephemeral_port(col: Column | str) -> Column:
    """1 when the port is above 49151, else 0; null gives 0."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce((col > EPHEMERAL_PORT_FLOOR).cast("int"), F.lit(0))


def ordinal(col: Column | str, codes: dict[str, int]) -> Column:
    """Exact-match ordinal code; unknown values and null give null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for value, code in codes.items():
        expr = (F.when(col == value, F.lit(code)) if expr is None
                else expr.when(col == value, F.lit(code)))
    return expr.cast("int")


# Two-valued event columns and the value that encodes as 1, with the output name.
INDICATORS = [
    ("packet_type", "Control", "packet_type_control"),
    ("attack_signature", "Known Pattern A", "attack_signature_pata"),
    ("log_source", "Firewall", "log_source_firewall"),
    ("malware_indicators", "IoC Detected", "malware_indicators"),
    ("alert", "Alert Triggered", "alert_trigger"),
    ("firewall_logs", "Log Data", "firewall_logs"),
    ("ids_alerts", "Alert Data", "ids_alerts"),
]

# One-hot groups: source column -> {value: suffix}; the unlisted value is the baseline.
ONE_HOT_GROUPS = {
    "protocol": {"UDP": "udp", "TCP": "tcp"},
    "traffic_type": {"DNS": "dns", "HTTP": "http"},
    "action_taken": {"Logged": "logged", "Blocked": "blocked"},
    "network_segment": {"Segment A": "sega", "Segment B": "segb"},
}


def indicator_columns() -> list[Column]:
    return [indicator(src, value).alias(name) for src, value, name in INDICATORS]
