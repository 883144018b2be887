"""Packet-size checks of payload text against packet length and protocol limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed per-frame overhead assumed in front of every payload: 18 bytes of Ethernet
# framing plus 20 bytes of IPv4 header.
FIXED_HEADER_BYTES = 18 + 20

# Allowed transport-header sizes (inclusive) after the fixed overhead, per protocol.
# Any other protocol must leave no difference at all.
HEADER_BOUNDS = {"TCP": (20, 60), "UDP": (8, 8), "ICMP": (8, 8)}

# Lower and upper payload limits per protocol; any other protocol has (0, 0).
PAYLOAD_LIMITS = {"TCP": (1402, 1442), "UDP": (1454, 1454), "ICMP": (1454, 1454)}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def payload_length(payload: Column | str) -> Column:
    """Length in characters (code points); null for null payload."""
    return F.length(_c(payload))


def header_diff(packet_length: Column | str, payload: Column | str) -> Column:
    """Packet length minus payload characters and the fixed header bytes."""
    return _c(packet_length) - (payload_length(payload) + FIXED_HEADER_BYTES)


def _by_protocol(protocol: Column, table: dict[str, tuple[int, int]], idx: int, default: int) -> Column:
    expr = None
    for name, bounds in table.items():
        expr = (F.when(protocol == name, F.lit(bounds[idx])) if expr is None
                else expr.when(protocol == name, F.lit(bounds[idx])))
    return expr.otherwise(F.lit(default))


def valid_headers(diff: Column, protocol: Column | str) -> Column:
    """True when the difference lies within the protocol's bounds; never null."""
    protocol = _c(protocol)
    low = _by_protocol(protocol, HEADER_BOUNDS, 0, 0)
    high = _by_protocol(protocol, HEADER_BOUNDS, 1, 0)
    return F.coalesce(diff.between(low, high), F.lit(False))


def payload_min_diff(payload: Column | str, protocol: Column | str) -> Column:
    return _by_protocol(_c(protocol), PAYLOAD_LIMITS, 0, 0) - payload_length(payload)


def payload_max_diff(payload: Column | str, protocol: Column | str) -> Column:
    return _by_protocol(_c(protocol), PAYLOAD_LIMITS, 1, 0) - payload_length(payload)
