"""Payload audit: sizes against packet lengths and protocol limits, filler text,
character entropy and user-agent profiles. All map-only column expressions except
the final tallies, which aggregate partially before their one small shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclens.functions import packets as P
from seclens.functions.text import (FILLER_MARKERS, FILLER_MIN_HITS, char_entropy, filler_hits, ua_platform,
                                    ua_product, ua_trailing, ua_version)
from seclens.sources.storage import write_counted


def payload_report(events: DataFrame) -> DataFrame:
    """Per event: payload length, header difference, validity and payload headroom."""
    diff = P.header_diff("packet_length", "payload")
    return events.select(
        "event_id",
        P.payload_length("payload").alias("payload_length"),
        diff.alias("header_diff"),
        P.valid_headers(diff, "protocol").alias("valid_headers"),
        P.payload_min_diff("payload", "protocol").alias("payload_min_diff"),
        P.payload_max_diff("payload", "protocol").alias("payload_max_diff"),
        "payload", "packet_length", "packet_type", "protocol")


def packet_header_check(events: DataFrame) -> DataFrame:
    """Packet length against payload characters and protocol header sizes."""
    diff = P.header_diff("packet_length", "payload")
    return events.select("event_id", "protocol", P.payload_length("payload").alias("payload_length"),
                         diff.alias("header_diff"), P.valid_headers(diff, "protocol").alias("valid_headers"))


def payload_byte_audit(events: DataFrame) -> DataFrame:
    """Rows per protocol and header verdict, with payloads measured in characters and in UTF-8 bytes.

    Packets carry bytes, so the two verdicts differ where a payload is not plain ASCII.
    """
    by_bytes = F.col("packet_length") - (F.octet_length("payload") + P.FIXED_HEADER_BYTES)
    return events.groupBy("protocol", P.valid_headers(P.header_diff("packet_length", "payload"), "protocol").alias("valid_by_characters"),
                          P.valid_headers(by_bytes, "protocol").alias("valid_by_bytes")).agg(F.count(F.lit(1)).alias("n"))


def payload_headroom(events: DataFrame) -> DataFrame:
    """How far each payload is below the protocol's lower and upper payload limits."""
    return events.select("event_id", "protocol",
                         P.payload_min_diff("payload", "protocol").alias("payload_min_diff"),
                         P.payload_max_diff("payload", "protocol").alias("payload_max_diff"))


def valid_flag(events: DataFrame) -> DataFrame:
    """Events with their ``valid_headers`` flag appended."""
    diff = P.header_diff("packet_length", "payload")
    return events.withColumn("valid_headers", P.valid_headers(diff, "protocol"))


def split_valid_packets(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid rows, invalid rows, counts per flag); the flag is never null, so the two
    sides partition the input."""
    flagged = valid_flag(events)
    counts = flagged.groupBy("valid_headers").agg(F.count(F.lit(1)).alias("n"))
    return (flagged.where(F.col("valid_headers")), flagged.where(~F.col("valid_headers")), counts)


def payload_filler_flag(events: DataFrame, min_hits: int = FILLER_MIN_HITS) -> DataFrame:
    """Marker hits and the filler flag per event; null payload gives nulls."""
    hits = filler_hits("payload")
    return events.select("event_id", hits.alias("marker_hits"), (hits >= min_hits).alias("is_filler"))


def filler_tally(is_filler: Column) -> dict[str, Column]:
    """Counts of rows that are filler, are not, and have no payload."""
    return {"filler": F.count_if(is_filler), "no_filler": F.count_if(~is_filler), "no_payload": F.count_if(is_filler.isNull())}


def store_filler_flags(events: DataFrame, path: str) -> DataFrame:
    """Write the filler flags to ``path`` with their tally beside them, and return the stored flags."""
    write_counted(payload_filler_flag(events), path, **filler_tally(F.col("is_filler")))
    return events.sparkSession.read.parquet(path)


def store_payload_report(events: DataFrame, path: str) -> DataFrame:
    """Write the payload report to ``path`` and return the stored rows.

    Counts of valid and invalid headers and of filler payloads are taken on the way and stored beside it.
    """
    is_filler = filler_hits("payload") >= FILLER_MIN_HITS
    write_counted(payload_report(events), path, valid=F.count_if("valid_headers"), invalid=F.count_if(~F.col("valid_headers")),
                  **filler_tally(is_filler))
    return events.sparkSession.read.parquet(path)


def payload_entropy(events: DataFrame) -> DataFrame:
    """Shannon entropy of each payload's characters, in bits."""
    return events.select("event_id", char_entropy("payload").alias("entropy"))


def device_profile(events: DataFrame, col: str = "device_info") -> DataFrame:
    """Events per (product, version, platform tokens) parsed from user agents."""
    ua = events.select(col).where(F.col(col).isNotNull())
    parts = ua.select(ua_product(col).alias("product"), ua_version(col).alias("version"),
                      ua_platform(col).alias("platform"))
    return parts.groupBy("product", "version", "platform").agg(F.count(F.lit(1)).alias("n"))


def device_trailing_tokens(events: DataFrame, col: str = "device_info") -> DataFrame:
    """Events per token that follows the platform part of a user agent; an event counts once for each different token."""
    return (events.select(F.explode(F.array_distinct(F.split(ua_trailing(col), "[ \t\r\n]+"))).alias("token")).where("token <> ''")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it.

_LIMIT_LOW = "CASE protocol WHEN 'TCP' THEN 1402 WHEN 'UDP' THEN 1454 WHEN 'ICMP' THEN 1454 ELSE 0 END"
_LIMIT_HIGH = "CASE protocol WHEN 'TCP' THEN 1442 WHEN 'UDP' THEN 1454 WHEN 'ICMP' THEN 1454 ELSE 0 END"
_DIFF = "packet_length - (length(payload) + 38)"
_VALID = (f"coalesce(CASE WHEN protocol = 'TCP' THEN {_DIFF} BETWEEN 20 AND 60 "
          f"WHEN protocol IN ('UDP', 'ICMP') THEN {_DIFF} = 8 ELSE {_DIFF} = 0 END, false)")

PAYLOAD_REPORT_SQL = f"""
SELECT event_id, CAST(length(payload) AS INTEGER) AS payload_length, {_DIFF} AS header_diff,
       {_VALID} AS valid_headers,
       {_LIMIT_LOW} - length(payload) AS payload_min_diff, {_LIMIT_HIGH} - length(payload) AS payload_max_diff,
       payload, packet_length, packet_type, protocol
FROM attack_events"""

PACKET_HEADER_CHECK_SQL = f"""
SELECT event_id, protocol, CAST(length(payload) AS INTEGER) AS payload_length, {_DIFF} AS header_diff,
       {_VALID} AS valid_headers
FROM attack_events"""

PAYLOAD_HEADROOM_SQL = f"""
SELECT event_id, protocol, {_LIMIT_LOW} - length(payload) AS payload_min_diff,
       {_LIMIT_HIGH} - length(payload) AS payload_max_diff
FROM attack_events"""

SPLIT_VALID_PACKETS_SQL = f"SELECT {_VALID} AS valid_headers, count(*) AS n FROM attack_events GROUP BY 1"

_HITS = " + ".join(f"CASE WHEN contains(lower(payload), '{m}') THEN 1 ELSE 0 END" for m in FILLER_MARKERS)

PAYLOAD_FILLER_FLAG_SQL = f"""
SELECT event_id, CASE WHEN payload IS NULL THEN NULL ELSE {_HITS} END AS marker_hits,
       CASE WHEN payload IS NULL THEN NULL ELSE ({_HITS}) >= {FILLER_MIN_HITS} END AS is_filler
FROM attack_events"""

DEVICE_PROFILE_SQL = """
SELECT product, version, platform, count(*) AS n FROM (
  SELECT CASE WHEN instr(d, '/') > 0 THEN substr(d, 1, instr(d, '/') - 1) ELSE split_part(d, ' ', 1) END AS product,
         CASE WHEN instr(d, '/') > 0 THEN split_part(substr(d, instr(d, '/') + 1), ' ', 1) END AS version,
         CASE WHEN instr(d, '(') > 0 AND instr(substr(d, instr(d, '(') + 1), ')') > 0
              THEN string_split(substr(substr(d, instr(d, '(') + 1), 1,
                                       instr(substr(d, instr(d, '(') + 1), ')') - 1), '; ') END AS platform
  FROM (SELECT device_info AS d FROM attack_events WHERE device_info IS NOT NULL))
GROUP BY product, version, platform"""


PAYLOAD_BYTE_AUDIT_SQL = f"""
SELECT protocol, {_VALID} AS valid_by_characters, {_VALID.replace("length(payload)", "strlen(payload)")} AS valid_by_bytes, count(*) AS n
FROM attack_events GROUP BY 1, 2, 3"""

DEVICE_TRAILING_TOKENS_SQL = r"""
SELECT token, count(*) AS n FROM (
  SELECT unnest(list_distinct(regexp_split_to_array(regexp_extract(device_info, '^[^(]*\([^)]*\)((?s:.*))$', 1), '[ \t\r\n]+'))) AS token
  FROM attack_events)
WHERE token <> '' GROUP BY token"""
