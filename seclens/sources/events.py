"""Typed ingest of the attack-event log.

Columns are bound by name to a declared schema (never by position), text null tokens
are normalised to SQL NULL, and the event time is parsed strictly. Rows whose time
text cannot be parsed are kept in the typed table with a null ``event_time`` and are
also written to a quarantine table with their raw text, for review.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclens.functions.times import event_time, event_time_sql
from seclens.sources.storage import first_line, write_counted

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("packet_length", T.IntegerType()),
    T.StructField("packet_type", T.StringType()),
    T.StructField("traffic_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("malware_indicators", T.StringType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("attack_type", T.StringType()),
    T.StructField("attack_signature", T.StringType()),
    T.StructField("action_taken", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("user_info", T.StringType()),
    T.StructField("device_info", T.StringType()),
    T.StructField("network_segment", T.StringType()),
    T.StructField("geo_location", T.StringType()),
    T.StructField("proxy_ip", T.StringType()),
    T.StructField("firewall_logs", T.StringType()),
    T.StructField("ids_alerts", T.StringType()),
    T.StructField("log_source", T.StringType()),
])

# Whole-value text tokens that mean "missing" in delivered logs (the common CSV
# reader defaults), compared exactly: case and spaces matter.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Headers of the delivered CSV log and the column names used here.
CSV_HEADERS = {
    "Timestamp": "ts", "Source IP Address": "src_ip", "Destination IP Address": "dst_ip",
    "Source Port": "src_port", "Destination Port": "dst_port", "Protocol": "protocol",
    "Packet Length": "packet_length", "Packet Type": "packet_type", "Traffic Type": "traffic_type",
    "Payload Data": "payload", "Malware Indicators": "malware_indicators",
    "Anomaly Scores": "anomaly_score", "Alerts/Warnings": "alert", "Attack Type": "attack_type",
    "Attack Signature": "attack_signature", "Action Taken": "action_taken",
    "Severity Level": "severity", "User Information": "user_info",
    "Device Information": "device_info", "Network Segment": "network_segment",
    "Geo-location Data": "geo_location", "Proxy Information": "proxy_ip",
    "Firewall Logs": "firewall_logs", "IDS/IPS Alerts": "ids_alerts", "Log Source": "log_source",
}


def typed_events(raw: DataFrame, schema: T.StructType = EVENT_SCHEMA,
                 null_tokens: list[str] | None = None) -> DataFrame:
    """Bind ``raw`` columns by name to ``schema``; clean string null tokens.

    Missing columns come out null; non-string values are converted with ``try_cast``
    (bad text becomes null rather than failing the job).
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = c.cast("string")
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c) if tokens else c
        elif raw.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def ingest_events(raw: DataFrame) -> DataFrame:
    """Typed event table: the declared columns plus the strictly parsed ``event_time``."""
    typed = typed_events(raw)
    return typed.withColumn("event_time", event_time("ts"))


def quarantined(ingested: DataFrame) -> DataFrame:
    """Rows whose time text is present but does not parse, raw text kept."""
    return ingested.where(F.col("ts").isNotNull() & F.col("event_time").isNull())


@dataclass
class IngestReport:
    loaded: int
    quarantined: int
    table_path: str
    quarantine_path: str


def run_ingest(raw: DataFrame, table_path: str, quarantine_path: str) -> IngestReport:
    """Write the typed table and the quarantine table; report both row counts.

    The counts are taken while the table is written, and stored beside it.
    """
    spark = raw.sparkSession
    ingested = ingest_events(raw)
    counts = write_counted(ingested, table_path, loaded=F.count(F.lit(1)), quarantined=F.count_if(
        F.col("ts").isNotNull() & F.col("event_time").isNull()))
    stored = spark.read.parquet(table_path)
    quarantined(stored).write.mode("overwrite").parquet(quarantine_path)
    return IngestReport(counts["loaded"], counts["quarantined"], table_path, quarantine_path)


def read_events_csv(spark: SparkSession, path: str, headers: dict[str, str] | None = None,
                    null_tokens: list[str] | None = None) -> DataFrame:
    """Read headed event CSVs: quoted newlines kept, columns bound by header name.

    ``path`` is a file or a folder of files. Files may differ in the order and choice of their
    columns: those with equal header lines are read together.

    Every field is read as text first so that the declared types are applied by
    name, never by position. A multi-line CSV cannot be split, so large logs should
    be converted to Parquet once with :func:`run_ingest`.
    """
    headers = CSV_HEADERS if headers is None else headers
    by_header: dict[str, list[str]] = {}
    for name in spark.read.text(path).inputFiles():
        by_header.setdefault(first_line(spark, name), []).append(name)
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("inferSchema", False))
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(reader.csv, by_header.values()))
    renamed = raw.withColumnsRenamed({h: c for h, c in headers.items() if h in raw.columns})
    return typed_events(renamed, null_tokens=null_tokens)


# Reference SQL (DuckDB, tables as views by name) stating the same result; the tests
# compare the query with it.

def _clean_sql(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


INGEST_EVENTS_SQL = "SELECT *, " + event_time_sql() + " AS event_time FROM (SELECT " + ", ".join(
    _clean_sql(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in EVENT_SCHEMA.fields
) + " FROM attack_events)"

STORED_EVENTS_SQL = "SELECT * FROM attack_events"
