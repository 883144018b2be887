"""End-to-end jobs: each composes operators into one plan and stores its outputs.

Jobs take their input frames and an output folder. Expensive intermediates that
feed several outputs are stored once (as stage snapshots) and read back, which both
avoids recomputation and cuts the lineage a lost executor would have to replay.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.functions.encoders import (INDICATORS, ONE_HOT_GROUPS, SEVERITY_CODES, ephemeral_port,
                                        indicator_columns, one_hot, ordinal)
from seclens.functions.text import city_part, city_part_sql, state_part, state_part_sql
from seclens.functions.times import event_time_sql, with_event_time_parts
from seclens.operators import flows, gazetteer, geocode, iplocate, payload, profile, timeseries
from seclens.operators.encode import SEVERITY_CODE_SQL
from seclens.operators.gazetteer import LOOKUP_PRIORITY_UNION_SQL
from seclens.operators.iplocate import located_events_sql
from seclens.runtime import cut_lineage
from seclens.sources.storage import materialize, stage_folder
from seclens.sources.tables import EVENT_COLUMNS


def clean_gazetteer_job(places: DataFrame, regions: DataFrame, out: str) -> DataFrame:
    """Write the cleaned gazetteer table to ``out`` and return the stored rows."""
    gazetteer.clean_gazetteer(places, regions).write.mode("overwrite").parquet(out)
    return places.sparkSession.read.parquet(out)


FEATURE_COLUMNS = (
    ["event_id", "event_time", "event_date", "event_time_of_day"]
    + iplocate.role_columns()
    + ["src_port_ephemeral", "dst_port_ephemeral"]
    + [f"{src}_{suffix}" for src, levels in ONE_HOT_GROUPS.items() for suffix in levels.values()]
    + ["packet_type_control", "attack_signature_pata", "log_source_firewall", "malware_indicators",
       "alert_trigger", "firewall_logs", "ids_alerts", "severity_code", "city", "state",
       "attack_type", "anomaly_score", "packet_length"]
)


def feature_table(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per-event features: time parts, located addresses, 0/1 encodings, severity code
    and split location. Three broadcast range joins and one projection, one stage."""
    located = iplocate.locate_roles(with_event_time_parts(events), blocks)
    encoded = located.select(
        "*",
        ephemeral_port("src_port").alias("src_port_ephemeral"),
        ephemeral_port("dst_port").alias("dst_port_ephemeral"),
        *[c for src, levels in ONE_HOT_GROUPS.items() for c in one_hot(src, levels)],
    )
    indicators = {name: col for (_, _, name), col in zip(INDICATORS, indicator_columns())}
    encoded = encoded.withColumns({
        **indicators,
        "severity_code": ordinal("severity", SEVERITY_CODES),
        "city": city_part("geo_location"),
        "state": state_part("geo_location"),
    })
    return encoded.select(*FEATURE_COLUMNS)


def feature_table_job(events: DataFrame, blocks: DataFrame, out: str) -> DataFrame:
    """Write the feature table to ``out`` and return the stored rows."""
    feature_table(events, blocks).write.mode("overwrite").parquet(out)
    return events.sparkSession.read.parquet(out)


@dataclass
class Enrichment:
    events: DataFrame
    payload_report: DataFrame
    unresolved: DataFrame


def enrichment_pipeline(events: DataFrame, places: DataFrame, regions: DataFrame, aliases: DataFrame,
                        out: str, refresh: bool = False) -> Enrichment:
    """Geocode every event with names and aliases, then split its time.

    Each stage is a snapshot under ``out`` keyed by the inputs: a complete snapshot is
    read instead of recomputed, so a restarted run resumes after the last complete
    stage. The payload report and the unresolved locations are side tables.
    """
    spark = events.sparkSession
    inputs = [events, places, regions, aliases]
    params = {"country": gazetteer.TARGET_COUNTRY, "max_population": gazetteer.POPULATION_CAP}

    def geocoded_stage() -> DataFrame:
        lookup = gazetteer.geocode_lookup(places, regions, aliases)
        return geocode.geocode_with_aliases(events, lookup, keep=EVENT_COLUMNS)

    geocoded = materialize(spark, stage_folder(out, "geocoded", inputs, params), geocoded_stage, refresh)
    timed = materialize(spark, stage_folder(out, "timed", inputs, params),
                        lambda: with_event_time_parts(geocoded), refresh)
    report = materialize(spark, stage_folder(out, "payload_report", [events], {}),
                         lambda: payload.payload_report(events), refresh)
    unresolved = materialize(spark, stage_folder(out, "unresolved", inputs, params),
                             lambda: geocode.geocode_unresolved(geocoded), refresh)
    return Enrichment(timed, report, unresolved)


def _long(section: str, df: DataFrame, item: list[str], metrics: list[str]) -> DataFrame:
    """Stack numeric ``metrics`` of ``df`` into (section, item, metric, value) rows."""
    label = F.concat_ws("|", *[F.col(c).cast("string") for c in item]) if item else F.lit("")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), label.alias("item"), F.inline(pairs))


def _profile_parts(events: DataFrame) -> list[DataFrame]:
    """Summary statistics, null profile, time range (in Unix seconds) and value counts in long form."""
    t = profile.time_range(events).select(F.unix_timestamp(F.col("earliest").cast("timestamp")).alias("earliest"),
                                          F.unix_timestamp(F.col("latest").cast("timestamp")).alias("latest"))
    return [
        _long("describe", profile.describe_numeric(events), ["column_name"],
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long("nulls", profile.null_profile(events), ["column_name"], ["null_count", "null_fraction"]),
        _long("time_range", t, [], ["earliest", "latest"]),
        _long("value_counts", profile.value_counts(events), ["column_name", "value"], ["n"]),
    ]


def events_profile(events: DataFrame, blocks: DataFrame, out: str, refresh: bool = False) -> DataFrame:
    """Profile the event table in long form: summary statistics, null profile, time
    range, value counts, located-address counts and per-attack map layers.

    The located table (three range joins) is stored once as a snapshot and read by
    both located-address outputs.
    """
    spark = events.sparkSession
    located = materialize(
        spark, stage_folder(out, "located", [events, blocks], {}),
        lambda: iplocate.locate_roles(events.select("event_id", "attack_type", "src_ip", "dst_ip", "proxy_ip"),
                                      blocks), refresh)
    found = located.agg(*[F.count(f"{r}country").alias(f"{r}located") for r in iplocate.ROLES])
    parts = [
        *_profile_parts(events),
        _long("located", found, [], [f"{r}located" for r in iplocate.ROLES]),
        _long("map_layers", flows.geo_point_layers(located), ["role", "attack_type", "lat", "lon"], ["n"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def attack_analysis_report(events: DataFrame, blocks: DataFrame, out: str, refresh: bool = False) -> DataFrame:
    """The full analysis in long form: profile, located and folded countries, encoded
    cross-tabulations, both flow diagrams and the correlograms of daily attack counts.

    The feature rows behind the cross-tabulations and flows are stored once and read
    by every branch.
    """
    spark = events.sparkSession
    located = materialize(
        spark, stage_folder(out, "report_located", [events, blocks], {}),
        lambda: iplocate.locate_roles(events.drop("payload", "source_file", "user_info", "device_info", "geo_location"), blocks), refresh)
    folded = flows.top_n_other(located)
    paths = cut_lineage(flows.folded_paths(located))
    nodes = flows.flow_nodes(paths)
    dims = flows.dimension_frame(folded)
    daily = timeseries.daily_counts(events)
    parts = [
        *_profile_parts(events),
        _long("crosstab", flows.crosstab_percent(events), ["row_dim", "col_dim", "row_value", "col_value"],
              ["pct"]),
        _long("country_share", flows.source_country_attack_share(located), ["src_country", "attack_type"], ["pct"]),
        _long("country_flow", flows.flow_edges(paths, nodes), ["source", "target"], ["value"]),
        _long("dimension_flow", flows.flow_edges_to_target(dims), ["source", "target"], ["value"]),
        _long("acf", timeseries.series_acf(daily), ["attack_type", "lag"], ["acf"]),
        _long("pacf", timeseries.series_pacf(daily), ["attack_type", "lag"], ["pacf"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each job's main table with it.

FEATURE_TABLE_SQL = located_events_sql() + f"""
SELECT event_id, t AS event_time, CAST(t AS DATE) AS event_date, strftime(t, '%H:%M:%S.%f') AS event_time_of_day,
       {', '.join(iplocate.role_columns())},
       CASE WHEN src_port > 49151 THEN 1 ELSE 0 END AS src_port_ephemeral,
       CASE WHEN dst_port > 49151 THEN 1 ELSE 0 END AS dst_port_ephemeral,
       {', '.join(f"CASE WHEN {src} = '{value}' THEN 1 ELSE 0 END AS {src}_{suffix}"
                  for src, levels in ONE_HOT_GROUPS.items() for value, suffix in levels.items())},
       {', '.join(f"CASE WHEN {src} = '{value}' THEN 1 ELSE 0 END AS {name}" for src, value, name in INDICATORS)},
       {SEVERITY_CODE_SQL} AS severity_code,
       {city_part_sql()} AS city, {state_part_sql()} AS state, attack_type, anomaly_score, packet_length
FROM (SELECT *, {event_time_sql()} AS t FROM located)"""

EVENT_ENRICHMENT_SQL = f"""
SELECT e.* EXCLUDE (rid), u.lat, u.lon, u.source AS match_source,
       {event_time_sql('e.ts')} AS event_time, CAST({event_time_sql('e.ts')} AS DATE) AS event_date,
       strftime({event_time_sql('e.ts')}, '%H:%M:%S.%f') AS event_time_of_day
FROM (SELECT row_number() OVER () AS rid, * FROM attack_events) e
LEFT JOIN ({LOOKUP_PRIORITY_UNION_SQL}) u ON {city_part_sql('e.geo_location')} = u.key"""
