"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``attack_events``, ``places``, ``regions``, ``place_aliases``, ``ip_blocks``,
``payload_samples``) and returns a lazily planned ``DataFrame``. Queries whose job
stores tables write them under the session's shared working folder
(``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclens.operators import (bursts, delivery, dualstack, encode, flows, forecast, gazetteer, geocode, graph, iplocate,
                               language, model, nearest, payload, profile, sessions, spelling, timeseries)
from seclens.plans import jobs
from seclens.runtime import cut_lineage, fresh_path, workspace
from seclens.sources import tables
from seclens.sources.events import ingest_events as ingest_typed
from seclens.sources.events import run_ingest
from seclens.sources.gazetteer import ingest_gazetteer as ingest_gazetteer_tables
from seclens.sources.storage import materialize, roundtrip, stage_folder


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.attack_events(spark, root)


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.clean_gazetteer(tables.places(spark, root), tables.regions(spark, root))


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    cleaned = _cleaned(spark, root)
    return gazetteer.lookup_priority_union(
        gazetteer.name_lookup(cleaned), gazetteer.alias_lookup(tables.place_aliases(spark, root), cleaned))


# Event shaping and encoders ------------------------------------------------------

def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    return encode.normalize_columns(_events(spark, root))


def encode_indicator(spark: SparkSession, root: str) -> DataFrame:
    return encode.encode_indicator(_events(spark, root))


def encode_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return encode.encode_one_hot(_events(spark, root))


def encode_ephemeral_port(spark: SparkSession, root: str) -> DataFrame:
    return encode.encode_ephemeral_port(_events(spark, root))


def encode_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return encode.encode_ordinal(_events(spark, root))


def labelled_code_shares(spark: SparkSession, root: str) -> DataFrame:
    return encode.labelled_code_shares(_events(spark, root))


def split_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return encode.split_timestamp(_events(spark, root))


def split_location(spark: SparkSession, root: str) -> DataFrame:
    return encode.split_location(_events(spark, root))


# Profiling -----------------------------------------------------------------------

def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(_events(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(_events(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(_events(spark, root))


def category_shares(spark: SparkSession, root: str) -> DataFrame:
    return profile.category_shares(_events(spark, root))


def time_range(spark: SparkSession, root: str) -> DataFrame:
    return profile.time_range(_events(spark, root))


def histogram_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.histogram_numeric(_events(spark, root))


def histogram_time(spark: SparkSession, root: str) -> DataFrame:
    return profile.histogram_time(_events(spark, root))


def approx_numeric_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_quartiles(_events(spark, root))


def approx_distinct_sources_daily(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_daily(_events(spark, root))


def approx_top_source_ips(spark: SparkSession, root: str) -> DataFrame:
    return profile.heavy_hitters(_events(spark, root))


# Gazetteer -----------------------------------------------------------------------

def filter_admin_regions(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.filter_admin_regions(tables.regions(spark, root))


def filter_population(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.filter_population(tables.places(spark, root))


def join_place_state(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.join_place_state(tables.places(spark, root), tables.regions(spark, root))


def describe_by_group(spark: SparkSession, root: str) -> DataFrame:
    rows = join_place_state(spark, root)
    return profile.describe_by_group(rows, "population", F.col("state").isNotNull(), "has_state")


def dedupe_keep_best(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.dedupe_keep_best(tables.places(spark, root))


def top_places(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.top_places(join_place_state(spark, root))


def gazetteer_drop_audit(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.gazetteer_drop_audit(join_place_state(spark, root))


def historic_alias_count(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.historic_alias_count(tables.place_aliases(spark, root))


def clean_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return jobs.clean_gazetteer_job(tables.places(spark, root), tables.regions(spark, root),
                                    fresh_path(spark, "clean_gazetteer"))


def semi_join_aliases(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.semi_join_aliases(tables.place_aliases(spark, root), _cleaned(spark, root))


def alias_lookup(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.alias_lookup(tables.place_aliases(spark, root), _cleaned(spark, root))


def lookup_priority_union(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root)


def ingest_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    places, _, _ = ingest_gazetteer_tables(tables.places(spark, root), tables.regions(spark, root),
                                           tables.place_aliases(spark, root), fresh_path(spark, "gazetteer"))
    return places


def stage_snapshot_reuse(spark: SparkSession, root: str) -> DataFrame:
    places, regions = tables.places(spark, root), tables.regions(spark, root)
    params = {"country": gazetteer.TARGET_COUNTRY, "max_population": gazetteer.POPULATION_CAP}
    folder = stage_folder(f"{workspace(spark)}/seclens/stages", "clean_gazetteer", [places, regions], params)
    return materialize(spark, folder, lambda: gazetteer.clean_gazetteer(places, regions))


# Geocoding -----------------------------------------------------------------------

def geocode_by_city(spark: SparkSession, root: str) -> DataFrame:
    return geocode.geocode_by_city(_events(spark, root), gazetteer.name_lookup(_cleaned(spark, root)))


def geocode_with_aliases(spark: SparkSession, root: str) -> DataFrame:
    return geocode.geocode_with_aliases(_events(spark, root), _lookup(spark, root))


def geocode_city_state(spark: SparkSession, root: str) -> DataFrame:
    return geocode.geocode_city_state(_events(spark, root), _cleaned(spark, root))


def geocode_unresolved(spark: SparkSession, root: str) -> DataFrame:
    return geocode.geocode_unresolved(geocode_with_aliases(spark, root))


def geocode_coverage(spark: SparkSession, root: str) -> DataFrame:
    cleaned = _cleaned(spark, root)
    names = gazetteer.name_lookup(cleaned)
    lookup = gazetteer.lookup_priority_union(names, gazetteer.alias_lookup(tables.place_aliases(spark, root),
                                                                           cleaned))
    return geocode.geocode_coverage(_events(spark, root), names, lookup)


def top_unresolved(spark: SparkSession, root: str) -> DataFrame:
    return geocode.top_unresolved(geocode_unresolved(spark, root))


def geocode_misspelled(spark: SparkSession, root: str) -> DataFrame:
    lookup = cut_lineage(_lookup(spark, root))
    unresolved = geocode.geocode_unresolved(geocode.geocode_with_aliases(_events(spark, root), lookup))
    return spelling.geocode_misspelled(unresolved, lookup)


def event_enrichment(spark: SparkSession, root: str) -> DataFrame:
    result = jobs.enrichment_pipeline(_events(spark, root), tables.places(spark, root),
                                      tables.regions(spark, root), tables.place_aliases(spark, root),
                                      f"{workspace(spark)}/seclens/enrichment")
    return result.events


# IP location ---------------------------------------------------------------------

def ip_geolocate(spark: SparkSession, root: str) -> DataFrame:
    return iplocate.ip_geolocate(_events(spark, root), tables.ip_blocks(spark, root))


def ip_geolocate_roles(spark: SparkSession, root: str) -> DataFrame:
    located = iplocate.locate_roles(_events(spark, root).select("event_id", *iplocate.ROLES.values()),
                                    tables.ip_blocks(spark, root))
    return located.select("event_id", *iplocate.role_columns())


def validate_ip_blocks(spark: SparkSession, root: str) -> DataFrame:
    blocks = tables.ip_blocks(spark, root)
    base = fresh_path(spark, "ip_blocks")
    problems = roundtrip(iplocate.block_problems(blocks), f"{base}/problems")
    iplocate.clean_blocks(blocks, problems).write.mode("overwrite").parquet(f"{base}/clean")
    return problems


def _located(spark: SparkSession, root: str) -> DataFrame:
    return iplocate.locate_roles(_events(spark, root), tables.ip_blocks(spark, root))


def geo_point_layers(spark: SparkSession, root: str) -> DataFrame:
    located = iplocate.locate_roles(_events(spark, root).select("event_id", "attack_type", "src_ip", "dst_ip"),
                                    tables.ip_blocks(spark, root), {"src_": "src_ip", "dst_": "dst_ip"})
    return flows.geo_point_layers(located)


def locate_dual_stack_events(spark: SparkSession, root: str) -> DataFrame:
    columns = ["event_id", "src_ip", "dst_ip"]
    events = _events(spark, root).select(*columns).unionByName(tables.table(spark, root, "dual_stack_events").select(*columns))
    located = dualstack.locate_dual_stack(events, tables.ip_blocks(spark, root), tables.table(spark, root, "ip6_blocks"))
    return located.select("event_id", *[c for role, ip in dualstack.ROLES.items()
                                        for c in (ip, f"{role}family", *[f"{role}{name}" for name in iplocate.LOCATION_COLUMNS])])


def nearest_place(spark: SparkSession, root: str) -> DataFrame:
    addresses = (_events(spark, root).select(F.explode(F.array(*iplocate.ROLES.values())).alias("address"))
                 .where("address IS NOT NULL").distinct())
    located = iplocate.locate(addresses, "address", iplocate.prepared_segments(tables.ip_blocks(spark, root)))
    points = cut_lineage(located.select("address", "lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL"))
    return nearest.add_nearest_place(points, _cleaned(spark, root))


def address_graph_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.address_groups(_events(spark, root))


# Flows and contingency tables ------------------------------------------------------

def _folded(spark: SparkSession, root: str) -> DataFrame:
    return flows.top_n_other(_located(spark, root))


def top_n_other(spark: SparkSession, root: str) -> DataFrame:
    return _folded(spark, root).select("event_id", "src_country", "proxy_country", "dst_country")


def flow_paths(spark: SparkSession, root: str) -> DataFrame:
    return flows.folded_paths(_located(spark, root))


def flow_nodes(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_nodes(flow_paths(spark, root))


def flow_edges(spark: SparkSession, root: str) -> DataFrame:
    paths = cut_lineage(flow_paths(spark, root))
    return flows.flow_edges(paths, flows.flow_nodes(paths))


def flow_edges_to_target(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_edges_to_target(flows.dimension_frame(_folded(spark, root)))


def crosstab_multi(spark: SparkSession, root: str) -> DataFrame:
    return flows.crosstab_multi(flows.dimension_frame(_folded(spark, root)))


def crosstab_percent(spark: SparkSession, root: str) -> DataFrame:
    return flows.crosstab_percent(_events(spark, root))


def source_country_attack_share(spark: SparkSession, root: str) -> DataFrame:
    return flows.source_country_attack_share(_located(spark, root))


# Payload audit ---------------------------------------------------------------------

def payload_report(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root)
    return payload.store_payload_report(events, fresh_path(spark, "payload_report"))


def packet_header_check(spark: SparkSession, root: str) -> DataFrame:
    return payload.packet_header_check(_events(spark, root))


def payload_byte_audit(spark: SparkSession, root: str) -> DataFrame:
    return payload.payload_byte_audit(_events(spark, root))


def device_trailing_tokens(spark: SparkSession, root: str) -> DataFrame:
    return payload.device_trailing_tokens(_events(spark, root))


def payload_headroom(spark: SparkSession, root: str) -> DataFrame:
    return payload.payload_headroom(_events(spark, root))


def split_valid_packets(spark: SparkSession, root: str) -> DataFrame:
    # One write puts the valid and the invalid events in folders of their own.
    path = fresh_path(spark, "packets")
    payload.valid_flag(_events(spark, root)).write.partitionBy("valid_headers").parquet(path)
    flag = F.col("valid_headers").cast("boolean").alias("valid_headers")
    return spark.read.parquet(path).groupBy(flag).agg(F.count(F.lit(1)).alias("n"))


def payload_filler_flag(spark: SparkSession, root: str) -> DataFrame:
    return payload.store_filler_flags(_events(spark, root), fresh_path(spark, "filler_flags"))


def payload_entropy(spark: SparkSession, root: str) -> DataFrame:
    return payload.payload_entropy(_events(spark, root))


def device_profile(spark: SparkSession, root: str) -> DataFrame:
    return payload.device_profile(_events(spark, root))


def _language_model(spark: SparkSession, root: str) -> language.TrigramModel:
    train, _ = language.training_split(tables.payload_samples(spark, root))
    return language.train(train)


def payload_language(spark: SparkSession, root: str) -> DataFrame:
    return language.payload_language(_events(spark, root), _language_model(spark, root))


def payload_language_by_attack(spark: SparkSession, root: str) -> DataFrame:
    return language.language_by_attack(_events(spark, root), _language_model(spark, root))


# Time series ---------------------------------------------------------------------

def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_counts(_events(spark, root))


def series_acf(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.series_acf(daily_counts(spark, root))


def series_pacf(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.series_pacf(daily_counts(spark, root))


def attack_forecast(spark: SparkSession, root: str) -> DataFrame:
    # The counts are a small table that every forecast reads several times.
    return forecast.weekly_forecast(cut_lineage(daily_counts(spark, root)))


def attack_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.attack_bursts(daily_counts(spark, root))


def attack_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.attack_sessions(_events(spark, root))


# Ingest, delivery cleanup, storage ---------------------------------------------------

def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "ingest")
    report = run_ingest(_events(spark, root), f"{base}/events", f"{base}/quarantine")
    return spark.read.parquet(report.table_path)


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return delivery.first_delivery(_events(spark, root))


def collector_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_report(_events(spark, root))


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return roundtrip(_events(spark, root), fresh_path(spark, "roundtrip"))


# Composite jobs --------------------------------------------------------------------

def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return jobs.feature_table_job(_events(spark, root), tables.ip_blocks(spark, root),
                                  fresh_path(spark, "features"))


def attack_type_model(spark: SparkSession, root: str) -> DataFrame:
    features = feature_table(spark, root)
    return model.score(model.train(features), features)


def attack_type_model_report(spark: SparkSession, root: str) -> DataFrame:
    return model.report(attack_type_model(spark, root))


def events_profile(spark: SparkSession, root: str) -> DataFrame:
    return jobs.events_profile(_events(spark, root), tables.ip_blocks(spark, root), fresh_path(spark, "profile"))


def attack_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return jobs.attack_analysis_report(_events(spark, root), tables.ip_blocks(spark, root),
                                       fresh_path(spark, "report"))


def typed_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table bound to its declared schema, with ``event_time``, unstored."""
    return ingest_typed(_events(spark, root))
