"""Geocoding of event locations against the cleaned gazetteer.

Every event keeps exactly one output row: lookups have unique keys and are joined
with a left equi-join, so no event is multiplied or lost. The lookups are bounded by
the gazetteer (not by the event volume) and are broadcast after a size check; past
the bound the join shuffles on the city key and adaptive execution splits a hot city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclens.functions.text import city_part, city_part_sql, state_part, state_part_sql
from seclens.operators.common import ranked_within
from seclens.operators.gazetteer import CLEAN_GAZETTEER_SQL, LOOKUP_PRIORITY_UNION_SQL, NAME_LOOKUP_SQL
from seclens.runtime import join_lookup


def geocode_by_city(events: DataFrame, names: DataFrame) -> DataFrame:
    """Coordinates of the name-lookup row whose name equals the event's city exactly."""
    lookup = names.select(F.col("name").alias("_key"), "lat", "lon")
    located = events.select("event_id", "geo_location", city_part("geo_location").alias("_city"))
    return (join_lookup(located, lookup, lambda e, k: e["_city"] == k["_key"])
            .select("event_id", "geo_location", "lat", "lon"))


def geocode_with_aliases(events: DataFrame, lookup: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Coordinates and ``match_source`` ('name' or 'alias') from the merged lookup.

    ``keep`` lists the event columns to carry (default event_id and geo_location).
    """
    keep = keep or ["event_id", "geo_location"]
    right = lookup.select(F.col("key").alias("_key"), "lat", "lon", F.col("source").alias("match_source"))
    left = events.select(*keep, city_part("geo_location").alias("_city"))
    return (join_lookup(left, right, lambda e, k: e["_city"] == k["_key"])
            .select(*keep, "lat", "lon", "match_source"))


def geocode_city_state(events: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Match (city, state) to a cleaned place, then the swapped pair; else nulls.

    The cleaned gazetteer is unique per (name, state), so each of the two left
    equi-joins adds at most one row; ``coalesce`` of the two results keeps the
    direct match first. Two equi-joins plan as hash joins, where one join with an
    OR condition would plan as a nested loop.
    """
    places = cleaned.select("name", "state", "geonameid", "lat", "lon")
    parts = events.select("event_id", "geo_location", city_part("geo_location").alias("_city"),
                          state_part("geo_location").alias("_state"))
    direct = places.select(F.col("name").alias("_d_name"), F.col("state").alias("_d_state"),
                           F.struct("geonameid", "lat", "lon").alias("_direct"))
    swapped = places.select(F.col("name").alias("_s_name"), F.col("state").alias("_s_state"),
                            F.struct("geonameid", "lat", "lon").alias("_swapped"))
    joined = join_lookup(parts, direct, lambda e, p: (e["_city"] == p["_d_name"]) & (e["_state"] == p["_d_state"]))
    joined = join_lookup(joined, swapped,
                         lambda e, p: (e["_state"] == p["_s_name"]) & (e["_city"] == p["_s_state"]))
    hit = F.coalesce(F.col("_direct"), F.col("_swapped"))
    order = (F.when(F.col("_direct").isNotNull(), F.lit("direct"))
             .when(F.col("_swapped").isNotNull(), F.lit("swapped")))
    return joined.select("event_id", "geo_location", hit["lat"].alias("lat"), hit["lon"].alias("lon"),
                         hit["geonameid"].alias("geonameid"), order.alias("match_order"))


def geocode_unresolved(geocoded: DataFrame) -> DataFrame:
    """Geocoded rows left without coordinates, with the city that failed to match."""
    return (geocoded.where(F.col("lat").isNull())
            .select("event_id", "geo_location", city_part("geo_location").alias("city")))


def geocode_coverage(events: DataFrame, names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Missing coordinates after the name tier and after the name-or-alias tier.

    Events are counted per city first, so both lookups and the totals work on distinct cities.
    """
    by_name = names.select(F.col("name").alias("_n_key"), F.lit(True).alias("_n_hit"))
    by_any = lookup.select(F.col("key").alias("_a_key"), F.lit(True).alias("_a_hit"))
    cities = events.groupBy(city_part("geo_location").alias("city")).agg(F.count(F.lit(1)).alias("n"))
    joined = join_lookup(cities, by_name, lambda e, k: e["city"] == k["_n_key"])
    joined = join_lookup(joined, by_any, lambda e, k: e["city"] == k["_a_key"])
    miss_n = F.col("_n_hit").isNull()
    miss_a = F.col("_a_hit").isNull()

    def events_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    stats = joined.agg(
        events_where(F.lit(True)).alias("total"), events_where(miss_n).alias("miss_n"), events_where(miss_a).alias("miss_a"),
        F.count_if(miss_n & F.col("city").isNotNull()).alias("cities_n"),
        F.count_if(miss_a & F.col("city").isNotNull()).alias("cities_a"))
    tiers = F.array(
        F.struct(F.lit("name").alias("tier"), F.col("miss_n").alias("missing"),
                 F.col("cities_n").alias("unresolved_cities")),
        F.struct(F.lit("name_or_alias").alias("tier"), F.col("miss_a").alias("missing"),
                 F.col("cities_a").alias("unresolved_cities")))
    return (stats.select("total", F.inline(tiers))
            .select("tier", F.col("missing").cast("long"), F.col("total").cast("long"),
                    F.try_divide(F.col("missing") * 100.0, F.col("total")).alias("missing_pct"),
                    F.col("unresolved_cities").cast("long")))


def top_unresolved(unresolved: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent unresolved locations and cities (ties: smaller text)."""
    pairs = F.array(F.struct(F.lit("location").alias("basis"), F.col("geo_location").alias("value")),
                    F.struct(F.lit("city").alias("basis"), F.col("city").alias("value")))
    counts = (unresolved.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("basis", "value").agg(F.count(F.lit(1)).alias("n")))
    return ranked_within(counts, "basis", k, [F.col("n").desc(), F.col("value").asc()]).select(
        "basis", "rank", "value", "n")


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it.

GEOCODE_BY_CITY_SQL = f"""
SELECT e.event_id, e.geo_location, n.lat, n.lon
FROM attack_events e LEFT JOIN ({NAME_LOOKUP_SQL}) n ON {city_part_sql('e.geo_location')} = n.name"""

GEOCODE_WITH_ALIASES_SQL = f"""
SELECT e.event_id, e.geo_location, u.lat, u.lon, u.source AS match_source
FROM attack_events e LEFT JOIN ({LOOKUP_PRIORITY_UNION_SQL}) u ON {city_part_sql('e.geo_location')} = u.key"""

GEOCODE_CITY_STATE_SQL = f"""
WITH g AS ({CLEAN_GAZETTEER_SQL}),
e AS (SELECT event_id, geo_location, {city_part_sql()} AS city, {state_part_sql()} AS st FROM attack_events)
SELECT e.event_id, e.geo_location, coalesce(d.lat, s.lat) AS lat, coalesce(d.lon, s.lon) AS lon,
       coalesce(d.geonameid, s.geonameid) AS geonameid,
       CASE WHEN d.geonameid IS NOT NULL THEN 'direct' WHEN s.geonameid IS NOT NULL THEN 'swapped' END
         AS match_order
FROM e LEFT JOIN g d ON d.name = e.city AND d.state = e.st
       LEFT JOIN g s ON s.name = e.st AND s.state = e.city"""

GEOCODE_UNRESOLVED_SQL = f"""
SELECT event_id, geo_location, {city_part_sql()} AS city FROM ({GEOCODE_WITH_ALIASES_SQL}) WHERE lat IS NULL"""

GEOCODE_COVERAGE_SQL = f"""
SELECT 'name' AS tier, count(*) FILTER (WHERE lat IS NULL) AS missing, count(*) AS total,
       100.0 * count(*) FILTER (WHERE lat IS NULL) / count(*) AS missing_pct,
       count(DISTINCT CASE WHEN lat IS NULL THEN {city_part_sql()} END) AS unresolved_cities
FROM ({GEOCODE_BY_CITY_SQL})
UNION ALL
SELECT 'name_or_alias', count(*) FILTER (WHERE lat IS NULL), count(*),
       100.0 * count(*) FILTER (WHERE lat IS NULL) / count(*),
       count(DISTINCT CASE WHEN lat IS NULL THEN {city_part_sql()} END)
FROM ({GEOCODE_WITH_ALIASES_SQL})"""

TOP_UNRESOLVED_SQL = f"""
WITH u AS ({GEOCODE_UNRESOLVED_SQL}),
c AS (SELECT 'location' AS basis, geo_location AS value, count(*) AS n FROM u
      WHERE geo_location IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'city', city, count(*) FROM u WHERE city IS NOT NULL GROUP BY 2)
SELECT basis, CAST(rk AS INTEGER) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY basis ORDER BY n DESC, value) AS rk FROM c)
WHERE rk <= 30"""
