"""Gazetteer preparation: regions, state attachment, population rules, name lookups.

All inputs here are dimension tables. Region tables (first-level divisions of one
country) are small by nature and are broadcast after a row-count check; place and
alias tables are joined on their keys and reduced with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.operators.common import keep_best, top_k
from seclens.runtime import bounded_broadcast

TARGET_COUNTRY = "IN"
POPULATION_CAP = 30_000_000

PLACE_COLUMNS = ["geonameid", "name", "lat", "lon", "admin1_code", "population"]


def filter_admin_regions(regions: DataFrame, country: str = TARGET_COUNTRY) -> DataFrame:
    """Regions whose code starts with ``<country>.``; ``region_key`` is the text after
    the first dot, kept as text so leading zeros survive."""
    code = F.col("code")
    return (regions.where(code.startswith(f"{country}."))
            .select("code", F.substring(code, F.instr(code, ".") + 1, F.length(code)).alias("region_key"),
                    "state", "state_ascii", "geonameid"))


def join_place_state(places: DataFrame, regions: DataFrame, country: str = TARGET_COUNTRY) -> DataFrame:
    """Every place with the state of the region whose key equals its ``admin1_code``
    exactly as text; no match or a null code gives a null state."""
    keys = filter_admin_regions(regions, country).select(
        F.col("region_key").alias("admin1_code"), "state")
    return places.select(*PLACE_COLUMNS).join(bounded_broadcast(keys), "admin1_code", "left").select(
        *PLACE_COLUMNS, "state")


def plausible_population(population: str = "population", cap: int = POPULATION_CAP):
    p = F.col(population)
    return p.isNotNull() & (p != 0) & (p <= cap)


def filter_population(places: DataFrame, cap: int = POPULATION_CAP) -> DataFrame:
    """Places with a non-null, non-zero population of at most ``cap``."""
    return places.where(plausible_population(cap=cap))


def most_populous_first():
    """Order that prefers larger population (null lowest), then smaller geonameid."""
    return [F.col("population"), -F.col("geonameid")]


def dedupe_keep_best(places: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The most populous place per ``keys`` (default name and region code)."""
    keys = keys or ["name", "admin1_code"]
    cols = ["geonameid", "name", "admin1_code", "population"]
    return keep_best(places.select(*cols), keys, most_populous_first())


def clean_gazetteer(places: DataFrame, regions: DataFrame, cap: int = POPULATION_CAP,
                    country: str = TARGET_COUNTRY) -> DataFrame:
    """Attach states, drop implausible populations, keep the most populous place per
    (name, state); a null state is its own group and names compare exactly."""
    with_state = join_place_state(places, regions, country)
    return keep_best(filter_population(with_state, cap), ["name", "state"], most_populous_first())


def top_places(with_state: DataFrame, k_state: int = 20, k_plausible: int = 10,
               cap: int = POPULATION_CAP) -> DataFrame:
    """The most populous places with a state, without one, and after the population rule."""
    order = [F.col("population").desc(), F.col("geonameid").asc()]
    ranked = with_state.where(F.col("population").isNotNull())
    groups = [
        ("with_state", ranked.where(F.col("state").isNotNull()), k_state),
        ("without_state", ranked.where(F.col("state").isNull()), k_state),
        ("plausible", ranked.where(plausible_population(cap=cap)), k_plausible),
    ]
    parts = [top_k(rows, k, order).select(F.lit(grp).alias("grp"), "rank", "geonameid", "name",
                                           "state", "population")
             for grp, rows, k in groups]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Cleaning rules in the order they are applied; each place takes the first it meets.
DROP_RULES = ["zero_population_no_state", "zero_population", "above_cap", "null_population", "kept"]


def gazetteer_drop_audit(with_state: DataFrame, cap: int = POPULATION_CAP) -> DataFrame:
    """Number of places removed by each rule in turn, and the number kept."""
    p = F.col("population")
    rule = (F.when((p == 0) & F.col("state").isNull(), F.lit(DROP_RULES[0]))
            .when(p == 0, F.lit(DROP_RULES[1]))
            .when(p > cap, F.lit(DROP_RULES[2]))
            .when(p.isNull(), F.lit(DROP_RULES[3]))
            .otherwise(F.lit(DROP_RULES[4])))
    counts = with_state.groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("n"))
    spark = with_state.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(DROP_RULES)], "rule string, pos int")
    return (rules.join(F.broadcast(counts), "rule", "left")
            .select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "pos")
            .orderBy("pos").drop("pos"))


def historic_alias_count(aliases: DataFrame) -> DataFrame:
    """Aliases flagged historic (``is_historic`` exactly '1') and all aliases."""
    return aliases.agg(F.count_if(F.col("is_historic") == "1").alias("n_historic"),
                       F.count(F.lit(1)).alias("n_aliases"))


ALIAS_COLUMNS = ["alternate_name_id", "geonameid", "iso_language", "alternate_name", "is_historic"]


def semi_join_aliases(aliases: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Alias rows whose place survived cleaning, each once, columns unchanged."""
    return aliases.select(*ALIAS_COLUMNS).join(cleaned.select("geonameid"), "geonameid", "left_semi").select(
        *ALIAS_COLUMNS)


def name_lookup(cleaned: DataFrame) -> DataFrame:
    """One row per distinct place name: its most populous cleaned place."""
    cols = ["name", "geonameid", "lat", "lon", "population"]
    return keep_best(cleaned.select(*cols), ["name"], most_populous_first())


def alias_lookup(aliases: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row per distinct alternate name: its most populous cleaned place.

    All aliases count, historic ones, links and codes included. The inner join on
    ``geonameid`` already drops aliases of removed places.
    """
    pairs = aliases.select("geonameid", "alternate_name").join(
        cleaned.select("geonameid", "lat", "lon", "population"), "geonameid")
    cols = ["alternate_name", "geonameid", "lat", "lon", "population"]
    return keep_best(pairs.select(*cols), ["alternate_name"], most_populous_first())


def lookup_priority_union(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merge name and alias lookups by key; a name always beats an alias."""
    cols = ["key", "geonameid", "lat", "lon", "population", "source"]
    by_name = names.select(F.col("name").alias("key"), "geonameid", "lat", "lon", "population",
                           F.lit("name").alias("source"))
    by_alias = aliases.select(F.col("alternate_name").alias("key"), "geonameid", "lat", "lon",
                              "population", F.lit("alias").alias("source"))
    both = by_name.unionByName(by_alias)
    return keep_best(both, ["key"], [F.col("source") == "name"]).select(*cols)


def geocode_lookup(places: DataFrame, regions: DataFrame, aliases: DataFrame) -> DataFrame:
    """The combined name-and-alias lookup used to geocode event locations."""
    cleaned = clean_gazetteer(places, regions)
    return lookup_priority_union(name_lookup(cleaned), alias_lookup(aliases, cleaned))


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it.

FILTER_ADMIN_REGIONS_SQL = """
SELECT code, substr(code, instr(code, '.') + 1) AS region_key, state, state_ascii, geonameid
FROM regions WHERE starts_with(code, 'IN.')"""

JOIN_PLACE_STATE_SQL = f"""
SELECT p.geonameid, p.name, p.lat, p.lon, p.admin1_code, p.population, r.state
FROM places p LEFT JOIN ({FILTER_ADMIN_REGIONS_SQL}) r ON p.admin1_code = r.region_key"""

FILTER_POPULATION_SQL = "SELECT * FROM places WHERE population IS NOT NULL AND population <> 0 AND population <= 30000000"

DEDUPE_KEEP_BEST_SQL = """
SELECT geonameid, name, admin1_code, population FROM (
  SELECT *, row_number() OVER (PARTITION BY name, admin1_code
                               ORDER BY population DESC NULLS LAST, geonameid) AS rk FROM places)
WHERE rk = 1"""

CLEAN_GAZETTEER_SQL = f"""
SELECT geonameid, name, lat, lon, admin1_code, population, state FROM (
  SELECT *, row_number() OVER (PARTITION BY name, state ORDER BY population DESC, geonameid) AS rk
  FROM ({JOIN_PLACE_STATE_SQL})
  WHERE population IS NOT NULL AND population <> 0 AND population <= 30000000)
WHERE rk = 1"""

DESCRIBE_BY_GROUP_SQL = f"""
SELECT state IS NOT NULL AS has_state, count(*) AS n, count(population) AS count,
       avg(population) AS mean, stddev_samp(population) AS std, CAST(min(population) AS DOUBLE) AS min,
       quantile_cont(population, 0.25) AS q25, quantile_cont(population, 0.5) AS q50,
       quantile_cont(population, 0.75) AS q75, CAST(max(population) AS DOUBLE) AS max
FROM ({JOIN_PLACE_STATE_SQL}) GROUP BY 1"""

TOP_PLACES_SQL = f"""
WITH j AS ({JOIN_PLACE_STATE_SQL}),
g AS (
  SELECT 'with_state' AS grp, * FROM j WHERE state IS NOT NULL AND population IS NOT NULL
  UNION ALL SELECT 'without_state', * FROM j WHERE state IS NULL AND population IS NOT NULL
  UNION ALL SELECT 'plausible', * FROM j
            WHERE population IS NOT NULL AND population <> 0 AND population <= 30000000)
SELECT grp, CAST(rk AS INTEGER) AS rank, geonameid, name, state, population FROM (
  SELECT *, row_number() OVER (PARTITION BY grp ORDER BY population DESC, geonameid) AS rk FROM g)
WHERE rk <= CASE WHEN grp = 'plausible' THEN 10 ELSE 20 END"""

GAZETTEER_DROP_AUDIT_SQL = f"""
WITH rules(rule) AS (VALUES ('zero_population_no_state'), ('zero_population'), ('above_cap'),
                            ('null_population'), ('kept')),
tagged AS (
  SELECT CASE WHEN population = 0 AND state IS NULL THEN 'zero_population_no_state'
              WHEN population = 0 THEN 'zero_population'
              WHEN population > 30000000 THEN 'above_cap'
              WHEN population IS NULL THEN 'null_population' ELSE 'kept' END AS rule
  FROM ({JOIN_PLACE_STATE_SQL}))
SELECT rules.rule, count(tagged.rule) AS n FROM rules LEFT JOIN tagged USING (rule) GROUP BY rules.rule"""

HISTORIC_ALIAS_COUNT_SQL = """
SELECT count(*) FILTER (WHERE is_historic = '1') AS n_historic, count(*) AS n_aliases FROM place_aliases"""

SEMI_JOIN_ALIASES_SQL = f"""
SELECT alternate_name_id, geonameid, iso_language, alternate_name, is_historic FROM place_aliases
WHERE geonameid IN (SELECT geonameid FROM ({CLEAN_GAZETTEER_SQL}))"""

NAME_LOOKUP_SQL = f"""
SELECT name, geonameid, lat, lon, population FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY population DESC, geonameid) AS rk
  FROM ({CLEAN_GAZETTEER_SQL}))
WHERE rk = 1"""

ALIAS_LOOKUP_SQL = f"""
SELECT alternate_name, geonameid, lat, lon, population FROM (
  SELECT a.alternate_name, g.geonameid, g.lat, g.lon, g.population,
         row_number() OVER (PARTITION BY a.alternate_name ORDER BY g.population DESC, g.geonameid) AS rk
  FROM place_aliases a JOIN ({CLEAN_GAZETTEER_SQL}) g ON a.geonameid = g.geonameid)
WHERE rk = 1"""

LOOKUP_PRIORITY_UNION_SQL = f"""
WITH n AS ({NAME_LOOKUP_SQL}), a AS ({ALIAS_LOOKUP_SQL})
SELECT name AS key, geonameid, lat, lon, population, 'name' AS source FROM n
UNION ALL
SELECT alternate_name, geonameid, lat, lon, population, 'alias' FROM a
WHERE alternate_name NOT IN (SELECT name FROM n)"""
