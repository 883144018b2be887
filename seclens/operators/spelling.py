"""Places for misspelled city names.

A name within a few edits of a city shares a piece with it: if the name is cut into one piece more than there are edits, one piece is
untouched and stands in the city at almost the same position. So names are joined by their pieces, and only these
candidates are compared letter by letter. Long texts are no problem: the number of pieces looked up grows with their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclens.runtime import cut_lineage, join_lookup

# Edits allowed for cities from this many characters on.
ALLOWED = {1: 0, 4: 1, 8: 2}


def _folded(text: str) -> Column:
    """Text with A-Z in lower case and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _allowed(length: Column) -> Column:
    edits = F.lit(None).cast("int")
    for least, n in ALLOWED.items():
        edits = F.when(length >= least, n).otherwise(edits)
    return edits


def _piece_of_name(edits: Column, piece: Column, length: Column) -> tuple[Column, Column]:
    """Where a piece of a name begins (from 0) and how long it is; pieces differ by one character at most."""
    begin = F.floor(piece * length / (edits + 1)).cast("int")
    return begin, F.floor((piece + 1) * length / (edits + 1)).cast("int") - begin


def closest_names(cities: DataFrame, names: DataFrame) -> DataFrame:
    """The name spelled most like each different ``city``: matched_name, distance, lat and lon.

    ``names`` has key, geonameid, lat, lon and population. The distance is the number of single characters to insert, delete or
    replace, whatever the case of A-Z. The smallest distance wins, then the largest population, then the smallest geonameid. Cities
    without a name within the allowed distance are missing.
    """
    text, length = F.col("_text"), F.char_length("_text")
    keyed = names.withColumn("_text", _folded("key")).withColumn("edits", F.explode(F.array(*map(F.lit, ALLOWED.values()))))
    keyed = keyed.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    begin, size = _piece_of_name(F.col("edits"), F.col("piece"), length)
    by_piece = keyed.select("edits", length.alias("length"), "piece", F.substr(text, begin + 1, size).alias("part"),
                            text.alias("_name"), F.struct("key", "geonameid", "lat", "lon", "population").alias("place"))

    asked = (cities.select("city").where("city IS NOT NULL").distinct().withColumn("_text", _folded("city"))
             .withColumn("edits", _allowed(length)).where("edits IS NOT NULL"))
    edits = F.col("edits")
    asked = (asked.withColumn("length", F.explode(F.sequence(F.greatest(length - edits, F.lit(1)), length + edits)))
             .withColumn("piece", F.explode(F.sequence(F.lit(0), edits))))
    begin, size = _piece_of_name(edits, F.col("piece"), F.col("length"))
    looked_up = (asked.withColumn("_at", F.explode(F.sequence(begin - edits, begin + edits))).where(F.col("_at").between(0, length - size))
                 .select("city", "edits", "length", "piece", F.substr(text, F.col("_at") + 1, size).alias("part"), "_text").distinct())
    distance = F.levenshtein("_text", "_name", 2)
    close = (looked_up.join(by_piece, ["edits", "length", "piece", "part"]).withColumn("distance", distance)
             .where(F.col("distance").between(0, F.col("edits"))))
    best = F.min(F.struct("distance", (-F.col("place.population")).alias("_fewer"), "place.geonameid", "place")).alias("best")
    return close.groupBy("city").agg(best).select("city", F.col("best.place.key").alias("matched_name"), "best.distance", "best.place.lat", "best.place.lon")


def geocode_misspelled(unresolved: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the closest name and its coordinates to every event whose city is in no lookup."""
    found = cut_lineage(closest_names(unresolved, lookup.where("source = 'name'"))).withColumnRenamed("city", "_city")
    return join_lookup(unresolved, found, lambda e, n: e["city"] == n["_city"]).drop("_city")
