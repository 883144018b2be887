"""Typed gazetteer loading: places, first-level regions and alternate names.

Region codes stay text so that leading zeros survive ('02' never becomes 2). Only
the empty string is treated as missing in gazetteer text; tokens such as 'NA' are
real names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE_FIELDS = [("geonameid", T.LongType()), ("name", T.StringType()), ("lat", T.DoubleType()),
                ("lon", T.DoubleType()), ("admin1_code", T.StringType()), ("population", T.LongType())]
REGION_FIELDS = [("code", T.StringType()), ("state", T.StringType()), ("state_ascii", T.StringType()),
                 ("geonameid", T.LongType())]
ALIAS_FIELDS = [("geonameid", T.LongType()), ("alternate_name", T.StringType()),
                ("is_historic", T.StringType())]

# Zero-based field positions in the headerless gazetteer dump files.
PLACE_POSITIONS = {0: "geonameid", 1: "name", 4: "lat", 5: "lon", 10: "admin1_code", 14: "population"}
REGION_POSITIONS = {0: "code", 1: "state", 2: "state_ascii", 3: "geonameid"}
ALIAS_POSITIONS = {1: "geonameid", 3: "alternate_name", 7: "is_historic"}


def _typed(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    cols = []
    for name, dtype in fields:
        c = F.col(name)
        if isinstance(dtype, T.StringType):
            c = c.cast("string")
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        else:
            c = c.try_cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def typed_places(df: DataFrame) -> DataFrame:
    return _typed(df, PLACE_FIELDS)


def typed_regions(df: DataFrame) -> DataFrame:
    return _typed(df, REGION_FIELDS)


def typed_aliases(df: DataFrame) -> DataFrame:
    return _typed(df, ALIAS_FIELDS)


def read_tsv(spark: SparkSession, path: str, positions: dict[int, str]) -> DataFrame:
    """Headerless tab-separated dump, columns picked by zero-based position, as text.

    Quotes carry no meaning in these dumps, so quoting is switched off.
    """
    raw = spark.read.option("sep", "\t").option("quote", "").option("header", False).csv(path)
    return raw.select(*[F.col(f"_c{i}").alias(name) for i, name in positions.items()])


def ingest_gazetteer(places: DataFrame, regions: DataFrame, aliases: DataFrame,
                     out: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed (places, regions, aliases); written under ``out`` when given and then
    returned from the stored copies."""
    frames = (typed_places(places), typed_regions(regions), typed_aliases(aliases))
    if out is None:
        return frames
    spark = places.sparkSession
    names = ("places", "regions", "place_aliases")
    for name, frame in zip(names, frames):
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
    return tuple(spark.read.parquet(f"{out}/{name}") for name in names)


# Reference SQL (DuckDB, tables as views by name) stating the same result; the tests
# compare the query with it.

INGEST_PLACES_SQL = """
SELECT geonameid, nullif(name, '') AS name, lat, lon, nullif(admin1_code, '') AS admin1_code, population
FROM places"""
