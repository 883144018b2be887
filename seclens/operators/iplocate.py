"""IPv4 location: a range join of addresses against location blocks.

Spark plans a bare ``BETWEEN`` join as a nested loop. Here the blocks are cut at
/16 boundaries so each piece lies in one bucket (the top 16 bits of an address);
the join is then an equi-join on the bucket with a residual range check, which
plans as a (broadcast) hash join.

Blocks may overlap. The location rule prefers the containing block with the fewest
addresses, then the smallest ``block_id``. Rather than choosing per event (which
would need a shuffle of all events), the block table is first turned into disjoint
segments, each carrying its winning block: pieces that overlap nothing are their
own segment, and only the rare overlapping pieces are split at every boundary and
resolved. Each address then matches at most one segment, so the event side is a
map-only join that never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclens.functions.network import cidr_bounds, ipv4_to_long, ipv4_to_long_sql
from seclens.operators.common import keep_best
from seclens.runtime import fits_broadcast, join_lookup

MAX_IPV4 = 4294967295
BUCKET_BITS = 16
LOCATION_COLUMNS = ["lat", "lon", "country", "city"]


def _pieces(blocks: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Blocks clipped to the address space and cut into one piece per bucket."""
    start = F.greatest(F.col("ip_start"), F.lit(0))
    end = F.least(F.col("ip_end"), F.lit(MAX_IPV4))
    usable = blocks.select("block_id", start.alias("_s"), end.alias("_e"),
                           (F.col("ip_end") - F.col("ip_start") + 1).alias("size"),
                           *LOCATION_COLUMNS).where(F.col("_s") <= F.col("_e"))
    bucket = F.explode(F.sequence(F.shiftright("_s", bits), F.shiftright("_e", bits)))
    cut = usable.select("*", bucket.alias("bucket"))
    low = F.shiftleft(F.col("bucket"), bits)
    return cut.select("block_id", "bucket", "size", *LOCATION_COLUMNS,
                      F.greatest("_s", low).alias("s"),
                      F.least("_e", low + (1 << bits) - 1).alias("e"))


def _flag_overlaps(pieces: DataFrame) -> DataFrame:
    """Mark pieces that share an address with another piece of the same bucket.

    Sorted by start within the bucket, a piece overlaps an earlier one when it starts
    at or before the largest earlier end, and a later one when the next start is at
    or before its end.
    """
    ordered = Window.partitionBy("bucket").orderBy("s", "block_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn(
        "overlaps",
        F.coalesce(F.col("s") <= F.max("e").over(before), F.lit(False))
        | F.coalesce(F.lead("s").over(ordered) <= F.col("e"), F.lit(False)))


def _aligned_parts(pieces: DataFrame, bits: int) -> DataFrame:
    """The best block of each aligned power-of-two part that pieces are made of.

    A piece consists of at most two parts of each size. An address has one part of each size around it, so it
    finds its best block among ``bits + 1`` rows, however many pieces overlap there.
    """
    low = F.shiftleft("bucket", bits)
    sized = (pieces.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(bits))))
             .withColumns({"_from": F.col("s") - low, "_to": F.col("e") + 1 - low})
             .withColumns({"_from": F.expr("shiftright(_from + shiftleft(1L, level) - 1, level)"),
                           "_to": F.expr("shiftright(_to, level)")}).where(F.col("_from") < F.col("_to")))
    ends = F.array_compact(F.array(F.when(F.col("_from") % 2 == 1, F.col("_from")),
                                   F.when(F.col("_to") % 2 == 1, F.col("_to") - 1)))
    return keep_best(sized.select("bucket", "level", F.explode(ends).alias("part"), "size", "block_id", *LOCATION_COLUMNS),
                     ["bucket", "level", "part"], [-F.col("size"), -F.col("block_id")])


def location_segments(blocks: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Disjoint address segments (bucket, seg_start, seg_end) with the winning block's
    location columns."""
    flagged = _flag_overlaps(_pieces(blocks, bits))
    plain = flagged.where(~F.col("overlaps")).select(
        "bucket", F.col("s").alias("seg_start"), F.col("e").alias("seg_end"), *LOCATION_COLUMNS)

    tangled = flagged.where(F.col("overlaps"))
    points = (tangled.select("bucket", F.explode(F.array(F.col("s"), F.col("e") + 1)).alias("p"))
              .distinct())
    by_point = Window.partitionBy("bucket").orderBy("p")
    cuts = points.select("bucket", F.col("p").alias("seg_start"),
                         (F.lead("p").over(by_point) - 1).alias("seg_end")).where(F.col("seg_end").isNotNull())
    resolved = keep_best(
        cuts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(bits))))
        .withColumn("part", F.expr(f"shiftright(seg_start - shiftleft(bucket, {bits}), level)"))
        .join(_aligned_parts(tangled, bits), ["bucket", "level", "part"]),
        ["bucket", "seg_start"], [-F.col("size"), -F.col("block_id")])
    return plain.unionByName(resolved.select("bucket", "seg_start", "seg_end", *LOCATION_COLUMNS))


def locate(df: DataFrame, ip: str, segments: DataFrame, prefix: str = "",
           bits: int = BUCKET_BITS, small: bool | None = None) -> DataFrame:
    """Append ``<prefix>lat``, ``lon``, ``country`` and ``city`` for address column ``ip``.

    ``segments`` comes from :func:`location_segments`. The join is an equi-join on
    the address bucket with a residual range check: broadcast when the segment table
    is within the row bound, otherwise salted, since one busy address puts a large
    share of all events into one bucket. Unparseable, null or unlisted addresses give
    nulls; the row count never changes. ``small`` passes an earlier size check of
    ``segments``.
    """
    tag = f"_{prefix or 'ip'}"
    seg = segments.select(F.col("bucket").alias(f"{tag}_bucket"), F.col("seg_start").alias(f"{tag}_s"),
                          F.col("seg_end").alias(f"{tag}_e"),
                          *[F.col(c).alias(f"{prefix}{c}") for c in LOCATION_COLUMNS])
    value = ipv4_to_long(ip)
    keyed = df.withColumns({f"{tag}_v": value, f"{tag}_k": F.shiftright(value, bits)})

    def cond(events: DataFrame, lookup: DataFrame):
        return ((events[f"{tag}_k"] == lookup[f"{tag}_bucket"])
                & events[f"{tag}_v"].between(lookup[f"{tag}_s"], lookup[f"{tag}_e"]))

    return join_lookup(keyed, seg, cond, small=small).drop(f"{tag}_v", f"{tag}_k", f"{tag}_bucket", f"{tag}_s", f"{tag}_e")


ROLES = {"src_": "src_ip", "dst_": "dst_ip", "proxy_": "proxy_ip"}


def prepared_segments(blocks: DataFrame) -> DataFrame:
    """Location segments, persisted so every role's join reads them once."""
    return location_segments(blocks).persist()


def ip_geolocate(events: DataFrame, blocks: DataFrame, ip: str = "src_ip") -> DataFrame:
    """Locate one address column of every event row."""
    segments = prepared_segments(blocks)
    located = locate(events.select("event_id", ip), ip, segments, small=fits_broadcast(segments))
    return located.select("event_id", ip, *LOCATION_COLUMNS)


def locate_roles(events: DataFrame, blocks: DataFrame, roles: dict[str, str] | None = None) -> DataFrame:
    """Locate several address columns in one pass: one broadcast hash join per role
    against the same segment table, all pipelined in a single stage."""
    roles = roles or ROLES
    segments = prepared_segments(blocks)
    small = fits_broadcast(segments)
    out = events
    for prefix, col in roles.items():
        out = locate(out, col, segments, prefix, small=small)
    return out


def role_columns(roles: dict[str, str] | None = None) -> list[str]:
    return [f"{p}{c}" for p in (roles or ROLES) for c in LOCATION_COLUMNS]


def block_problems(blocks: DataFrame) -> DataFrame:
    """(block_id, reason) for every failed check: 'bad_range', 'network_mismatch', 'overlap'."""
    start, end = F.col("ip_start"), F.col("ip_end")
    bad_range = (start > end) | (start < 0) | (end > MAX_IPV4) | start.isNull() | end.isNull()
    first, last = cidr_bounds("network")
    strict_text = F.col("network").rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}/[0-9]{1,2}\z")
    mismatch = ~F.coalesce(strict_text & (first == start) & (last == end), F.lit(False))
    simple = blocks.select("block_id", F.array_compact(F.array(
        F.when(bad_range, F.lit("bad_range")), F.when(mismatch, F.lit("network_mismatch")))).alias("r"))
    checks = simple.select("block_id", F.explode("r").alias("reason"))
    overlaps = (_flag_overlaps(_pieces(blocks)).where(F.col("overlaps"))
                .select("block_id", F.lit("overlap").alias("reason")).distinct())
    return checks.unionByName(overlaps)


def clean_blocks(blocks: DataFrame, problems: DataFrame) -> DataFrame:
    """The block table without any flagged block."""
    return blocks.join(problems.select("block_id").distinct(), "block_id", "left_anti")


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it. Event rows are numbered so repeated rows stay apart.

def _best_block_sql(role: str, ip: str) -> str:
    return f"""{role} AS (
  SELECT rid, lat, lon, country, city FROM (
    SELECT e.rid, b.lat, b.lon, b.country, b.city,
           row_number() OVER (PARTITION BY e.rid ORDER BY b.ip_end - b.ip_start, b.block_id) AS rk
    FROM (SELECT rid, {ipv4_to_long_sql(ip)} AS v FROM ev) e
    JOIN ip_blocks b ON e.v BETWEEN b.ip_start AND b.ip_end)
  WHERE rk = 1)"""


def located_events_sql(roles: dict[str, str] | None = None) -> str:
    """CTE list ending in ``located``: every event row with its role location columns."""
    roles = roles or ROLES
    ctes = ["ev AS (SELECT row_number() OVER () AS rid, * FROM attack_events)"]
    ctes += [_best_block_sql(p.rstrip("_") + "_m", col) for p, col in roles.items()]
    cols = ", ".join(f"{p.rstrip('_')}_m.{c} AS {p}{c}" for p in roles for c in LOCATION_COLUMNS)
    joins = " ".join(f"LEFT JOIN {p.rstrip('_')}_m USING (rid)" for p in roles)
    ctes.append(f"located AS (SELECT ev.*, {cols} FROM ev {joins})")
    return "WITH " + ",\n".join(ctes)


IP_GEOLOCATE_SQL = located_events_sql({"src_": "src_ip"}) + """
SELECT event_id, src_ip, src_lat AS lat, src_lon AS lon, src_country AS country, src_city AS city FROM located"""

IP_GEOLOCATE_ROLES_SQL = located_events_sql() + f"""
SELECT event_id, {', '.join(role_columns())} FROM located"""

VALIDATE_IP_BLOCKS_SQL = f"""
WITH b AS (SELECT *, {ipv4_to_long_sql("split_part(network, '/', 1)")} AS addr,
                  CASE WHEN regexp_full_match(network, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}/[0-9]{{1,2}}')
                       THEN TRY_CAST(split_part(network, '/', 2) AS INTEGER) END AS pfx
           FROM ip_blocks),
c AS (SELECT *, addr - (addr % CAST(pow(2, 32 - pfx) AS BIGINT)) AS first_addr,
             addr - (addr % CAST(pow(2, 32 - pfx) AS BIGINT)) + CAST(pow(2, 32 - pfx) AS BIGINT) - 1 AS last_addr
      FROM b WHERE pfx BETWEEN 0 AND 32),
u AS (SELECT block_id, greatest(ip_start, 0) AS s, least(ip_end, 4294967295) AS e FROM ip_blocks
      WHERE greatest(ip_start, 0) <= least(ip_end, 4294967295))
SELECT block_id, 'bad_range' AS reason FROM ip_blocks
WHERE ip_start > ip_end OR ip_start < 0 OR ip_end > 4294967295 OR ip_start IS NULL OR ip_end IS NULL
UNION ALL
SELECT block_id, 'network_mismatch' FROM ip_blocks
WHERE block_id NOT IN (SELECT block_id FROM c WHERE first_addr = ip_start AND last_addr = ip_end)
UNION ALL
SELECT DISTINCT x.block_id, 'overlap' FROM u x JOIN u y ON x.block_id <> y.block_id AND x.s <= y.e AND y.s <= x.e"""
