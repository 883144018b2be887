"""Location of addresses that may be IPv4 or IPv6.

IPv6 blocks can't be cut into buckets of equal size as IPv4 blocks are: a wide one would fill millions of
them. Every block is instead written as the few aligned prefixes that make it up. An address looks up its own prefix at
each length that occurs, so the join is on equality and finds all blocks around the address, whatever their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from ipaddress import IPv6Address, summarize_address_range

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclens.functions.network import ipv4_to_long, ipv6_to_hex
from seclens.operators.iplocate import LOCATION_COLUMNS, locate, prepared_segments
from seclens.runtime import cut_lineage, fits_broadcast, join_lookup

ROLES = {"src_": "src_ip", "dst_": "dst_ip"}
MAPPED_IPV4 = "0" * 20 + "ffff"
HEX = "0123456789abcdef"
# What is left of a hex digit when only its first one, two or three bits count.
FIRST_BITS = {bits: "".join(HEX[d >> 4 - bits << 4 - bits] for d in range(16)) for bits in (1, 2, 3)}


def prefix_of(address: Column, length: int) -> Column:
    """The first ``length`` bits of an address of 32 hex digits, as hex digits with the other bits zero."""
    whole, bits = divmod(length, 4)
    prefix = F.substring(address, 1, whole)
    return F.concat(prefix, F.translate(F.substring(address, whole + 1, 1), HEX, FIRST_BITS[bits])) if bits else prefix


def block_prefixes(blocks: DataFrame) -> DataFrame:
    """(bits, prefix) of the aligned parts that make up each block, with its block_id, number of addresses and location.

    ``ip_start`` and ``ip_end`` are 32 hex digits, inclusive. Of the blocks that share a part, the one with the fewest addresses,
    then the smallest block_id, stays. Blocks whose start lies behind their end hold no address.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for block_id, start, end in frame.itertuples(index=False):
                first, last = int(start, 16), int(end, 16)
                for part in summarize_address_range(IPv6Address(first), IPv6Address(last)) if first <= last else ():
                    prefix = f"{int(part.network_address):032x}"[:-(-part.prefixlen // 4)]
                    parts.append((block_id, part.prefixlen, prefix, f"{last - first:032x}"))
            yield pd.DataFrame(parts, columns=["block_id", "bits", "prefix", "size"])

    parts = (blocks.select("block_id", "ip_start", "ip_end").dropna()
             .mapInPandas(split, "block_id bigint, bits int, prefix string, size string"))
    best = parts.groupBy("bits", "prefix").agg(F.min(F.struct("size", "block_id")).alias("best"))
    return best.select("bits", "prefix", "best.*").join(blocks.select("block_id", *LOCATION_COLUMNS), "block_id")


def locate_ipv6(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """The location of each different ``address`` (32 hex digits) that lies in a block: the one with the fewest addresses,
    then the smallest block_id."""
    prefixes = cut_lineage(block_prefixes(blocks))
    lengths = [r["bits"] for r in prefixes.select("bits").distinct().collect()]  # 129 at most
    if not lengths:
        return addresses.select("address", *[F.lit(None).cast(blocks.schema[c].dataType).alias(c) for c in LOCATION_COLUMNS]).limit(0)
    own = F.array(*[F.struct(F.lit(n).alias("_bits"), prefix_of(F.col("address"), n).alias("_prefix")) for n in lengths])
    found = join_lookup(addresses.select("address", F.inline(own)), prefixes,
                        lambda a, p: (a["_bits"] == p["bits"]) & (a["_prefix"] == p["prefix"]), "inner")
    return (found.groupBy("address").agg(F.min(F.struct("size", "block_id", *LOCATION_COLUMNS)).alias("best"))
            .select("address", *[F.col("best")[c].alias(c) for c in LOCATION_COLUMNS]))


def locate_dual_stack(events: DataFrame, ipv4_blocks: DataFrame, ipv6_blocks: DataFrame, roles: dict[str, str] | None = None) -> DataFrame:
    """Add family (4, 6 or null) and location of each address column, prefixed by its role, to every row.

    IPv4 addresses written as IPv6 (``::ffff:192.0.2.7``) are of family 6 and are located among the IPv4 blocks. Rows keep
    their number; addresses that are malformed or in no block have no location.
    """
    roles = roles or ROLES
    rows = events
    for prefix, ip in roles.items():
        rows = rows.withColumns({f"_{prefix}4": ipv4_to_long(ip), f"_{prefix}6": ipv6_to_hex(ip)})
        value = F.col(f"_{prefix}6")
        mapped = value.startswith(MAPPED_IPV4)
        dotted = F.concat_ws(".", *[F.conv(F.substring(value, i, 2), 16, 10) for i in (25, 27, 29, 31)])
        rows = rows.withColumns({
            f"{prefix}family": F.when(F.col(f"_{prefix}4").isNotNull(), 4).when(value.isNotNull(), 6),
            f"_{prefix}4": F.when(F.col(f"_{prefix}4").isNotNull(), F.col(ip)).when(mapped, dotted), f"_{prefix}6": F.when(~mapped, value)})
    addresses = rows.select(F.explode(F.array(*[f"_{prefix}6" for prefix in roles])).alias("address")).where("address IS NOT NULL").distinct()
    found = cut_lineage(locate_ipv6(addresses, ipv6_blocks))
    segments = prepared_segments(ipv4_blocks)
    small4, small6 = fits_broadcast(segments), fits_broadcast(found)
    for prefix in roles:
        own = found.select(F.col("address").alias("_address"), *[F.col(c).alias(f"_{c}") for c in LOCATION_COLUMNS])
        rows = locate(rows, f"_{prefix}4", segments, prefix, small=small4)
        rows = join_lookup(rows, own, lambda e, a, six=f"_{prefix}6": e[six] == a["_address"], small=small6)
        rows = rows.withColumns({f"{prefix}{c}": F.coalesce(f"{prefix}{c}", f"_{c}") for c in LOCATION_COLUMNS}).drop(
            "_address", *[f"_{c}" for c in LOCATION_COLUMNS])
    return rows.drop(*[f"_{prefix}{family}" for prefix in roles for family in (4, 6)])
