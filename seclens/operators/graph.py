"""Groups of addresses that events connect, directly or through other addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.functions.network import ipv4_to_long
from seclens.runtime import cut_lineage

ADDRESS_COLUMNS = ["src_ip", "proxy_ip", "dst_ip"]


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``top``: the smallest of the node and all its others.

    The smallest comes from partial minima. In the join, adaptive execution splits the links of a hub over tasks.
    """
    tops = links.groupBy("node").agg(F.least("node", F.min("other")).alias("top"))
    return links.join(tops, "node")


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the undirected ``links`` (node, other) can reach: node, group.

    In every round all nodes hang their larger neighbours, then their smaller ones, on the smallest neighbour. Paths
    shorten by about half each time, until each group is a star around its smallest node. Every round's
    links are stored. Nodes of any type that sorts will do; nodes without a link to another one are missing.
    """
    down = F.struct(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    stars = cut_lineage(links.where("node <> other").select(down.alias("l")).select("l.*").distinct())
    state, before = None, ()
    while state != before:
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _hang_on_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("top").alias("other")).distinct()
        smaller = _hang_on_smallest(larger).select(F.explode(F.array("node", "other")).alias("node"), F.col("top").alias("other"))
        stars = cut_lineage(smaller.where("node <> other").distinct())
        state = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
    tops = stars.select("other").distinct()
    return stars.select("node", F.col("other").alias("group")).unionByName(tops.select(F.col("other").alias("node"), F.col("other").alias("group")))


def address_groups(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Group and group size of every IPv4 address in the events; all addresses of a row are linked.

    Addresses compare as text, whatever their role; other texts and nulls link nothing. A group is named after its smallest
    address. An address without links is a group of its own.
    """
    columns = columns or ADDRESS_COLUMNS
    valid = F.array_compact(F.array(*[F.when(ipv4_to_long(c).isNotNull(), F.col(c)) for c in columns]))
    rows = cut_lineage(events.select(F.array_sort(F.array_distinct(valid)).alias("all")).where(F.size("all") > 0).distinct())
    groups = connected_groups(rows.select(F.col("all")[0].alias("node"), F.explode("all").alias("other")))
    addresses = rows.select(F.explode("all").alias("address")).distinct()
    grouped = (addresses.join(groups.withColumnRenamed("node", "address"), "address", "left")
               .select("address", F.coalesce("group", "address").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("address", "group_id", "group_size")
