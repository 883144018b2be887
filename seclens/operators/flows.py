"""Flow diagrams, contingency tables and map layers over located, encoded events.

Everything aggregates before it expands: paths and dimension combinations are
counted first (partial aggregation on each partition), and links are derived from
those counts, so no step ever emits one row per event and link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.functions.encoders import ephemeral_port, indicator, ordinal, SEVERITY_CODES
from seclens.operators.common import ranked_within
from seclens.operators.iplocate import located_events_sql
from seclens.runtime import cut_lineage

COUNTRY_COLUMNS = ["src_country", "dst_country", "proxy_country"]

# Flow diagram stages: label prefix and the country column each stands for.
FLOW_STAGES = [("SIP", "src_country"), ("PIP", "proxy_country"), ("DIP", "dst_country")]


def top_values(df: DataFrame, cols: list[str], n: int = 10, events: Column | None = None) -> dict[str, list[str]]:
    """The ``n`` most frequent non-null values of each column (ties: smaller value).

    Each row counts for ``events`` events, one if not given.

    One aggregation over the stacked columns; only the at most ``n * len(cols)``
    winning values reach the driver, a bound fixed by ``n``.
    """
    stacked = df.select((F.lit(1) if events is None else events).alias("events"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.sum("events").alias("n"))
    keep = ranked_within(counts, "column_name", n, [F.col("n").desc(), F.col("value").asc()])
    top: dict[str, list[str]] = {c: [] for c in cols}
    for row in keep.select("column_name", "value").collect():
        top[row["column_name"]].append(row["value"])
    return top


def top_n_other(df: DataFrame, cols: list[str] | None = None, n: int = 10,
                other: str = "other", events: Column | None = None) -> DataFrame:
    """Keep the ``n`` most frequent values of each column, fold the rest into ``other``.

    Each column is ranked on its own over all rows before any row is dropped; nulls
    stay null. The kept values become literal ``isin`` lists, so the fold is a plain
    projection inside the scan's code-generated stage, with no join.
    """
    cols = cols or COUNTRY_COLUMNS
    top = top_values(df, cols, n, events)
    folded = {c: F.when(F.col(c).isNull(), F.lit(None).cast("string"))
              .when(F.col(c).isin(top[c]), F.col(c)).otherwise(F.lit(other)) for c in cols}
    return df.withColumns(folded)


def folded_paths(located: DataFrame, n: int = 10) -> DataFrame:
    """Events per path of folded countries: the ``n`` most frequent of each role, the rest as ``other``.

    Events are located and counted once; ranking and folding work on the counted country combinations.
    """
    counts = cut_lineage(located.groupBy(*COUNTRY_COLUMNS).agg(F.count(F.lit(1)).alias("events")))
    folded = top_n_other(counts, n=n, events=F.col("events")).dropna(subset=COUNTRY_COLUMNS)
    return folded.groupBy("src_country", "proxy_country", "dst_country").agg(F.sum("events").alias("n"))


def _stage_values(paths: DataFrame) -> DataFrame:
    stages = F.array(*[F.struct(F.lit(i).alias("stage_pos"), F.lit(stage).alias("stage"), F.col(col).alias("value"))
                       for i, (stage, col) in enumerate(FLOW_STAGES)])
    return paths.select(F.inline(stages)).distinct()


def flow_nodes(paths: DataFrame) -> DataFrame:
    """Node labels ``<stage> <value>`` with dense ids ordered by stage, then value.

    The node set is bounded by the folded country values (at most n + 1 per stage),
    so numbering it with one global window is cheap.
    """
    order = Window.orderBy("stage_pos", "value")
    return (_stage_values(paths)
            .select((F.row_number().over(order) - 1).cast("int").alias("node_id"), "stage", "value",
                    F.concat_ws(" ", "stage", "value").alias("label")))


def flow_edges(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weighted links between adjacent stages, summed over paths, with node ids."""
    hops = []
    for (s_stage, s_col), (t_stage, t_col) in zip(FLOW_STAGES, FLOW_STAGES[1:]):
        hops.append(F.struct(F.concat_ws(" ", F.lit(s_stage), F.col(s_col)).alias("source"),
                             F.concat_ws(" ", F.lit(t_stage), F.col(t_col)).alias("target")))
    links = (paths.select(F.inline(F.array(*hops)), "n")
             .groupBy("source", "target").agg(F.sum("n").cast("long").alias("value"))
             .where(F.col("value") > 0))
    ids = F.broadcast(nodes.select("label", "node_id"))
    src = ids.select(F.col("label").alias("source"), F.col("node_id").alias("source_id"))
    dst = ids.select(F.col("label").alias("target"), F.col("node_id").alias("target_id"))
    return links.join(src, "source").join(dst, "target").select(
        "source", "target", "source_id", "target_id", "value")


# The sixteen chained event dimensions in order; the chain ends at attack_type.
DIMENSIONS = [
    "src_country", "dst_country", "src_port_ephemeral", "dst_port_ephemeral", "protocol",
    "packet_type_control", "traffic_type", "malware_indicators", "alert_trigger",
    "attack_signature_pata", "action_taken", "severity_code", "network_segment",
    "firewall_logs", "ids_alerts", "log_source_firewall",
]
TARGET = "attack_type"


def dimension_columns() -> dict[str, Column]:
    """The encoded (non-country) dimensions computed from raw event columns."""
    return {
        "src_port_ephemeral": ephemeral_port("src_port"),
        "dst_port_ephemeral": ephemeral_port("dst_port"),
        "packet_type_control": indicator("packet_type", "Control"),
        "malware_indicators": indicator("malware_indicators", "IoC Detected"),
        "alert_trigger": indicator("alert", "Alert Triggered"),
        "attack_signature_pata": indicator("attack_signature", "Known Pattern A"),
        "severity_code": ordinal("severity", SEVERITY_CODES),
        "firewall_logs": indicator("firewall_logs", "Log Data"),
        "ids_alerts": indicator("ids_alerts", "Alert Data"),
        "log_source_firewall": indicator("log_source", "Firewall"),
    }


def dimension_frame(folded: DataFrame) -> DataFrame:
    """The sixteen dimensions and the target for every event row."""
    return folded.withColumns(dimension_columns()).select(*DIMENSIONS, TARGET)


def crosstab_multi(dims: DataFrame, dimensions: list[str] | None = None, target: str = TARGET) -> DataFrame:
    """Events per observed combination of the dimensions and the target; rows with any
    null among them are dropped."""
    keys = (dimensions or DIMENSIONS) + [target]
    return dims.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def flow_edges_to_target(dims: DataFrame, dimensions: list[str] | None = None,
                         target: str = TARGET) -> DataFrame:
    """Links between consecutive dimension nodes, ending at the target.

    A node is ``<dimension> <value>``, the target's name for the last. Combinations
    are counted first, then each combination emits one link per hop with its count.
    """
    dimensions = dimensions or DIMENSIONS
    if not dimensions:
        raise ValueError("at least one dimension is needed")
    combos = crosstab_multi(dims, dimensions, target)
    labels = [F.concat_ws(" ", F.lit(d), F.col(d).cast("string")) for d in dimensions + [target]]
    hops = F.array(*[F.struct(a.alias("source"), b.alias("target")) for a, b in zip(labels, labels[1:])])
    return (combos.select(F.inline(hops), "n")
            .groupBy("source", "target").agg(F.sum("n").cast("long").alias("value"))
            .where(F.col("value") > 0))


def percent_grids(df: DataFrame, pairs: list[tuple[str, str]], events: Column | None = None) -> DataFrame:
    """Contingency tables of pairs of columns as percentages of each table's total, stacked in long form.

    Rows with a null in either column of a pair are dropped from its table. Every observed row value is paired
    with every observed column value (absent pairs give 0). The rows are read once and counted by all columns
    together; the tables are made from these counts. Each row counts for ``events`` events, one if not given.
    """
    names = list(dict.fromkeys(c for pair in pairs for c in pair))
    combined = df.groupBy(*[F.col(c).cast("string").alias(c) for c in names]).agg(
        F.sum(F.lit(1) if events is None else events).alias("n"))
    cells = F.array(*[F.struct(F.lit(r).alias("row_dim"), F.lit(c).alias("col_dim"), F.col(r).alias("row_value"),
                               F.col(c).alias("col_value")) for r, c in pairs])
    dims = ["row_dim", "col_dim"]
    counts = cut_lineage(combined.select(F.inline(cells), "n").dropna(subset=["row_value", "col_value"])
                         .groupBy(*dims, "row_value", "col_value").agg(F.sum("n").alias("c")))
    tables = counts.groupBy(*dims).agg(F.sum("c").alias("total"), F.collect_set("col_value").alias("cols"))
    rows = counts.groupBy(*dims, "row_value").agg(
        F.map_from_entries(F.collect_list(F.struct("col_value", "c"))).alias("seen"))
    grid = rows.join(tables, dims).select(*dims, "row_value", "seen", "total", F.explode("cols").alias("col_value"))
    share = F.coalesce(F.try_element_at("seen", F.col("col_value")), F.lit(0)) * 100.0 / F.col("total")
    return grid.select(*dims, "row_value", "col_value", share.alias("pct"))


# (row dimension, column dimension) pairs cross-tabulated against each other.
CROSSTAB_PAIRS = [
    ("src_port_ephemeral", "attack_type"),
    ("dst_port_ephemeral", "attack_type"),
    ("protocol", "attack_type"),
    ("log_source_firewall", "firewall_logs"),
]


def crosstab_percent(events: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Percent contingency tables for several pairs, stacked in long form."""
    pairs = pairs or CROSSTAB_PAIRS
    encoded = events.withColumns({k: v for k, v in dimension_columns().items()
                                  if k in {c for p in pairs for c in p}})
    return percent_grids(encoded, pairs)


def source_country_attack_share(located: DataFrame, n: int = 10) -> DataFrame:
    """Percent of events per source country, all but the ``n`` most frequent folded, and attack type."""
    counts = cut_lineage(located.groupBy("src_country", "attack_type").agg(F.count(F.lit(1)).alias("events")))
    folded = top_n_other(counts, ["src_country"], n, events=F.col("events"))
    grid = percent_grids(folded, [("src_country", "attack_type")], F.col("events"))
    return grid.select(F.col("row_value").alias("src_country"), F.col("col_value").alias("attack_type"), "pct")


def geo_point_layers(located: DataFrame, by: str = "attack_type",
                     roles: tuple[str, ...] = ("src", "dst")) -> DataFrame:
    """Events per located point, role and attack type: the data behind per-attack maps."""
    points = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_lat").alias("lat"),
                                F.col(f"{r}_lon").alias("lon")) for r in roles])
    stacked = located.select(F.col(by).alias(by), F.inline(points)).dropna(subset=[by, "lat", "lon"])
    return stacked.groupBy("role", by, "lat", "lon").agg(F.count(F.lit(1)).alias("n")).select(
        "role", by, "lat", "lon", "n")


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it.

def _fold_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} IN (SELECT value FROM top WHERE column_name = '{col}') "
            f"THEN {col} ELSE 'other' END AS {col}")


FOLDED_CTE_SQL = located_events_sql() + ",\n" + """
cnt AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM located WHERE {c} IS NOT NULL GROUP BY 2"
    for c in COUNTRY_COLUMNS) + """),
top AS (SELECT column_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM cnt) WHERE rk <= 10),
folded AS (SELECT * REPLACE (""" + ", ".join(_fold_sql(c) for c in COUNTRY_COLUMNS) + """) FROM located)"""

TOP_N_OTHER_SQL = FOLDED_CTE_SQL + "\nSELECT event_id, src_country, proxy_country, dst_country FROM folded"

_PATHS_SQL = """SELECT src_country, proxy_country, dst_country, count(*) AS n FROM folded
WHERE src_country IS NOT NULL AND proxy_country IS NOT NULL AND dst_country IS NOT NULL GROUP BY 1, 2, 3"""

FLOW_PATHS_SQL = FOLDED_CTE_SQL + "\n" + _PATHS_SQL

_NODES_CTE_SQL = f""",
paths AS ({_PATHS_SQL}),
stage_values AS (
  SELECT DISTINCT 0 AS pos, 'SIP' AS stage, src_country AS value FROM paths
  UNION SELECT DISTINCT 1, 'PIP', proxy_country FROM paths
  UNION SELECT DISTINCT 2, 'DIP', dst_country FROM paths),
nodes AS (SELECT CAST(row_number() OVER (ORDER BY pos, value) - 1 AS INTEGER) AS node_id, stage, value,
                 stage || ' ' || value AS label FROM stage_values)"""

FLOW_NODES_SQL = FOLDED_CTE_SQL + _NODES_CTE_SQL + "\nSELECT node_id, stage, value, label FROM nodes"

FLOW_EDGES_SQL = FOLDED_CTE_SQL + _NODES_CTE_SQL + """,
links AS (
  SELECT 'SIP ' || src_country AS source, 'PIP ' || proxy_country AS target, n FROM paths
  UNION ALL SELECT 'PIP ' || proxy_country, 'DIP ' || dst_country, n FROM paths)
SELECT l.source, l.target, s.node_id AS source_id, t.node_id AS target_id, sum(l.n) AS value
FROM links l JOIN nodes s ON s.label = l.source JOIN nodes t ON t.label = l.target
GROUP BY 1, 2, 3, 4 HAVING sum(l.n) > 0"""

_DIMENSION_SQL = {
    "src_country": "src_country",
    "dst_country": "dst_country",
    "src_port_ephemeral": "CASE WHEN src_port > 49151 THEN 1 ELSE 0 END",
    "dst_port_ephemeral": "CASE WHEN dst_port > 49151 THEN 1 ELSE 0 END",
    "protocol": "protocol",
    "packet_type_control": "CASE WHEN packet_type = 'Control' THEN 1 ELSE 0 END",
    "traffic_type": "traffic_type",
    "malware_indicators": "CASE WHEN malware_indicators = 'IoC Detected' THEN 1 ELSE 0 END",
    "alert_trigger": "CASE WHEN alert = 'Alert Triggered' THEN 1 ELSE 0 END",
    "attack_signature_pata": "CASE WHEN attack_signature = 'Known Pattern A' THEN 1 ELSE 0 END",
    "action_taken": "action_taken",
    "severity_code": "CASE severity WHEN 'Low' THEN -1 WHEN 'Medium' THEN 0 WHEN 'High' THEN 1 END",
    "network_segment": "network_segment",
    "firewall_logs": "CASE WHEN firewall_logs = 'Log Data' THEN 1 ELSE 0 END",
    "ids_alerts": "CASE WHEN ids_alerts = 'Alert Data' THEN 1 ELSE 0 END",
    "log_source_firewall": "CASE WHEN log_source = 'Firewall' THEN 1 ELSE 0 END",
}

_DIMS_CTE_SQL = ",\ndims AS (SELECT " + ", ".join(f"{expr} AS {name}" for name, expr in _DIMENSION_SQL.items()) + \
    ", attack_type FROM folded),\ncombos AS (SELECT *, count(*) AS n FROM dims WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in DIMENSIONS + [TARGET]) + " GROUP BY ALL)"

CROSSTAB_MULTI_SQL = FOLDED_CTE_SQL + _DIMS_CTE_SQL + "\nSELECT * FROM combos"

FLOW_EDGES_TO_TARGET_SQL = FOLDED_CTE_SQL + _DIMS_CTE_SQL + "\nSELECT source, target, sum(n) AS value FROM (\n" + \
    "\n  UNION ALL ".join(
        f"SELECT '{a} ' || CAST({a} AS VARCHAR) AS source, '{b} ' || CAST({b} AS VARCHAR) AS target, n FROM combos"
        for a, b in zip(DIMENSIONS + [TARGET], (DIMENSIONS + [TARGET])[1:])) + \
    "\n) GROUP BY source, target HAVING sum(n) > 0"


def _grid_sql(rows_sql: str) -> str:
    """Percent grid over (row_value, col_value) pairs given by ``rows_sql``."""
    return f"""
  SELECT r.row_value, c.col_value,
         100.0 * coalesce(k.cnt, 0) / (SELECT count(*) FROM ({rows_sql})) AS pct
  FROM (SELECT DISTINCT row_value FROM ({rows_sql})) r
  JOIN (SELECT DISTINCT col_value FROM ({rows_sql})) c ON true
  LEFT JOIN (SELECT row_value, col_value, count(*) AS cnt FROM ({rows_sql}) GROUP BY 1, 2) k
    ON k.row_value = r.row_value AND k.col_value = c.col_value"""


CROSSTAB_PERCENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS row_dim, '{c}' AS col_dim, * FROM (" + _grid_sql(
        f"SELECT CAST({_DIMENSION_SQL.get(r, r)} AS VARCHAR) AS row_value, "
        f"CAST({_DIMENSION_SQL.get(c, c)} AS VARCHAR) AS col_value FROM attack_events "
        f"WHERE ({_DIMENSION_SQL.get(r, r)}) IS NOT NULL AND ({_DIMENSION_SQL.get(c, c)}) IS NOT NULL") + ")"
    for r, c in CROSSTAB_PAIRS)

SOURCE_COUNTRY_ATTACK_SHARE_SQL = FOLDED_CTE_SQL + ",\ng AS (" + _grid_sql(
    "SELECT src_country AS row_value, attack_type AS col_value FROM folded "
    "WHERE src_country IS NOT NULL AND attack_type IS NOT NULL") + """)
SELECT row_value AS src_country, col_value AS attack_type, pct FROM g"""

GEO_POINT_LAYERS_SQL = located_events_sql({"src_": "src_ip", "dst_": "dst_ip"}) + """
SELECT role, attack_type, lat, lon, count(*) AS n FROM (
  SELECT 'src' AS role, attack_type, src_lat AS lat, src_lon AS lon FROM located
  UNION ALL SELECT 'dst', attack_type, dst_lat, dst_lon FROM located)
WHERE attack_type IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3, 4"""
