"""Daily attack counts and their correlograms.

The day-by-type matrix is small (days x attack types) whatever the event volume:
events are reduced by one partially aggregated count first, and the calendar,
autocovariances and Durbin-Levinson recursion all run on that reduced table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.functions.times import event_time, event_time_sql

MAX_LAGS = 100


def daily_counts(events: DataFrame, ts: str = "ts", by: str = "attack_type", fill: bool = True) -> DataFrame:
    """Events per day and series over the days strictly between the first and last
    observed day of the whole table, zero-filled over a full calendar when ``fill``."""
    day = F.to_date(event_time(ts))
    counts = (events.select(day.alias("event_date"), F.col(by).alias(by))
              .where(F.col("event_date").isNotNull())
              .groupBy("event_date", by).agg(F.count(F.lit(1)).alias("n")))
    everything = Window.partitionBy(F.lit(1))
    bounded = counts.withColumns({"_first": F.min("event_date").over(everything),
                                  "_last": F.max("event_date").over(everything)})
    series = bounded.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.first("_first").alias("_first"), F.first("_last").alias("_last"))
    inner = F.when(F.datediff("_last", "_first") >= 2,
                   F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1)))
    if not fill:
        kept = bounded.where(F.col(by).isNotNull() & (F.col("event_date") > F.col("_first"))
                             & (F.col("event_date") < F.col("_last")))
        return kept.select("event_date", by, F.col("n").cast("long"))
    calendar = series.select(by, F.explode(inner).alias("event_date"))
    return (calendar.join(counts.where(F.col(by).isNotNull()), ["event_date", by], "left")
            .select("event_date", by, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def _autocovariance_sums(daily: DataFrame, by: str, max_lags: int) -> DataFrame:
    """S(k) = sum_t (x[t] - m)(x[t+k] - m) per series for k = 0..min(max_lags, n - 1),
    with n and S(0) alongside."""
    per_series = Window.partitionBy(by)
    indexed = daily.select(
        by, (F.row_number().over(per_series.orderBy("event_date")) - 1).alias("t"),
        (F.col("n") - F.avg("n").over(per_series)).alias("y"),
        F.count(F.lit(1)).over(per_series).alias("size"))
    shifted = indexed.select(by, "t", "y", "size",
                             F.explode(F.sequence(F.lit(0), F.least(F.col("size") - 1 - F.col("t"),
                                                                    F.lit(max_lags)))).alias("lag"))
    later = indexed.select(by, F.col("t").alias("t2"), F.col("y").alias("y2"))
    pairs = shifted.join(later, (shifted[by] == later[by]) & (later["t2"] == shifted["t"] + shifted["lag"]))
    return (pairs.groupBy(shifted[by].alias(by), "lag")
            .agg(F.sum(F.col("y") * F.col("y2")).alias("s"), F.first("size").alias("size")))


def series_acf(daily: DataFrame, by: str = "attack_type", max_lags: int = MAX_LAGS) -> DataFrame:
    """Autocorrelation S(k) / S(0) for lags 0..min(max_lags, n - 1); null for a
    constant series."""
    sums = _autocovariance_sums(daily, by, max_lags)
    s0 = F.max(F.when(F.col("lag") == 0, F.col("s"))).over(Window.partitionBy(by))
    return sums.select(by, F.col("lag").cast("int"),
                       F.when(s0 != 0, F.col("s") / s0).cast("double").alias("acf"))


def _durbin_levinson(g: Column, order: Column) -> Column:
    """Partial autocorrelations 1..order from autocovariances ``g`` (g[0] first)."""
    def step(state: Column, k: Column) -> Column:
        phi, v = state["phi"], state["v"]
        acc = F.aggregate(F.transform(phi, lambda p, i: p * F.try_element_at(g, k - i)), F.lit(0.0),
                          lambda a, b: a + b)
        r = F.try_divide(F.try_element_at(g, k + 1) - acc, v)
        updated = F.transform(phi, lambda p, i: p - r * F.try_element_at(phi, k - 1 - i))
        return F.struct(F.concat(updated, F.array(r)).alias("phi"), (v * (1 - r * r)).alias("v"),
                        F.concat(state["out"], F.array(r)).alias("out"))

    init = F.struct(F.array().cast("array<double>").alias("phi"), F.element_at(g, 1).alias("v"),
                    F.array().cast("array<double>").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(order, F.lit(1))), init, step,
                       lambda s: F.slice(s["out"], 1, F.greatest(order, F.lit(0))))


def series_pacf(daily: DataFrame, by: str = "attack_type", max_lags: int = MAX_LAGS) -> DataFrame:
    """Partial autocorrelation from adjusted autocovariances g(k) = S(k) / (n - k), by
    the Durbin-Levinson recursion, for lags k < n / 2 and k <= max_lags; lag 0 is 1.

    Each series carries at most ``max_lags + 1`` autocovariances, so the recursion is
    one bounded array expression per series.
    """
    sums = _autocovariance_sums(daily, by, max_lags)
    g = sums.select(by, "lag", "size", (F.col("s") / (F.col("size") - F.col("lag"))).alias("g"))
    per_series = g.groupBy(by).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("lag", "g"))), lambda e: e["g"]).alias("g"),
        F.first("size").alias("size"))
    order = F.least(F.floor((F.col("size") - 1) / 2).cast("int"), F.lit(max_lags))
    constant = F.element_at(F.col("g"), 1) == 0
    values = F.concat(F.array(F.lit(1.0)), _durbin_levinson(F.col("g"), order))
    out = per_series.select(by, F.posexplode(values).alias("lag", "pacf"), constant.alias("_constant"))
    return out.select(by, F.col("lag").cast("int"),
                      F.when(~F.col("_constant"), F.col("pacf")).cast("double").alias("pacf"))


# Reference SQL (DuckDB, tables as views by name) stating the same results; the tests
# compare each query with it.

_DAILY_CTE_SQL = f"""
WITH t AS (SELECT CAST({event_time_sql()} AS DATE) AS d, attack_type FROM attack_events),
b AS (SELECT min(d) AS first_day, max(d) AS last_day FROM t WHERE d IS NOT NULL),
s AS (SELECT DISTINCT attack_type FROM t WHERE d IS NOT NULL AND attack_type IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(first_day + 1, last_day - 1, INTERVAL 1 DAY)) AS DATE) AS d
         FROM b WHERE last_day - first_day >= 2),
c AS (SELECT d, attack_type, count(*) AS n FROM t WHERE d IS NOT NULL AND attack_type IS NOT NULL GROUP BY 1, 2),
daily AS (SELECT days.d AS event_date, s.attack_type, coalesce(c.n, 0) AS n
          FROM days JOIN s ON true LEFT JOIN c ON c.d = days.d AND c.attack_type = s.attack_type)"""

DAILY_COUNTS_SQL = _DAILY_CTE_SQL + "\nSELECT event_date, attack_type, n FROM daily"

SERIES_ACF_SQL = _DAILY_CTE_SQL + """,
x AS (SELECT attack_type, row_number() OVER (PARTITION BY attack_type ORDER BY event_date) - 1 AS t,
             n - avg(n) OVER (PARTITION BY attack_type) AS y,
             count(*) OVER (PARTITION BY attack_type) AS size FROM daily),
lags AS (SELECT a.attack_type, b.t - a.t AS lag, sum(a.y * b.y) AS s
         FROM x a JOIN x b ON a.attack_type = b.attack_type AND b.t >= a.t AND b.t - a.t <= 100
         GROUP BY 1, 2)
SELECT attack_type, CAST(lag AS INTEGER) AS lag,
       CASE WHEN max(CASE WHEN lag = 0 THEN s END) OVER (PARTITION BY attack_type) <> 0
            THEN s / max(CASE WHEN lag = 0 THEN s END) OVER (PARTITION BY attack_type) END AS acf
FROM lags"""
