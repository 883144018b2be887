"""Burst periods of daily counts.

Each date of a series is calm or part of a burst, when counts run at twice the usual level. Counts are weighed as Poisson counts at
their level, and every burst costs as much as picking a date by chance, so single busy days count only if they
stand out. The best labelling as a whole is found by one pass over the dates.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BURST_LEVEL = 2.0


def _burst_edges(counts: Column, mean: Column, level: float) -> Column:
    """First and last position of each burst in turn, under the heaviest labelling; equal weights go to the calm side.

    For each date the state holds the best weight so far if it is calm and if it is bursting, and the edges of
    the bursts that lead there.
    """
    cost, size = F.log(F.size(counts)), F.size(counts)
    none = F.array().cast("array<int>")

    def state(calm: Column, calm_edges: Column, burst: Column, burst_edges: Column) -> Column:
        return F.struct(calm.alias("calm"), calm_edges.alias("calm_edges"), burst.alias("burst"), burst_edges.alias("burst_edges"))

    def step(before: Column, day: Column) -> Column:
        calm, burst = before["calm"], before["burst"]
        gain = day["n"] * log(level) - (level - 1) * mean
        return state(F.greatest(calm, burst),
                     F.when(burst > calm, F.concat(before["burst_edges"], F.array(day["at"] - 1))).otherwise(before["calm_edges"]),
                     gain + F.greatest(burst, calm - cost),
                     F.when(burst > calm - cost, before["burst_edges"]).otherwise(F.concat(before["calm_edges"], F.array(day["at"]))))

    days = F.transform(counts, lambda n, at: F.struct(n.alias("n"), at.alias("at")))
    return F.aggregate(days, state(F.lit(0.0), none, F.lit(float("-inf")), none), step, lambda end: F.when(
        end["burst"] > end["calm"], F.concat(end["burst_edges"], F.array(size - 1))).otherwise(end["calm_edges"]))


def attack_bursts(daily: DataFrame, by: str = "attack_type", level: float = BURST_LEVEL) -> DataFrame:
    """One row per burst of each series: burst_start, burst_end and n, the events in it.

    ``daily`` has one row per series and date of a gapless calendar, so a series is one number a day, whatever the number of events.
    """
    series = daily.groupBy(by).agg(F.sort_array(F.collect_list(F.struct("event_date", "n"))).alias("days"), F.avg("n").alias("mean"))
    found = series.withColumn("edges", _burst_edges(F.col("days.n"), F.col("mean"), level)).where(F.size("edges") > 0)
    bursts = found.select(by, "days", "edges", F.explode(F.sequence(F.lit(0), F.size("edges") - 2, F.lit(2))).alias("k"))
    first, last = F.get("edges", F.col("k")), F.get("edges", F.col("k") + 1)
    inside = F.slice("days", first + 1, last - first + 1)
    return bursts.select(by, F.get("days", first)["event_date"].alias("burst_start"), F.get("days", last)["event_date"].alias("burst_end"),
                         F.aggregate(inside, F.lit(0).cast("long"), lambda total, day: total + day["n"]).alias("n"))
