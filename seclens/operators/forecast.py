"""Forecast daily counts a week ahead from earlier counts of the same weekday.

Each candidate forecast is the mean count of the last 1, 2, 4 or 8 dates with the forecast's weekday. The one whose own
forecasts had the smallest squared errors so far is taken, so a quiet series uses a long memory and a changing one
a short memory. Everything that a forecast rests on, these errors included, is known a week before its date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 7
BACKTEST_DAYS = 364
MIN_HISTORY = 28
MEMORIES = [4, 8, 2, 1]


def _mean(values: Column) -> Column:
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, x: total + x), F.size(values))


def weekly_forecast(daily: DataFrame, by: str = "attack_type", horizon: int = HORIZON, backtest: int = BACKTEST_DAYS,
                    min_history: int = MIN_HISTORY) -> DataFrame:
    """Forecasts for the last ``backtest`` dates and for the ``horizon`` dates after the last one.

    ``daily`` has one row per series and date of a gapless calendar, with its count ``n``. Returns the series, event_date, n
    (null for dates to come) and forecast. Dates with fewer than ``min_history`` earlier ones have no forecast.
    The tables are as small as the calendar: events are counted before.
    """
    series = Window.partitionBy(by)
    ordered = series.orderBy("event_date")
    ends = daily.groupBy(by).agg(F.max("event_date").alias("_end"))
    coming = ends.select(by, F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("event_date"))
    dated = (daily.select(by, "event_date", "n").unionByName(coming.withColumn("n", F.lit(None).cast("long")))
             .withColumns({"_nth": F.row_number().over(ordered), "_dates": F.count("n").over(series)}))
    same_weekday = [F.lag("n", 7 * k).over(ordered) for k in range(1, max(MEMORIES) + 1)]
    candidates = dated.withColumn("_lags", F.array(*same_weekday)).withColumns(
        {f"_f{m}": _mean(F.array_compact(F.slice("_lags", 1, m))) for m in MEMORIES})
    known = ordered.rowsBetween(Window.unboundedPreceding, -horizon)
    missed = candidates.withColumns({f"_e{m}": F.sum(F.pow(F.col("n") - F.col(f"_f{m}"), 2)).over(known) for m in MEMORIES})
    # Without errors so far, the first candidate is taken.
    least = F.array_min(F.array(*[F.struct(F.coalesce(f"_e{m}", F.lit(0.0)).alias("error"), F.lit(i).alias("i"), F.col(f"_f{m}").alias("forecast"))
                                  for i, m in enumerate(MEMORIES)]))
    wanted = (F.col("_nth") > min_history) & (F.col("_nth") > F.col("_dates") - backtest) & (F.col("_dates") > min_history)
    return missed.where(wanted).select(by, "event_date", "n", least["forecast"].alias("forecast"))
