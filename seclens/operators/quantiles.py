"""Exact quantiles without holding a column in one task.

Spark's exact ``percentile`` keeps one buffer entry per distinct value and merges
them in a single task, which fails on columns with billions of distinct values.
Here each needed order statistic (the k-th smallest non-null value) is found by
selection instead:

1. Every target starts with the whole column as its band.
2. While a band holds more than ``band_rows`` values, one pass computes a mergeable
   quantile sketch of each open band and takes two of its values that bracket the
   target's rank with a margin of a few times the sketch's error; a second pass
   counts, exactly, the values below, at and between the two. If the rank falls on
   one of them, it is answered; otherwise the values between, below or above become
   the new band. Each round therefore answers a target or takes at least one value
   out of its band, however often values repeat.
3. The remaining bands (each at most ``band_rows`` values) are ranked with one window
   partitioned by band; targets sharing a band (such as both neighbours of one
   interpolated quartile) share its ranking.

All passes read only the needed columns and aggregate partially on each partition;
only the final bands are sorted, so no task ever sees a whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
BAND_ROWS = 200_000


class _Target:
    def __init__(self, idx: int, col: str, k: int, n: int):
        self.idx, self.col, self.k = idx, col, k
        self.lo: float | None = None
        self.hi: float | None = None
        self.below = 0
        self.size = n
        self.value: float | None = None

    def x(self) -> Column:
        return F.col(self.col).cast("double")

    def in_band(self) -> Column:
        inside = self.x().isNotNull()
        inside = inside if self.lo is None else inside & (self.x() > self.lo)
        return inside if self.hi is None else inside & (self.x() < self.hi)

    def open(self, band_rows: int) -> bool:
        return self.value is None and self.size > band_rows


def _narrow(df: DataFrame, targets: list[_Target], accuracy: int) -> None:
    margin = 3.0 / accuracy
    sketches = []
    for t in targets:
        rel = (t.k - t.below + 0.5) / t.size
        probs = [max(0.0, rel - margin), min(1.0, rel + margin)]
        sketches.append(F.percentile_approx(F.when(t.in_band(), t.x()), probs, accuracy).alias(f"b{t.idx}"))
    brackets = df.agg(*sketches).first()
    counts = []
    for t in targets:
        lo, hi = brackets[f"b{t.idx}"]
        for name, part in (("below", t.x() < lo), ("low", t.x() == lo), ("between", (t.x() > lo) & (t.x() < hi)),
                           ("high", t.x() == hi)):
            counts.append(F.count_if(t.in_band() & part).alias(f"{name}{t.idx}"))
    row = df.agg(*counts).first()
    for t in targets:
        lo, hi = brackets[f"b{t.idx}"]
        below, low, between, high = (row[f"{name}{t.idx}"] for name in ("below", "low", "between", "high"))
        rank = t.k - t.below
        if rank < below:
            t.hi, t.size = lo, below
        elif rank < below + low:
            t.value = lo
        elif lo == hi or rank >= below + low + between + high:
            past = below + low + (0 if lo == hi else between + high)
            t.lo, t.below, t.size = hi, t.below + past, t.size - past
        elif rank < below + low + between:
            t.lo, t.hi, t.below, t.size = lo, hi, t.below + below + low, between
        else:
            t.value = hi


def _pick(df: DataFrame, targets: list[_Target]) -> None:
    """Rank every distinct remaining band once (targets of one column often share a
    band) and read each target's value at its position."""
    pending = [t for t in targets if t.value is None]
    if not pending:
        return
    bands: dict[tuple, list[_Target]] = {}
    for t in pending:
        bands.setdefault((t.col, t.lo, t.hi), []).append(t)
    members, wanted = [], []
    for b, ((col, lo, hi), group) in enumerate(bands.items()):
        t0 = group[0]
        members.append(F.when(t0.in_band(), F.struct(F.lit(b).alias("band"), t0.x().alias("x"))))
        wanted.append((F.col("band") == b) & F.col("r").isin(sorted({t.k - t.below for t in group})))
    rows = df.select(F.explode(F.array_compact(F.array(*members))).alias("m")).select("m.*")
    ranked = rows.withColumn("r", F.row_number().over(Window.partitionBy("band").orderBy("x")) - 1)
    keep = wanted[0]
    for w in wanted[1:]:
        keep = keep | w
    found = {(r["band"], r["r"]): r["x"] for r in ranked.where(keep).select("band", "r", "x").collect()}
    for b, group in enumerate(bands.values()):
        for t in group:
            t.value = found.get((b, t.k - t.below))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = SKETCH_ACCURACY,
                    band_rows: int = BAND_ROWS) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles at zero-based position p * (n - 1) of the sorted
    non-null values of each column; all None for a column without values."""
    df = df.select(*cols)
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    targets: dict[tuple[str, int], _Target] = {}
    for c in cols:
        n = counts[c]
        for p in probs if n else []:
            for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1))):
                targets.setdefault((c, k), _Target(len(targets), c, k, n))
    while open_targets := [t for t in targets.values() if t.open(band_rows)]:
        _narrow(df, open_targets, accuracy)
    _pick(df, list(targets.values()))
    out = {}
    for c in cols:
        n = counts[c]
        if not n:
            out[c] = [None] * len(probs)
            continue
        values = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = targets[(c, math.floor(pos))].value, targets[(c, math.ceil(pos))].value
            values.append(lo + (pos - math.floor(pos)) * (hi - lo))
        out[c] = values
    return out


# Parts that each doubling of a value is cut into for grouped quantiles.
PARTS_PER_DOUBLING = 4096


def grouped_quantiles(df: DataFrame, groups: dict[str, Column], value: Column, probs: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` within every group, however large a group is.

    Values are counted, and a group's values are dealt into parts that follow their order. The sizes of the parts tell which
    ones hold the wanted ranks, and only these are sorted, each for itself. Returns the group columns and ``quantiles``, an
    array in the order of ``probs``; groups without a value are missing. Null group values form groups.
    """
    x = value.cast("double")
    tally = (df.select(F.struct(*[c.alias(name) for name, c in groups.items()]).alias("_g"), x.alias("_x")).where("_x IS NOT NULL")
             .groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_part", (F.signum("_x") * F.floor(F.log2(F.abs("_x") + 1) * PARTS_PER_DOUBLING)).cast("long")))
    group = Window.partitionBy("_g")
    parts = tally.groupBy("_g", "_part").agg(F.sum("_n").alias("_size")).withColumns(
        {"_end": F.sum("_size").over(group.orderBy("_part")), "_total": F.sum("_size").over(group)})
    places = [F.lit(p) * (F.col("_total") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[f(place).cast("long") for place in places for f in (F.floor, F.ceil)]))
    held = parts.withColumn("_ranks", F.filter(ranks, lambda k: (k < F.col("_end")) & (k >= F.col("_end") - F.col("_size")))).where(F.size("_ranks") > 0)
    before = F.col("_end") - F.col("_size") + F.sum("_n").over(Window.partitionBy("_g", "_part").orderBy("_x")) - F.col("_n")
    found = (tally.join(held, ["_g", "_part"]).withColumn("_before", before)
             .select("_g", "_total", "_x", F.explode(F.filter("_ranks", lambda k: (k >= F.col("_before")) & (k < F.col("_before") + F.col("_n")))).alias("_k"))
             .groupBy("_g", "_total").agg(F.map_from_entries(F.collect_list(F.struct("_k", "_x"))).alias("_at")))

    def at(place: Column) -> Column:
        low, high = (F.col("_at")[f(place).cast("long")] for f in (F.floor, F.ceil))
        return low + (place - F.floor(place)) * (high - low)

    return found.select("_g.*", F.array(*map(at, places)).alias("quantiles"))
