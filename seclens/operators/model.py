"""Attack-type prediction from the per-event feature table.

Attack types come in waves, so what tells an event's type best is which types were seen around its day. These shares are learned from
the training events alone, and a training event's own type is taken out of the shares that it is trained on. A multinomial
logistic regression (Spark ML, trained with distributed L-BFGS) weighs them together with the 0/1 encodings, port flags, severity code,
anomaly score and packet length. Every fifth event id is held out, so all deliveries of an event are on the same side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclens.runtime import cut_lineage, join_lookup

FEATURES = [
    "src_port_ephemeral", "dst_port_ephemeral", "protocol_udp", "protocol_tcp", "traffic_type_dns",
    "traffic_type_http", "action_taken_logged", "action_taken_blocked", "network_segment_sega",
    "network_segment_segb", "packet_type_control", "attack_signature_pata", "log_source_firewall",
    "malware_indicators", "alert_trigger", "firewall_logs", "ids_alerts", "severity_known", "severity_value",
    "anomaly_score_value", "packet_length_value",
]
HELD_OUT_EVERY = 5

# Days before and after an event that tell its type, what each day further off counts, and how many events the overall shares count as.
REACH_DAYS = 14
DAY_WEIGHT = 0.7
PRIOR_EVENTS = 5.0


def model_inputs(features: DataFrame) -> DataFrame:
    """Feature rows with nulls made explicit: unknown severity gets its own flag, and
    missing numbers become 0 with the scale kept comparable."""
    return features.withColumns({
        "severity_known": F.col("severity_code").isNotNull().cast("int"),
        "severity_value": F.coalesce(F.col("severity_code"), F.lit(0)).cast("double"),
        "anomaly_score_value": F.coalesce(F.col("anomaly_score"), F.lit(0.0)) / 100.0,
        "packet_length_value": F.coalesce(F.col("packet_length"), F.lit(0)).cast("double") / 1500.0,
        "split": F.when(F.pmod("event_id", F.lit(HELD_OUT_EVERY)) == 0, F.lit("test")).otherwise(F.lit("train")),
    })


@dataclass
class AttackTypeModel:
    """Attack types with their overall shares, their weights by day, and the regression's coefficients."""

    shares: dict[str, float]
    days: DataFrame
    coefficients: list[list[float]]
    intercepts: list[float]


def _type_weights(rows: DataFrame, types: list[str]) -> DataFrame:
    """For every day with events around it, the weight of each type there: _day and _weights, in the order of ``types``."""
    counts = rows.where("event_date IS NOT NULL").groupBy("event_date", "attack_type").agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("n") * F.pow(F.lit(DAY_WEIGHT), F.abs("off"))
    return (counts.withColumn("off", F.explode(F.sequence(F.lit(-REACH_DAYS), F.lit(REACH_DAYS))))
            .groupBy(F.date_add("event_date", F.col("off")).alias("_day"))
            .agg(F.array(*[F.sum(F.when(F.col("attack_type") == t, weight).otherwise(0.0)) for t in types]).alias("_weights")))


def _with_day_signals(rows: DataFrame, days: DataFrame, shares: dict[str, float], own: bool) -> DataFrame:
    """Add _signals: how much more usual than overall each type is around the row's day. ``own`` takes out the row itself."""
    joined = join_lookup(rows, days, lambda e, d: e["event_date"] == d["_day"])
    mine = [(F.col("attack_type") == t).cast("int") if own else F.lit(0) for t in shares]
    weights = [F.col("_weights")[i] - m for i, m in enumerate(mine)]
    total = reduce(add, weights) + PRIOR_EVENTS
    signals = [F.coalesce(F.log((w + PRIOR_EVENTS * share) / total / share), F.lit(0.0)) for w, share in zip(weights, shares.values())]
    return joined.withColumn("_signals", F.array(*signals)).drop("_day", "_weights")


def train(features: DataFrame, max_iter: int = 50, reg: float = 0.01) -> AttackTypeModel:
    """Fit on the training rows that have an attack type. Held-out rows play no part."""
    rows = model_inputs(features).where((F.col("split") == "train") & F.col("attack_type").isNotNull())
    counts = {r["attack_type"]: r["count"] for r in rows.groupBy("attack_type").count().orderBy("attack_type").collect()}
    shares = {t: n / sum(counts.values()) for t, n in counts.items()}
    days = cut_lineage(_type_weights(rows, list(shares)))
    signals = _with_day_signals(rows, days, shares, own=True)
    label = F.array_position(F.array(*map(F.lit, shares)), F.col("attack_type")) - 1
    columns = [f"_signal{i}" for i in range(len(shares))]
    inputs = signals.select(label.cast("double").alias("label"), *FEATURES, *[F.col("_signals")[i].alias(c) for i, c in enumerate(columns)])
    regression = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg)
    fitted = regression.fit(VectorAssembler(inputCols=[*FEATURES, *columns], outputCol="features").transform(inputs))
    return AttackTypeModel(shares, days, fitted.coefficientMatrix.toArray().tolist(), fitted.interceptVector.toArray().tolist())


def score(model: AttackTypeModel, features: DataFrame) -> DataFrame:
    """Predicted attack type and its probability for every feature row."""
    rows = _with_day_signals(model_inputs(features), model.days, model.shares, own=False)
    values = [*[F.col(c).cast("double") for c in FEATURES], *[F.col("_signals")[i] for i in range(len(model.shares))]]

    def margin(weights: list[float], intercept: float) -> Column:
        return reduce(add, [v * w for v, w in zip(values, weights)], F.lit(intercept))

    margins = [F.struct(margin(w, b).alias("margin"), F.lit(t).alias("type"))
               for t, w, b in zip(model.shares, model.coefficients, model.intercepts)]
    scored = rows.withColumn("_margins", F.array(*margins)).withColumn("_best", F.array_max("_margins"))
    odds = F.aggregate("_margins", F.lit(0.0), lambda total, m: total + F.exp(m["margin"] - F.col("_best.margin")))
    return scored.select("event_id", "attack_type", F.col("_best.type").alias("predicted_attack_type"), (1 / odds).alias("probability"), "split")


def accuracy(scored: DataFrame, split: str = "test") -> DataFrame:
    """Share of rows with a known attack type whose prediction is right, per split."""
    known = scored.where(F.col("attack_type").isNotNull() & (F.col("split") == split))
    return known.agg(F.avg((F.col("attack_type") == F.col("predicted_attack_type")).cast("double"))
                     .alias("accuracy"), F.count(F.lit(1)).alias("n"))


def report(scored: DataFrame) -> DataFrame:
    """Support, predictions, precision and recall of every attack type over the held-out rows that have one."""
    tested, right = (F.col("split") == "test").cast("int"), (F.col("attack_type") == F.col("predicted_attack_type")).cast("int")
    sides = F.array(
        F.struct(F.col("attack_type"), tested.alias("support"), F.lit(0).alias("predicted"), (tested * right).alias("correct")),
        F.struct(F.col("predicted_attack_type").alias("attack_type"), F.lit(0).alias("support"), tested.alias("predicted"), F.lit(0).alias("correct")))
    return (scored.where("attack_type IS NOT NULL").select(F.inline(sides)).groupBy("attack_type")
            .agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])
            .select("*", F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "support").alias("recall")))
