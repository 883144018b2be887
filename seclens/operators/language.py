"""Payload language detection with a character-trigram naive Bayes model.

Training is a Spark aggregation: trigram counts per language from labelled text.
Scoring explodes each payload into its trigrams, joins the model (broadcast under a
checked size, salted beyond it, since common trigrams are hot keys) and sums
log-probabilities per row. The sums are reduced inside each task by a hash
aggregation: the row's other columns are grouping keys, since text among the aggregates would
make Spark sort all exploded trigrams. One small row per event crosses the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.functions.text import trigrams
from seclens.runtime import join_lookup

UNKNOWN = "unknown"
LATIN = "la"


@dataclass
class TrigramModel:
    """Languages (sorted), their log priors and the per-trigram log-likelihood table
    with one column ``lp_<i>`` per language."""

    langs: list[str]
    log_priors: list[float]
    table: DataFrame


def training_split(samples: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows) of labelled samples with text; ids divisible by
    ``holdout_mod`` are held out."""
    labelled = samples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    held = (F.col("sample_id") % holdout_mod) == 0
    return labelled.where(~held), labelled.where(held)


def train(samples: DataFrame, text: str = "text", label: str = "lang") -> TrigramModel:
    """Fit add-one smoothed trigram likelihoods and document priors per language."""
    grams = samples.select(F.col(label).alias("lang"), F.explode(trigrams(text)).alias("tri"))
    docs = {r["lang"]: r["n"] for r in
            samples.groupBy(F.col(label).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(docs)
    counts = grams.groupBy("tri").pivot("lang", langs).count().fillna(0)
    stats = counts.agg(F.count(F.lit(1)).alias("vocab"),
                       *[F.sum(F.col(f"`{lang}`")).alias(f"n{i}") for i, lang in enumerate(langs)]).first()
    vocab = stats["vocab"]
    total_docs = sum(docs.values())
    priors = [math.log(docs[lang] / total_docs) for lang in langs]
    table = counts.select("tri", *[
        F.log((F.col(f"`{lang}`") + 1.0) / float(stats[f"n{i}"] + vocab)).alias(f"lp{i}")
        for i, lang in enumerate(langs)])
    return TrigramModel(langs, priors, table)


def predict(df: DataFrame, model: TrigramModel, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the predicted ``lang`` for each row of ``df``.

    Null or empty text gives null; text sharing no trigram with the training text
    gives 'unknown'. Scores are rounded before the choice so that ties resolve to the
    alphabetically first language.
    """
    model_table = model.table.withColumnRenamed("tri", "_tri")
    row = df.select(F.monotonically_increasing_id().alias("_rid"), *keep, F.col(text).alias("_text"))
    grams = row.select("_rid", *keep, (F.coalesce(F.length("_text"), F.lit(0)) == 0).alias("_empty"),
                       F.explode_outer(trigrams("_text")).alias("tri"))
    scored = join_lookup(grams, model_table, lambda g, m: g["tri"] == m["_tri"])
    k = len(model.langs)
    sums = scored.groupBy("_rid", *keep, "_empty").agg(
        F.count("lp0").alias("_matched"),
        *[F.sum(f"lp{i}").alias(f"s{i}") for i in range(k)])
    best = F.array_max(F.array(*[
        F.struct(F.round(F.col(f"s{i}") + F.lit(model.log_priors[i]), 9).alias("score"),
                 F.lit(-i).alias("neg_idx")) for i in range(k)]))
    names = F.array(*[F.lit(lang) for lang in model.langs])
    lang = (F.when(F.col("_empty"), F.lit(None).cast("string"))
            .when(F.col("_matched") == 0, F.lit(UNKNOWN))
            .otherwise(F.element_at(names, 1 - best["neg_idx"])))
    return sums.select(*keep, lang.alias("lang"))


def payload_language(events: DataFrame, model: TrigramModel) -> DataFrame:
    """Predicted payload language per event row and whether it is Latin filler."""
    out = predict(events, model, "payload", ["event_id"])
    return out.select("event_id", "lang", (F.col("lang") == LATIN).alias("is_latin"))


def language_by_attack(events: DataFrame, model: TrigramModel) -> DataFrame:
    """Event rows per attack type and detected payload language."""
    out = predict(events.where(F.col("attack_type").isNotNull()), model, "payload", ["attack_type"])
    return (out.where(F.col("lang").isNotNull())
            .groupBy("attack_type", "lang").agg(F.count(F.lit(1)).alias("n")))


def holdout_accuracy(model: TrigramModel, held_out: DataFrame) -> float:
    """Share of held-out labelled rows whose prediction equals the label."""
    labelled = held_out.select("sample_id", F.col("lang").alias("truth"), "text")
    pred = predict(labelled, model, "text", ["sample_id", "truth"])
    row = pred.agg(F.avg((F.col("lang") == F.col("truth")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)
