"""Approximate queries against exact answers, and the language detector's held-out
accuracy."""

import pytest
from pyspark.sql import functions as F

from seclens.functions.times import event_time
from seclens.operators import language
from seclens.plans import catalog
from seclens.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_sources_within_five_percent(spark, folder):
    root = str(data_root() / folder)
    events = tables.attack_events(spark, root)
    day = F.to_date(event_time("ts"))
    exact = {r[0]: r[1] for r in events.where(day.isNotNull() & F.col("src_ip").isNotNull())
             .groupBy(day).agg(F.count_distinct("src_ip")).collect()}
    got = {r[0]: r[1] for r in catalog.approx_distinct_sources_daily(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_language_held_out_accuracy(spark):
    samples = tables.payload_samples(spark, str(data_root() / "sf0.1"))
    train, held = language.training_split(samples)
    model = language.train(train)
    assert language.holdout_accuracy(model, held) >= 0.9


def test_language_null_empty_unknown(spark):
    train = spark.createDataFrame([(1, "en", "the quick brown fox"), (2, "la", "lorem ipsum dolor sit amet")],
                                  "sample_id long, lang string, text string")
    model = language.train(train)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "zzzzqqq"), (4, "Lorem ipsum dolor"), (5, "xy")],
                               "event_id long, payload string")
    got = {r["event_id"]: (r["lang"], r["is_latin"]) for r in language.payload_language(df, model).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: ("unknown", False), 4: ("la", True),
                   5: ("unknown", False)}


def test_language_scores_are_summed_without_sorting_trigrams(spark):
    samples = spark.createDataFrame([("the cat sat", "en"), ("le chat noir", "fr")], "text string, lang string")
    events = spark.createDataFrame([("DDoS", "the cat"), ("DDoS", "the cat"), ("Malware", "le chat"), (None, "le chat"), ("Malware", None)],
                                   "attack_type string, payload string")
    counted = language.language_by_attack(events, language.train(samples))
    assert "SortAggregate" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [("DDoS", "en", 2), ("Malware", "fr", 1)]
