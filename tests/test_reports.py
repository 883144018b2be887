"""What the reports and the attack-type model say about the events, checked against plain counts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seclens.operators import language, model
from seclens.plans import jobs
from seclens.sources import tables
from tests.conftest import data_root


def sections(report):
    found = {}
    for r in report.collect():
        found.setdefault(r["section"], {})[r["item"], r["metric"]] = r["value"]
    return found


def test_reports_hold_the_profile(spark, scratch):
    root = str(data_root() / "sf0.001")
    events, blocks = tables.attack_events(spark, root), tables.ip_blocks(spark, root)
    rows = events.select("protocol", "attack_type", "severity").collect()
    profile = sections(jobs.events_profile(events, blocks, scratch + "/profile"))
    report = sections(jobs.attack_analysis_report(events, blocks, scratch + "/report"))
    for found in (profile, report):
        assert found["nulls"]["severity", "null_count"] == sum(r["severity"] is None for r in rows)
        assert found["value_counts"]["protocol|UDP", "n"] == sum(r["protocol"] == "UDP" for r in rows)
        assert found["time_range"]["", "earliest"] < found["time_range"]["", "latest"]
    assert 0 < profile["located"]["", "src_located"] <= len(rows)
    assert abs(sum(report["country_share"].values()) - 100) < 1e-6
    assert {"country_flow", "dimension_flow", "acf", "pacf", "crosstab"} <= set(report)


def test_languages_by_attack(spark):
    """Payloads made up for the test."""
    samples = spark.createDataFrame(
        [(1, "en", "the quick brown fox jumps over the lazy dog and the cat"), (2, "la", "lorem ipsum dolor sit amet consectetur")],
        "sample_id long, lang string, text string")
    events = spark.createDataFrame(
        [("DDoS", "the dog and the fox"), ("DDoS", "the cat"), ("Malware", "lorem ipsum dolor"), (None, "the dog"), ("DDoS", None),
         ("Malware", "")], "attack_type string, payload string")
    counted = language.language_by_attack(events, language.train(samples)).collect()
    assert {tuple(r) for r in counted} == {("DDoS", "en", 2), ("Malware", "la", 1)}


def test_model_learns_a_planted_signal(spark):
    """Events made up for the test: the protocol gives the attack type away nine times in ten."""
    draw = random.Random(5)
    flags = [c for c in model.FEATURES if not c.endswith(("_value", "_known"))]
    rows = []
    for i in range(1_500):
        udp = draw.random() < 0.5
        told = udp if draw.random() < 0.9 else not udp
        rows.append((i, "DDoS" if told else "Malware", int(udp), None if i % 7 == 0 else 1, None if i % 5 == 0 else 50.0, 800, None))
    features = spark.createDataFrame(rows, "event_id long, attack_type string, protocol_udp int, severity_code int, "
                                           "anomaly_score double, packet_length int, event_date date")
    features = features.withColumns({c: F.lit(0) for c in flags if c != "protocol_udp"})
    tested = model.accuracy(model.score(model.train(features), features)).first()
    assert tested["n"] > 200 and tested["accuracy"] > 0.8


def test_model_learns_waves_without_held_out_rows(spark):
    """Events made up for the test: each type comes in waves of 20 days. Held-out events carry wrong types, which must not be learned."""
    draw = random.Random(9)
    types = ["DDoS", "Intrusion", "Malware"]
    rows = []
    for i in range(3_000):
        day = draw.randrange(120)
        wave = day // 20 % 3
        rows.append((i, types[wave if i % 5 else (wave + 1) % 3], dt.date(2024, 1, 1) + dt.timedelta(day)))
    features = spark.createDataFrame(rows, "event_id long, attack_type string, event_date date").withColumns(
        {c: F.lit(0) for c in [*model.FEATURES, "severity_code", "anomaly_score", "packet_length"]})
    scored = model.score(model.train(features), features)
    assert model.accuracy(scored, "train").first()["accuracy"] > 0.9 and model.accuracy(scored).first()["accuracy"] < 0.1
    found = {r["attack_type"]: r for r in model.report(scored).collect()}
    held_out = [r for r in scored.collect() if r["split"] == "test"]
    for name in types:
        right = sum(r["attack_type"] == name == r["predicted_attack_type"] for r in held_out)
        support, predicted = (sum(r[c] == name for r in held_out) for c in ("attack_type", "predicted_attack_type"))
        assert list(found[name])[1:] == [support, predicted, right, right / predicted, right / support]
