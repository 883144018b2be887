"""Table operators on hand-made rows: null rules, tie-breaks, overlaps and laws."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seclens.operators import flows, gazetteer, geocode, iplocate, timeseries
from seclens.operators.delivery import first_delivery, latest_delivery

PLACE_SCHEMA = "geonameid long, name string, lat double, lon double, admin1_code string, population long"
REGION_SCHEMA = "code string, state string, state_ascii string, geonameid long"


def regions(spark):
    return spark.createDataFrame([("IN.02", "Assam", "Assam", 1), ("IN.07", "Delhi", "Delhi", 2),
                                  ("NP.02", "Other", "Other", 3)], REGION_SCHEMA)


def test_filter_population_bounds(spark):
    df = spark.createDataFrame([(i, "p", 0.0, 0.0, "02", pop) for i, pop in
                                enumerate([0, 1, 30_000_000, 30_000_001, None])], PLACE_SCHEMA)
    kept = sorted(r["population"] for r in gazetteer.filter_population(df).collect())
    assert kept == [1, 30_000_000]


def test_region_codes_match_as_text(spark):
    places = spark.createDataFrame([(1, "A", 0.0, 0.0, "02", 5), (2, "B", 0.0, 0.0, "2", 5),
                                    (3, "C", 0.0, 0.0, None, 5), (4, "D", 0.0, 0.0, "07", 5)], PLACE_SCHEMA)
    got = {r["geonameid"]: r["state"] for r in gazetteer.join_place_state(places, regions(spark)).collect()}
    assert got == {1: "Assam", 2: None, 3: None, 4: "Delhi"}


def test_keep_best_ties_and_nulls(spark):
    places = spark.createDataFrame([(5, "A", 0.0, 0.0, "02", 10), (3, "A", 0.0, 0.0, "02", 10),
                                    (7, "A", 0.0, 0.0, "02", None), (9, "B", 0.0, 0.0, None, None),
                                    (8, "B", 0.0, 0.0, None, None), (1, "A ", 0.0, 0.0, "02", 1)], PLACE_SCHEMA)
    got = sorted(r["geonameid"] for r in gazetteer.dedupe_keep_best(places).collect())
    assert got == [1, 3, 8]


def test_geocode_by_city_prefers_most_populous_namesake(spark):
    places = spark.createDataFrame([(1, "Pune", 1.0, 1.0, "02", 100), (2, "Pune", 2.0, 2.0, "07", 900)],
                                   PLACE_SCHEMA)
    cleaned = gazetteer.clean_gazetteer(places, regions(spark))
    events = spark.createDataFrame([(1, "Pune, Assam"), (2, "Pune"), (3, None), (4, "pune, Assam")],
                                   "event_id long, geo_location string")
    got = {r["event_id"]: r["lat"] for r in geocode.geocode_by_city(events, gazetteer.name_lookup(cleaned)).collect()}
    assert got == {1: 2.0, 2: 2.0, 3: None, 4: None}


def test_name_beats_alias(spark):
    places = spark.createDataFrame([(1, "Smallville", 1.0, 1.0, "02", 10), (2, "Bigtown", 2.0, 2.0, "02", 9000)],
                                   PLACE_SCHEMA)
    aliases = spark.createDataFrame([(2, "Smallville"), (2, "Old Bigtown"), (99, "Nowhere")],
                                    "geonameid long, alternate_name string")
    cleaned = gazetteer.clean_gazetteer(places, regions(spark))
    lookup = gazetteer.lookup_priority_union(gazetteer.name_lookup(cleaned), gazetteer.alias_lookup(aliases, cleaned))
    got = {r["key"]: (r["geonameid"], r["source"]) for r in lookup.collect()}
    assert got == {"Smallville": (1, "name"), "Bigtown": (2, "name"), "Old Bigtown": (2, "alias")}


def test_city_state_swapped(spark):
    places = spark.createDataFrame([(1, "Pune", 1.0, 1.0, "02", 10)], PLACE_SCHEMA)
    cleaned = gazetteer.clean_gazetteer(places, regions(spark))
    events = spark.createDataFrame([(1, "Pune, Assam"), (2, "Assam, Pune"), (3, "Pune"), (4, "Pune, Delhi")],
                                   "event_id long, geo_location string")
    got = {r["event_id"]: r["match_order"] for r in geocode.geocode_city_state(events, cleaned).collect()}
    assert got == {1: "direct", 2: "swapped", 3: None, 4: None}


BLOCK_SCHEMA = ("block_id long, network string, ip_start long, ip_end long, country string, city string, "
                "lat double, lon double")


def test_ip_location_overlaps_gaps_and_bad_text(spark):
    big = 10 * 16777216
    blocks = spark.createDataFrame([
        (1, "10.0.0.0/8", big, big + 16777215, "A", "wide", 1.0, 1.0),
        (2, "10.1.0.0/24", big + 65536, big + 65536 + 255, "B", None, 2.0, 2.0),
        (3, "11.0.0.0/24", 11 * 16777216, 11 * 16777216 + 255, "C", "c", 3.0, 3.0),
    ], BLOCK_SCHEMA)
    events = spark.createDataFrame(
        [(1, "10.1.0.7"), (2, "10.200.3.4"), (3, "11.0.0.0"), (4, "11.0.1.0"), (5, "256.1.1.1"), (6, "::1"),
         (7, None), (8, "10.1.0.7"), (9, "11.0.0.255")], "event_id long, src_ip string")
    got = {r["event_id"]: (r["country"], r["city"]) for r in iplocate.ip_geolocate(events, blocks).collect()}
    assert got == {1: ("B", None), 2: ("A", "wide"), 3: ("C", "c"), 4: (None, None), 5: (None, None),
                   6: (None, None), 7: (None, None), 8: ("B", None), 9: ("C", "c")}


def test_nested_blocks_give_the_smallest(spark):
    """One wide block over many small ones, and ranges that overlap in part, against a plain search."""
    draw = random.Random(3)
    base = 10 * 16777216
    ranges = [(base, base + 200_000)] + [(base + 40 * i, base + 40 * i + 9) for i in range(600)]
    for _ in range(150):
        start = base + draw.randrange(140_000)
        ranges.append((start, start + draw.choice([0, 1, 77, 5_000, 70_000])))
    blocks = spark.createDataFrame([(i, "", s, e, f"c{i}", "", 0.0, 0.0) for i, (s, e) in enumerate(ranges)], BLOCK_SCHEMA)
    asked = [base + draw.randrange(-50, 210_000) for _ in range(800)] + [x for pair in ranges[-150:] for x in pair]
    events = spark.createDataFrame(
        [(i, ".".join(str(v >> shift & 255) for shift in (24, 16, 8, 0))) for i, v in enumerate(asked)], "event_id long, src_ip string")
    got = {r["event_id"]: r["country"] for r in iplocate.ip_geolocate(events, blocks).collect()}
    for i, v in enumerate(asked):
        holding = [(e - s, k) for k, (s, e) in enumerate(ranges) if s <= v <= e]
        assert got[i] == (f"c{min(holding)[1]}" if holding else None)


def test_block_problems(spark):
    blocks = spark.createDataFrame([
        (1, "10.0.0.0/24", 167772160, 167772415, "A", "a", 0.0, 0.0),
        (2, "10.0.0.128/25", 167772288, 167772415, "A", "a", 0.0, 0.0),
        (3, "12.0.0.0/24", 201326592, 201326591, "A", "a", 0.0, 0.0),
        (4, "13.0.0.0/24", 218103808, 218104000, "A", "a", 0.0, 0.0),
        (5, "14.0.0.0/24", 234881024, 234881279, "A", "a", 0.0, 0.0),
    ], BLOCK_SCHEMA)
    got = sorted(tuple(r) for r in iplocate.block_problems(blocks).collect())
    assert got == [(1, "overlap"), (2, "overlap"), (3, "bad_range"), (3, "network_mismatch"),
                   (4, "network_mismatch")]


def test_percent_grid_example(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", None)], "r string, c string")
    got = {(r["row_value"], r["col_value"]): r["pct"] for r in flows.percent_grids(df, [("r", "c")]).collect()}
    assert got == {("a", "x"): 50.0, ("a", "y"): 25.0, ("b", "x"): 0.0, ("b", "y"): 25.0}


def test_top_n_other(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "event_id long, src_country string")
    got = [r["src_country"] for r in flows.top_n_other(df, ["src_country"], n=2).orderBy("event_id").collect()]
    assert got == ["a", "a", "b", "other", None]


def test_flow_edges_conserve_flow(spark):
    paths = spark.createDataFrame([("A", "P", "X", 3), ("A", "Q", "X", 2), ("B", "P", "Y", 4)],
                                  "src_country string, proxy_country string, dst_country string, n long")
    edges = flows.flow_edges(paths, flows.flow_nodes(paths)).collect()
    inflow = {}
    outflow = {}
    for e in edges:
        inflow[e["target"]] = inflow.get(e["target"], 0) + e["value"]
        outflow[e["source"]] = outflow.get(e["source"], 0) + e["value"]
    for node in ["PIP P", "PIP Q"]:
        assert inflow[node] == outflow[node]
    labels = [r["label"] for r in flows.flow_nodes(paths).orderBy("node_id").collect()]
    assert labels == ["SIP A", "SIP B", "PIP P", "PIP Q", "DIP X", "DIP Y"]


def test_daily_counts_two_days_give_nothing(spark):
    events = spark.createDataFrame([("2024-01-01 10:00:00", "DDoS"), ("2024-01-02 10:00:00", "DDoS")],
                                   "ts string, attack_type string")
    assert timeseries.daily_counts(events).count() == 0


def test_daily_counts_zero_fill(spark):
    events = spark.createDataFrame([("2024-01-01 10:00:00", "DDoS"), ("2024-01-05 10:00:00", "Malware"),
                                    ("2024-01-03 11:00:00", "DDoS"), ("bad", "DDoS"), ("2024-01-03 12:00:00", None)],
                                   "ts string, attack_type string")
    got = sorted((str(r[0]), r[1], r[2]) for r in timeseries.daily_counts(events).collect())
    assert got == [("2024-01-02", "DDoS", 0), ("2024-01-02", "Malware", 0), ("2024-01-03", "DDoS", 1),
                   ("2024-01-03", "Malware", 0), ("2024-01-04", "DDoS", 0), ("2024-01-04", "Malware", 0)]


def _daily(spark, series):
    import datetime as dt
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), name, int(v))
            for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "event_date date, attack_type string, n long")


def test_acf_pacf_examples(spark):
    daily = _daily(spark, {"s": [1, 2, 3, 4, 5], "flat": [3, 3, 3, 3]})
    acf = {(r[0], r[1]): r[2] for r in timeseries.series_acf(daily).collect()}
    assert [acf[("s", k)] for k in range(5)] == pytest.approx([1.0, 0.4, -0.1, -0.4, -0.4])
    assert all(acf[("flat", k)] is None for k in range(4))
    pacf = {(r[0], r[1]): r[2] for r in timeseries.series_pacf(daily).collect()}
    assert sorted(k for (s, k) in pacf if s == "s") == [0, 1, 2]
    assert [pacf[("s", k)] for k in range(3)] == pytest.approx([1.0, 0.5, -5 / 9])
    assert all(v is None for (s, _), v in pacf.items() if s == "flat")


def test_acf_pacf_against_numpy(spark):
    rng = np.random.default_rng(7)
    x = (rng.poisson(20, 260) + np.round(np.sin(np.arange(260) / 7) * 5)).astype(float)
    daily = _daily(spark, {"r": x})
    lags = 100
    y = x - x.mean()
    s = np.array([np.dot(y[: len(y) - k], y[k:]) for k in range(lags + 1)])
    acf = {r[1]: r[2] for r in timeseries.series_acf(daily).collect()}
    assert [acf[k] for k in range(lags + 1)] == pytest.approx(list(s / s[0]), abs=1e-9)
    g = s / (len(x) - np.arange(lags + 1))
    expected = [1.0]
    for k in range(1, lags + 1):
        toeplitz = np.array([[g[abs(i - j)] for j in range(k)] for i in range(k)])
        expected.append(np.linalg.solve(toeplitz, g[1:k + 1])[-1])
    pacf = {r[1]: r[2] for r in timeseries.series_pacf(daily).collect()}
    assert [pacf[k] for k in range(lags + 1)] == pytest.approx(expected, abs=1e-8)


def test_first_and_latest_delivery(spark):
    df = spark.createDataFrame([(1, "2024-01-01 00:00:00", "a"), (1, "2024-01-03 00:00:00", "b"),
                                (1, "2024-01-01 00:00:00", "a"), (2, "2024-01-02 00:00:00", "c")],
                               "event_id long, received_at string, v string")
    assert sorted(tuple(r) for r in first_delivery(df).collect()) == [
        (1, "2024-01-01 00:00:00", "a"), (2, "2024-01-02 00:00:00", "c")]
    assert sorted(tuple(r) for r in latest_delivery(df).collect()) == [
        (1, "2024-01-03 00:00:00", "b"), (2, "2024-01-02 00:00:00", "c")]


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    from seclens.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(50, 20, 6000), np.full(3000, 7.0), rng.integers(0, 100, 1000)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v), None if i % 3 == 0 else int(v)) for i, v in enumerate(values)],
                               "a double, b int")
    ints = np.array([int(v) for i, v in enumerate(values) if i % 3])
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    for band_rows in [100_000, 50]:
        got = exact_quantiles(df, ["a", "b"], probs, accuracy=200, band_rows=band_rows)
        assert got["a"] == pytest.approx([np.quantile(values, p) for p in probs])
        assert got["b"] == pytest.approx([np.quantile(ints, p) for p in probs])
    empty = spark.createDataFrame([(None,)], "c double")
    assert exact_quantiles(empty, ["c"], [0.5]) == {"c": [None]}
