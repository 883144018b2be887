"""Column functions on hand-made values, including odd ones."""

import math
from collections import Counter

import pytest

from seclens.functions import packets as P
from seclens.functions.encoders import ephemeral_port, indicator, ordinal, SEVERITY_CODES
from seclens.functions.network import cidr_bounds, ipv4_to_long
from seclens.functions.text import (char_entropy, city_part, filler_hits, state_part, trigrams, ua_platform,
                                    ua_product, ua_version)
from seclens.functions.times import event_time, time_of_day


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_event_time_is_strict(spark):
    values = ["2024-01-01 23:59:59", "2024-02-30 10:00:00", "2024-01-01 24:00:00", " 2024-01-01 10:00:00",
              "2024-01-01 10:00:00\n", "2024-01-01T10:00:00", "2024-1-01 10:00:00", "01/02/2024 10:00", None,
              "not a time"]
    rows = one_col(spark, values).select(event_time("x").alias("t"), time_of_day(event_time("x")).alias("d")).collect()
    assert rows[0]["t"] is not None and rows[0]["d"] == "23:59:59.000000"
    assert all(r["t"] is None and r["d"] is None for r in rows[1:])


def test_ipv4_parse(spark):
    values = ["1.2.3.4", "255.255.255.255", "01.002.3.4", "256.1.1.1", "::1", " 1.2.3.4", "1.2.3", "1.2.3.4.5",
              None, "1.2.3.4 "]
    got = [r[0] for r in one_col(spark, values).select(ipv4_to_long("x")).collect()]
    assert got == [16909060, 4294967295, 16909060, None, None, None, None, None, None, None]


def test_cidr_bounds(spark):
    df = one_col(spark, ["10.0.0.0/24", "10.0.0.5/24", "1.2.3.4/32", "0.0.0.0/0", "10.0.0.0/33", "junk", None])
    first, last = cidr_bounds("x")
    got = [(r[0], r[1]) for r in df.select(first, last).collect()]
    base = 10 * 16777216
    assert got[:4] == [(base, base + 255), (base, base + 255), (16909060, 16909060), (0, 4294967295)]
    assert got[4:] == [(None, None)] * 3


def test_encoders_null_rules(spark):
    df = spark.createDataFrame([("Control", 49152), ("control", 49151), (None, None), (" Control", 1)],
                               "t string, p int")
    rows = df.select(indicator("t", "Control"), ephemeral_port("p")).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (0, 0), (0, 0), (0, 0)]


def test_ordinal_unknown_is_null(spark):
    got = [r[0] for r in one_col(spark, ["Low", "Medium", "High", "high", " Low", "Critical", None])
           .select(ordinal("x", SEVERITY_CODES)).collect()]
    assert got == [-1, 0, 1, None, None, None, None]


def test_location_parts(spark):
    df = one_col(spark, ["Pune", "a ,  b", "", None, "City, State, Extra", "Mumbai, Maharashtra"])
    got = [tuple(r) for r in df.select(city_part("x"), state_part("x")).collect()]
    assert got == [("Pune", None), ("a ", " b"), ("", None), (None, None), ("City", "State"),
                   ("Mumbai", "Maharashtra")]


def test_user_agent_parts(spark):
    df = one_col(spark, ["Agent/5.0 (X11; Linux) Engine/1 (extra) Tail/2", "curl", "Bot crawler", "A/1 (x",
                         "A/1.2", None])
    got = [tuple(r) for r in df.select(ua_product("x"), ua_version("x"), ua_platform("x")).collect()]
    assert got[0] == ("Agent", "5.0", ["X11", "Linux"])
    assert got[1] == ("curl", None, None)
    assert got[2] == ("Bot", None, None)
    assert got[3] == ("A", "1", None)
    assert got[4] == ("A", "1.2", None)
    assert got[5] == (None, None, None)


def test_header_check_examples(spark):
    ten = "x" * 10
    df = spark.createDataFrame(
        [(ten, 67, "TCP"), (ten, 68, "TCP"), (ten, 108, "TCP"), (ten, 109, "TCP"), (ten, 56, "UDP"),
         (ten, 48, "GRE"), (None, 48, "TCP"), (ten, None, "TCP"), (ten, 48, None), (ten, 56, " UDP")],
        "payload string, packet_length int, protocol string")
    diff = P.header_diff("packet_length", "payload")
    got = [r[0] for r in df.select(P.valid_headers(diff, "protocol")).collect()]
    assert got == [False, True, True, False, True, True, False, False, True, False]


def test_headroom_examples(spark):
    ten = "x" * 10
    df = spark.createDataFrame([(ten, "TCP"), (ten, "UDP"), (ten, "GRE"), (None, "TCP"), ("é" * 10, "ICMP")],
                               "payload string, protocol string")
    got = [tuple(r) for r in df.select(P.payload_min_diff("payload", "protocol"),
                                       P.payload_max_diff("payload", "protocol")).collect()]
    assert got == [(1392, 1432), (1444, 1444), (-10, -10), (None, None), (1444, 1444)]


def test_filler_hits_examples(spark):
    got = [tuple(r) for r in one_col(spark, ["dolore", "DOLORE magna", "lorem lorem lorem", None, ""])
           .select(filler_hits("x"), filler_hits("x") >= 3).collect()]
    assert got == [(2, False), (3, True), (1, False), (None, None), (0, False)]


def brute_entropy(text):
    if text is None:
        return None
    if not text:
        return 0.0
    n = len(text)
    return -sum(c / n * math.log2(c / n) for c in Counter(text).values())


# Made-up strings for the test, with non-ASCII letters, an emoji and line breaks.
ENTROPY_TEXTS = ["", "aaaa", "ab", "abcd", None, "Hello, wörld!\nLine two\ttab", "😀😀a", "ÅÅÅbb\u0000c",
                 "lorem ipsum dolor sit amet " * 40]


def test_entropy_matches_brute_force(spark):
    got = [r[0] for r in one_col(spark, ENTROPY_TEXTS).select(char_entropy("x")).collect()]
    for text, value in zip(ENTROPY_TEXTS, got):
        expected = brute_entropy(text)
        if expected is None:
            assert value is None
        else:
            assert value == pytest.approx(expected, abs=1e-12)
    assert got[:5] == [0.0, 0.0, 1.0, 2.0, None]


def test_trigrams(spark):
    got = [r[0] for r in one_col(spark, ["AbcD", "ab", None, "a😀bc", ""]).select(trigrams("x")).collect()]
    assert got == [["abc", "bcd"], [], None, ["a😀b", "😀bc"], []]
