"""Address, place and time-series operators against brute-force versions on small made-up rows."""

import datetime as dt
import ipaddress
import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from seclens.functions.network import ipv6_to_hex
from seclens.operators import bursts, dualstack, forecast, graph, nearest, quantiles, sessions, spelling


def test_ipv6_text(spark):
    texts = ["::", "::1", "1::", "2001:db8::17", "2001:DB8:0:0:0:0:0:17", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "::ffff:192.0.2.7",
             "1:2:3:4:5:6:1.2.3.4", "::1.2.3.4", "64:ff9b::0102:0304", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", ":1", "1:", "12345::", "g::", "",
             "::1%eth0", "[::1]", "::1/64", " ::1", "1.2.3.4", "::1.2.3.256", "1:2:3:4:5:6:7:1.2.3.4", "1:2:3:4::5:6:7:8", "::1\n", "1:2:3:4:5:6:7:8::"]
    found = {r["ip"]: r["hex"] for r in spark.createDataFrame([(t,) for t in texts], "ip string").withColumn("hex", ipv6_to_hex("ip")).collect()}
    for text in texts:
        try:
            expected = None if "%" in text else f"{int(ipaddress.IPv6Address(text)):032x}"
        except ValueError:
            expected = None
        assert found[text] == expected, text


def test_dual_stack_location(spark):
    """Blocks made up for the test: nested, overlapping without alignment, equal in size, reversed."""
    six = [(1, "2001:db8::", "2001:db8:ffff:ffff:ffff:ffff:ffff:ffff"), (2, "2001:db8:0:1::", "2001:db8:0:1:ffff:ffff:ffff:ffff"), (3, "2001:db8::5", "2001:db8::1b"),
           (4, "2001:db8::9", "2001:db8::1f"), (5, "::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"), (6, "9::9", "9::8"), (7, "2001:db8::5", "2001:db8::1b")]
    blocks6 = spark.createDataFrame([(i, f"{int(ipaddress.ip_address(a)):032x}", f"{int(ipaddress.ip_address(b)):032x}", f"c{i}", None, float(i), 0.0) for i, a, b in six],
                                    "block_id long, ip_start string, ip_end string, country string, city string, lat double, lon double")
    blocks4 = spark.createDataFrame([(1, 3221225984, 3221226239, "four", "x", 4.0, 4.0)],
                                    "block_id long, ip_start long, ip_end long, country string, city string, lat double, lon double")
    addresses = ["2001:db8::7", "2001:DB8:0:0::1a", "2001:db8::1c", "2001:db8:0:1::", "2001:db8:7::", "::1", "::ffff:c000:207", "192.0.2.9", "::ffff:8.8.8.8", "[::1]", None]
    events = spark.createDataFrame([(i, a, "192.0.2.1") for i, a in enumerate(addresses * 2)], "event_id long, src_ip string, dst_ip string")
    found = {r["event_id"]: r for r in dualstack.locate_dual_stack(events, blocks4, blocks6).collect()}
    assert len(found) == len(addresses) * 2
    sizes = {i: (int(ipaddress.ip_address(b)) - int(ipaddress.ip_address(a)), i, ipaddress.ip_address(a), ipaddress.ip_address(b)) for i, a, b in six}
    for i, address in enumerate(addresses * 2):
        r = found[i]
        if address in ("192.0.2.9", "::ffff:c000:207"):
            assert (r["src_family"], r["src_country"]) == (4 if "." in address else 6, "four")
        elif address in (None, "[::1]", "::ffff:8.8.8.8"):
            assert (r["src_family"], r["src_country"]) == (6 if address == "::ffff:8.8.8.8" else None, None)
        else:
            best = min((size, b) for size, b, first, last in sizes.values() if first <= ipaddress.ip_address(address) <= last)
            assert (r["src_family"], r["src_country"], r["src_lat"]) == (6, f"c{best[1]}", float(best[1]))
        assert (r["dst_family"], r["dst_country"]) == (4, "four")


@pytest.mark.parametrize("block", [5, 100, 86_400])
def test_sessions_do_not_depend_on_blocks(spark, block):
    draw = random.Random(block)
    start = dt.datetime(2024, 1, 1)
    rows = [(src, start + dt.timedelta(seconds=draw.randrange(2_000)), draw.choice(["x", "y", "z", None])) for src in "ab" for _ in range(90)]
    expected = {}
    for src in "ab":
        times = sorted(r[1:] for r in [(s, t, d or "") for s, t, d in rows] if r[0] == src)
        runs = []
        for t, target in times:
            if not runs or (t - runs[-1][-1][0]).total_seconds() > 30:
                runs.append([])
            runs[-1].append((t, target))
        expected |= {(src, run[0][0]): (run[-1][0], len(run), len({d for _, d in run if d})) for run in runs}
    df = spark.createDataFrame(rows, "src_ip string, event_time timestamp_ntz, dst_ip string")
    found = sessions.sessions(df, gap=30, block=block).collect()
    assert {(r["src_ip"], r["session_start"]): (r["session_end"], r["events"], r["targets"]) for r in found} == expected


def test_grouped_quantiles(spark):
    draw = random.Random(2)
    groups = {"many": [draw.gauss(0, 1e5) for _ in range(900)], "same": [7.5] * 50, "one": [-3.0], "small": [1.0, 2.0, 4.0, 1e-9], None: [5.0, -5.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]] + [("empty", None)], "g string, v double")
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    found = {r["g"]: r["quantiles"] for r in quantiles.grouped_quantiles(df, {"g": F.col("g")}, F.col("v"), probs).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(found[g], np.quantile(values, probs), rtol=1e-12)


def series(spark, counts):
    first = dt.date(2023, 1, 1)
    return spark.createDataFrame([(name, first + dt.timedelta(i), n) for name, values in counts.items() for i, n in enumerate(values)],
                                 "attack_type string, event_date date, n long")


def test_forecasts_rest_on_counts_a_week_old(spark):
    draw = random.Random(4)
    values = [draw.randrange(20) + 10 * (i % 7 == 2) for i in range(500)]
    changed = [n if i < 450 else n + 1000 for i, n in enumerate(values)]
    found, other = ({(r["attack_type"], r["event_date"]): r for r in forecast.weekly_forecast(series(spark, {"x": v, "short": v[:28], "new": v[:30]})).collect()}
                    for v in (values, changed))
    day = dt.date(2023, 1, 1)
    assert len([k for k in found if k[0] == "x"]) == 371 and not [k for k in found if k[0] == "short"] and len([k for k in found if k[0] == "new"]) == 9
    assert all(found["x", day + dt.timedelta(i)]["forecast"] == other["x", day + dt.timedelta(i)]["forecast"] for i in range(136, 457))
    assert found["x", day + dt.timedelta(457)]["forecast"] != other["x", day + dt.timedelta(457)]["forecast"]
    tested = [(found["x", day + dt.timedelta(i)]["forecast"], values[i], values[i - 7]) for i in range(136, 500)]
    assert sum((f - n) ** 2 for f, n, _ in tested) < sum((b - n) ** 2 for _, n, b in tested)
    assert all(found["x", day + dt.timedelta(i)]["n"] is None for i in range(500, 507))


def test_bursts_are_the_heaviest_labelling(spark):
    draw, first = random.Random(6), dt.date(2023, 1, 1)
    made = {f"s{k}": [draw.choice([0, 1, 2, 3, 9, 14]) for _ in range(draw.randint(1, 11))] for k in range(60)}
    made |= {"planted": [3] * 40 + [9] * 6 + [3] * 40, "none": [0] * 30}
    found = {name: [] for name in made}
    for r in bursts.attack_bursts(series(spark, made).orderBy(F.rand(1))).collect():
        found[r["attack_type"]].append(((r["burst_start"] - first).days, (r["burst_end"] - first).days, r["n"]))
    assert found["planted"] == [(40, 45, 54)] and not found["none"]
    for name, counts in made.items():
        assert all(n == sum(counts[a:b + 1]) for a, b, n in found[name])
        if len(counts) > 11:
            continue
        mean = sum(counts) / len(counts)

        def weight(labels, counts=counts, mean=mean):
            bursts_begun = sum(b and not a for a, b in zip((0, *labels), labels))
            return sum(b * (n * math.log(2) - mean) for b, n in zip(labels, counts)) - bursts_begun * math.log(len(counts))

        chosen = tuple(int(any(a <= i <= b for a, b, _ in found[name])) for i in range(len(counts)))
        assert math.isclose(weight(chosen), max(map(weight, product((0, 1), repeat=len(counts)))), abs_tol=1e-9)


def test_address_groups_around_a_hub(spark):
    hub = [("1.1.1.1", None, f"10.0.{i // 250}.{i % 250}") for i in range(600)]
    chain = [(f"20.0.0.{i}", f"20.0.0.{i + 1}", None) for i in range(60)]
    other = [("9.9.9.9", "bad", None), ("9.9.9.9", None, "9.9.9.9"), (None, None, None), ("8.8.8.8", "::1", "08.8.8.8")]
    rows = hub + chain + other
    df = spark.createDataFrame(rows * 2, "src_ip string, proxy_ip string, dst_ip string").repartition(3)
    found = {r["address"]: (r["group_id"], r["group_size"]) for r in graph.address_groups(df).collect()}
    assert all(found[a] == ("1.1.1.1", 601) for a, _, b in hub for a in (a, b)) and all(found[a] == ("20.0.0.0", 61) for a, *_ in chain)
    assert found["9.9.9.9"] == ("9.9.9.9", 1) and found["8.8.8.8"] == found["08.8.8.8"] == ("08.8.8.8", 2)
    assert len(found) == 601 + 61 + 1 + 2
    assert graph.address_groups(df.limit(0)).count() == 0


def test_nearest_place_at_the_date_line_and_poles(spark):
    draw = random.Random(8)
    places = [(i, f"p{i}", "s", draw.uniform(-90, 90), draw.choice([-179.9, 179.9, draw.uniform(-180, 180)])) for i in range(300)]
    places += [(i, f"t{i}", None, 10.0, 20.0) for i in range(400, 430)] + [(399, "near", None, 10.000001, 20.0)]
    points = [(draw.uniform(-90, 90), draw.choice([-180.0, 180.0, draw.uniform(-180, 180)])) for _ in range(80)] + [(90.0, 0.0), (-90.0, 50.0), (10.0, 20.0)]
    place_rows = spark.createDataFrame(places, "geonameid long, name string, state string, lat double, lon double")
    point_rows = spark.createDataFrame(points * 2, "lat double, lon double")
    found = nearest.add_nearest_place(point_rows, place_rows).collect()
    assert len(found) == 2 * len(points)
    for r in found:
        lat, lon = math.radians(r["lat"]), math.radians(r["lon"])
        distances = {}
        for i, _, _, a, b in places:
            a, b = math.radians(a), math.radians(b)
            distances[i] = 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((a - lat) / 2) ** 2 + math.cos(a) * math.cos(lat) * math.sin((b - lon) / 2) ** 2)))
        best = min(i for i, d in distances.items() if d <= min(distances.values()) + 0.001)
        assert r["geonameid"] == best and math.isclose(r["distance_km"], distances[best], abs_tol=1e-6)
    assert {r["geonameid"] for r in nearest.add_nearest_place(point_rows, place_rows.limit(0)).collect()} == {None}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_cities(spark):
    draw = random.Random(10)
    names = sorted({"".join(draw.choices("abcé ", k=draw.randint(1, 12))) for _ in range(300)} | {"Pune", "Nagpur", "PUNE"})
    lookup = [(n, i, float(i), 0.0, draw.choice([5, 50]), "name") for i, n in enumerate(names)] + [("puna", 999, 0.0, 0.0, 10**6, "alias")]
    cities = {"pune", "Nagpu", "", "x" * 5_000}
    for n in draw.choices(names, k=150):
        letters = list(n)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(letters) + 1)
            letters[at:at + draw.randint(0, 1)] = draw.choice(["", "b", "É"])
        cities.add("".join(letters))
    rows = spark.createDataFrame([(i, c) for i, c in enumerate([*cities, None, "pune"])], "event_id long, city string")
    found = spelling.geocode_misspelled(rows, spark.createDataFrame(lookup, "key string, geonameid long, lat double, lon double, population long, source string")).collect()
    assert len(found) == len(cities) + 2

    def fold(text):
        return "".join(c.lower() if c.isascii() else c for c in text)

    for r in found:
        city = fold(r["city"] or "")
        allowed = 0 if len(city) <= 3 else 1 if len(city) <= 7 else 2
        near = [(edits(city, fold(n)), -population, i, n) for n, i, _, _, population, source in lookup
                if city and source == "name" and abs(len(n) - len(city)) <= allowed]
        best = min((c for c in near if c[0] <= allowed), default=(None, None, None, None))
        assert (r["distance"], r["matched_name"]) == (best[0], best[3])
        assert r["lat"] == (None if best[2] is None else float(best[2]))
