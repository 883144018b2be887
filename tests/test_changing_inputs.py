"""Deliveries that change, inputs rewritten in place, and columns where few values repeat very often."""

import datetime as dt

from pyspark.sql import functions as F

from seclens.operators import quantiles
from seclens.sources import events as event_source
from seclens.sources.storage import input_fingerprint, write_counted
from seclens.sources.upsert import merge_batch, read_table
from seclens.streaming import counts

LINES = "event_id bigint, received_at timestamp_ntz, ts string, attack_type string"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_quantiles_of_two_common_values_rank_only_small_bands(spark, monkeypatch):
    df = spark.range(60_000).select(F.when(F.col("id") % 2 == 0, 1.0).when(F.col("id") % 1000 == 1, F.col("id") / 1e5 + 1)
                                    .otherwise(2.0).alias("x"))
    ranked, pick = [], quantiles._pick
    monkeypatch.setattr(quantiles, "_pick", lambda d, targets: (
        ranked.extend(t.size for t in targets if t.value is None), pick(d, targets)))
    found = quantiles.exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.5005, 0.9], band_rows=40)["x"]
    values = sorted(r[0] for r in df.collect())
    for p, q in zip([0.1, 0.25, 0.5, 0.5005, 0.9], found):
        k = p * (len(values) - 1)
        low, high = values[int(k)], values[min(int(k) + 1, len(values) - 1)]
        assert abs(q - (low + (k - int(k)) * (high - low))) < 1e-9
    assert all(size <= 40 for size in ranked)


def test_upsert_follows_an_event_whose_time_changes(spark, scratch):
    lines = [(1, at(1), None, "a"), (1, at(2), "2024-01-01 05:00:00", "b"), (2, at(2), "2024-01-02 00:00:00", "a"),
             (1, at(3), "2024-01-03 00:00:00", "c"), (3, at(3), "2024-01-01 00:00:00", "a")]
    df = spark.createDataFrame(lines, LINES)
    for name, batches in (("daily", [1, 2, 2, 3]), ("single", [None])):
        for day in batches:
            merge_batch(f"{scratch}/{name}", df if day is None else df.where(F.dayofmonth("received_at") == day))
        stored = {r["event_id"]: r["attack_type"] for r in read_table(spark, f"{scratch}/{name}", df.schema).collect()}
        assert stored == {1: "c", 2: "a", 3: "a"}
        assert read_table(spark, f"{scratch}/{name}", df.schema).count() == 3


def test_rewritten_file_changes_the_fingerprint(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a\n1\n")
    before = input_fingerprint([spark.read.csv(str(path))], {})
    assert before == input_fingerprint([spark.read.csv(str(path))], {})
    path.write_text("a\n1\n2\n")
    assert before != input_fingerprint([spark.read.csv(str(path))], {})


def test_counts_are_stored_beside_the_table(spark, scratch):
    found = write_counted(spark.range(10), f"{scratch}/t", rows=F.count(F.lit(1)), even=F.count_if(F.col("id") % 2 == 0))
    stored = {r["name"]: r["n"] for r in spark.read.parquet(f"{scratch}/t_counts").collect()}
    assert found == stored == {"rows": 10, "even": 5}


def test_csv_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Timestamp,Attack Type\n2024-01-01 00:00:00,Malware\n")
    (tmp_path / "b.csv").write_text("Attack Type,Timestamp\nDDoS,2024-01-02 00:00:00\n")
    rows = event_source.read_events_csv(spark, str(tmp_path)).select("ts", "attack_type").collect()
    assert sorted(map(tuple, rows)) == [("2024-01-01 00:00:00", "Malware"), ("2024-01-02 00:00:00", "DDoS")]


def test_events_count_by_their_first_delivery(spark, scratch):
    time = "2024-01-01 00:00:00"
    slices = [[(1, at(1, 1), time, None), (1, at(1, 2), time, "a"), (2, at(1, 3), None, "a"), (3, at(1, 4), time, "a")],
              [(2, at(1, 5), time, "a"), (3, at(1, 6), time, "b"), (4, at(2), time, "a"), (5, at(9), time, "a")]]
    for lines in slices:
        spark.createDataFrame(lines, LINES).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(LINES).parquet(f"{scratch}/in")
        counts.start_daily_counts(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    rows = counts.read_daily_counts(spark, f"{scratch}/out").collect()
    assert [(r["attack_type"], r["n"]) for r in rows] == [("a", 2)]
