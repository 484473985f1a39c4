"""Distributed operators checked against brute-force versions on small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from requestscope.operators import evaluation as E
from requestscope.operators.joins import salted_lookup_join
from requestscope.operators.profiling import exact_quantiles
from requestscope.operators.ranking import hash_row_number, running_totals
from requestscope.operators.reputation import attach_hourly_frequency, attach_ip_reputation, ip_reputation
from requestscope.operators.traffic import requests_per_minute, response_size_histogram, traffic_spike_zscore


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(0, 5)) for g in ("a", "b") for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, n int")
    got = {(r.g, r.v): r.cum_n for r in running_totals(df, ["g"], "v", ["n"], buckets=8).collect()}
    for g in ("a", "b"):
        acc = 0
        for _, v, n in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            acc += n
            assert got[(g, v)] == acc


def test_hash_row_number_is_a_permutation(spark):
    df = spark.range(500).withColumn("g", F.col("id") % 3).withColumn("h", F.xxhash64("id"))
    out = hash_row_number(df, ["g"], "h", bucket_bits=4).collect()
    for g in range(3):
        nums = sorted(r.row_num for r in out if r.g == g)
        assert nums == list(range(1, len(nums) + 1))
    order = sorted((r for r in out if r.g == 0), key=lambda r: r.row_num)
    assert [r.h for r in order] == sorted(r.h for r in order)


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    values = [rnd.randint(0, 50) for _ in range(401)] + [None]
    df = spark.createDataFrame([("m", v) for v in values], "metric string, value int")
    got = {r.q: r.value for r in exact_quantiles(df, ["metric"], "value", [0.25, 0.5, 0.75, 0.9]).collect()}
    arr = np.array([v for v in values if v is not None], dtype=float)
    for q in (0.25, 0.5, 0.75, 0.9):
        assert abs(got[q] - np.quantile(arr, q)) < 1e-9


def test_auc_matches_pairwise_count_with_ties(spark):
    rnd = random.Random(7)
    rows = [(i, "m", rnd.randint(0, 1), 0, round(rnd.random(), 1)) for i in range(300)]
    scored = spark.createDataFrame(rows, "id long, model string, label int, prediction int, score double")
    got = E.roc_auc(scored).first()
    pos = [r[4] for r in rows if r[2] == 1]
    neg = [r[4] for r in rows if r[2] == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(got.roc_auc - wins / (len(pos) * len(neg))) < 1e-12
    curve = sorted(E.roc_curve(scored).collect(), key=lambda r: -r.threshold)
    assert curve[0].fpr == 0.0 and curve[-1].tpr == 1.0 and curve[-1].fpr == 1.0
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(curve, curve[1:]))


def test_binary_metrics_known_confusion_counts(spark):
    rows = [(1, 1)] * 581 + [(0, 1)] * 7 + [(1, 0)] * 44 + [(0, 0)] * 651
    scored = spark.createDataFrame([(i, "m", lab, pre, float(pre)) for i, (lab, pre) in enumerate(rows)],
                                   "id long, model string, label int, prediction int, score double")
    m = E.binary_metrics(scored).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.9602, 0.9881, 0.9296, 0.958)


def test_reputation_defaults_and_hot_key_split(spark):
    # One hot ip holding most rows, one ordinary, null and '' ips.
    rows = [(i, "10.0.0.1", "Attack" if i % 3 else None) for i in range(2000)]
    rows += [(5000, "10.0.0.2", "attack"), (5001, "10.0.0.2", None), (5002, None, "Attack"), (5003, "", None)]
    df = spark.createDataFrame(rows, "id long, ip string, label string")
    prof = ip_reputation(df)
    out = {r.id: r for r in attach_ip_reputation(df, prof, ["id"]).collect()}
    assert len(out) == len(rows)
    assert (out[5000].ip_request_count, out[5000].ip_attack_rate, out[5000].is_high_risk_ip) == (2, 0.5, 0)
    assert (out[5002].ip_request_count, out[5002].ip_attack_rate, out[5002].is_high_risk_ip) == (1, 0.0, 0)
    assert out[5003].ip_request_count == 1 and out[0].ip_request_count == 2000


def test_salted_join_keeps_every_row_once(spark):
    rows = spark.range(3000).withColumn("k", F.when(F.col("id") < 2500, "hot").otherwise(F.col("id").cast("string")))
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = salted_lookup_join(rows, table, ["k"], "n", ["id"], salt_buckets=8, hot_share=0.01)
    assert joined.count() == 3000
    assert joined.where(F.col("k") == "hot").select(F.min("n"), F.max("n")).first() == (2500, 2500)


def test_hourly_frequency_counts_later_rows_and_null_ip(spark):
    df = spark.createDataFrame([(1, "a", "2024-03-01 10:05:00"), (2, "a", "2024-03-01 10:59:59"),
                                (3, "a", "2024-03-01 11:00:00"), (4, None, "2024-03-01 10:10:00"),
                                (5, None, "2024-03-01 10:11:00")], "id long, ip string, t string") \
        .withColumn("ts", F.col("t").cast("timestamp_ntz"))
    out = {r.id: r.request_freq_per_hour for r in attach_hourly_frequency(df, ["id"], ts_col="ts").collect()}
    assert out == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1}


def test_minute_series_and_zscore_ceiling(spark):
    times = ["2024-03-01 00:00:10", "2024-03-01 00:03:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").withColumn("time", F.col("t").cast("timestamp_ntz"))
    assert [r.requests for r in requests_per_minute(df).collect()] == [1, 0, 0, 1]
    burst = ["2024-03-01 23:58:00"] + ["2024-03-02 00:07:30"] * 50
    series = requests_per_minute(spark.createDataFrame([(t,) for t in burst], "t string")
                                 .withColumn("time", F.col("t").cast("timestamp_ntz")))
    last = traffic_spike_zscore(series).orderBy(F.col("minute").desc()).first()
    window = np.array([1] + [0] * 8 + [50], dtype=float)
    expected = (50 - window.mean()) / window.std(ddof=1)
    assert abs(last.z - expected) < 1e-9 and last.z < 9 / 10 ** 0.5 and not last.is_spike
    assert last.baseline_z is None and last.alert is False


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0,), (50,), (100,), (100,)], "size long")
    bins = response_size_histogram(df).collect()
    assert len(bins) == 50 and sum(b["count"] for b in bins) == 4
    assert bins[0]["count"] == 1 and bins[25]["count"] == 1 and bins[49]["count"] == 2
    same = response_size_histogram(spark.createDataFrame([(7,), (7,)], "size long")).collect()
    assert [(b.bin, b.bin_lo, b.bin_hi, b["count"]) for b in same] == [(1, 7.0, 7.0, 2)]
