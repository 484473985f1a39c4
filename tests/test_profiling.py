"""Profiles, reports and gates against values worked out by hand.  All rows are made up for the tests."""

import datetime as dt

import pytest

from requestscope.operators import evaluation as E
from requestscope.operators import profiling as P
from requestscope.operators import traffic as T


def table(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def values(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_missing_values_and_classes(spark):
    df = table(spark, "a int, `b.c` string, label string", (1, None, "x"), (None, None, "y"), (3, "", "y"), (4, None, None))
    assert values(P.missing_value_profile(df)) == [("b.c", 3, 75.0), ("a", 1, 25.0), ("label", 1, 25.0)]
    assert values(P.missing_value_profile(df.where("a = 99"))) == []
    assert values(P.class_distribution(df)) == [("y", 2, 2 / 3), ("x", 1, 1 / 3)]


def test_quartiles_whiskers_and_outliers(spark):
    long = table(spark, "label string, metric string, value double", *[("Attack", "length", float(v)) for v in (1, 2, 3, 4, 100)],
                 ("Normal", "length", 7.0), ("Normal", "length", None))
    rows = {r["label"]: tuple(r)[2:] for r in P.distribution_by_label(long).collect()}
    # Fences at 2 - 1.5 * 2 and 4 + 1.5 * 2: only 100 lies outside.
    assert rows["Attack"] == (5, 2.0, 3.0, 4.0, 2.0, 1.0, 4.0, 1)
    assert rows["Normal"][1:] == (7.0, 7.0, 7.0, 0.0, 7.0, 7.0, 0)
    summary = values(P.numeric_summary(long.where("label = 'Attack'")))[0]
    assert summary == ("length", 5, 22.0, pytest.approx(1902.5 ** 0.5), 1.0, 2.0, 3.0, 4.0, 100.0)
    assert values(P.numeric_summary(long.where("label = 'Normal'")), "count", "std") == [(1, None)]


def test_time_coverage_and_traffic(spark):
    day = dt.datetime(2024, 3, 1, 23, 59, 30)
    log = table(spark, "ts timestamp_ntz, created_at timestamp_ntz", (day, day), (day + dt.timedelta(seconds=45.5), None), (None, day))
    assert values(P.time_coverage(log), "span_seconds", "n_unparsed", "last_created") == [(45.5, 1, day)]
    assert values(P.traffic_by_hour_and_date(log)) == [("date", "2024-03-01", 1), ("date", "2024-03-02", 1), ("hour", "00", 1), ("hour", "23", 1)]


def test_approximate_profiles_stay_within_their_error(spark):
    day = dt.datetime(2024, 3, 1)
    log = table(spark, "ip string, created_at timestamp_ntz", *[(f"10.0.{i % 5}.{i % 50}", day) for i in range(1000)], (None, day))
    (_, requests, ips), = values(P.approx_distinct_per_day(log))
    assert requests == 1001 and abs(ips - 50) <= 2
    frequent = table(spark, "ip string", *[("a",)] * 150, *[("b",)] * 45, *[(f"c{i}",) for i in range(5)])
    assert sorted(values(P.heavy_hitters(frequent, "ip", 0.1, 0.075))) == [("a", 150.0, 0.75), ("b", 45.0, 0.225)]
    lengths = table(spark, "metric string, value int", *[("length", i) for i in range(1, 1001)])
    assert {q: v for _, q, v in values(P.approx_quantiles(lengths))} == {0.5: 500, 0.9: 900, 0.99: 990}


def scored(spark):
    """Two models: the first finds 9 of 10 attacks without an error, the second finds all with one false alarm."""
    rows = [("old", 1, int(i > 0), 0.9 if i else 0.1) for i in range(10)] + [("old", 0, 0, 0.2)] * 10
    rows += [("new", 1, 1, 0.9)] * 10 + [("new", 0, int(i == 0), 0.95 if i == 0 else 0.1) for i in range(10)]
    return table(spark, "model string, label int, prediction int, score double", *rows)


def test_gate_and_comparison(spark):
    metrics = E.binary_metrics(scored(spark))
    gate = {(r["model"], r["metric"]): (r["value"], r["passed"], r["model_passed"]) for r in E.quality_gate(metrics, (("recall", 0.95), ("accuracy", 0.95))).collect()}
    assert gate == {("old", "recall"): (0.9, False, False), ("old", "accuracy"): (0.95, True, False),
                    ("new", "recall"): (1.0, True, True), ("new", "accuracy"): (0.95, True, True)}
    rows = {r["metric"]: r for r in E.compare_models(metrics, E.roc_auc(scored(spark)), "old", "new").collect()}
    assert {m: r["trend"] for m, r in rows.items()} == {"accuracy": "same", "f1": "up", "precision": "down", "recall": "up", "roc_auc": "same"}
    assert {r["winner"] for r in rows.values()} == {"v2"}
    assert (rows["roc_auc"]["v1_value"], rows["roc_auc"]["v2_value"]) == (0.9, 0.9)


def test_report_by_class(spark):
    pairs = table(spark, "actual string, predicted string", ("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"))
    rows = {r[0]: r[1:] for r in values(E.multiclass_report(pairs, classes=["a", "b", "never"]))}
    assert rows["a"] == (1.0, 0.5, pytest.approx(2 / 3), 2) and rows["b"] == (pytest.approx(2 / 3), 1.0, pytest.approx(0.8), 2)
    assert rows["never"] == (0.0, 0.0, 0.0, 0)
    assert rows["macro avg"][1] == pytest.approx(0.5) and rows["weighted avg"][1] == pytest.approx(0.75)
