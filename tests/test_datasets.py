"""Datasets and feature preparation on small rows with results worked out by hand.

All requests and addresses below are made up for the tests.
"""

import math

import pytest

from requestscope.plans import datasets, preparation


def test_waf_dataset_drops_requests_the_firewall_saw(spark):
    access = spark.createDataFrame(
        [("10.0.0.1", "GET", "/a?x=1&y=2", 200)] * 2 + [("10.0.0.2", "GET", "/b' OR 1=1", 200), (None, "GET", None, 400)],
        "ip string, method string, endpoint string, status int")
    waf = spark.createDataFrame([("10.0.0.2", "GET", "/b' OR 1=1", 403, 1), (None, "GET", None, None, 1)],
                                "ip string, method string, endpoint string, status int, attack int")
    rows = sorted(tuple(r)[2:] for r in datasets.build_waf_labeled_dataset(access, waf).fillna("-", ["endpoint"]).collect())
    assert rows == [("-", None, None, None, None, 1, None, None, None),
                    ("/a?x=1&y=2", 200, 10, 1, 1, 0, 0, 0, 0), ("/a?x=1&y=2", 200, 10, 1, 1, 0, 0, 0, 0),
                    ("/b' OR 1=1", 403, 10, 0, 0, 1, 1, 0, 0)]


def test_anova_ranks_features(spark):
    rows = [(0, 1.0, 7.0, 0.0), (0, 2.0, 7.0, 0.0), (0, 3.0, 7.0, None), (1, 4.0, 7.0, 1.0), (1, 5.0, 7.0, 1.0), (1, 6.0, 7.0, 1.0)]
    df = spark.createDataFrame(rows, "label int, a double, b double, c double")
    found = {r.feature: (r.position, r.f_score, r["rank"], r.selected)
             for r in preparation.select_k_best(df, 1, ("a", "b", "c")).collect()}
    assert found["a"][1] == pytest.approx(13.5)
    assert found == {"a": (1, found["a"][1], 2, False), "b": (2, None, 3, False), "c": (3, math.inf, 1, True)}


def test_standardized_columns_use_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, None, 3.0), (3, 5.0, 3.0)], "id int, a double, b double")
    rows = preparation.standardize_features(df, features=("a", "b")).orderBy("id").collect()
    deviation = (14 / 3) ** 0.5
    assert [r.a for r in rows] == pytest.approx([-1 / deviation, -2 / deviation, 3 / deviation])
    assert [r.b for r in rows] == [0.0, 0.0, 0.0]
    given = preparation.standardize_features(df, {"a": (1.0, 2.0)}).orderBy("id").collect()
    assert [r.a for r in given] == [0.0, -0.5, 2.0]


def test_model_input_is_finite_and_in_order(spark):
    df = spark.createDataFrame([(1, math.nan, 2.0), (2, None, math.inf)], "id long, y double, x double")
    clean = preparation.sanitize_features(df, ("x", "y")).orderBy("id")
    assert clean.columns == ["id", "x", "y"] and [tuple(r) for r in clean.collect()] == [(1, 2.0, 0.0), (2, 0.0, 0.0)]
    with pytest.raises(ValueError, match="z"):
        preparation.sanitize_features(df, ("x", "z"))
    stored = spark.createDataFrame([(1, None, "1")], "id int, x int, label_encoded string")
    assert preparation.load_training_dataset(stored, ("x", "y")).first().asDict() == {"id": 1, "x": 0.0, "label": 1}


def test_attack_types_are_numbered_by_code_point(spark):
    types = spark.createDataFrame([("b",), ("a",), ("B",)], "attack_type string")
    assert {tuple(r) for r in preparation.encode_attack_types(types).collect()} == {("B", 0), ("a", 1), ("b", 2)}
