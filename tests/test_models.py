"""Training, validation and scoring with small models.  All requests are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from requestscope.functions.features import CANDIDATE_FEATURES, DEPLOYED_FEATURES
from requestscope.jobs import models
from requestscope.plans.preparation import selected_features, selected_outside
ATTACK = {"path": "/etc/passwd/../cmd.exe", "query": "q=1 UNION SELECT x FROM y&%27--"}


@pytest.fixture(scope="module")
def features(spark):
    """Attacks have long queries, and the rest of the columns is noise."""
    rng = random.Random(6)
    rows = [(i, *[float(rng.randrange(5)) for _ in CANDIDATE_FEATURES], i % 3 // 2) for i in range(600)]
    df = spark.createDataFrame(rows, ["id", *CANDIDATE_FEATURES, "label"])
    return df.withColumn("query_special_chars", F.col("label") * 10 + F.col("hour")).withColumn("label", F.col("label").cast("int")).persist()


def requests(spark, rows):
    return spark.createDataFrame(rows, "timestamp string, ip string, method string, path string, query string, headers map<string,string>, body string")


def test_holdouts_select_features_in_one_pass(features):
    marked = features.withColumn("holdouts", (F.col("id") % 4).cast("int"))
    chosen = selected_outside(marked, 2, k=7)
    assert chosen == [selected_features(marked.where(F.col("holdouts").bitwiseAND(bit) == 0), k=7) for bit in (1, 2)]
    assert chosen[0] != chosen[1]


def test_models_share_their_rows_and_are_trained_once(spark, monkeypatch):
    built, trained = [], []
    monkeypatch.setattr(models, "path_exists", lambda spark, path: bool(trained))
    monkeypatch.setattr(models, "_model_rows", lambda spark, tables: built.append(tables) or "rows")
    monkeypatch.setattr(models, "saved_detector", lambda spark, tables, rows: trained.append(rows) or "detector")
    monkeypatch.setattr(models, "saved_typer", lambda spark, tables, rows: trained.append(rows) or ("typer", "classes"))
    assert models.saved_models(spark, "t") == models.saved_models(spark, "t") == ("detector", "typer", "classes")
    assert built == ["t"] and trained == ["rows", "rows", None, None]
