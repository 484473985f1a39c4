"""Detector evaluation jobs over logged model scores and reviewed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.jobs import common as C
from requestscope.operators import evaluation as E
from requestscope.session import new_work_dir


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.build_scored_table(C.model_scores(spark, tables_dir), C.prediction_log(spark, tables_dir))


def build_scored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored table, written once; every evaluation reads the same rows."""
    out = new_work_dir(spark, "scored_table")
    scored(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.binary_metrics(scored(spark, tables_dir)).select(
        "model", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "n_test", "n_attack")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_curve(scored(spark, tables_dir)).select("model", "threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(scored(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.quality_gate(E.binary_metrics(scored(spark, tables_dir))).select(
        "model", "metric", "value", "threshold", "passed", "model_passed")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scored(spark, tables_dir).persist()
    return E.compare_models(E.binary_metrics(rows), E.roc_auc(rows))


def daily_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC and F1 per model per day of traffic (created_at date)."""
    log = C.prediction_log(spark, tables_dir)
    rows = E.build_scored_table(C.model_scores(spark, tables_dir), log)
    days = log.select("id", F.to_date("created_at").alias("day"))
    dated = rows.join(days, "id", "inner")
    groups = ["day", "model"]
    auc = E.roc_auc(dated, groups).select(*groups, "roc_auc")
    metrics = E.binary_metrics(dated, groups, decimals=None).select(
        *groups, F.col("n_test").alias("n"), F.col("n_attack").alias("n_pos"), "f1")
    return metrics.join(auc, groups, "left").select("day", "model", "n", "n_pos", "roc_auc", "f1") \
        .orderBy("day", "model")
