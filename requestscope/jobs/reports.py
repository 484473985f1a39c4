"""Dashboard and review-quality report jobs over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.jobs import common as C
from requestscope.operators import reports as RP
from requestscope.operators.corrections import apply_label_corrections as apply_corrections
from requestscope.operators.evaluation import confusion_matrix as confusion
from requestscope.operators.evaluation import multiclass_report
from requestscope.plans.datasets import rule_attack_type_col

VERDICTS = ("Attack", "Normal")


def list_predictions(spark: SparkSession, tables_dir: str, date_from=None, date_to=None, labeled=None,
                     page: int = 1, page_size: int = RP.DEFAULT_PAGE_SIZE) -> DataFrame:
    return RP.list_predictions(C.prediction_log(spark, tables_dir), date_from, date_to, labeled, page, page_size)


def prediction_summary(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return RP.prediction_summary(C.prediction_log(spark, tables_dir), date_from, date_to)


def prediction_timeline(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return RP.prediction_timeline(C.prediction_log(spark, tables_dir), date_from, date_to)


def list_classified_attacks(spark: SparkSession, tables_dir: str, date_from=None, date_to=None,
                            attack_type=None, page: int = 1, page_size: int = RP.DEFAULT_PAGE_SIZE) -> DataFrame:
    return RP.list_classified_attacks(C.prediction_log(spark, tables_dir), date_from, date_to, attack_type,
                                      page, page_size)


def attack_type_breakdown(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return RP.attack_type_breakdown(C.prediction_log(spark, tables_dir), date_from, date_to)


def daily_attack_breakdown(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return RP.daily_attack_breakdown(C.prediction_log(spark, tables_dir), date_from, date_to)


def filter_predictions(spark: SparkSession, tables_dir: str, date_from=None, date_to=None, labeled=None,
                       attack_type=None) -> DataFrame:
    return RP.filter_predictions(C.prediction_log(spark, tables_dir), date_from, date_to, labeled, attack_type)


def correction_rate_by_attack_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    corrected = apply_corrections(C.prediction_log(spark, tables_dir), C.label_corrections(spark, tables_dir))
    rows = corrected.where((F.col("prediction") == "Attack") & F.col("label").isNotNull())
    out = rows.groupBy("attack_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviewed"),
        F.count_if(F.col("label") == "Normal").cast("bigint").alias("overturned"))
    return (out.withColumn("overturn_rate", F.col("overturned") / F.col("reviewed"))
               .orderBy(F.col("reviewed").desc(), F.col("attack_type").asc_nulls_last()))


def _reviewed_pairs(spark, tables_dir) -> DataFrame:
    log = C.prediction_log(spark, tables_dir)
    return log.where(F.col("label").isNotNull()).select(F.col("label").alias("actual"),
                                                        F.col("prediction").alias("predicted"))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multiclass_report(_reviewed_pairs(spark, tables_dir), classes=VERDICTS)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion(_reviewed_pairs(spark, tables_dir), VERDICTS)


def typer_agreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = C.prediction_log(spark, tables_dir)
    rows = log.where((F.col("label") == "Attack") & (F.col("prediction") == "Attack")
                     & F.col("attack_type").isNotNull())
    pairs = rows.select(rule_attack_type_col().alias("actual"), F.col("attack_type").alias("predicted"))
    return multiclass_report(pairs)
