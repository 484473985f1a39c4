"""Shared helpers of the jobs: reading the named tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.functions.timeparse import parse_client_time
from requestscope.session import new_work_dir, table_path
from requestscope.sources import tables
from requestscope.sources.access_log import parse_access_lines
from requestscope.sources.cleaning import clean_requests
from requestscope.sources.waf_audit import parse_audit_records


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_prediction_log(spark, table_path(tables_dir, "prediction_log"))


def request_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_request_export(spark, table_path(tables_dir, "request_export"))


def request_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_request_events(spark, table_path(tables_dir, "request_events"))


def label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_label_corrections(spark, table_path(tables_dir, "label_corrections"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_model_scores(spark, table_path(tables_dir, "model_scores"))


def access_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_access_lines(spark.read.parquet(table_path(tables_dir, "access_lines")))


def waf_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_audit_records(spark.read.parquet(table_path(tables_dir, "waf_audit")))


def cleaned_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_requests(request_export(spark, tables_dir))


def stored_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned exports, written once for jobs that read them several times."""
    out = new_work_dir(spark, "cleaned_exports")
    cleaned_exports(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def client_days(log: DataFrame):
    """First and last day of parseable client time in a log (one small aggregate)."""
    day = F.to_date(parse_client_time(F.col("timestamp")))
    row = log.where(F.col("label").isNotNull()).agg(F.min(day), F.max(day)).first()
    return row[0], row[1]
