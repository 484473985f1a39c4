"""Per-request feature jobs: one projection over the source table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.functions import features as FT
from requestscope.functions.timeparse import parse_client_time
from requestscope.jobs import common as C
from requestscope.operators import reputation as R
from requestscope.operators.traffic import endpoint_features as endpoint_cols
from requestscope.operators.traffic import endpoint_signature_flags as endpoint_flags


def _log_with(spark, tables_dir, cols: dict) -> DataFrame:
    return C.prediction_log(spark, tables_dir).select("id", *[v.alias(k) for k, v in cols.items()])


def path_shape_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, FT.path_shape(F.col("path")))


def path_encoding_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, FT.path_encoding(F.col("path")))


def suspicious_path_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, {"suspicious_path": FT.suspicious_path(F.col("path"))})


def query_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, FT.query_shape(F.col("query")))


def sql_injection_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, {"sql_injection_score": FT.sql_injection_score(F.col("path"), F.col("query"))})


def body_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, FT.body_shape(F.col("body")))


def header_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, FT.header_shape(F.col("headers")))


def method_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log_with(spark, tables_dir, {"method_encoded": FT.method_encoded(F.col("method"))})


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = C.prediction_log(spark, tables_dir).withColumn("_ts", parse_client_time(F.col("timestamp")))
    cols = FT.time_shape(F.col("_ts"))
    return log.where(F.col("_ts").isNotNull()).select("id", *[v.alias(k) for k, v in cols.items()])


def response_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = C.cleaned_exports(spark, tables_dir)
    cols = FT.response_shape(F.col("status_code"), F.col("response_size"), F.col("response_time_ms"))
    return clean.select("id", *[v.alias(k) for k, v in cols.items()])


def label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.request_export(spark, tables_dir).select(
        "id", "label", FT.label_encoded(F.col("label")).alias("label_encoded"))


def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = C.request_events(spark, tables_dir)
    rows = FT.request_features(events, "serving", parsed_headers=True).withColumns(FT.serving_history_defaults())
    return rows.select("timestamp", "ip", "path", *FT.DEPLOYED_FEATURES)


def endpoint_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = endpoint_cols(C.access_rows(spark, tables_dir))
    return rows.select("ip", "method", "endpoint", "endpoint_length", "param_count", "has_query")


def endpoint_signature_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = endpoint_flags(C.access_rows(spark, tables_dir))
    return rows.select("ip", "method", "endpoint", "has_sql", "has_script", "has_path_traversal")


def ip_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ip_reputation(C.prediction_log(spark, tables_dir))


def ip_hourly_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = C.prediction_log(spark, tables_dir).withColumn("_ts", parse_client_time(F.col("timestamp")))
    rows = log.where(F.col("_ts").isNotNull()).select("id", "ip", "_ts")
    return R.attach_hourly_frequency(rows, ["id"], ts_col="_ts").select("id", "request_freq_per_hour")
