"""Data profiling, traffic and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.functions import features as FT
from requestscope.functions.timeparse import parse_client_time
from requestscope.jobs import common as C
from requestscope.operators import profiling as PR
from requestscope.operators import traffic as TR

LENGTH_METRICS = ("path_length", "query_length", "body_length", "header_count")


def _lengths(log: DataFrame, metrics=LENGTH_METRICS, keep=()) -> DataFrame:
    """Long table (metric, value) of request part lengths and header counts."""
    cols = {}
    cols.update(FT.path_shape(F.col("path")))
    cols.update(FT.query_shape(F.col("query")))
    cols.update(FT.body_shape(F.col("body")))
    cols.update(FT.header_shape(F.col("headers")))
    entries = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), cols[m].cast("bigint").alias("value"))
                                  for m in metrics]))
    return log.select(*keep, entries.alias("e")).select(*keep, "e.*")


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.missing_value_profile(C.request_export(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.class_distribution(C.cleaned_exports(spark, tables_dir), "label")


def top_values(spark: SparkSession, tables_dir: str, column: str = "ip", k: int = 10) -> DataFrame:
    if column not in ("ip", "method", "path"):
        raise ValueError("column must be one of ip, method, path")
    return PR.top_values(C.prediction_log(spark, tables_dir), column, k)


def crosstab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.crosstab_counts(C.prediction_log(spark, tables_dir), "method", "label")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.numeric_summary(_lengths(C.prediction_log(spark, tables_dir)))


def distribution_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = C.prediction_log(spark, tables_dir).where(F.col("label").isNotNull())
    return PR.distribution_by_label(_lengths(log, keep=("label",)))


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = C.prediction_log(spark, tables_dir).withColumn("ts", parse_client_time(F.col("timestamp")))
    return PR.time_coverage(log, "ts")


def traffic_by_hour_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = C.prediction_log(spark, tables_dir).withColumn("ts", parse_client_time(F.col("timestamp")))
    return PR.traffic_by_hour_and_date(log, "ts")


def top_ip_label_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.top_ip_label_matrix(C.prediction_log(spark, tables_dir))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.duplicate_row_count(C.request_export(spark, tables_dir))


def response_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.response_size_histogram(C.access_rows(spark, tables_dir))


def endpoint_status_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.crosstab_counts(C.access_rows(spark, tables_dir), "endpoint", "status")


def top_waf_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    rows = C.waf_rows(spark, tables_dir).where(F.col("attack_type").isNotNull())
    counts = rows.groupBy("attack_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("rule_id").cast("bigint").alias("rule_ids"),
        F.count_distinct("ip").cast("bigint").alias("distinct_ips"))
    top = counts.orderBy(F.col("records").desc(), "attack_type").limit(k)
    from pyspark.sql import Window
    # At most k rows after the limit.
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("records").desc(), "attack_type")).cast("int"))


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.requests_per_minute(C.access_rows(spark, tables_dir))


def traffic_spike_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.traffic_spike_zscore(TR.requests_per_minute(C.access_rows(spark, tables_dir)))


def ip_minute_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.ip_minute_bursts(C.access_rows(spark, tables_dir))


def approx_distinct_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.approx_distinct_per_day(C.prediction_log(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _lengths(C.prediction_log(spark, tables_dir), metrics=("path_length", "query_length", "body_length"))
    return PR.approx_quantiles(long)


def approx_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.heavy_hitters(C.prediction_log(spark, tables_dir), "ip")


def ip_threat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.ip_threat_profile(C.prediction_log(spark, tables_dir))
