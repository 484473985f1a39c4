"""Monitoring jobs: what the detector misses, how traffic drifts, and what reviewers still have to do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.functions import features as FT
from requestscope.jobs import common as C
from requestscope.jobs.ingest import training_features
from requestscope.operators import monitoring as M
from requestscope.session import new_work_dir, read_table
from requestscope.sources.waf_audit import audit_time, parse_audit_records


def waf_detector_gap(spark: SparkSession, tables_dir: str, within_seconds: int = M.MATCH_SECONDS) -> DataFrame:
    """Detector against firewall, rule by rule; the missed records are written for review."""
    records = parse_audit_records(read_table(spark, tables_dir, "waf_audit").dropDuplicates(["unique_id"]), time=audit_time())
    out = new_work_dir(spark, "waf_detector_gap")
    M.firewall_matches(records, C.prediction_log(spark, tables_dir), within_seconds).write.parquet(f"{out}/records")
    matched = spark.read.parquet(f"{out}/records")
    matched.where("seen and not detected").drop("seen", "detected").write.parquet(f"{out}/missed")
    return M.detector_gap(matched)


def attack_campaigns(spark: SparkSession, tables_dir: str, quiet_minutes: int = M.QUIET_MINUTES) -> DataFrame:
    """Bursts of attacks of each client; every path of each campaign is written with its attacks."""
    out = new_work_dir(spark, "attack_campaigns")
    M.campaign_paths(C.prediction_log(spark, tables_dir), quiet_minutes).write.parquet(f"{out}/slices")
    cells = spark.read.parquet(f"{out}/slices")
    cells.groupBy("ip", "started_at", "path").agg(F.sum("attacks").alias("attacks")).write.parquet(f"{out}/paths")
    return M.attack_campaigns(cells, spark.read.parquet(f"{out}/paths"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's live features lie from those of the training table."""
    events = C.request_events(spark, tables_dir).withColumn("day", F.to_date("received_at"))
    live = FT.request_features(events, "serving", parsed_headers=True).withColumns(FT.serving_history_defaults())
    features = FT.DEPLOYED_FEATURES
    out = new_work_dir(spark, "feature_drift")
    training_features(spark, tables_dir).select(*features).write.parquet(f"{out}/baseline")
    live.select("day", *features).write.parquet(f"{out}/live")
    return M.feature_drift(spark.read.parquet(f"{out}/baseline"), spark.read.parquet(f"{out}/live"), features).select(
        "day", "feature", "requests", "baseline_mean", "live_mean", "drift")


def label_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_latency(C.prediction_log(spark, tables_dir), C.label_corrections(spark, tables_dir))


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.review_queue(C.prediction_log(spark, tables_dir), C.label_corrections(spark, tables_dir), C.model_scores(spark, tables_dir))
