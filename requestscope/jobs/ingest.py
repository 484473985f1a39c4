"""Ingestion and dataset jobs over a tables folder.

Each job reads the named tables, runs the library operators and, where the
job's product is a stored table, writes it under a fresh folder of the
session's shared work area before returning it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requestscope.functions.features import CANDIDATE_FEATURES
from requestscope.jobs import common as C
from requestscope.operators.corrections import apply_label_corrections as apply_corrections
from requestscope.operators.corrections import ignored_corrections
from requestscope.plans import datasets as D
from requestscope.plans import preparation as P
from requestscope.session import new_work_dir
from requestscope.sources.day_tables import read_days
from requestscope.sources.tables import REQUEST_EXPORT_COLUMNS

CLEAN_COLUMNS = [n for n, _ in REQUEST_EXPORT_COLUMNS]


def clean_request_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned request exports, written once and returned in time order."""
    out = new_work_dir(spark, "clean_request_export")
    clean = C.cleaned_exports(spark, tables_dir).select(*CLEAN_COLUMNS)
    clean.write.parquet(out)
    return spark.read.parquet(out).orderBy("timestamp", "id")


def _write_exports(log: DataFrame, out: str, end_day, days_back) -> tuple[StructType, list]:
    """Store the exports of a range of days, by default all of the log; gives their schema and the days."""
    first, last = C.client_days(log)
    if end_day is None and days_back is None and last is not None:
        days_back = (last - first).days + 1
    end_day = D.as_day(end_day or last or "1970-01-01")
    rows = D.export_labeled_requests(log, end_day, days_back or 1)
    days = D.day_range(end_day - dt.timedelta(days=(days_back or 1) - 1), end_day)
    D.write_day_partitions(rows, out, days)
    return rows.drop("_ts").schema, days


def export_labeled_requests(spark: SparkSession, tables_dir: str, end_day=None, days_back=None, work: str | None = None) -> DataFrame:
    """Reviewed predictions filed per client-time day.

    ``days_back`` days up to ``end_day``, one by default; with neither given, every day of the log.
    ``work`` names the folder of earlier exports, whose other days stay.
    """
    out = work or new_work_dir(spark, "export_labeled_requests")
    schema, days = _write_exports(C.prediction_log(spark, tables_dir), out, end_day, days_back)
    stored = read_days(spark, out, schema, days)
    return stored.withColumn("_ts", D.parse_client_time(F.col("timestamp"))).orderBy("_ts", "id").drop("_ts")


def load_day_export(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """One day's export, the latest unless ``date`` is given, out of the exports of all days."""
    out = new_work_dir(spark, "export_labeled_requests")
    schema, _ = _write_exports(C.prediction_log(spark, tables_dir), out, None, None)
    return D.load_day_export(spark, out, schema, None if date is None else D.as_day(date))


def build_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored 23-feature training table (appended without duplicates)."""
    out = new_work_dir(spark, "training_features")
    features = D.build_training_features(C.stored_exports(spark, tables_dir))
    return D.append_distinct(features, out)


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows unstored, for jobs that read them as their input."""
    return D.build_training_features(C.stored_exports(spark, tables_dir)).dropDuplicates()


def daily_feature_refresh(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                          work: str | None = None) -> DataFrame:
    """Day partitions of features, by default for every day of the log; ``work`` names the folder of earlier runs."""
    log = C.prediction_log(spark, tables_dir)
    first, last = C.client_days(log)
    first_day, last_day = first_day or first, last_day or last
    out = work or new_work_dir(spark, "daily_features")
    if first_day is None:
        return spark.createDataFrame([], D.featurize(D.clean_prediction_rows(log).withColumn(
            "day", F.to_date("timestamp")), ["day"]).schema)
    return D.daily_feature_refresh(log, first_day, last_day, out)


def apply_label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected prediction log, written as a new version; ignored edits listed beside it."""
    log = C.prediction_log(spark, tables_dir)
    corrections = C.label_corrections(spark, tables_dir)
    out = new_work_dir(spark, "corrected_log")
    apply_corrections(log, corrections).write.parquet(f"{out}/log")
    ignored_corrections(log, corrections).write.parquet(f"{out}/ignored")
    return spark.read.parquet(f"{out}/log")


def record_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = D.stand_in_verdicts(C.request_export(spark, tables_dir))
    out = new_work_dir(spark, "recorded_predictions")
    return D.record_predictions(records, C.prediction_log(spark, tables_dir), f"{out}/log", f"{out}/quarantine")


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "access_log")
    C.access_rows(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def parse_waf_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.waf_rows(spark, tables_dir)


def build_waf_labeled_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "waf_labeled_dataset")
    D.build_waf_labeled_dataset(C.access_rows(spark, tables_dir), C.waf_rows(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = D.DEFAULT_SEED) -> DataFrame:
    dataset = D.build_waf_labeled_dataset(C.access_rows(spark, tables_dir), C.waf_rows(spark, tables_dir))
    return D.seeded_shuffle(dataset, seed)


def rule_attack_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rule_attack_type(C.cleaned_exports(spark, tables_dir))


def attack_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.attack_training_rows(C.stored_exports(spark, tables_dir))


def load_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.load_training_dataset(training_features(spark, tables_dir))


def sanitize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sanitize_features(training_features(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = training_features(spark, tables_dir).persist()
    out = P.standardize_features(features).select("id", *CANDIDATE_FEATURES, "label")
    return out


def select_k_best(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K) -> DataFrame:
    return P.select_k_best(training_features(spark, tables_dir), k)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = D.DEFAULT_SEED) -> DataFrame:
    return D.stratified_assign(training_features(spark, tables_dir), "label", seed).select("id", "label", "split")


def encode_attack_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    types = D.rule_attack_type(C.cleaned_exports(spark, tables_dir)).select("attack_type").distinct()
    return P.encode_attack_types(types)
