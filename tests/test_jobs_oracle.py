"""Jobs over the sf0.01 tables compared with DuckDB SQL stating the same result."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from requestscope.jobs import evaluation, features, profiling, reports
from requestscope.jobs import ingest
from requestscope.operators import corrections, evaluation as E, profiling as PR, reports as RP, reputation

TABLES = ("prediction_log", "request_export", "label_corrections", "model_scores")

CASES = [
    (reports.prediction_summary, RP.PREDICTION_SUMMARY_SQL),
    (reports.prediction_timeline, RP.PREDICTION_TIMELINE_SQL),
    (reports.attack_type_breakdown, RP.ATTACK_TYPE_BREAKDOWN_SQL),
    (reports.daily_attack_breakdown, RP.DAILY_ATTACK_BREAKDOWN_SQL),
    (reports.list_predictions, RP.LIST_PREDICTIONS_SQL),
    (reports.list_classified_attacks, RP.LIST_CLASSIFIED_ATTACKS_SQL),
    (reports.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (ingest.apply_label_corrections, corrections.APPLY_LABEL_CORRECTIONS_SQL),
    (evaluation.build_scored_table, E.BUILD_SCORED_TABLE_SQL),
    (evaluation.binary_metrics, E.BINARY_METRICS_SQL),
    (evaluation.roc_auc, E.ROC_AUC_SQL),
    (features.ip_reputation, reputation.IP_REPUTATION_SQL),
    (profiling.top_ip_label_matrix, PR.TOP_IP_LABEL_MATRIX_SQL),
    (profiling.top_values, PR.TOP_VALUES_SQL),
    (profiling.duplicate_row_count, PR.DUPLICATE_ROW_COUNT_SQL),
    (profiling.ip_threat_profile, PR.IP_THREAT_PROFILE_SQL),
    (profiling.crosstab_counts, PR.CROSSTAB_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, con, tables_dir, job, sql):
    expected = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(norm(x) for x in r) for r in job(spark, tables_dir).collect()), key=repr)
    assert got == expected


def test_feature_jobs_cover_every_row(spark, tables_dir):
    n = spark.read.parquet(f"{tables_dir}/prediction_log.parquet").count()
    for job in (features.path_shape_features, features.query_features, features.body_features,
                features.header_features, features.method_encoding):
        assert job(spark, tables_dir).count() == n
