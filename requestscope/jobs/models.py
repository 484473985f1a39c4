"""Model jobs: training, validation, comparison and scoring with saved models.

Trained models are saved under a folder of the shared work area keyed by the
tables folder they were trained from, so scoring jobs reuse the detector and
typer that the training jobs published instead of retraining.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.functions.features import CANDIDATE_FEATURES
from requestscope.jobs import common as C
from requestscope.operators.evaluation import multiclass_report
from requestscope.plans import datasets as D
from requestscope.plans import preparation as P
from requestscope.plans import scoring as S
from requestscope.plans import training as TR
from requestscope.session import new_work_dir, path_exists, stable_work_dir

RETRAIN_COLUMNS = ("n_train", "n_test", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
                   "roc_auc", "cv_f1_mean", "cv_f1_std", "passed")
RETRAIN_SCHEMA = ("n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
                  "precision double, recall double, f1 double, roc_auc double, cv_f1_mean double, "
                  "cv_f1_std double, passed boolean")


def detector_path(spark: SparkSession, tables_dir: str) -> str:
    return stable_work_dir(spark, "models", f"{tables_dir}#detector")


def typer_path(spark: SparkSession, tables_dir: str) -> str:
    return stable_work_dir(spark, "models", f"{tables_dir}#typer")


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a training input once and read it back: model fits iterate over
    it many times, and reading the stored table keeps their plans short."""
    out = new_work_dir(spark, purpose)
    df.write.parquet(out)
    return spark.read.parquet(out)


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of all cleaned exports, built once for all that a job trains and scores."""
    return _stored(spark, D.model_rows(C.stored_exports(spark, tables_dir)), "model_rows")


def _features(rows: DataFrame) -> DataFrame:
    """The training table's rows: features and label, without repeats."""
    return rows.select(*D.TRAINING_COLUMNS).dropDuplicates()


def _labelled_features(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Training rows whose cleaned label is present (IP statistics over all cleaned rows)."""
    rows = rows or _model_rows(spark, tables_dir)
    return _stored(spark, _features(rows.where("labelled")), "detector_training_rows")


def retrain_detector(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Metrics row of a retrain; the model is published only when it passes the gate."""
    features = _labelled_features(spark, tables_dir, rows)
    result = TR.retrain_detector(features, model_path=detector_path(spark, tables_dir))
    row = tuple(result[c] for c in RETRAIN_COLUMNS)
    out = new_work_dir(spark, "retrain_metrics")
    spark.createDataFrame([row], RETRAIN_SCHEMA).write.parquet(out)
    return spark.read.parquet(out)


def saved_detector(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    path = detector_path(spark, tables_dir)
    if not path_exists(spark, f"{path}/metadata"):
        retrain_detector(spark, tables_dir, rows)
    if not path_exists(spark, f"{path}/metadata"):
        raise RuntimeError("no detector has passed the acceptance gate for these tables")
    return PipelineModel.load(path)


def train_attack_typer(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per-class holdout report of the typer; the typer is saved with its class names."""
    attacks = D.attack_rows(rows or _model_rows(spark, tables_dir))
    model, indexer, holdout, assigned = TR.train_attack_typer(attacks, typer_path(spark, tables_dir))
    names = list(indexer.labels)
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("class_index").cast("int") + 1)
    pred_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    pairs = holdout.select(name_of.alias("actual"), pred_of.alias("predicted"))
    present = [r[0] for r in pairs.select("actual").distinct().collect()]  # at most six class names
    report = multiclass_report(pairs, classes=sorted(present))
    out = new_work_dir(spark, "typer_report")
    report.write.parquet(out)
    assigned.unpersist()
    return spark.read.parquet(out)


def saved_typer(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None):
    path = typer_path(spark, tables_dir)
    if not path_exists(spark, f"{path}/pipeline/metadata"):
        train_attack_typer(spark, tables_dir, rows)
    return TR.load_typer(path)


def saved_models(spark: SparkSession, tables_dir: str):
    """The detector, the typer and its classes.  If both have to be trained, they share their rows and train side by side."""
    stored = [path_exists(spark, f"{path}/metadata") for path in (detector_path(spark, tables_dir), f"{typer_path(spark, tables_dir)}/pipeline")]
    rows = None if any(stored) else _model_rows(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        detector, typer = [pool.submit(saved, spark, tables_dir, rows) for saved in (saved_detector, saved_typer)]
        return detector.result(), *typer.result()


def detect_and_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    detector, typer, classes = saved_models(spark, tables_dir)
    return S.detect_and_classify(C.request_events(spark, tables_dir), detector, typer, classes.labels)


def rescore_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which logged verdicts the saved detector would change; counts per day and verdicts are written beside the rows."""
    out = new_work_dir(spark, "rescore_history")
    S.replay(C.prediction_log(spark, tables_dir), saved_detector(spark, tables_dir)).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.groupBy("day", "logged", "replayed").count().write.parquet(f"{out}/counts")
    return rows.drop("day")


def train_legacy_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    dataset = _stored(spark, D.build_waf_labeled_dataset(C.access_rows(spark, tables_dir),
                                                         C.waf_rows(spark, tables_dir)), "legacy_training_rows")
    m = TR.train_legacy_detector(dataset, stable_work_dir(spark, "models", f"{tables_dir}#legacy"))
    cols = ("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "n_test", "n_attack")
    return spark.createDataFrame([tuple(m[c] for c in cols)],
                                 "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double, "
                                 "recall double, f1 double, n_test bigint, n_attack bigint")


def hyperparameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = TR.hyperparameter_sweep(_labelled_features(spark, tables_dir),
                                   stable_work_dir(spark, "models", f"{tables_dir}#sweep-best"))
    cols = ("run_name", "accuracy", "precision", "recall", "f1", "roc_auc", "cv_f1_mean", "passed", "best")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 "run_name string, accuracy double, precision double, recall double, f1 double, "
                                 "roc_auc double, cv_f1_mean double, passed boolean, best boolean")


def compare_model_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = TR.compare_model_families(_labelled_features(spark, tables_dir))
    cols = ("model", "accuracy", "precision", "recall", "f1", "roc_auc", "fit_seconds", "best")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 "model string, accuracy double, precision double, recall double, f1 double, "
                                 "roc_auc double, fit_seconds double, best boolean")


def stratified_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = TR.stratified_cross_validation(_labelled_features(spark, tables_dir))
    cols = ("fold", "n_rows", "n_attack", "f1", "f1_mean", "f1_std")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 "fold int, n_rows bigint, n_attack bigint, f1 double, f1_mean double, f1_std double")


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    detector = saved_detector(spark, tables_dir, rows)
    sanitized = P.sanitize_features(_features(rows), required=CANDIDATE_FEATURES)
    scored = S.score_requests(sanitized, detector)
    return scored.select("id", F.col("prediction_flag").alias("prediction"), "prob_normal", "prob_attack")


def score_attack_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    typer, classes = saved_typer(spark, tables_dir, rows)
    typed = S.type_probabilities(P.sanitize_features(_features(rows)), typer, classes.labels)
    return typed.select("id", F.col("typed").alias("attack_type"), F.col("type_confidence").alias("confidence"),
                        F.col("type_probabilities").alias("probabilities"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = TR.feature_importance(saved_detector(spark, tables_dir))
    total = sum(v for _, v in pairs) or 1.0
    ordered = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(name, value / total, i + 1) for i, (name, value) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
