"""Evaluation of scored verdicts: confusion counts, ROC, AUC and reports.

Everything starts from a scored table ``(id, model, label, prediction,
score)``.  Metrics are conditional counts in one aggregate per model.  ROC
and AUC aggregate rows by distinct score first (ties collapse), then take
running totals with the bucketed helper, so no model's rows funnel into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestscope.operators.ranking import running_totals

THRESHOLD = 0.5
GATE = (("accuracy", 0.85), ("f1", 0.82), ("precision", 0.80), ("recall", 0.80))
CHAMPION, CHALLENGER = "detector-v3", "detector-v4-shadow"
TREND_TOLERANCE = 0.0001


def _ratio(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (id, model) the score with the latest scored_at; ties take the larger score."""
    return scores.groupBy("id", "model").agg(
        F.max_by("score", F.struct("scored_at", "score")).alias("score"))


def build_scored_table(scores: DataFrame, log: DataFrame) -> DataFrame:
    """(id, model, label, prediction, score) for scored, reviewed requests."""
    chosen = latest_scores(scores).where(F.col("score").isNotNull())
    reviewed = log.where(F.col("label").isNotNull()).select("id", "label")
    joined = chosen.join(reviewed, "id", "inner")
    return joined.select(
        "id", "model",
        F.when(F.col("label") == "Attack", 1).otherwise(0).alias("label"),
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("prediction"),
        "score")


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    lab, pre = F.col("label"), F.col("prediction")
    return scored.groupBy(*group_cols).agg(
        F.count_if((lab == 0) & (pre == 0)).cast("bigint").alias("tn"),
        F.count_if((lab == 0) & (pre == 1)).cast("bigint").alias("fp"),
        F.count_if((lab == 1) & (pre == 0)).cast("bigint").alias("fn"),
        F.count_if((lab == 1) & (pre == 1)).cast("bigint").alias("tp"))


def metric_columns(decimals: int | None = 4) -> dict:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    cols = {
        "accuracy": _ratio(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "f1": _ratio(2 * precision * recall, precision + recall),
    }
    if decimals is not None:
        cols = {k: F.round(v, decimals) for k, v in cols.items()}
    return cols


def binary_metrics(scored: DataFrame, group_cols: Sequence[str] = ("model",), decimals: int | None = 4) -> DataFrame:
    counts = confusion_counts(scored, group_cols)
    out = counts.withColumns(metric_columns(decimals))
    return out.withColumns({
        "n_test": (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint"),
        "n_attack": (F.col("tp") + F.col("fn")).cast("bigint")})


def score_class_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("pos"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("neg"))


def _with_cumulative(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and distinct score: pos, neg, counts with score >= it, and totals."""
    counts = score_class_counts(scored, group_cols)
    cum = running_totals(counts, group_cols, "score", ["pos", "neg"])
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group: small next to the per-score table.
    out = cum.join(F.broadcast(totals), list(group_cols), "left")
    return out.withColumns({
        "pos_ge": F.col("P") - F.col("cum_pos") + F.col("pos"),
        "neg_ge": F.col("N") - F.col("cum_neg") + F.col("neg")})


def roc_curve(scored: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """One point per distinct score (rates of rows scoring >= it) plus (+inf, 0, 0)."""
    group_cols = list(group_cols)
    cum = _with_cumulative(scored, group_cols)
    points = cum.select(*group_cols, F.col("score").alias("threshold"),
                        F.when(F.col("N") > 0, F.col("neg_ge") / F.col("N")).alias("fpr"),
                        F.when(F.col("P") > 0, F.col("pos_ge") / F.col("P")).alias("tpr"))
    start = scored.select(*group_cols).distinct().select(
        *group_cols, F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(start)


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Area under the ROC curve, ties counted half (exact, not binned)."""
    group_cols = list(group_cols)
    cum = _with_cumulative(scored, group_cols)
    # Negatives scoring strictly below this score, plus half of the tied ones.
    below = F.col("N") - F.col("neg_ge")
    contrib = F.col("pos") * (below + 0.5 * F.col("neg"))
    agg = cum.groupBy(*group_cols).agg(F.sum(contrib).alias("_wins"), F.first("P").alias("n_pos"),
                                       F.first("N").alias("n_neg"))
    return agg.select(*group_cols, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"))


def quality_gate(metrics: DataFrame, gate=GATE) -> DataFrame:
    """One row per model and gated metric, with pass flags."""
    stack = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"),
                                         F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value"),
                                         F.lit(float(th)).alias("threshold")) for name, th in gate]))
    rows = metrics.select("model", stack.alias("g")).select("model", "g.*")
    rows = rows.withColumn("passed", F.col("value") >= F.col("threshold"))
    verdict = rows.groupBy("model").agg(F.bool_and("passed").alias("model_passed"))
    return rows.join(verdict, "model", "left")


def compare_models(metrics: DataFrame, auc: DataFrame, v1: str = CHAMPION, v2: str = CHALLENGER) -> DataFrame:
    """Champion vs challenger, metric by metric, with a single winner (ties to v2)."""
    names = ("accuracy", "f1", "precision", "recall", "roc_auc")
    joined = metrics.join(auc.select("model", "roc_auc"), "model", "left")
    long = joined.select("model", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")) \
        .select("model", "m.*")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("model") == v1, F.col("value"))).alias("v1_value"),
        F.max(F.when(F.col("model") == v2, F.col("value"))).alias("v2_value"))
    delta = F.col("v2_value") - F.col("v1_value")
    # ``wide`` has one row per metric (five rows), so a whole-table window is cheap.
    everything = Window.partitionBy()
    f1_of = lambda c: F.max(F.when(F.col("metric") == "f1", F.coalesce(F.col(c), F.lit(0.0)))).over(everything)
    out = wide.withColumns({"delta": delta,
                            "trend": F.when(delta > TREND_TOLERANCE, "up")
                                      .when(delta < -TREND_TOLERANCE, "down").otherwise("same"),
                            "winner": F.when(f1_of("v2_value") >= f1_of("v1_value"), "v2").otherwise("v1")})
    return out.select("metric", "v1_value", "v2_value", "delta", "trend", "winner")


def multiclass_report(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                      classes: Sequence[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages.

    Works on the (actual, predicted) pair counts, which have at most K x K
    rows, so everything after the first aggregate is small.
    """
    counts = pairs.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    per_actual = counts.groupBy(F.col("a").alias("class_name")).agg(F.sum("n").alias("support"))
    per_pred = counts.groupBy(F.col("p").alias("class_name")).agg(F.sum("n").alias("predicted_n"))
    correct = counts.where(F.col("a") == F.col("p")).select(F.col("a").alias("class_name"),
                                                            F.col("n").alias("correct"))
    if classes is not None:
        spine = pairs.sparkSession.createDataFrame([(c,) for c in classes], "class_name string")
    else:
        spine = per_actual.select("class_name").unionByName(per_pred.select("class_name")).distinct()
    table = (spine.join(per_actual, "class_name", "left").join(per_pred, "class_name", "left")
             .join(correct, "class_name", "left").fillna(0, ["support", "predicted_n", "correct"]))
    p = _ratio(F.col("correct"), F.col("predicted_n"))
    r = _ratio(F.col("correct"), F.col("support"))
    per_class = table.select("class_name", p.alias("precision"), r.alias("recall"),
                             F.col("support").cast("bigint").alias("support"))
    per_class = per_class.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                                  F.col("precision") + F.col("recall")))
    per_class = per_class.select("class_name", "precision", "recall", "f1", "support")
    total = F.sum("support")
    averages = per_class.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.cast("bigint").alias("s"))
    macro = averages.select(F.lit("macro avg").alias("class_name"), F.col("mp").alias("precision"),
                            F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("s").alias("support"))
    weighted = averages.select(F.lit("weighted avg").alias("class_name"), F.col("wp").alias("precision"),
                               F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("s").alias("support"))
    return per_class.orderBy("class_name").unionByName(macro).unionByName(weighted)


def confusion_matrix(pairs: DataFrame, classes: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Zero-filled counts for every (actual, predicted) pair of the given classes."""
    counts = pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    return grid.join(counts, ["actual", "predicted"], "left").fillna(0, ["count"]) \
        .orderBy("actual", "predicted")


SCORED_TABLE_CTE = """
WITH latest AS (
  SELECT id, model, arg_max(score, (scored_at, score)) AS score
  FROM model_scores GROUP BY id, model),
scored AS (
  SELECT l.id, l.model, CASE WHEN p.label = 'Attack' THEN 1 ELSE 0 END AS label,
         CASE WHEN l.score >= 0.5 THEN 1 ELSE 0 END AS prediction, l.score
  FROM latest l JOIN prediction_log p ON p.id = l.id
  WHERE l.score IS NOT NULL AND p.label IS NOT NULL)
"""

BUILD_SCORED_TABLE_SQL = SCORED_TABLE_CTE + "SELECT * FROM scored"

BINARY_METRICS_SQL = SCORED_TABLE_CTE + """,
c AS (SELECT model,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
      FROM scored GROUP BY model),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r FROM c)
SELECT model, tn, fp, fn, tp,
       round((tp + tn) / (tn + fp + fn + tp), 4) AS accuracy,
       round(p, 4) AS precision, round(r, 4) AS recall,
       round(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END, 4) AS f1,
       tn + fp + fn + tp AS n_test, tp + fn AS n_attack
FROM m
"""

ROC_AUC_SQL = SCORED_TABLE_CTE + """,
ranked AS (
  SELECT model, label,
         (rank() OVER (PARTITION BY model ORDER BY score)
          + count(*) OVER (PARTITION BY model, score) - 1
          + rank() OVER (PARTITION BY model ORDER BY score)) / 2.0 AS avg_rank
  FROM scored),
agg AS (
  SELECT model, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         sum(avg_rank) FILTER (WHERE label = 1) AS rank_sum
  FROM ranked GROUP BY model)
SELECT model, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM agg
"""

CONFUSION_MATRIX_SQL = """
SELECT a.v AS actual, p.v AS predicted,
       (SELECT count(*) FROM prediction_log l WHERE l.label = a.v AND l.prediction = p.v) AS count
FROM (VALUES ('Attack'), ('Normal')) a(v), (VALUES ('Attack'), ('Normal')) p(v)
"""
