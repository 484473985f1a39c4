"""Analyst label corrections applied to the prediction log as a bulk upsert.

Per request id the valid correction with the highest ``seq`` wins.  The
winner is found with one partial/final ``max_by`` aggregate (busy requests
with many corrections collapse map-side), then joined to the log by its
unique id.  Both sides are unique per id, so the join cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_LABELS = ("Normal", "Attack")


def latest_valid_corrections(corrections: DataFrame) -> DataFrame:
    """One row per id: the label of the valid correction with the highest seq."""
    valid = corrections.where(F.col("label").isin(list(VALID_LABELS)) & F.col("id").isNotNull())
    return valid.groupBy("id").agg(F.max_by("label", "seq").alias("new_label"),
                                   F.max("seq").alias("new_seq"))


def ignored_corrections(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that change nothing, with the reason: invalid label or unknown id."""
    invalid = corrections.where(~F.coalesce(F.col("label").isin(list(VALID_LABELS)), F.lit(False))) \
        .withColumn("reason", F.lit("invalid label"))
    unknown = (corrections.where(F.col("label").isin(list(VALID_LABELS)))
               .join(log.select("id"), "id", "left_anti").withColumn("reason", F.lit("unknown id")))
    return invalid.unionByName(unknown)


def apply_label_corrections(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every log row once, its label replaced by the winning correction."""
    latest = latest_valid_corrections(corrections).select("id", "new_label")
    merged = log.join(latest, "id", "left")
    return merged.select(*[F.coalesce(F.col("new_label"), F.col("label")).alias("label") if c == "label"
                           else F.col(c) for c in log.columns])


APPLY_LABEL_CORRECTIONS_SQL = """
WITH latest AS (
  SELECT id, arg_max(label, seq) AS new_label FROM label_corrections
  WHERE label IN ('Normal', 'Attack') GROUP BY id)
SELECT p.id, p.timestamp, p.ip, p.method, p.path, p.query, p.body, p.headers, p.prediction,
       coalesce(l.new_label, p.label) AS label, p.attack_type, p.attack_confidence, p.created_at
FROM prediction_log p LEFT JOIN latest l ON p.id = l.id
"""
