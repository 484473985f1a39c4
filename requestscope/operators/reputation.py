"""Per-client history features: IP reputation and hourly request frequency.

Both are a keyed aggregate (partial aggregation map-side, so a scanner that
sends a third of the traffic is pre-combined before the shuffle) joined back
to the requests with the skew-safe lookup join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestscope.operators.joins import salted_lookup_join

HIGH_RISK_RATE = 0.5
_HOUR = "_ip_hour"


def attack_flag(label_col: str = "label", any_case: bool = True):
    label = F.col(label_col)
    cond = (F.lower(label) == "attack") if any_case else (label == "Attack")
    return F.when(cond, 1).otherwise(0)


def ip_reputation(rows: DataFrame, label_col: str = "label", any_case: bool = True) -> DataFrame:
    """One row per non-null ip: request count, attack rate and high-risk flag."""
    profile = rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("ip_request_count"),
        F.avg(attack_flag(label_col, any_case)).cast("double").alias("ip_attack_rate"))
    return profile.withColumn("is_high_risk_ip",
                              F.when(F.col("ip_attack_rate") > HIGH_RISK_RATE, 1).otherwise(0).cast("int"))


def fill_reputation_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "ip_request_count": F.coalesce(F.col("ip_request_count"), F.lit(1)).cast("bigint"),
        "ip_attack_rate": F.coalesce(F.col("ip_attack_rate"), F.lit(0.0)).cast("double"),
        "is_high_risk_ip": F.coalesce(F.col("is_high_risk_ip"), F.lit(0)).cast("int"),
    })


def attach_ip_reputation(rows: DataFrame, profile: DataFrame, spread_cols: Sequence[str]) -> DataFrame:
    """Attach profile columns by ip; null or unknown ips get 1, 0.0 and 0."""
    joined = salted_lookup_join(rows, profile, ["ip"], "ip_request_count", spread_cols)
    return fill_reputation_defaults(joined)


def ip_hourly_counts(rows: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Requests per (ip, clock hour) over rows with a non-null ip and time."""
    return (rows.where(F.col("ip").isNotNull() & F.col(ts_col).isNotNull())
                .groupBy("ip", F.date_trunc("hour", F.col(ts_col)).alias(_HOUR))
                .agg(F.count(F.lit(1)).cast("bigint").alias("request_freq_per_hour")))


def attach_hourly_frequency(rows: DataFrame, spread_cols: Sequence[str], ts_col: str = "timestamp",
                            counts: DataFrame | None = None) -> DataFrame:
    """Add request_freq_per_hour: requests of the same ip in the same clock hour
    (earlier and later ones included); 1 when the ip is null."""
    counts = ip_hourly_counts(rows, ts_col) if counts is None else counts
    keyed = rows.withColumn(_HOUR, F.date_trunc("hour", F.col(ts_col)))
    joined = salted_lookup_join(keyed, counts, ["ip", _HOUR], "request_freq_per_hour", spread_cols)
    return joined.withColumn("request_freq_per_hour",
                             F.coalesce(F.col("request_freq_per_hour"), F.lit(1)).cast("bigint")).drop(_HOUR)


IP_REPUTATION_SQL = """
SELECT ip, count(*) AS ip_request_count,
       avg(CASE WHEN lower(label) = 'attack' THEN 1 ELSE 0 END) AS ip_attack_rate,
       CASE WHEN avg(CASE WHEN lower(label) = 'attack' THEN 1 ELSE 0 END) > 0.5 THEN 1 ELSE 0 END AS is_high_risk_ip
FROM prediction_log WHERE ip IS NOT NULL GROUP BY ip
"""
