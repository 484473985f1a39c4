"""Data profiling tables: missing values, distributions, quantiles, top-k.

Exact quantiles never gather a group's values into one task: values are
first counted per distinct value (a partial aggregate), then running totals
come from the bucketed helper, and each requested order statistic is picked
from the value whose running total spans its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestscope.operators.ranking import running_totals


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage per column that has any nulls."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}")
                                                 for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                                  for i, c in enumerate(df.columns)]))
    long = wide.select("_rows", entries.alias("e")).select("e.*", "_rows")
    return (long.where(F.col("missing") > 0)
                .select("column_name", F.col("missing").cast("bigint"),
                        (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("missing_pct"))
                .orderBy(F.col("missing").desc(), "column_name"))


def class_distribution(df: DataFrame, col: str = "label") -> DataFrame:
    """Count and share of each non-null value; shares sum to 1."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(col)).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    # One row per distinct label: a whole-table window over it is small.
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("count") / total).orderBy(F.col("count").desc(), col)


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values; ties by value (code-point order)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(k)
    # At most k rows after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value").asc()))
    return top.withColumn("rank", rank.cast("int"))


def crosstab_counts(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Zero-filled pair counts for every row value x column value that occur.

    The pairs that occur are counted first.  Every row value then meets every
    column value of that small table, and pairs without a count get zero.
    """
    rows = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    counts = rows.groupBy(row_col, col_col).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    # The result has all these cells, so Spark picks a side to broadcast only if one is small.
    cells = counts.select(row_col).distinct().crossJoin(counts.select(col_col).distinct())
    return cells.join(counts, [row_col, col_col], "left").fillna(0, ["count"])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    qs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles per group: position q*(n-1) of sorted values.

    Returns group columns, q and value.
    """
    group_cols = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
                .groupBy(*group_cols, F.col(value_col).cast("double").alias("_v"))
                .agg(F.count(F.lit(1)).alias("_c")))
    cum = running_totals(counts, group_cols, "_v", ["_c"])
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    wanted = F.array(*[F.struct(F.lit(float(q)).alias("q"),
                                F.floor(F.lit(float(q)) * (F.col("_n") - 1)).alias("k_lo"),
                                F.ceil(F.lit(float(q)) * (F.col("_n") - 1)).alias("k_hi"),
                                (F.lit(float(q)) * (F.col("_n") - 1)
                                 - F.floor(F.lit(float(q)) * (F.col("_n") - 1))).alias("frac"))
                        for q in qs])
    # One row per group holding a few positions: safe to broadcast.
    positions = sizes.select(*group_cols, wanted.alias("_pos"))
    spans = cum.join(F.broadcast(positions), group_cols, "inner")
    start, end = F.col("cum__c") - F.col("_c"), F.col("cum__c")

    def covers(k):
        return (k >= start) & (k < end)

    hits = spans.select(*group_cols, "_v", start.alias("_s"), end.alias("_e"), F.explode(
        F.filter(F.col("_pos"), lambda p: covers(p["k_lo"]) | covers(p["k_hi"]))).alias("p"))
    inside = lambda k: (F.col(k) >= F.col("_s")) & (F.col(k) < F.col("_e"))
    flat = hits.select(*group_cols, "_v", "_s", "_e", F.col("p.q").alias("q"), F.col("p.frac").alias("frac"),
                       F.col("p.k_lo").alias("k_lo"), F.col("p.k_hi").alias("k_hi"))
    agg = flat.groupBy(*group_cols, "q").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(inside("k_lo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(inside("k_hi"), F.col("_v"))).alias("v_hi"))
    return agg.select(*group_cols, "q",
                      (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"))


def numeric_summary(long: DataFrame, metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """count, mean, sample std, min, quartiles and max per metric of a long table."""
    basic = long.groupBy(metric_col).agg(
        F.count(F.col(value_col)).cast("bigint").alias("count"),
        F.avg(value_col).alias("mean"), F.stddev_samp(value_col).alias("std"),
        F.min(value_col).cast("double").alias("min"), F.max(value_col).cast("double").alias("max"))
    qs = exact_quantiles(long, [metric_col], value_col, [0.25, 0.5, 0.75])
    wide = qs.groupBy(metric_col).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("q50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"))
    out = basic.join(wide, metric_col, "left")
    return out.select(metric_col, "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def distribution_by_label(long: DataFrame, label_col: str = "label", metric_col: str = "metric",
                          value_col: str = "value") -> DataFrame:
    """Box-plot statistics per (label, metric): quartiles, whiskers and outliers."""
    groups = [label_col, metric_col]
    qs = exact_quantiles(long, groups, value_col, [0.25, 0.5, 0.75])
    quart = qs.groupBy(*groups).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lf": F.col("q1") - 1.5 * F.col("iqr"), "_uf": F.col("q3") + 1.5 * F.col("iqr")})
    counts = long.groupBy(*groups, F.col(value_col).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    # One row per (label, metric): small enough to broadcast.
    fenced = counts.join(F.broadcast(quart), groups, "inner")
    v = F.col("_v")
    stats = fenced.groupBy(*groups).agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("_c")).otherwise(0))
         .cast("bigint").alias("n_outliers"))
    return stats.select(*groups, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                        "n_outliers")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")) \
        .withColumn("duplicates", (F.col("rows") - F.col("distinct_rows")).cast("bigint")) \
        .fillna(0)


def top_ip_label_matrix(log: DataFrame, k: int = 10) -> DataFrame:
    per_ip = log.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("label") == "Attack").cast("bigint").alias("attack"),
        F.count_if(F.col("label") == "Normal").cast("bigint").alias("normal"))
    return per_ip.orderBy(F.col("requests").desc(), F.col("ip").asc()).limit(k)


def ip_threat_profile(log: DataFrame) -> DataFrame:
    """Per-IP triage profile: volume, verdicts, labels, path variety, span, main attack type."""
    rows = log.where(F.col("ip").isNotNull())
    base = rows.groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("prediction") == "Attack").cast("bigint").alias("predicted_attacks"),
        F.count_if(F.col("label") == "Attack").cast("bigint").alias("labelled_attacks"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    paths = (rows.where(F.col("path").isNotNull()).groupBy("ip", "path").agg(F.lit(1).alias("_one"))
                 .groupBy("ip").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_paths")))
    types = (rows.where((F.col("prediction") == "Attack") & F.col("attack_type").isNotNull())
                 .groupBy("ip", "attack_type").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("ip").agg(F.min_by("attack_type", F.struct(-F.col("_n"), F.col("attack_type")))
                                    .alias("top_attack_type")))
    out = base.join(paths, "ip", "left").join(types, "ip", "left")
    return out.select("ip", "requests", "predicted_attacks", "labelled_attacks",
                      F.coalesce(F.col("distinct_paths"), F.lit(0)).cast("bigint").alias("distinct_paths"),
                      "first_seen", "last_seen", "top_attack_type")


def approx_distinct_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    return log.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips"))


def approx_quantiles(long: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000,
                     metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Greenwald-Khanna style approximate quantiles (rank error about n / accuracy)."""
    agg = long.groupBy(metric_col).agg(
        F.percentile_approx(value_col, list(qs), accuracy).alias("_vals"))
    cells = F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                   F.col("_vals").alias("value")))
    return agg.select(metric_col, cells.alias("c")).select(
        metric_col, F.col("c.q").alias("q"), F.col("c.value").cast("bigint").alias("value"))


def heavy_hitters(df: DataFrame, col: str, report_share: float = 0.01, floor_share: float = 0.0075) -> DataFrame:
    """Values holding at least ``report_share`` of all rows, with their counts.

    Counts come from a partial/final aggregate, so they are exact; values are
    reported from ``floor_share`` up, between the guaranteed and excluded shares.
    """
    n = df.count()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    kept = counts.where(F.col("_n") >= F.lit(floor_share * n))
    return kept.select(F.col(col), F.col("_n").cast("double").alias("estimated_count"),
                       (F.col("_n") / F.lit(float(max(n, 1)))).alias("share"))


def time_coverage(log: DataFrame, ts_col: str = "ts") -> DataFrame:
    return log.agg(
        F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"),
        F.count_if(F.col(ts_col).isNull()).cast("bigint").alias("n_unparsed"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"),
    ).withColumn("span_seconds", F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / 1e6) \
     .select("first_ts", "last_ts", "span_seconds", "n_unparsed", "first_created", "last_created")


def traffic_by_hour_and_date(rows: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Counts per hour of day and per calendar date, in one scan and one shuffle."""
    ts = F.col(ts_col)
    buckets = F.array(F.struct(F.lit("hour").alias("grain"), F.lpad(F.hour(ts).cast("string"), 2, "0").alias("bucket")),
                      F.struct(F.lit("date").alias("grain"), F.date_format(ts, "yyyy-MM-dd").alias("bucket")))
    return (rows.where(ts.isNotNull()).select(F.explode(buckets).alias("b")).select("b.*")
                .groupBy("grain", "bucket").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
                .orderBy("grain", "bucket"))


TOP_IP_LABEL_MATRIX_SQL = """
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE label = 'Attack') AS attack,
       count(*) FILTER (WHERE label = 'Normal') AS normal
FROM prediction_log WHERE ip IS NOT NULL GROUP BY ip ORDER BY requests DESC, ip ASC LIMIT 10
"""

TOP_VALUES_SQL = """
SELECT ip AS value, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, ip ASC) AS rank
FROM prediction_log WHERE ip IS NOT NULL GROUP BY ip ORDER BY count DESC, value ASC LIMIT 10
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM request_export)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM request_export)) AS duplicates
FROM request_export
"""

IP_THREAT_PROFILE_SQL = """
WITH t AS (
  SELECT ip, attack_type, count(*) AS n FROM prediction_log
  WHERE ip IS NOT NULL AND prediction = 'Attack' AND attack_type IS NOT NULL GROUP BY ip, attack_type),
top AS (SELECT ip, arg_min(attack_type, (-n, attack_type)) AS top_attack_type FROM t GROUP BY ip)
SELECT p.ip, count(*) AS requests,
       count(*) FILTER (WHERE prediction = 'Attack') AS predicted_attacks,
       count(*) FILTER (WHERE label = 'Attack') AS labelled_attacks,
       count(DISTINCT path) AS distinct_paths,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       any_value(top.top_attack_type) AS top_attack_type
FROM prediction_log p LEFT JOIN top ON p.ip = top.ip
WHERE p.ip IS NOT NULL GROUP BY p.ip
"""

CROSSTAB_COUNTS_SQL = """
WITH r AS (SELECT method, label FROM prediction_log WHERE method IS NOT NULL AND label IS NOT NULL),
m AS (SELECT DISTINCT method FROM r), l AS (SELECT DISTINCT label FROM r)
SELECT m.method, l.label, (SELECT count(*) FROM r WHERE r.method = m.method AND r.label = l.label) AS count
FROM m, l
"""
