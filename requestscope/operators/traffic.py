"""Traffic shape over time: per-minute counts, spike z-scores, bursts, sizes.

The per-minute series is generated as a day spine exploded into minutes, so
no single task builds the whole range.  Rolling windows are partitioned by
day: each day carries the last ten minutes of the previous day as context
rows, which keeps the frames exact while every day runs in its own task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestscope.functions import text as T
from requestscope.functions.timeparse import ntz_literal

ROLLING_ROWS = 10
SPIKE_Z = 3.0
BURST_TOP = 5
HISTOGRAM_BINS = 50


def minute_counts(rows: DataFrame, ts_col: str = "time") -> DataFrame:
    return (rows.where(F.col(ts_col).isNotNull())
                .groupBy(F.date_trunc("minute", F.col(ts_col)).cast("timestamp_ntz").alias("minute"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def minute_spine(spark, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Every minute from ``first`` to ``last`` inclusive (both minute-aligned)."""
    days = (last.date() - first.date()).days + 1
    day0 = dt.datetime.combine(first.date(), dt.time())
    spine = (spark.range(days).select((ntz_literal(day0)
                                       + F.make_dt_interval(F.col("id").cast("int"))).alias("_day"))
             .select(F.explode(F.sequence(F.lit(0), F.lit(1439))).alias("_m"), "_day")
             .select((F.col("_day") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_m"))).alias("minute")))
    return spine.where(F.col("minute").between(ntz_literal(first), ntz_literal(last)))


def requests_per_minute(rows: DataFrame, ts_col: str = "time") -> DataFrame:
    """Counts per minute from the first to the last minute, empty minutes as 0."""
    # One row per minute: small, and read twice (bounds, then the join).
    counts = minute_counts(rows, ts_col).persist()
    bounds = counts.agg(F.min("minute"), F.max("minute")).first()
    if bounds[0] is None:
        return counts.limit(0)
    spine = minute_spine(rows.sparkSession, bounds[0], bounds[1])
    return (spine.join(counts, "minute", "left")
                 .select("minute", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"))
                 .orderBy("minute"))


def _with_day_context(series: DataFrame, context_rows: int) -> DataFrame:
    """Each minute in its own day group, plus the last minutes of the previous
    day copied into the next day's group as context (``_ctx`` true)."""
    day = F.to_date("minute")
    own = F.struct(day.alias("_grp"), F.lit(False).alias("_ctx"))
    next_day = F.struct(F.date_add(day, 1).alias("_grp"), F.lit(True).alias("_ctx"))
    is_last = F.hour("minute") * 60 + F.minute("minute") >= 1440 - context_rows
    groups = F.explode(F.when(is_last, F.array(own, next_day)).otherwise(F.array(own)))
    return series.withColumn("_in", groups).select(*series.columns, "_in._grp", "_in._ctx")


def rolling_zscores(series: DataFrame, value_col: str = "requests", rows: int = ROLLING_ROWS) -> DataFrame:
    """z over the ``rows`` rows ending at each minute (itself included), and
    ``baseline_z`` over the ``rows`` rows before it.  The series must be dense
    (one row per minute)."""
    grouped = _with_day_context(series, rows)
    order = Window.partitionBy("_grp").orderBy("minute")
    cur = order.rowsBetween(-(rows - 1), 0)
    prev = order.rowsBetween(-rows, -1)
    v = F.col(value_col)
    z_cur = F.try_divide(v - F.avg(v).over(cur), F.stddev_samp(v).over(cur))
    z_prev = F.try_divide(v - F.avg(v).over(prev), F.stddev_samp(v).over(prev))
    scored = grouped.withColumns({
        "z": F.when((F.count(v).over(cur) == rows) & (F.stddev_samp(v).over(cur) != 0), z_cur),
        "baseline_z": F.when((F.count(v).over(prev) == rows) & (F.stddev_samp(v).over(prev) != 0), z_prev),
    })
    return scored.where(~F.col("_ctx")).drop("_grp", "_ctx")


def traffic_spike_zscore(series: DataFrame) -> DataFrame:
    z = rolling_zscores(series)
    return z.select("minute", "requests", "z",
                    F.coalesce(F.col("z") > SPIKE_Z, F.lit(False)).alias("is_spike"),
                    "baseline_z",
                    F.coalesce(F.col("baseline_z") > SPIKE_Z, F.lit(False)).alias("alert")).orderBy("minute")


def ip_minute_bursts(rows: DataFrame, k: int = BURST_TOP, key: str = "ip", ts_col: str = "time") -> DataFrame:
    """The k busiest (key, minute) pairs; ties by key then minute."""
    counts = (rows.where(F.col(ts_col).isNotNull())
                  .groupBy(F.col(key).alias(key),
                           F.date_trunc("minute", F.col(ts_col)).cast("timestamp_ntz").alias("minute"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))
    return counts.orderBy(F.col("requests").desc(), F.col(key).asc(), F.col("minute").asc()).limit(k)


def response_size_histogram(rows: DataFrame, size_col: str = "size", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins between the smallest and largest size, empty bins included."""
    spark = rows.sparkSession
    sizes = rows.where(F.col(size_col).isNotNull())
    lo, hi, n = sizes.agg(F.min(size_col), F.max(size_col), F.count(F.lit(1))).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    lo, hi = float(lo), float(hi)
    if lo == hi:
        return spark.createDataFrame([(1, lo, lo, int(n))], "bin int, bin_lo double, bin_hi double, count bigint")
    w = (hi - lo) / bins
    x = F.col(size_col).cast("double")
    guess = F.least(F.greatest(F.floor((x - lo) / w) + 1, F.lit(1)), F.lit(bins)).cast("int")
    edge = lambda b: F.lit(lo) + (b - 1) * F.lit(w)
    # Move a value across a bin edge when floating-point division put it on the wrong side.
    adjusted = (F.when((guess > 1) & (x < edge(guess)), guess - 1)
                 .when((guess < bins) & (x >= edge(guess + 1)), guess + 1).otherwise(guess))
    counts = sizes.groupBy(adjusted.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(counts, "bin", "left").fillna(0, ["count"])
    return out.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
                      (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"), "count").orderBy("bin")


def endpoint_features(df: DataFrame, endpoint_col: str = "endpoint") -> DataFrame:
    e = F.col(endpoint_col)
    return df.withColumns({
        "endpoint_length": F.length(e).cast("int"),
        "param_count": T.count_char(e, "&"),
        "has_query": F.when(e.isNotNull(), T.contains_flag(e, "?")).cast("int"),
    })


def endpoint_signature_flags(df: DataFrame, endpoint_col: str = "endpoint") -> DataFrame:
    e = F.col(endpoint_col)
    low = F.lower(e)
    flag = lambda cond: F.when(e.isNotNull(), F.when(cond, 1).otherwise(0)).cast("int")
    return df.withColumns({
        "has_sql": flag(T.any_word(low, T.ENDPOINT_SQL_WORDS)),
        "has_script": flag(T.any_word(low, T.ENDPOINT_SCRIPT_WORDS)),
        "has_path_traversal": flag(T.any_word(e, T.ENDPOINT_TRAVERSAL_WORDS)),
    })


