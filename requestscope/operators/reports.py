"""Dashboard reports over the prediction log.

Each report is a filter on the date of ``created_at`` (which Catalyst turns
into a timestamp range pushed to the Parquet scan) followed by one partial
and final hash aggregate, or a distributed top-k for pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestscope.functions.timeparse import ntz_literal

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200

SUMMARY_COLUMNS = ("total", "total_attack", "total_normal", "total_labeled", "labeled_attack",
                   "labeled_normal", "corrections")
CLASSIFIED_ATTACK_COLUMNS = ("id", "timestamp", "ip", "method", "path", "prediction", "label",
                             "attack_type", "attack_confidence", "created_at")


def _unset(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def _as_date(value):
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range_filter(df: DataFrame, date_from=None, date_to=None, col: str = "created_at") -> DataFrame:
    """Inclusive bounds on the date of ``col``, as a sargable timestamp range."""
    ts = F.col(col)
    if not _unset(date_from):
        start = dt.datetime.combine(_as_date(date_from), dt.time())
        df = df.where(ts >= ntz_literal(start))
    if not _unset(date_to):
        end = dt.datetime.combine(_as_date(date_to) + dt.timedelta(days=1), dt.time())
        df = df.where(ts < ntz_literal(end))
    return df


def filter_predictions(log: DataFrame, date_from=None, date_to=None, labeled=None,
                       attack_type=None) -> DataFrame:
    """Rows matching every set predicate; '' counts as unset."""
    out = date_range_filter(log, date_from, date_to)
    if not _unset(labeled):
        if isinstance(labeled, str):
            labeled = labeled.strip().lower() in ("true", "1", "yes")
        out = out.where(F.col("label").isNotNull() if labeled else F.col("label").isNull())
    if not _unset(attack_type):
        out = out.where(F.col("attack_type") == F.lit(attack_type))
    return out


def _around(df: DataFrame, unit: str, length: dt.timedelta, first: int, size: int) -> tuple[DataFrame, int, int]:
    """The days (or minutes) that hold the rows from position ``first`` on.

    Newest rows come first.  Also gives that position within them, and the number of all rows.
    """
    at = F.col("created_at")
    counts = df.groupBy(F.date_trunc(unit, at).cast("timestamp_ntz").alias("start")).count().orderBy(F.desc("start"))
    total, before, held = 0, 0, []
    for start, rows in counts.collect():  # one row for each day, or each minute of the days that hold a page
        if total + rows <= first:
            before += rows
        elif total < first + size:
            held.append(start)
        total += rows
    if not held:
        return df.limit(0), 0, total
    # Rows without a time come last.
    newest = at.isNull() if held[0] is None else at < ntz_literal(held[0] + length)
    oldest = newest | at.isNull() if held[-1] is None else newest & (at >= ntz_literal(held[-1]))
    return df.where(oldest), first - before, total


def _page(df: DataFrame, page: int, page_size: int, columns, after=None) -> DataFrame:
    """One page, newest first: number ``page``, or the rows after the one whose (created_at, id) is ``after``.

    A page deep in the list is found by counting rows per day and minute, so
    no task has to sort or hold the pages before it.
    """
    if page < 1:
        raise ValueError("page must be >= 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")
    if after is not None:
        at, last = ntz_literal(after[0]), F.lit(after[1])
        rows, skipped, total = df.where((F.col("created_at") < at) | (F.col("created_at") == at) & (F.col("id") < last)), 0, df.count()
    else:
        rows, skipped, total = _around(df, "day", dt.timedelta(days=1), (page - 1) * page_size, page_size)
        if skipped:
            rows, skipped, _ = _around(rows, "minute", dt.timedelta(minutes=1), skipped, page_size)
    ordered = rows.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return ordered.offset(skipped).limit(page_size).select(*columns, F.lit(total).cast("bigint").alias("total"))


def list_predictions(log: DataFrame, date_from=None, date_to=None, labeled=None, page: int = 1,
                     page_size: int = DEFAULT_PAGE_SIZE, after=None) -> DataFrame:
    """One page of logged predictions, newest first, with the filtered total.

    ``after``, the created_at and id of the last row shown, gives the next page whatever has been logged since.
    """
    rows = filter_predictions(log, date_from, date_to, labeled)
    return _page(rows, page, page_size, log.columns, after)


def list_classified_attacks(log: DataFrame, date_from=None, date_to=None, attack_type=None,
                            page: int = 1, page_size: int = DEFAULT_PAGE_SIZE, after=None) -> DataFrame:
    """One page of predicted attacks (null types included unless a type is set); ``after`` as in ``list_predictions``."""
    rows = filter_predictions(log, date_from, date_to, attack_type=attack_type) \
        .where(F.col("prediction") == "Attack")
    return _page(rows, page, page_size, CLASSIFIED_ATTACK_COLUMNS, after)


def prediction_summary(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """One row of verdict, review and correction counts; zeros when empty."""
    rows = date_range_filter(log, date_from, date_to)
    label, pred = F.col("label"), F.col("prediction")
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(pred == "Attack").alias("total_attack"),
        F.count_if(pred == "Normal").alias("total_normal"),
        F.count_if(label.isNotNull()).alias("total_labeled"),
        F.count_if(label == "Attack").alias("labeled_attack"),
        F.count_if(label == "Normal").alias("labeled_normal"),
        F.count_if(label.isNotNull() & (label != pred)).alias("corrections"),
    ).select(*[F.col(c).cast("bigint") for c in SUMMARY_COLUMNS])


def prediction_timeline(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    rows = date_range_filter(log, date_from, date_to)
    return (rows.groupBy(F.to_date("created_at").alias("day"))
                .agg(F.count_if(F.col("prediction") == "Attack").cast("bigint").alias("attacks"),
                     F.count_if(F.col("prediction") == "Normal").cast("bigint").alias("normals"))
                .orderBy("day"))


def attack_type_breakdown(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    rows = date_range_filter(log, date_from, date_to).where(F.col("prediction") == "Attack")
    avg = F.avg("attack_confidence")
    return (rows.groupBy("attack_type")
                .agg(F.count(F.lit(1)).cast("bigint").alias("count"),
                     F.when(avg != 0, F.round(avg, 3)).alias("avg_confidence"))
                .orderBy(F.col("count").desc(), F.col("attack_type").asc_nulls_last()))


def daily_attack_breakdown(log: DataFrame, date_from=None, date_to=None) -> DataFrame:
    rows = date_range_filter(log, date_from, date_to).where(F.col("prediction") == "Attack")
    return (rows.groupBy(F.to_date("created_at").alias("day"), "attack_type")
                .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
                .orderBy(F.col("day").desc(), F.col("count").desc(), F.col("attack_type").asc_nulls_last()))


PREDICTION_SUMMARY_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE prediction = 'Attack') AS total_attack,
       count(*) FILTER (WHERE prediction = 'Normal') AS total_normal,
       count(*) FILTER (WHERE label IS NOT NULL) AS total_labeled,
       count(*) FILTER (WHERE label = 'Attack') AS labeled_attack,
       count(*) FILTER (WHERE label = 'Normal') AS labeled_normal,
       count(*) FILTER (WHERE label IS NOT NULL AND label <> prediction) AS corrections
FROM prediction_log
"""

PREDICTION_TIMELINE_SQL = """
SELECT CAST(created_at AS DATE) AS day,
       count(*) FILTER (WHERE prediction = 'Attack') AS attacks,
       count(*) FILTER (WHERE prediction = 'Normal') AS normals
FROM prediction_log GROUP BY 1 ORDER BY 1
"""

ATTACK_TYPE_BREAKDOWN_SQL = """
SELECT attack_type, count(*) AS count,
       CASE WHEN avg(attack_confidence) = 0 THEN NULL ELSE round(avg(attack_confidence), 3) END AS avg_confidence
FROM prediction_log WHERE prediction = 'Attack'
GROUP BY attack_type ORDER BY count DESC, attack_type ASC NULLS LAST
"""

DAILY_ATTACK_BREAKDOWN_SQL = """
SELECT CAST(created_at AS DATE) AS day, attack_type, count(*) AS count
FROM prediction_log WHERE prediction = 'Attack'
GROUP BY 1, 2 ORDER BY day DESC, count DESC, attack_type ASC NULLS LAST
"""

FILTER_PREDICTIONS_SQL = "SELECT * FROM prediction_log"

LIST_PREDICTIONS_SQL = """
SELECT *, count(*) OVER () AS total FROM prediction_log
ORDER BY created_at DESC, id DESC LIMIT 50
"""

LIST_CLASSIFIED_ATTACKS_SQL = """
SELECT id, timestamp, ip, method, path, prediction, label, attack_type, attack_confidence, created_at,
       count(*) OVER () AS total
FROM prediction_log WHERE prediction = 'Attack'
ORDER BY created_at DESC, id DESC LIMIT 50
"""
