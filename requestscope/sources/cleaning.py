"""Cleaning of raw request exports.

The steps run in a fixed order: missing-value tokens become null, whole-row
repeats collapse, rows without path or method are dropped, blanks are
filled, and both clocks are parsed (rows without a client time are dropped).
Deduplication is one hash aggregate with map-side combining, so a request
repeated many times (a hot duplicate) is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestscope.functions.timeparse import parse_client_time
from requestscope.sources.tables import REQUEST_EXPORT_COLUMNS

# Exact text values that mean "missing" in the exports.
MISSING_TOKENS = ("", "None", "null", "NA")

TEXT_COLUMNS = tuple(n for n, t in REQUEST_EXPORT_COLUMNS if t == "string")


def null_missing_tokens(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    tokens = list(MISSING_TOKENS)
    return df.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in columns if c in df.columns})


def drop_duplicate_requests(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT, ``id`` included."""
    return df.dropDuplicates()


def require_and_fill(df: DataFrame) -> DataFrame:
    """Drop rows without path or method; fill query, body and headers."""
    return (df.where(F.col("path").isNotNull() & F.col("method").isNotNull())
              .fillna({"query": "", "body": "", "headers": "{}"}))


def coerce_timestamps(df: DataFrame) -> DataFrame:
    """Parse both clocks (bad values to null); drop rows without a client time."""
    out = df.withColumn("timestamp", parse_client_time(F.col("timestamp")))
    if "created_at" in df.columns:
        out = out.withColumn("created_at", parse_client_time(F.col("created_at").cast("string")))
    return out.where(F.col("timestamp").isNotNull())


def clean_requests(df: DataFrame, null_tokens: bool = True) -> DataFrame:
    """The full cleaning sequence on a request table with text columns."""
    if null_tokens:
        df = null_missing_tokens(df)
    return coerce_timestamps(require_and_fill(drop_duplicate_requests(df)))
