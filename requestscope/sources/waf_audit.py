"""Web-application-firewall audit record parsing.

Every audit record is an attack.  Section B gives the request line and the
forwarded client address, section F the response status and section H the
first matched rule id and message.  Parsing is a projection of native regex
and split expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestscope.functions.timeparse import parse_access_time

_WS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]"

FORWARDED_FOR_PATTERN = f"X-Forwarded-For:{_WS}*([^\\n]*)"
STATUS_PATTERN = f"HTTP/1\\.1{_WS}+([0-9]+)"
RULE_ID_PATTERN = r'\[id "([0-9]+)"\]'
RULE_MSG_PATTERN = r'\[msg "([^\n]*?)"\]'

SECTIONS_TYPE = T.StructType([
    T.StructField("A-audit_header", T.StringType()),
    T.StructField("B-request_headers", T.StringType()),
    T.StructField("F-response_headers", T.StringType()),
    T.StructField("H-audit_messages", T.StringType()),
])
AUDIT_SCHEMA = T.StructType([T.StructField("unique_id", T.StringType()),
                             T.StructField("sections", SECTIONS_TYPE)])


def _first_match(col, pattern: str, group: int = 1):
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def audit_time() -> Column:
    """UTC time of an audit record, from the first brackets of its first section; null if invalid."""
    return parse_access_time(_first_match(F.col("sections.`A-audit_header`"), r"\[([^\]]*)\]"))


def parse_audit_records(records: DataFrame, **more: Column) -> DataFrame:
    """One attack row per audit record: ip, request, status and first rule, and any columns in ``more``."""
    b = F.col("sections.`B-request_headers`")
    f = F.col("sections.`F-response_headers`")
    h = F.col("sections.`H-audit_messages`")
    tokens = F.split(F.split(b, "\n").getItem(0), " ")
    has_two = F.size(tokens) >= 2
    return records.select(
        F.col("unique_id"),
        _first_match(b, FORWARDED_FOR_PATTERN).alias("ip"),
        F.when(has_two, tokens.getItem(0)).alias("method"),
        F.when(has_two, tokens.getItem(1)).alias("endpoint"),
        _first_match(f, STATUS_PATTERN).try_cast("int").alias("status"),
        _first_match(h, RULE_ID_PATTERN).try_cast("int").alias("rule_id"),
        _first_match(h, RULE_MSG_PATTERN).alias("attack_type"),
        F.lit(1).alias("attack"),
        *[column.alias(name) for name, column in more.items()],
    )


def read_audit_json(spark: SparkSession, paths, multi_line: bool = True) -> DataFrame:
    """Audit records from JSON files (a JSON array per file, or JSON lines)."""
    return spark.read.schema(AUDIT_SCHEMA).option("multiLine", multi_line).json(paths)
