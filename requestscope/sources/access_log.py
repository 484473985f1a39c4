"""Reverse-proxy access log parsing.

Each text line is matched once against the combined-log pattern with a
forwarded-for suffix; lines that do not match are dropped.  Character
classes follow Python's ``re`` semantics (Unicode white space, ``.`` stops
only at a line feed) so results agree with the log tooling analysts use.
The job is a pure projection and filter: it scales with the number of files
and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.functions.timeparse import parse_access_time

_WS = r"\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85"
_NS = f"[^{_WS}]"          # a non-white-space character
_ANY = r"[^\n]"             # any character but a line feed

# peer_ip, time text, method, endpoint, protocol, status, size, referer,
# user agent and forwarded client address.
ACCESS_LINE_PATTERN = (
    f'({_NS}+) - - \\[({_ANY}*?)\\] "({_NS}+) ({_NS}+) ({_ANY}*?)" '
    f'([0-9]+) ([0-9]+) "({_ANY}*?)" "({_ANY}*?)" X-Forwarded-For="({_ANY}*?)"'
)
ACCESS_FIELDS = ("peer_ip", "time_text", "method", "endpoint", "protocol", "status", "size",
                 "referer", "user_agent", "real_ip")


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed request rows from access-log lines; unmatched lines are dropped."""
    line = F.col(line_col)
    groups = {name: F.regexp_extract(line, ACCESS_LINE_PATTERN, i + 1)
              for i, name in enumerate(ACCESS_FIELDS)}
    parsed = lines.where(line.rlike(ACCESS_LINE_PATTERN)).select(
        groups["real_ip"].alias("ip"),
        groups["peer_ip"].alias("peer_ip"),
        parse_access_time(groups["time_text"]).alias("time"),
        groups["method"].alias("method"),
        groups["endpoint"].alias("endpoint"),
        groups["protocol"].alias("protocol"),
        groups["status"].try_cast("int").alias("status"),
        groups["size"].try_cast("bigint").alias("size"),
        groups["referer"].alias("referer"),
        groups["user_agent"].alias("user_agent"),
        groups["real_ip"].alias("real_ip"),
    )
    return parsed


def read_access_log_files(spark: SparkSession, paths) -> DataFrame:
    """Rotated access-log files (plain or compressed text), one row per line."""
    return spark.read.text(paths).withColumnRenamed("value", "line")
