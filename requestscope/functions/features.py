"""Per-request security features as native column expressions.

Three profiles exist because the request features were defined three
slightly different ways: ``batch`` (training tables; the default),
``notebook`` (exploratory analysis) and ``serving`` (computed from one
incoming request message alone).  Every function returns ``Column`` objects,
so a whole feature table is a single projection that Catalyst fuses into one
code-generated stage, for batch and streaming inputs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestscope.functions import text as T
from requestscope.functions.timeparse import parse_client_time

PROFILES = ("batch", "notebook", "serving")

# The 23 candidate model features, in their canonical order.
CANDIDATE_FEATURES = (
    "path_depth", "path_special_chars", "path_encoded_chars", "query_param_count",
    "query_special_chars", "suspicious_path", "header_count", "suspicious_headers",
    "user_agent_length", "body_contains_code", "body_special_chars_ratio", "ip_attack_rate",
    "ip_request_count", "is_high_risk_ip", "hour", "day_of_week", "is_business_hours",
    "is_night_time", "request_freq_per_hour", "has_url_encoding", "has_double_encoding",
    "has_directory_traversal", "sql_injection_score",
)
# The 20 features the deployed models use: the candidates minus three.
DEPLOYED_FEATURES = tuple(f for f in CANDIDATE_FEATURES
                          if f not in ("path_special_chars", "suspicious_headers", "sql_injection_score"))
# Feature types before scaling.
DOUBLE_FEATURES = ("body_special_chars_ratio", "ip_attack_rate")
LONG_FEATURES = ("ip_request_count", "request_freq_per_hour")

PATH_DEPTH_CAP = 20
_TIME, _HEADERS, _AGENT = "_client_time", "_header_map", "_user_agent"


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown feature profile {profile!r}; expected one of {PROFILES}")


def path_shape(path: Column, profile: str = "batch") -> dict[str, Column]:
    _check(profile)
    p = T.null_as_empty(path)
    depth = T.count_char(p, "/")
    if profile == "batch":
        depth = F.least(depth, F.lit(PATH_DEPTH_CAP))
    return {
        "path_length": F.length(p).cast("int"),
        "path_depth": depth.cast("int"),
        "path_special_chars": T.count_matches(p, f"[^{T.WORD_CHARS}/.\\-]"),
    }


def path_encoding(path: Column, profile: str = "batch") -> dict[str, Column]:
    _check(profile)
    p = T.null_as_empty(path)
    traversal = p.contains("../")
    if profile == "batch":
        traversal = traversal | p.contains("..\\")
    return {
        "path_encoded_chars": T.count_char(p, "%"),
        "has_url_encoding": T.contains_flag(p, "%"),
        "has_double_encoding": T.contains_flag(p, "%25"),
        "has_directory_traversal": F.when(traversal, 1).otherwise(0),
    }


def suspicious_path(path: Column) -> Column:
    return T.words_present(F.lower(T.null_as_empty(path)), T.SUSPICIOUS_PATH_WORDS)


def query_shape(query: Column, profile: str = "batch") -> dict[str, Column]:
    _check(profile)
    q = T.null_as_empty(query)
    if profile == "batch":
        stripped = T.strip_space(q)
        empty = (stripped == "") | (stripped == "None")
    elif profile == "notebook":
        empty = query.isNull() | (query == "")
    else:
        empty = q == ""
    return {
        "query_length": F.length(q).cast("int"),
        "query_param_count": (T.count_char(q, "&") + F.when(empty, 0).otherwise(1)).cast("int"),
        "query_special_chars": T.count_matches(q, f"[^{T.WORD_CHARS}&=.]"),
    }


def sql_injection_score(path: Column, query: Column) -> Column:
    return (T.words_present(F.lower(T.null_as_empty(path)), T.SQL_WORDS)
            + T.words_present(F.lower(T.null_as_empty(query)), T.SQL_WORDS)).cast("int")


def body_shape(body: Column) -> dict[str, Column]:
    b = T.null_as_empty(body)
    length = F.length(b)
    symbols = F.regexp_count(b, F.lit(f"[^{T.WORD_CHARS}{T.SPACE_CHARS}]"))
    return {
        "body_length": length.cast("int"),
        "body_contains_code": F.when(T.any_word(F.lower(b), T.BODY_CODE_MARKERS), 1).otherwise(0),
        "body_special_chars_ratio": (symbols / F.greatest(length, F.lit(1))).cast("double"),
    }


def parse_header_json(headers: Column) -> Column:
    """Strict JSON object text -> map<string,string>; anything else -> null.

    Single-quoted dict text, arrays, scalars and trailing junk give null.
    Repeated keys stay in the map; readers take the last value.
    """
    looks_like_object = headers.rlike(r"(?s)^[\s]*\{.*\}[\s]*$")
    parsed = F.from_json(headers, "map<string,string>", {"allowSingleQuotes": "false"})
    return F.when(looks_like_object, parsed)


def distinct_keys(map_col: Column) -> Column:
    """The same map with every key once, under its last value; empty for null."""
    keys = F.array_distinct(F.map_keys(map_col))
    values = F.transform(keys, lambda key: F.element_at(F.filter(F.map_entries(map_col), lambda e: e["key"] == key), -1)["value"])
    return F.coalesce(F.map_from_arrays(keys, values), F.create_map().cast("map<string,string>"))


def last_value_of(map_col: Column, key: str) -> Column:
    """Value under an exact key, the last one when the key repeats."""
    matches = F.filter(F.map_entries(map_col), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def header_shape(headers: Column, profile: str = "batch", parsed: bool = False) -> dict[str, Column]:
    """Header count, User-Agent length and attack-tool flag.

    ``headers`` is JSON text unless ``parsed`` is true, in which case it is a
    ``map<string,string>`` (the request message form).
    """
    m = headers if parsed else parse_header_json(headers)
    return header_map_shape(m, last_value_of(m, "User-Agent"), profile, parsed)


def header_map_shape(m: Column, agent: Column, profile: str = "batch", parsed: bool = False) -> dict[str, Column]:
    """The same from the headers as a map and the User-Agent value in it."""
    _check(profile)
    if parsed and profile == "serving":
        count = F.coalesce(F.size(m), F.lit(0))
    else:
        count = F.coalesce(F.size(F.array_distinct(F.map_keys(m))), F.lit(0))
    tools = T.ATTACK_TOOLS if profile == "batch" else T.SERVING_ATTACK_TOOLS
    return {
        "header_count": F.greatest(count, F.lit(0)).cast("int"),
        "user_agent_length": F.coalesce(F.length(agent), F.lit(0)).cast("int"),
        "suspicious_headers": F.when(F.coalesce(T.any_word(F.lower(agent), tools), F.lit(False)), 1)
                               .otherwise(0),
    }


def method_encoded(method: Column) -> Column:
    """0-based position in the standard method list; null counts as GET; else -1."""
    methods = F.array(*[F.lit(m) for m in T.HTTP_METHODS])
    return (F.array_position(methods, F.coalesce(method, F.lit("GET"))) - 1).cast("int")


def time_shape(ts: Column, zero_when_null: bool = False) -> dict[str, Column]:
    """Hour, weekday (Monday = 0), business-hours and night flags of a timestamp."""
    hour = F.hour(ts)
    cols = {
        "hour": hour.cast("int"),
        "day_of_week": F.weekday(ts).cast("int"),
        "is_business_hours": F.when(hour.between(9, 17), 1).otherwise(0),
        "is_night_time": F.when((hour >= 22) | (hour <= 5), 1).otherwise(0),
    }
    if zero_when_null:
        cols = {k: F.when(ts.isNull(), F.lit(0)).otherwise(v).cast("int") for k, v in cols.items()}
    else:
        cols = {k: F.when(ts.isNotNull(), v).cast("int") for k, v in cols.items()}
    return cols


def label_encoded(label: Column) -> Column:
    """1 when the lower-cased label is exactly 'attack', else 0 (null too)."""
    return F.when(F.lower(label) == "attack", 1).otherwise(0).cast("int")


NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def numeric_or(col: Column, default: float) -> Column:
    """Decimal text (optional sign, fraction, exponent) as double, else the default."""
    value = F.when(col.rlike(NUMERIC_TEXT), col.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(float(default)))


def response_shape(status_code: Column, response_size: Column, response_time_ms: Column) -> dict[str, Column]:
    status = F.when(F.abs(numeric_or(status_code, 200.0)) < 2.0e9, numeric_or(status_code, 200.0)) \
        .otherwise(F.lit(200.0))
    status_int = status.cast("int")
    size = numeric_or(response_size, 0.0)
    return {
        "status_code": status_int,
        "response_size": size,
        "response_time_ms": numeric_or(response_time_ms, 0.0),
        "status_4xx": F.when(status_int.between(400, 499), 1).otherwise(0),
        "status_5xx": F.when(status_int >= 500, 1).otherwise(0),
        "log_response_size": F.log1p(size),
    }


def request_features(df: DataFrame, profile: str = "batch", parsed_headers: bool = False,
                     ts_col: str | None = None) -> DataFrame:
    """Add every per-row feature (no IP history) to a request table.

    ``ts_col`` names an already parsed TIMESTAMP_NTZ column; when absent the
    ``timestamp`` text is parsed.  The serving profile zeroes the time
    features of unparseable timestamps instead of leaving them null.
    """
    _check(profile)
    headers = F.col("headers") if parsed_headers else parse_header_json(F.col("headers"))
    # Many features read the time, the headers and the agent.  As columns of their own they are parsed once a row.
    df = df.withColumns({_TIME: F.col(ts_col) if ts_col else parse_client_time(F.col("timestamp")), _HEADERS: headers})
    df = df.withColumn(_AGENT, last_value_of(F.col(_HEADERS), "User-Agent"))
    cols: dict[str, Column] = {}
    cols.update(path_shape(F.col("path"), profile))
    cols.update(path_encoding(F.col("path"), profile))
    cols["suspicious_path"] = suspicious_path(F.col("path"))
    cols.update(query_shape(F.col("query"), profile))
    cols["sql_injection_score"] = sql_injection_score(F.col("path"), F.col("query"))
    cols.update(body_shape(F.col("body")))
    cols.update(header_map_shape(F.col(_HEADERS), F.col(_AGENT), profile, parsed=parsed_headers))
    cols.update(time_shape(F.col(_TIME), zero_when_null=(profile == "serving")))
    return df.withColumns(cols).drop(_TIME, _HEADERS, _AGENT)


def serving_history_defaults() -> dict[str, Column]:
    """IP-history features a lone request message gets: no history."""
    return {
        "ip_attack_rate": F.lit(0.0).cast("double"),
        "ip_request_count": F.lit(1).cast("long"),
        "is_high_risk_ip": F.lit(0).cast("int"),
        "request_freq_per_hour": F.lit(1).cast("long"),
    }
