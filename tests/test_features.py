"""Per-request features on small hand-built rows, including odd values."""

from pyspark.sql import functions as F

from requestscope.functions import features as FT
from requestscope.functions.timeparse import parse_access_time, parse_client_time


def one(spark, cols: dict, schema: str, rows):
    df = spark.createDataFrame(rows, schema)
    return [r.asDict() for r in df.select(*[v.alias(k) for k, v in cols.items()]).collect()]


def test_path_shape_batch_and_serving(spark):
    rows = [("/" * 25,), ("/café",), (None,), ("/a b%2F",)]
    batch = one(spark, FT.path_shape(F.col("p")), "p string", rows)
    serving = one(spark, FT.path_shape(F.col("p"), "serving"), "p string", rows)
    assert batch[0]["path_depth"] == 20 and serving[0]["path_depth"] == 25
    assert batch[1]["path_special_chars"] == 0 and batch[1]["path_length"] == 5
    assert batch[2] == {"path_length": 0, "path_depth": 0, "path_special_chars": 0}
    assert batch[3]["path_special_chars"] == 2  # the space and '%'


def test_path_encoding(spark):
    rows = [("/%252e%252e/",), ("/a/..\\b",), ("/x/../y",)]
    batch = one(spark, FT.path_encoding(F.col("p")), "p string", rows)
    serving = one(spark, FT.path_encoding(F.col("p"), "serving"), "p string", rows)
    assert batch[0] == {"path_encoded_chars": 2, "has_url_encoding": 1, "has_double_encoding": 1,
                        "has_directory_traversal": 0}
    assert batch[1]["has_directory_traversal"] == 1 and serving[1]["has_directory_traversal"] == 0
    assert batch[2]["has_directory_traversal"] == 1 and serving[2]["has_directory_traversal"] == 1


def test_suspicious_path_and_sql_score(spark):
    df = spark.createDataFrame([("/shell_exec.php", None), ("/author", "1 UNION SELECT--"), ("/SQL", "OR")],
                               "p string, q string")
    out = df.select(FT.suspicious_path(F.col("p")).alias("s"),
                    FT.sql_injection_score(F.col("p"), F.col("q")).alias("sql")).collect()
    assert [r.s for r in out] == [3, 0, 1]
    assert [r.sql for r in out] == [0, 4, 1]


def test_query_param_counts_by_profile(spark):
    rows = [("a=1&b=2",), ("None",), (" ",), ("",), (None,), ("\t ",)]
    batch = [r["query_param_count"] for r in one(spark, FT.query_shape(F.col("q")), "q string", rows)]
    serving = [r["query_param_count"] for r in one(spark, FT.query_shape(F.col("q"), "serving"), "q string", rows)]
    assert batch == [2, 0, 0, 0, 0, 0]
    assert serving == [2, 1, 1, 0, 0, 1]


def test_body_features(spark):
    out = one(spark, FT.body_shape(F.col("b")), "b string", [("<?php",), ("",), (None,), ("a bé\n!",)])
    assert out[0] == {"body_length": 5, "body_contains_code": 1, "body_special_chars_ratio": 0.4}
    assert out[1] == {"body_length": 0, "body_contains_code": 0, "body_special_chars_ratio": 0.0}
    assert out[2] == out[1]
    assert out[3]["body_special_chars_ratio"] == 1 / 6


def test_header_features_strict_json(spark):
    # Header texts below are made up for the test.
    rows = [('{"user-agent":"curl"}',), ('{"User-Agent":"Nikto"}',), ("not json",), (None,),
            ("{'User-Agent': 'curl'}",), ('{"User-Agent":"a","User-Agent":"python-x"}',), ("[1]",)]
    batch = one(spark, FT.header_shape(F.col("h")), "h string", rows)
    notebook = one(spark, FT.header_shape(F.col("h"), "notebook"), "h string", rows)
    assert batch[0] == {"header_count": 1, "user_agent_length": 0, "suspicious_headers": 0}
    assert batch[1]["suspicious_headers"] == 1 and notebook[1]["suspicious_headers"] == 0
    for i in (2, 3, 4, 6):
        assert batch[i] == {"header_count": 0, "user_agent_length": 0, "suspicious_headers": 0}
    assert batch[5] == {"header_count": 1, "user_agent_length": 8, "suspicious_headers": 1}


def test_method_encoding(spark):
    df = spark.createDataFrame([("GET",), ("OPTIONS",), ("TRACE",), ("get",), (" POST",), ("",), (None,)], "m string")
    assert [r[0] for r in df.select(FT.method_encoded(F.col("m"))).collect()] == [0, 6, -1, -1, -1, -1, 0]


def test_client_time_parsing_keeps_wall_clock(spark):
    rows = [("2024-03-04T17:59:00+07:00",), ("2024-03-04 05:59:00.123456",), ("2024-02-30T10:00:00Z",),
            ("04/03/2024 10:00:00",), ("",), (None,), ("2024-03-04T17:59:00Z junk",)]
    df = spark.createDataFrame(rows, "t string").select(parse_client_time(F.col("t")).alias("ts"))
    ts = [r.ts for r in df.collect()]
    assert str(ts[0]) == "2024-03-04 17:59:00" and str(ts[1]) == "2024-03-04 05:59:00.123456"
    assert ts[2:] == [None] * 5
    feats = one(spark, FT.time_shape(parse_client_time(F.col("t"))), "t string", rows[:2])
    assert feats[0] == {"hour": 17, "day_of_week": 0, "is_business_hours": 1, "is_night_time": 0}
    assert feats[1] == {"hour": 5, "day_of_week": 0, "is_business_hours": 0, "is_night_time": 1}
    serving = one(spark, FT.time_shape(parse_client_time(F.col("t")), zero_when_null=True), "t string", rows[2:3])
    assert serving[0] == {"hour": 0, "day_of_week": 0, "is_business_hours": 0, "is_night_time": 0}


def test_access_time_converts_to_utc(spark):
    df = spark.createDataFrame([("01/Mar/2024:10:44:06 +0200",), ("31/Feb/2024:10:00:00 +0000",), ("x",)], "t string")
    out = [r[0] for r in df.select(parse_access_time(F.col("t"))).collect()]
    assert str(out[0]) == "2024-03-01 08:44:06" and out[1] is None and out[2] is None


def test_response_and_label_encoding(spark):
    df = spark.createDataFrame([("200.0", "1.2e+03", "80.5", "ATTACK"), ("-", "NaN", None, " Attack"),
                                ("503", None, "x", None)], "s string, z string, t string, l string")
    cols = FT.response_shape(F.col("s"), F.col("z"), F.col("t"))
    out = [r.asDict() for r in df.select(*[v.alias(k) for k, v in cols.items()],
                                         FT.label_encoded(F.col("l")).alias("y")).collect()]
    assert (out[0]["status_code"], out[0]["response_size"], out[0]["y"]) == (200, 1200.0, 1)
    assert (out[1]["status_code"], out[1]["response_size"], out[1]["response_time_ms"], out[1]["y"]) == (200, 0.0, 0.0, 0)
    assert out[2]["status_5xx"] == 1 and out[2]["response_time_ms"] == 0.0


def test_headers_and_time_are_parsed_once_a_row(spark, capsys):
    """Many features read them, but the plan that runs has one parser of each."""
    rows = spark.createDataFrame([("2024-03-01T10:00:00.5+02:00", "/a", "", "", '{"User-Agent": "curl", "A": "1"}')],
                                 "timestamp string, path string, query string, body string, headers string")
    features = FT.request_features(rows)
    found = features.first()
    assert (found["hour"], found["header_count"], found["user_agent_length"], found["suspicious_headers"]) == (10, 2, 4, 1)
    features.explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1 and plan.count("regexp_extract(timestamp") == 1
