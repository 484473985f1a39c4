"""Sources, cleaning, corrections and dataset builders: round trips and laws."""

import csv
import os

from pyspark.sql import functions as F

from requestscope.operators.corrections import apply_label_corrections, ignored_corrections
from requestscope.plans import datasets as D
from requestscope.sources.access_log import parse_access_lines
from requestscope.sources.cleaning import clean_requests
from requestscope.sources.tables import PREDICTION_LOG_COLUMNS, read_request_export_csv, struct_of
from requestscope.sources.waf_audit import AUDIT_SCHEMA, parse_audit_records


def test_csv_export_keeps_multiline_bodies_and_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "2024", "03", "predictions_2024-03-01.csv")
    os.makedirs(os.path.dirname(path))
    # Rows below are made up for the test; columns are deliberately reordered.
    header = ["label", "id", "timestamp", "created_at", "ip", "method", "path", "query", "body", "headers"]
    rows = [["Attack", "1", "2024-03-01T10:00:00Z", "2024-03-01 10:01:00", "10.0.0.1", "POST", "/a", "",
             'line one\nline "two"\nthree', '{"User-Agent": "curl"}'],
            ["None", "2", "2024-03-01 11:00:00", "N/A", "", "GET", "/b", "x=1", "", "not json"]]
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)
    df = read_request_export_csv(spark, scratch)
    got = {r.id: r for r in df.collect()}
    assert len(got) == 2 and got[1].body == 'line one\nline "two"\nthree' and got[1].label == "Attack"
    assert got[1].status_code is None and got[2].method == "GET"


def test_cleaning_order_and_parsing(spark):
    schema = ("id bigint, timestamp string, created_at string, ip string, method string, path string, "
              "query string, body string, headers string, status_code string, response_size string, "
              "response_time_ms string, label string")
    base = (1, "2024-03-01T10:00:00+07:00", "N/A", "10.0.0.1", "GET", "/a", None, "None", None, "200", "1", "1", "Attack")
    rows = [base, base, (2,) + base[1:5] + (None,) + base[6:], (3, "2024-02-30 10:00:00") + base[2:],
            (4,) + base[1:4] + ("NA",) + base[5:], (1,) + base[1:12] + ("Normal",)]
    out = clean_requests(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.id, r.label) for r in out) == [(1, "Attack"), (1, "Normal")]
    r = out[0]
    assert str(r.timestamp) == "2024-03-01 10:00:00" and r.created_at is None
    assert (r.query, r.body, r.headers) == ("", "", "{}")


def test_access_log_parsing(spark):
    # Log lines below are made up for the test.
    lines = ['127.0.0.1 - - [01/Mar/2024:10:44:06 +0000] "GET /a?x=1&y=2 HTTP/1.1" 304 0 "-" "curl/8" X-Forwarded-For="10.0.0.7"',
             '127.0.0.1 - - [01/Mar/2024:10:44:06 +0000] "GET /a b HTTP/1.1" 200 5 "-" "ua" X-Forwarded-For="10.0.0.8"',
             '127.0.0.1 - - [01/Mar/2024:10:44:06 +0000] "GET /a HTTP/1.1" 200 - "-" "ua" X-Forwarded-For="10.0.0.9"',
             '127.0.0.1 [01/Mar/2024:10:44:06 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua" X-Forwarded-For="10.0.0.9"',
             '127.0.0.1 - - [01/Mar/2024:10:44:06 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua"']
    out = parse_access_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert len(out) == 2
    assert (out[0].ip, out[0].peer_ip, out[0].endpoint, out[0].status, out[0].size) == ("10.0.0.7", "127.0.0.1", "/a?x=1&y=2", 304, 0)
    assert (out[1].endpoint, out[1].protocol) == ("/a", "b HTTP/1.1")


def test_waf_audit_parsing(spark):
    # Audit records below are made up for the test.
    recs = [("u1", ("a", "GET /x?id=1 HTTP/1.1\nHost: h\nX-Forwarded-For:   10.0.0.3\nAccept: */*",
                    "HTTP/1.1 403 Forbidden", 'WAF: x [id "942100"] [msg "SQL injection"]\nWAF: [id "1"] [msg "m2"]')),
            ("u2", ("a", "GET", None, "no rule here")),
            ("u3", None)]
    out = {r.unique_id: r for r in parse_audit_records(spark.createDataFrame(recs, AUDIT_SCHEMA)).collect()}
    u1 = out["u1"]
    assert (u1.ip, u1.method, u1.endpoint, u1.status, u1.rule_id, u1.attack_type, u1.attack) == \
        ("10.0.0.3", "GET", "/x?id=1", 403, 942100, "SQL injection", 1)
    assert (out["u2"].method, out["u2"].status, out["u2"].rule_id, out["u2"].ip) == (None, None, None, None)
    assert out["u3"].attack == 1 and out["u3"].ip is None


def _log(spark, ids):
    rows = [(i, "t", None, None, None, None, None, None, "Attack", None, None, None, None) for i in ids]
    return spark.createDataFrame(rows, struct_of(PREDICTION_LOG_COLUMNS))


def test_label_corrections_laws(spark):
    log = _log(spark, [1, 2, 3])
    corr = spark.createDataFrame([(1, "Normal", 1, None), (1, "Attack", 2, None), (1, "attack", 3, None),
                                  (2, None, 4, None), (9, "Normal", 5, None), (3, "Normal", 6, None)],
                                 "id bigint, label string, seq bigint, corrected_at timestamp_ntz")
    once = {r.id: r.label for r in apply_label_corrections(log, corr).collect()}
    assert once == {1: "Attack", 2: None, 3: "Normal"}
    twice = {r.id: r.label for r in apply_label_corrections(apply_label_corrections(log, corr), corr).collect()}
    assert twice == once
    first, second = corr.where(F.col("seq") <= 2), corr.where(F.col("seq") > 2)
    split = {r.id: r.label for r in apply_label_corrections(apply_label_corrections(log, first), second).collect()}
    assert split == once
    reasons = sorted((r.id, r.reason) for r in ignored_corrections(log, corr).collect())
    assert reasons == [(1, "invalid label"), (2, "invalid label"), (9, "unknown id")]


def test_rule_attack_types(spark):
    df = spark.createDataFrame([("/logo.svg", None, None), ("/a", "f=../x&q=select", None), ("/a", "", "`id`"),
                                ("/", None, None)], "path string, query string, body string")
    out = [r[0] for r in df.select(D.rule_attack_type_col()).collect()]
    assert out == ["script_injection", "mixed_attack", "command_injection", "other_attack"]


def test_append_distinct_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, v string")
    path = os.path.join(scratch, "table")
    assert D.append_distinct(df, path).count() == 2
    assert D.append_distinct(df, path).count() == 2
    more = spark.createDataFrame([(2, None), (3, "c")], "id long, v string")
    assert sorted(r.id for r in D.append_distinct(more, path).collect()) == [1, 2, 3]


def test_stratified_split_and_folds(spark):
    df = spark.range(1003).withColumn("label", (F.col("id") % 4 == 0).cast("int"))
    out = D.stratified_assign(df, "label").collect()
    for lab in (0, 1):
        rows = [r for r in out if r.label == lab]
        test = sum(r.split == "test" for r in rows)
        assert abs(test - 0.2 * len(rows)) <= 1
        sizes = [sum(r.fold == f for r in rows) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {r.id: (r.split, r.fold) for r in D.stratified_assign(df.repartition(7), "label").collect()}
    assert again == {r.id: (r.split, r.fold) for r in out}


def test_seeded_shuffle_positions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("c", 3)], "k string, v int")
    a = sorted((r.k, r.v, r.position) for r in D.seeded_shuffle(df, 42).collect())
    b = sorted((r.k, r.v, r.position) for r in D.seeded_shuffle(df.repartition(3), 42).collect())
    assert [p for *_, p in sorted(a, key=lambda t: t[2])] == [1, 2, 3, 4]
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert {(k, v): p for k, v, p in a if k != "c"} == {(k, v): p for k, v, p in b if k != "c"}
