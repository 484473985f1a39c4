"""Dashboard pages on made-up predictions, many of which share their time."""

import datetime as dt
import random

import pytest

from requestscope.operators import reports


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 1)
    times = [start + dt.timedelta(days=rng.choice([0, 0, 0, 1, 9]), minutes=rng.choice([5, 5, 5, 700, 1439]), seconds=rng.choice([0, 0, 59])) for _ in range(137)]
    rows = [(i, "Attack" if i % 4 else "Normal", "x" if i % 3 else None, "Attack" if i % 2 else None, time if i else None) for i, time in enumerate(times)]
    return spark.createDataFrame(rows, "id bigint, prediction string, attack_type string, label string, created_at timestamp_ntz").persist()


def order(rows):
    return [r["id"] for r in sorted(rows, key=lambda r: (r["created_at"] or dt.datetime.min, r["id"]), reverse=True)]


@pytest.mark.parametrize("size", [1, 10, 50])
def test_pages_are_disjoint_and_complete(log, size):
    expected = order(log.collect())
    wanted = range(1, 137 // size + 3) if size > 1 else (1, 2, 60, 136, 137, 138)
    for page in wanted:
        rows = reports.list_predictions(log, page=page, page_size=size).collect()
        assert [r["id"] for r in rows] == expected[(page - 1) * size:page * size]
        assert {r["total"] for r in rows} <= {137}


def test_next_page_follows_the_last_row_shown(log):
    rows = reports.list_predictions(log, labeled=True, page_size=20).collect()
    expected = order(log.where("label is not null").collect())
    following = reports.list_predictions(log, labeled=True, page_size=20, after=(rows[-1]["created_at"], rows[-1]["id"])).collect()
    assert [r["id"] for r in rows + following] == expected[:40] and following[0]["total"] == len(expected)


def test_filters_combine(log):
    found = reports.filter_predictions(log, "2024-03-02", "2024-03-09", labeled="false", attack_type="x").collect()
    assert sorted(r["id"] for r in found) == sorted(r["id"] for r in log.collect() if r["created_at"] and r["label"] is None
                                                    and r["attack_type"] == "x" and dt.date(2024, 3, 2) <= r["created_at"].date() <= dt.date(2024, 3, 9))
    assert reports.filter_predictions(log, "", None, "", "").count() == 137
