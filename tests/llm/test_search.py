"""Ranked search against a plain scan of all documents.  All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from requestscope.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id bigint, text string, score string"
ITEMS = "item_id bigint, text string, rank int"


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs, items, k=20):
    """Every document scored for every item, one after the other."""
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n = sum(1 for _, c in counted if c)
    words = sum(sum(c.values()) for _, c in counted)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            total = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                spread = 75 + 25 * sum(own.values()) * n // max(words, 1)
                total += times * weight * (10 ** 9 * own[term] // (1000 * own[term] + 12 * spread))
            if total > 0 and doc_id is not None:
                scores.append((-total, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def found(spark, docs, items, k=20):
    got = search.search_documents(spark.createDataFrame([(*d, "x") for d in docs], DOCS),
                                  spark.createDataFrame([(*i, 0) for i in items], ITEMS), k)
    return sorted(tuple(r) for r in got.collect())


def test_odd_documents_and_items(spark):
    docs = [(1, "Red fox, red FOX"), (2, "red fox red fox"), (3, None), (4, ""), (5, "... !"), (6, "Ärger mit x86_64"),
            (7, "ärger"), (8, "blue " * 60_000 + "fox"), (None, "red red red"), (9, "green tea"), (9, "green tea")]
    items = [(1, "red fox"), (2, None), (3, "--"), (4, "Ärger fox fox x86"), (5, "unheard"), (6, "tea"), (7, "blue")]
    got = found(spark, docs, items, 3)
    assert got == ranked(docs, items, 3)
    assert [r[1:3] for r in got if r[0] == 1] == [(1, 1), (2, 2), (3, 8)]
    assert [r[2] for r in got if r[0] == 6] == [9, 9]


def test_empty_tables_give_no_rows(spark):
    assert found(spark, [], [(1, "red")]) == [] == found(spark, [(1, "red")], [])


def test_items_in_several_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(f"w{x}" for x in rng.zipf(1.3, 30) % 50)) for i in range(120)]
    items = [(i, " ".join(f"w{x}" for x in rng.integers(0, 50, 6))) for i in range(9)]
    monkeypatch.setattr(search, "QUERY_BYTES", 60)
    assert found(spark, docs, items, 5) == ranked(docs, items, 5)


@pytest.mark.parametrize("seed", range(4))
def test_bounds_cut_off_no_result(monkeypatch, seed):
    monkeypatch.setattr(search, "BUCKET", 7)
    rng = np.random.default_rng(seed)
    docs, vocabulary = 200, 40
    times = rng.poisson(0.2, (docs, vocabulary))
    weights = rng.integers(0, 9000, vocabulary)
    weights[0] = 0
    owner, term = np.nonzero(times)
    sizes = times.sum(axis=1)
    index = search.Index.of(np.arange(docs), sizes, owner, term, times[owner, term], np.sqrt(weights), docs, int(sizes.sum()))
    spread = 75 + 25 * sizes * docs // sizes.sum()
    impacts = 10 ** 9 * times // (1000 * times + 12 * spread[:, None])
    none = np.zeros(0, np.int64)
    for _ in range(20):
        query = rng.poisson(0.1, vocabulary)
        scores = impacts @ (query * weights)
        order = [d for d in np.lexsort((np.arange(docs), -scores)) if scores[d] > 0][:10]
        terms_ = np.flatnonzero(query)
        for least in (0, int(scores[order[-1]]) if order else 0):
            ids, own = search.best_documents(index, terms_, query[terms_], weights, 10, none, none, least)
            assert list(ids) == order and list(own) == list(scores[order])
