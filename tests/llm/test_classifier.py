"""Quality scores on texts that the tests make up: plain sentences and symbol-ridden ones."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from requestscope.llm import classifier
from requestscope.llm.words import Texts

SCHEMA = "doc_id bigint, text string, label string, score string"
LABELS = "doc_id bigint, label int, text string"


def made_up(rng, good):
    words = ["".join(rng.choices("aeiounrstläß", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 60))]
    return " ".join(words) if good else " ".join(w + rng.choice(["$$$", "!!", "***"]) for w in words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    return [(i, made_up(rng, i % 5 > 0), int(i % 5 > 0)) for i in range(400)]


def test_unseen_documents_get_the_right_label(spark, corpus):
    odd = [(1000, None, 1), (1001, "", 0), (1002, " \n", None), (1003, "long text " * 200_000, 1), (1003, "long text " * 200_000, 1)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in corpus + odd], SCHEMA)
    labels = spark.createDataFrame([(i, label, "x") for i, _, label in corpus[:300]] + [(7, None, "x"), (5000, 1, "x"), (None, 0, "x")], LABELS)
    model = classifier.learn(docs, labels)
    rows = docs.select("doc_id", classifier.label_score(F.col("text"), model).alias("found")).collect()
    assert len(rows) == len(corpus) + len(odd) and all(0 <= r["found"] <= 1 for r in rows)
    scores = {r["doc_id"]: r["found"] for r in rows}
    assert all((scores[i] >= 0.5) == label for i, _, label in corpus[300:])
    assert scores[1000] == scores[1001] == scores[1002]


def test_one_label_alone_gives_its_share(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in corpus[:9]], SCHEMA)
    labels = spark.createDataFrame([(i, 1, "x") for i in range(9)], LABELS)
    for own, share in ((labels, 0.95), (labels.limit(0), 0.5)):
        model = classifier.learn(docs, own)
        found = [r[0] for r in docs.select(classifier.label_score(F.col("text"), model)).collect()]
        assert found == pytest.approx([share] * 9)
    assert docs.limit(0).select(classifier.label_score(F.col("text"), model)).count() == 0


def test_subwords_stay_within_words():
    texts = Texts.of(pa.array(["äbc de de", "", "x"]))
    words, again, *runs = [list(zip(*map(list, pair))) for pair in classifier.subwords(texts)]
    assert [len(words), len(again)] == [4, 1] and again[0][0] == 0
    # " äb äbc bc_" and twice " de de_" of three characters, none of "x" but " x_".
    assert [len(r) for r in runs] == [3 + 2 + 2 + 1, 2 + 1 + 1, 1]
    assert {owner for r in runs for owner, _ in r} == {0, 2}


def test_scores_do_not_depend_on_neighbours():
    model = classifier.Model(np.random.default_rng(1).normal(size=1 << classifier.BITS), 0.1)
    texts = ["one two two", "drei", "", "quatre cinq"]
    together = model.scores(Texts.of(pa.array(texts)))
    assert together == pytest.approx([model.scores(Texts.of(pa.array([t])))[0] for t in texts])
