"""Document quality from supervised subword embeddings.

Every word and every run of three to five characters, word edges included, has
a learned vector, found by its hash.  A document is the average of its
vectors, and a softmax over that average gives the probability of each label.
A word that repeats the one before adds a vector of its own, since averages
alone can't tell that words follow each other.

Training takes one document at a time through stochastic gradient descent, from
a bounded sample and either label in turn; the scores are then set right for
how common the labels are.  Since the output is linear in the
vectors up to the softmax, scoring needs one number per vector, whatever their
length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestscope.llm.storage import documents, in_small_batches
from requestscope.llm.words import Texts, mix, runs
from requestscope.session import read_table

SAMPLE_DOCS = 2000
SAMPLE_CHARS = 3000
BITS = 18
LENGTHS = (3, 4, 5)
DIMENSIONS = 8
STEPS = 12_000
RATE = 0.5
ACCEPTED = 0.3
PARTS, HELD_OUT = 5, 0

_AGAIN = (1 << BITS) - 1
_EDGE = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def subwords(texts: Texts):
    """(text, place) arrays of all vectors that each text averages, one pair for each kind."""
    starts, ends = texts.words()
    owner, words = texts.owner(starts), texts.hashes(starts, ends, False)
    yield owner, _places(words)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    yield owner[again], np.full(len(again), _AGAIN, np.int32)

    # Characters, each white space as an edge, and one more edge before and after every text.
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))[texts.bounds]
    codes = np.insert(codes, begins, _EDGE)
    edge = (codes == _EDGE) | ((codes >= 9) & (codes <= 13))
    codes = np.where(edge, _EDGE, codes).astype(np.uint64)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins) + 1)
    hashes = (codes[:-1] + np.uint64(1)) * _STEP
    whole = np.ones(len(hashes), bool)
    for n in range(2, max(LENGTHS) + 1):
        hashes = (hashes[:len(codes) - n + 1] ^ (hashes[:len(codes) - n + 1] >> np.uint64(29)))
        hashes = (hashes + codes[n - 1:]) * _STEP
        whole = whole[:len(hashes)]
        if n > 2:
            whole = whole & ~edge[n - 2:len(codes) - 1]
        if n in LENGTHS:
            use = np.flatnonzero(whole)
            yield owner[use], _places(hashes[use])


@dataclass
class Model:
    """What each vector adds to the log odds of label 1, and the log odds of a document without words."""
    gains: np.ndarray
    start: float

    def scores(self, texts: Texts) -> np.ndarray:
        size = len(texts.bounds) - 1
        total, count = np.zeros(size), np.zeros(size)
        for owner, place in subwords(texts):
            total += np.bincount(owner, self.gains[place], size)
            count += np.bincount(owner, minlength=size)
        return 1 / (1 + np.exp(-(self.start + total / np.maximum(count, 1))))


def _averages(texts: Texts):
    """For each text, the places of its distinct vectors and their shares."""
    owners, places = (np.concatenate(x) for x in zip(*subwords(texts)))
    cells, counts = np.unique(owners.astype(np.int64) << BITS | places, return_counts=True)
    bounds = np.searchsorted(cells >> BITS, np.arange(len(texts.bounds)))
    for first, last in zip(bounds[:-1], bounds[1:]):
        yield cells[first:last] & _AGAIN, counts[first:last] / max(counts[first:last].sum(), 1)


def train(texts: list[str], labels: np.ndarray, share: float) -> Model:
    """A model of texts labelled 0 or 1; ``share`` is how common label 1 is among all that will be scored."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    averages = [pair for _, part in Texts.of(pa.array(texts, pa.large_string())).slices() for pair in _averages(part)]
    turns = [np.resize(rng.permutation(np.flatnonzero(labels == label)), STEPS // 2) for label in (0, 1)]
    for step, i in enumerate(np.stack(turns, axis=1).ravel()):
        places, shares = averages[i]
        hidden = shares @ vectors[places]
        out = np.exp(weights @ hidden + bias)
        error = out / out.sum()
        error[labels[i]] -= 1
        error *= RATE * (1 - step / STEPS)
        back = error @ weights
        weights -= np.outer(error, hidden)
        bias -= error
        vectors[places] -= np.outer(shares, back)
    return Model(vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0] + np.log(share / (1 - share))))


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """A model from documents (doc_id, text) and their labels (doc_id, label), 0 or 1.

    Trains on at most ``sample_docs`` documents of each label, those whose ids
    have the smallest hashes, and on at most ``sample_chars`` characters of
    each, from a place that the hash picks.  Only the ids are ranked; texts are
    fetched for those chosen.  Other labels and documents without text teach
    nothing.  Where a label has no document, all texts get the same score: the
    share of label 1.
    """
    counts = {row["label"]: row["count"] for row in labels.where(F.col("label").isin(0, 1)).groupBy("label").count().collect()}
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    hashed = labels.select(F.col("doc_id").alias("id"), F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("hash"))
    chosen = [hashed.where(F.col("label") == label).orderBy("hash", "id").limit(sample_docs) for label in (0, 1)]
    sample = chosen[0].unionByName(chosen[1]).distinct()
    room = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    # Two times sample_docs short rows.
    rows = (docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
            .select("hash", "label", F.substring("text", (F.pmod("hash", room) + 1).cast("int"), F.lit(sample_chars)).alias("text"))
            .collect())
    rows.sort()
    found = np.array([row["label"] for row in rows], np.int64)
    if len(set(found)) < 2:
        return Model(np.zeros(1 << BITS), float(np.log(share / (1 - share))))
    return train([row["text"] for row in rows], found, share)


def label_score(text: Column, model: Model) -> Column:
    """Probability of label 1 for each whole text; null and empty texts get that of a document without words."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.scores(part) for _, part in Texts.of(column).slices()]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of the four fifths of them that are not held out."""
    def held_out(doc_id: str) -> Column:
        return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(PARTS)) == HELD_OUT

    docs = in_small_batches(documents(spark, tables_dir))
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    model = learn(docs.select("doc_id", "text"), labels)
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), label_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))
