"""Ranked lexical search as a search for the largest inner products.

Every document is a vector of term impacts and every query a vector of term
counts; a document's score is their inner product.  Only terms that occur in a
query matter, so documents are read once and kept as short vectors over those.

A task puts its vectors in order of length and cuts them into buckets.  By the
Cauchy-Schwarz inequality, no vector of a bucket scores more than its longest
length times the query's, so a query leaves out all buckets too short for its
20th best score so far.  Inside a bucket, the query's heaviest coordinates are
looked at until the others together can't reach that score either: a document
without any of them is out, and so is one whose known part plus the most that
the rest can add stays below.  The survivors are scored exactly, in integers.

Weights are shared out evenly: both vectors carry the root of a term's weight,
which leaves products as they are and makes the bounds tight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestscope.llm.storage import documents, in_small_batches, stored
from requestscope.llm.words import Texts
from requestscope.session import read_table

TOP = 20
SATURATION = 1_000_000_000
LENGTH_SHARE = 25
QUERY_BYTES = 1 << 24
BUCKET = 2048
BLOCK_ENTRIES = 2_000_000
FIRST_LOOK = 64
# Bounds are doubles; this much room keeps their rounding from cutting a document off.
SLACK = 1e-7

_VECTORS = "doc_id bigint, n bigint, terms array<int>, times array<int>"
_FOUND = "query int, doc_id bigint, score bigint"


@dataclass
class Queries:
    """A block of queries: the sorted hashes of all their terms, and each query's places in them with counts."""
    vocabulary: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        block = Texts.of(pa.array(texts, pa.large_string()))
        starts, ends = block.terms()
        vocabulary, term = np.unique(block.hashes(starts, ends, True), return_inverse=True)
        cells, counts = np.unique(block.owner(starts) * max(len(vocabulary), 1) + term, return_counts=True)
        owner, terms = np.divmod(cells, max(len(vocabulary), 1))
        return cls(vocabulary, np.searchsorted(owner, np.arange(len(texts) + 1)), terms, counts)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(values.astype(np.int32)))


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, the number ``n`` of all terms, and which terms of the vocabulary occur how many times."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in batches:
            for at, part in Texts.of(batch["text"]).slices():
                starts, ends = part.terms()
                size, owner = len(part.bounds) - 1, part.owner(starts)
                hashes = part.hashes(starts, ends, True)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                cells, times = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
                of, terms = np.divmod(cells, len(known))
                bounds = np.searchsorted(of, np.arange(size + 1))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(at, size).cast(pa.int64()), pa.array(np.bincount(owner, minlength=size)),
                    _lists(terms, bounds), _lists(times, bounds)], names=["doc_id", "n", "terms", "times"])

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(count, _VECTORS)


@dataclass
class Index:
    """Impact vectors of one block of documents, longest first, by document and by term."""
    ids: np.ndarray
    squares: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    first: np.ndarray
    docs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ids, sizes, owner, terms, times, roots: np.ndarray, documents: int, words: int) -> Index:
        spread = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // words
        impacts = SATURATION * times // (1000 * times + 12 * spread[owner])
        values = roots[terms] * impacts
        squares = np.bincount(owner, values ** 2, len(ids))
        order = np.argsort(-squares, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        doc = rank[owner]
        by_doc = np.argsort(doc, kind="stable")
        buckets = -(-len(ids) // BUCKET)
        by_term = np.argsort(terms * np.int64(len(ids)) + doc)
        cells = terms[by_term] * np.int64(buckets) + doc[by_term] // BUCKET
        return cls(ids[order], squares[order], np.searchsorted(doc[by_doc], np.arange(len(ids) + 1)), terms[by_doc], impacts[by_doc],
                   np.searchsorted(cells, np.arange(len(roots) * buckets + 1)).astype(np.int32), doc[by_term], values[by_term])


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the spans, one span after the other, and each place's span."""
    lengths = ends - starts
    of = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(of)) + (starts - np.cumsum(lengths) + lengths)[of], of


def best_documents(index: Index, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, k: int,
                   ids: np.ndarray, scores: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of the documents given and those of the index; none need score below ``least``."""
    factors = counts * np.sqrt(weights[terms])
    order = np.argsort(-factors, kind="stable")
    order = order[factors[order] > 0]
    terms, counts, factors = terms[order], counts[order], factors[order]
    # What is left of the query's length after its first 0, 1, 2, ... coordinates.
    rest = np.sqrt(np.append(np.cumsum(factors[::-1] ** 2)[::-1], 0.0))
    exact = np.zeros(len(weights), np.int64)
    exact[terms] = counts * weights[terms]
    buckets = -(-len(index.ids) // BUCKET)
    for bucket in range(buckets):
        low, high = bucket * BUCKET, min((bucket + 1) * BUCKET, len(index.ids))
        most = math.sqrt(index.squares[low]) * rest * (1 + SLACK)
        if not len(terms) or most[0] < least:
            break
        looked = int(np.count_nonzero(most >= least)) if least > 0 else len(terms)
        cells = terms[:looked] * buckets + bucket
        at, of = _spans(index.first[cells], index.first[cells + 1])
        doc, value = index.docs[at] - low, index.values[at]
        part = np.bincount(doc, value * factors[of], high - low)
        alive = np.flatnonzero(part)
        if least > 0:
            length = index.squares[low:high]
            left = np.sqrt(np.maximum(length - np.bincount(doc, value ** 2, high - low), 0)) + SLACK * np.sqrt(length)
            alive = alive[((part + left * rest[looked]) * (1 + SLACK))[alive] >= least]
        if not len(alive):
            continue
        at, of = _spans(index.bounds[alive + low], index.bounds[alive + low + 1])
        found = np.zeros(len(alive), np.int64)
        np.add.at(found, of, exact[index.terms[at]] * index.impacts[at])
        ids, scores = np.concatenate([ids, index.ids[alive + low]]), np.concatenate([scores, found])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        if len(scores) == k:
            least = max(least, int(scores[-1]))
    return ids, scores


def _search(queries, weights: np.ndarray, least: np.ndarray, documents: int, words: int, k: int):
    """Searches the vectors of a task in blocks, and gives the task's own best for each query."""
    def blocks(batches):
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch["terms"].values)
            if entries >= BLOCK_ENTRIES:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches):
        wanted, roots = queries.value, np.sqrt(weights)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(wanted.bounds) - 1)
        for block in blocks(batches):
            lists = block["terms"].combine_chunks()
            owner = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
            index = Index.of(block["doc_id"].to_numpy(), block["n"].to_numpy(), owner, lists.flatten().to_numpy(),
                             block["times"].combine_chunks().flatten().to_numpy().astype(np.int64), roots, documents, words)
            for i, own in enumerate(best):
                span = slice(wanted.bounds[i], wanted.bounds[i + 1])
                floor = max(int(least[i]), int(own[1][-1]) if len(own[1]) == k else 0)
                best[i] = best_documents(index, wanted.terms[span], wanted.counts[span], weights, k, *own, floor)
        for i, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids), pa.array(scores)],
                                                 names=["query", "doc_id", "score"])
    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """The k best documents of each (item_id, text); None if no text has a term."""
    spark = docs.sparkSession
    queries = Queries.of([text for _, text in items])
    if not len(queries.vocabulary):
        return None
    vectors = stored(term_vectors(docs, queries.vocabulary), "search_vectors")
    documents_, words = (int(x or 0) for x in vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first())
    # One count for each term of the queries, however many documents there are.
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents_ + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    shared = spark.sparkContext.broadcast(queries)
    named = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        return _ranked(rows.mapInArrow(_search(shared, weights, least, documents_, max(words, 1), k), _FOUND), k)

    # The k-th best score within a few documents is the least that any result of all documents has.
    least = np.zeros(len(items), np.int64)
    few = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0)
    for row in search(few, least).where(F.col("rank") == k).collect():
        least[row["query"]] = row["score"]
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "query int, item_id bigint")
    return search(named, least).join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the k documents that match each item's text best.

    Needs doc_id and text of the documents, item_id and text of the items.  A
    term is a run of letters, digits and non-ASCII characters; A-Z count as
    a-z.  Items are searched in blocks of about ``QUERY_BYTES`` of text, each of
    which reads the documents once.  Null and empty texts have no terms and
    match nothing.  Equal scores go to the smaller doc_id.  Repeated documents
    rank one after the other, repeated items count once, and items that share
    an id but not the text are searched each on its own.  Documents without an
    id count in the statistics and are never a result.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / QUERY_BYTES)
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = _search_block(docs, [tuple(row) for row in own], k)
        if part is not None:
            found = found.unionByName(part) if block else part
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item, in which its text may have leaked."""
    return search_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
