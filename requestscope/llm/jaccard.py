"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

Documents are sets of five-word shingles, and equal sets count once.  In order
from the rarest shingle to the most frequent, two similar sets must meet in
their first ones, the prefix.  Shingles that only one set has lead that order
and can't meet anything; most sets consist of them and are done at once.

For the others, the join adapts the length of each prefix.  Where a short
prefix would bring up many candidates, a longer one is read, and a candidate
must then share as many more of its shingles before the sets are compared.
Sets that share no prefix shingle, not even through others, are never brought
together; large groups are compared in pairs of blocks.  A comparison is
skipped when both sets are already known to hang together, so the number of
links stays below the number of sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestscope.llm.components import connected_components
from requestscope.llm.storage import documents, in_small_batches, stored
from requestscope.llm.words import Texts, combine, mix

WIDTH = 5
SIMILAR = 75  # per cent
BUCKET_SHINGLES = 3_000_000
BLOCK_SHINGLES = 1_000_000
LONGEST_STEP = 8
COMPARE_COST = 4

_DEALT = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("set_ids", T.ArrayType(T.LongType())),
                       T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType())),
                       T.StructField("prints", T.ArrayType(T.IntegerType()))])
_PARTS = T.StructType([T.StructField("part", T.IntegerType()), *_DEALT.fields, T.StructField("found_in", T.ArrayType(T.IntegerType()))])
_SETS = T.StructType([T.StructField("set_id", T.LongType()), T.StructField("n", T.IntegerType()),
                      T.StructField("shingles", T.ArrayType(T.LongType())), T.StructField("found_in", T.ArrayType(T.IntegerType()))])
_LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and where each text's begin and end."""
    starts, ends = texts.words()
    owner = texts.owner(starts)
    n = len(texts.bounds) - 1
    counts = np.bincount(owner, minlength=n)
    hashes = texts.hashes(starts, ends, True)
    windows = combine(hashes, WIDTH)
    inside = owner[WIDTH - 1:] == owner[:len(windows)]
    found, of = windows[inside], owner[:len(windows)][inside]
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    first = np.cumsum(counts) - counts
    whole = np.array([combine(hashes[first[i]:first[i] + counts[i]], int(counts[i]))[0] for i in short], np.uint64)
    found, of = np.concatenate([found, whole]), np.concatenate([of, short])
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    found, of = found[new], of[new]
    return found, np.searchsorted(of, np.arange(n + 1))


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


@F.arrow_udf(T.StructType([T.StructField("set_id", T.LongType()), T.StructField("n_shingles", T.LongType())]))
def shingle_set(text: pa.Array) -> pa.Array:
    """Identity and size of a text's set of shingles."""
    ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, part in Texts.of(text).slices():
        shingles, bounds = shingle_sets(part)
        ids.append(set_ids(shingles, bounds))
        sizes.append(np.diff(bounds))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes))], ["set_id", "n_shingles"])


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy() if len(column) else np.zeros(0, np.int64)


def _deal(buckets: int):
    """Deals each text's shingles to buckets by their hash; 32 further bits tell them apart there."""
    def deal(batches):
        for batch in batches:
            for _, part in Texts.of(batch["text"]).slices():
                shingles, bounds = shingle_sets(part)
                ids, sizes = set_ids(shingles, bounds), np.diff(bounds).astype(np.int32)
                owner = np.repeat(np.arange(len(ids)), sizes)
                bucket = ((shingles >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket * len(ids) + owner, kind="stable")
                prints = shingles[order].astype(np.uint32).view(np.int32)
                cells, starts = np.unique((bucket * len(ids) + owner)[order], return_index=True)
                lengths = np.diff(np.append(starts, len(prints)))
                at, of = np.divmod(cells, max(len(ids), 1))
                used, first = np.unique(at, return_index=True)
                per_bucket = np.diff(np.append(first, len(at)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used.astype(np.int32)), _lists(ids[of], per_bucket), _lists(sizes[of], per_bucket),
                    _lists(lengths.astype(np.int32), per_bucket), _lists(prints, np.add.reduceat(lengths, first) if len(first) else first),
                ], names=_DEALT.names)
    return deal


def _keep_shared(parts: int):
    """Keeps the shingles of one bucket that two or more sets have, with the number of those sets."""
    def keep(table: pa.Table) -> pa.Table:
        ids, place = np.unique(_flat(table["set_ids"]), return_inverse=True)
        sizes = np.zeros(len(ids), np.int32)
        sizes[place] = _flat(table["sizes"])
        pairs = _flat(table["prints"]).view(np.uint32).astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= np.repeat(place.astype(np.uint32), _flat(table["counts"]))
        pairs.sort()
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        prints = (pairs >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
        times = np.diff(np.append(first, len(prints))).astype(np.int32)
        found_in = np.repeat(times, times)
        shared = found_in > 1
        owner = (pairs[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        part = ids % parts
        order = np.lexsort((owner, part[owner]))
        owner, prints, found_in = owner[order], prints[shared][order], found_in[shared][order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        own, counts = owner[starts], np.diff(np.append(starts, len(owner)))
        used, at = np.unique(part[own], return_index=True)
        per_part = np.diff(np.append(at, len(own)))
        per_shingle = np.add.reduceat(counts, at) if len(at) else at
        return pa.table([
            pa.array(used.astype(np.int32)), pa.array(np.full(len(used), table["bucket"][0].as_py(), np.int32)),
            _lists(ids[own], per_part), _lists(sizes[own], per_part), _lists(counts.astype(np.int32), per_part),
            _lists(prints.astype(np.uint32).view(np.int32), per_shingle), _lists(found_in.astype(np.int32), per_shingle),
        ], names=_PARTS.names)
    return keep


def _assemble(table: pa.Table) -> pa.Table:
    """The sets of one part that share enough shingles, put together from all buckets."""
    ids, place = np.unique(_flat(table["set_ids"]), return_inverse=True)
    sizes = np.zeros(len(ids), np.int32)
    sizes[place] = _flat(table["sizes"])
    owner = np.repeat(place, _flat(table["counts"]))
    enough = np.bincount(owner, minlength=len(ids)) >= _needed(sizes.astype(np.int64))
    lengths = [len(x) for x in table["prints"]]
    names = _flat(table["prints"]).view(np.uint32).astype(np.int64) | np.repeat(table["bucket"].to_numpy().astype(np.int64) << 32, lengths)
    use = enough[owner]
    owner, names, found_in = owner[use], names[use], _flat(table["found_in"])[use]
    order = np.lexsort((names, found_in, owner))
    return pa.table([pa.array(ids[enough]), pa.array(sizes[enough]), *[
        _lists(x[order], np.bincount(owner, minlength=len(ids))[enough]) for x in (names, found_in)]], names=_SETS.names)


def _needed(size):
    """Shingles that a set must share with any similar one."""
    return -(-SIMILAR * size // 100)


def _link(table: pa.Table) -> pa.Table:
    """Links that connect all similar sets of one block."""
    table = table.sort_by("set_id")
    ids, size = table["set_id"].to_numpy(), table["n"].to_numpy().astype(np.int64)
    lengths = np.array([len(x) for x in table["shingles"].to_numpy(zero_copy_only=False)])
    starts = np.cumsum(lengths) - lengths
    names, shingles = np.unique(_flat(table["shingles"]), return_inverse=True)
    found_in = _flat(table["found_in"]).astype(np.int64)

    # What else the prefix costs to read, and how many candidates can pass, for each added step.
    steps = np.ones(len(ids), np.int64)
    shortest = lengths - _needed(size)
    for i, (at, n) in enumerate(zip(starts, lengths)):
        met = np.cumsum(found_in[at:at + n])[max(shortest[i], 0):shortest[i] + LONGEST_STEP]
        need = np.arange(1, len(met) + 1)
        steps[i] = 1 + np.argmin(met + COMPARE_COST * size[i] * (met / need)) if len(met) else 1
    ends = starts + np.minimum(lengths, shortest + steps)
    prefix = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
    owner = np.repeat(np.arange(len(ids)), ends - starts)
    order = np.argsort(shingles[prefix], kind="stable")
    posted, members = shingles[prefix][order], owner[order]
    first = np.searchsorted(posted, np.arange(len(names) + 1))

    group = np.arange(len(ids))
    mark = np.zeros(len(names), bool)
    links = []
    for i in range(len(ids)):
        own = shingles[starts[i]:ends[i]]
        near = np.concatenate([members[first[x]:first[x + 1]] for x in own])
        met = np.bincount(near[near < i], minlength=i)
        found = np.flatnonzero(met)
        found = found[(met[found] >= np.minimum(steps[found], steps[i])) & (group[found] != group[i])
                      & (size[found] >= _needed(size[i])) & (size[i] >= _needed(size[found]))]
        if not len(found):
            continue
        mark[shingles[starts[i]:starts[i] + lengths[i]]] = True
        for j in found:
            if group[j] != group[i]:
                both = np.count_nonzero(mark[shingles[starts[j]:starts[j] + lengths[j]]])
                if 100 * both >= SIMILAR * (size[i] + size[j] - both):
                    links.append((ids[j], ids[i]))
                    group[group == group[i]] = group[j]
        mark[shingles[starts[i]:starts[i] + lengths[i]]] = False
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def candidate_sets(docs: DataFrame, shingles: int) -> DataFrame:
    """Sets that share enough shingles with others to be similar to any: set_id, n, shingles, found_in.

    ``shingles`` says how many there are in all documents.  Lists go from the
    rarest shingle to the most frequent and lack those that no other set has.
    """
    buckets = max(math.ceil(shingles / BUCKET_SHINGLES), 4 * docs.sparkSession.sparkContext.defaultParallelism)
    dealt = docs.select("text").mapInArrow(_deal(buckets), _DEALT)
    shared = dealt.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_keep_shared(buckets), _PARTS)
    return shared.repartition(buckets, "part").groupBy("part").applyInArrow(_assemble, _SETS)


def similar_sets(sets: DataFrame) -> DataFrame:
    """(set_id, group) for all sets that a chain of similar ones connects to another."""
    short = F.slice("shingles", F.lit(1), F.size("shingles") - F.ceil(F.col("n") * SIMILAR / 100).cast("int") + 1)
    prefix = sets.select("set_id", F.explode(short).alias("shingle"))
    hubs = prefix.groupBy("shingle").agg(F.min("set_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = connected_components(prefix.join(hubs, "shingle").where("a != set_id").select("a", F.col("set_id").alias("b")))
    near = near.withColumnRenamed("node", "set_id")
    size = (sets.join(near, "set_id").groupBy("component").agg(F.sum(F.size("shingles")).alias("load")))
    size = stored(size.withColumn("blocks", F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int")), "group_sizes")
    bins = math.ceil((size.where("blocks = 1").agg(F.sum("load")).first()[0] or 0) / BLOCK_SHINGLES) or 1
    bins = max(bins, 2 * sets.sparkSession.sparkContext.defaultParallelism)
    # Small groups share a bin.  In a large one, block i meets every block j, each set going to all pairs of its own.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    blocks = F.when(F.col("blocks") > 1, F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.col("component").alias("bin"), F.least(j, own).alias("i"), F.greatest(j, own).alias("j")))).otherwise(
        F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(bins)).alias("bin"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))))
    dealt = sets.join(near, "set_id").join(size, "component").select("set_id", "n", "shingles", "found_in", F.explode(blocks).alias("block"))
    links = dealt.groupBy("block").applyInArrow(_link, _LINKS)
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """n_shingles and component_id, the smallest doc_id linked with it, for each row's doc_id and text.

    Needs doc_id and text.  Texts of fewer than five words have their whole
    word sequence as their one shingle.  Null texts and texts without words
    have none and are linked with nothing, not even with each other.  Null ids
    count as larger than all others.  An empty table gives no rows.
    """
    docs = in_small_batches(docs).select("doc_id", "text")
    members = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingle_set("text").alias("s"))
                     .select("doc_id", "text_hash", "s.*"), "shingle_sets")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    groups = similar_sets(stored(candidate_sets(docs, total), "candidate_sets"))
    # Each set starts as a class of its own; the few linked ones then take their group's smallest document.
    classes = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    joined = classes.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = joined.groupBy("group").agg(F.min("first").alias("component"))
    linked = joined.join(smallest, "group").select("set_id", "component")
    return members.join(linked, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The rows with one document of each group: that of the smallest id.

    Texts without words are in no group and all stay.  Of several rows with
    the same id and text, one stays.
    """
    groups = near_duplicate_groups(docs).where("doc_id <=> component_id").select(
        F.col("doc_id").alias("id"), "text_hash", "n_shingles").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    kept = rows.join(groups, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")))
    # The join has brought equal rows together already.
    return kept.dropDuplicates(["id", "hash"]).select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")
