"""Mixing sources to target weights by repeating and thinning documents.

The words of every source are added up, a target is set for each source, and
target / size is the source's repetition rate.  A document is taken
floor(rate) times, and once more when a hash of it falls below the rate's
fraction.  One very long document can pull such a draw off its mean, so each
source uses whichever of a few hash seeds brings its total nearest to the
target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestscope.llm.storage import documents, stored
from requestscope.llm.words import word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_RATE = 2.0
SEEDS = 32


def _drawn(key: Column, seed, fraction: Column) -> Column:
    uniform = F.pmod(F.xxhash64(key, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return uniform < fraction


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_rate: float = MAX_RATE) -> DataFrame:
    """Targets from a table (source, source_size) of one row per source.

    ``weights`` go round the sources in code-point order, null last.  All
    targets together are ``share`` of all words; none is above ``max_rate``
    times its source, and what it can't take goes to the others by weight.
    In order of how soon a source fills up, the full ones come first, so
    running sums give the level at which the rest share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limits = (sizes.withColumn("_turn", F.row_number().over(order) - 1)
              .withColumn("weight", F.element_at(cycle, (F.col("_turn") % len(weights) + 1).cast("int")))
              .withColumn("_limit", F.col("source_size") * F.lit(float(max_rate))))
    filling = Window.orderBy(F.col("_limit") / F.col("weight"), "_turn")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) \
        - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    shared_by = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = limits.withColumn("_level", left / shared_by)
    # The first source that the level doesn't fill fixes the level of all after it.
    open_level = F.min(F.when(F.col("_level") * F.col("weight") < F.col("_limit"), F.struct("_fills", "_level")))
    return (level.withColumn("_fills", F.row_number().over(filling))
            .withColumn("_open", open_level.over(everything))
            .withColumn("target", F.when(F.col("_fills") >= F.col("_open._fills"),
                                         F.col("_open._level") * F.col("weight")).otherwise(F.col("_limit")))
            .select("source", "source_size", "weight", "target"))


def repetitions(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_rate: float = MAX_RATE) -> DataFrame:
    """One row per document: ``doc`` (the whole row), size, source_size, target, copies.

    Needs the columns doc_id, text and source.  A null text has no words and
    null sources form one source.  Equal rows share one draw.  An empty table
    gives no rows.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("key"))
    per_source = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(source_targets(per_source, weights, share, max_rate).select(
        F.col("source").alias("of"), "source_size", "target", F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("fraction")), "mix_targets")
    narrow = sized.select("source", "size", "key").join(plan, F.col("source").eqNullSafe(F.col("of")))
    tried = narrow.groupBy("of").agg(F.first("fraction").alias("f"), F.first("source_size").alias("n"), *[
        F.sum(F.when(_drawn(F.col("key"), F.lit(i), F.col("fraction")), F.col("size")).otherwise(0)).alias(f"s{i}")
        for i in range(SEEDS)])
    misses = F.array(*[F.struct(F.abs(F.col(f"s{i}") - F.col("f") * F.col("n")).alias("miss"), F.lit(i).alias("seed"))
                       for i in range(SEEDS)])
    seeds = tried.select(F.col("of").alias("_of"), F.array_min(misses)["seed"].alias("seed"))
    plan = stored(plan.join(seeds, F.col("of").eqNullSafe(F.col("_of"))).drop("_of"), "mix_plan")
    extra = _drawn(F.col("key"), F.col("seed"), F.col("fraction")).cast("long")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged."""
    times = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return repetitions(docs, **settings).select("doc", F.explode(times)).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the production mix takes of every document."""
    return repetitions(documents(spark, tables_dir)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
