"""Quality rules whose limits follow the corpus.

Two fixed rules reject texts that are too short or mostly repetition.  The
rest are held against what is usual where they come from: each language and
source has a sketch of every measure, which counts documents in bins of equal
ratio.  Such sketches merge by adding them up, into those of a language and of
the whole corpus, and give the same quantiles on every run.

A limit lies some way beyond the median, measured by the distance to a
quartile; a bad share of under a quarter can't move either.  Small groups say
little about themselves, so their quartiles are blended with those of their
language, the more so the fewer documents they have; languages are blended
with the corpus in the same way.  A few symbols, repeated lines or a repeated
sentence happen anywhere and prove nothing: that many come on top of a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestscope.llm.storage import documents, in_small_batches, stored
from requestscope.llm.words import SPACE, Texts, between, combine, mix

MIN_WORDS = 50
MAX_REPEATED = 0.5
# Documents with which a group's own quartiles weigh as much as those of the larger group.
EVEN = 200
WIDTH = 9.5
# Ratio of neighbouring bins of a sketch.
GROWTH = 1.002

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Measure per word, the occurrences that prove nothing, and whether low values are bad too.
MEASURES = {
    "word_chars": (0, True),
    "n_symbols": (5, False),
    "n_dup_lines": (5, False),
    "n_repeat_words": (50, False),
}
_NOTHING = -(1 << 30)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one comes before it, and whether there is any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def count_words(texts: Texts) -> np.ndarray:
    """One row of counts per text, in the order of the columns of ``word_statistics``."""
    n = len(texts.bounds) - 1
    starts, ends = texts.words()
    owner = texts.owner(starts)
    data = texts.data
    in_word = ~SPACE[data]

    line_starts, line_ends = texts.lines()
    spoken = between(in_word, line_starts, line_ends) > 0
    line_starts, line_ends = line_starts[spoken], line_ends[spoken]
    line_owner = texts.owner(line_starts)
    again, _ = _repeats(mix(texts.hashes(line_starts, line_ends, False) + line_owner.astype(np.uint64)))

    windows = combine(texts.hashes(starts, ends, False), 3)
    inside = np.flatnonzero(owner[2:] == owner[:-2])
    _, shared = _repeats(mix(windows[inside] + owner[inside].astype(np.uint64)))
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[inside[shared] + k] = True
    return np.stack([
        np.bincount(owner, minlength=n),
        texts.totals(in_word & ((data & 0xC0) != 0x80)),
        texts.totals(_SYMBOLS[data]),
        np.bincount(line_owner[again], minlength=n),
        np.bincount(owner[covered], minlength=n),
    ], axis=1)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in _COUNTS]))
def word_statistics(text: pa.Array) -> pa.Array:
    """Counts over the whole text: words, characters in words, symbols, lines equal
    to an earlier one, and words in three-word windows that occur more than once."""
    texts = Texts.of(text)
    parts = [count_words(part) for _, part in texts.slices()] or [np.zeros((0, len(_COUNTS)), np.int64)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in np.concatenate(parts).T], list(_COUNTS))


def _sketches(counted: DataFrame) -> DataFrame:
    """lang, source, measure, bin, n: how many documents of each group fall into each bin of each measure."""
    def bin_of(measure: str) -> Column:
        value = F.col(f"counts.{measure}") / F.col("counts.n_words")
        return F.when(value > 0, F.floor(F.ln(value) / float(np.log(GROWTH)))).otherwise(_NOTHING).cast("int")

    bins = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bin_of(m).alias("bin")) for m in MEASURES]))
    return (counted.select("doc.lang", "doc.source", bins.alias("x")).groupBy("lang", "source", "x.measure", "x.bin")
            .agg(F.count(F.lit(1)).alias("n")))


def _quartiles(sketches: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and measure: n, the median ``mid`` and the distance ``spread`` to a quartile.

    Where low values are bad too, that is the nearer quartile, else the upper one.
    """
    merged = sketches.groupBy(*group, "measure", "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group, "measure")
    placed = merged.withColumns({"upto": F.sum("n").over(whole.orderBy("bin")), "all": F.sum("n").over(whole)})
    value = F.when(F.col("bin") > _NOTHING, F.exp((F.col("bin") + 0.5) * float(np.log(GROWTH)))).otherwise(0.0)
    at = {q: F.min(F.when(F.col("upto") >= F.col("all") * q, value)) for q in (0.25, 0.5, 0.75)}
    up, down = at[0.75] - at[0.5], at[0.5] - at[0.25]
    both = F.col("measure").isin(*[m for m, (_, low) in MEASURES.items() if low])
    return placed.groupBy(*group, "measure").agg(F.first("all").alias("n"), at[0.5].alias("mid"), up.alias("up"), F.least(up, down).alias("near")).select(
        *group, "measure", "n", "mid", F.when(both, F.col("near")).otherwise(F.col("up")).alias("spread"))


def _blended(own: DataFrame, larger: DataFrame, shared: Sequence[str], even: int) -> DataFrame:
    """``own`` with its quartiles drawn towards those of the larger groups, whose columns are ``shared``."""
    other = larger.select(*[F.col(c).alias(f"_{c}") for c in (*shared, "measure", "mid", "spread")])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*shared, "measure")]
    trust = F.col("n") / (F.col("n") + even)
    return own.join(other, same).select(*[c for c in own.columns if c not in ("mid", "spread")],
                                        *[(trust * F.col(c) + (1 - trust) * F.col(f"_{c}")).alias(c) for c in ("mid", "spread")])


def usual_limits(counted: DataFrame, even: int = EVEN) -> DataFrame:
    """lang, source and, for each measure, a struct of the low and high limit per word."""
    sketches = stored(_sketches(counted), "quality_sketches")
    langs = _blended(_quartiles(sketches, ["lang"]), _quartiles(sketches, []), [], even)
    groups = _blended(_quartiles(sketches, ["lang", "source"]), langs, ["lang"], even)
    ends = F.struct((F.col("mid") - WIDTH * F.col("spread")).alias("low"), (F.col("mid") + WIDTH * F.col("spread")).alias("high"))
    return groups.groupBy("lang", "source").agg(*[F.max(F.when(F.col("measure") == m, ends)).alias(m) for m in MEASURES])


def judge(docs: DataFrame, even: int = EVEN) -> DataFrame:
    """``doc`` (the whole row), ``counts``, ``base_failed`` and ``kept`` for every document.

    Needs text, lang and source; null languages and sources form groups of
    their own.  Null and empty texts have no words and are rejected.  Equal
    texts of one group get equal verdicts.  An empty table gives no rows.
    """
    counted = in_small_batches(docs).select(F.struct("*").alias("doc"), word_statistics("text").alias("counts"))
    words = F.col("counts.n_words")
    failed = (words < MIN_WORDS) | (F.col("counts.n_repeat_words") > MAX_REPEATED * words)
    measured = counted.withColumn("base_failed", failed)
    limits = stored(usual_limits(measured.where(~F.col("base_failed")), even).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*MEASURES).alias("limits")), "quality_limits")
    joined = measured.join(limits, F.col("doc.lang").eqNullSafe(F.col("of_lang"))
                           & F.col("doc.source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for measure, (few, low_is_bad) in MEASURES.items():
        count, limit = F.col(f"counts.{measure}"), F.col(f"limits.{measure}")
        usual = usual & (count <= limit["high"] * words + few)
        if low_is_bad:
            usual = usual & (count >= limit["low"] * words - few)
    # A group without limits has no document that passes the fixed rules.
    return joined.select("doc", "counts", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the verdict for every document."""
    return judge(documents(spark, tables_dir)).select("doc.doc_id", "counts.*", "base_failed", "kept")
