"""Removal of boilerplate lines that many sites share.

Every line hash gets a HyperLogLog sketch of the sites it appears on, which
Spark merges like any aggregate.  Where the estimate is too near the
threshold to decide, the sites are counted exactly.  Such lines are then cut
from all documents.

A long line is a passage of text, not boilerplate, and no coincidence: it
counts as shared from two sites on, unless all texts that hold it are equal.
The document with the smallest id keeps it, so no passage leaves the corpus;
documents with exactly that text keep it too, and stay exact copies.

A document without a word besides shared lines is a copy of other documents,
not a page with boilerplate; it stays whole, for document deduplication to
judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.llm.storage import documents, stored
from requestscope.llm.words import word_count

MIN_SITES = 10
LONG_LINE = 50
SKETCH_BITS = 10


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r\x0b\x0c")))


def _has_word(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"[^\x20\x09-\x0D]"))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col(site), F.lit("")).alias("site"),
                        F.explode(F.split("text", "\n")).alias("line"))
            .where(_has_word("line")).select("doc_id", "text_hash", "site", _line_hash(F.col("line")).alias("line"),
                                             (word_count(F.col("line")) >= LONG_LINE).alias("long")))


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                     sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``line``: hashes of the lines on ``min_sites`` distinct sites or more; null is a site like the empty name.

    For lines of ``LONG_LINE`` words or more, two sites and two different texts
    are enough, and ``keeper`` is the hash of the text that keeps the line.
    """
    lines = _lines(docs, site)
    several = [F.min(c) < F.max(c) for c in ("site", "text_hash")]
    first = F.min(F.when(F.col("long"), F.struct("doc_id", "text_hash")))["text_hash"]
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sites"), first.alias("keeper"),
                                         (several[0] & several[1]).alias("several"))
    # Five standard errors of the estimate, and one site at least.
    margin = max(1.0, 5 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    passage = F.col("keeper").isNotNull()
    spread = stored(sketched.select("line", F.hll_sketch_estimate("sites").alias("sites"), "keeper", "several")
                    .where(F.when(passage, F.col("several")).otherwise(F.col("sites") >= min_sites - margin)), "line_spread")
    near = spread.where(~passage & (F.col("sites") <= min_sites + margin)).select("line")
    exact = (lines.join(near, "line").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    sure = spread.where(passage | (F.col("sites") > min_sites + margin)).select("line", "keeper")
    return sure.unionByName(exact.select("line", F.lit(None).cast("bigint").alias("keeper")))


def cut_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``doc`` (the whole row), ``clean_text`` and ``n_cut``, the number of lines cut.

    Needs doc_id, text and the site column.  Lines are compared without the
    white space around them.  Texts that would lose all their words, null
    texts and texts without such lines stay as they are.
    Equal rows are treated alike.  An empty table gives no rows.
    """
    cut = stored(widespread_lines(docs, site, min_sites), "boilerplate")
    hits = (_lines(docs, site).join(cut, "line").groupBy("doc_id", "text_hash")
            .agg(F.collect_set("line").alias("shared"),
                 F.collect_set(F.when(F.col("keeper").isNull() | (F.col("keeper") != F.col("text_hash")), F.col("line"))).alias("cut")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    hits = stored(hits, "boilerplate_hits")
    joined = rows.join(hits, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    lines = F.split("doc.text", "\n")

    def without(hashes: str) -> Column:
        return F.filter(lines, lambda x: ~F.array_contains(hashes, _line_hash(x)))

    kept = without("cut")
    tried = joined.select("doc", F.when(F.size("cut") > 0, F.struct(
        F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n"),
        _has_word(F.array_join(without("shared"), "\n")).alias("fits"))).alias("new"))
    return tried.select("doc", F.when(F.col("new.fits"), F.col("new.text")).otherwise(F.col("doc.text")).alias("clean_text"),
                        F.when(F.col("new.fits"), F.col("new.n")).otherwise(0).alias("n_cut"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources share, and with long passages in one place only."""
    return cut_widespread_lines(documents(spark, tables_dir)).select(
        "doc.doc_id", F.col("clean_text").alias("text"), F.col("n_cut").alias("n_lines_cut"))
