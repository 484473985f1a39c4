"""The training-corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it wrote, and its decisions hold for
all later ones.  Documents need doc_id, text, lang and source; further columns
come along, and ``n_chars`` follows the text.  Null and empty texts go with the
first stage, of repeated rows one stays, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestscope.llm import bpe, jaccard, lines, mixing, quality
from requestscope.llm.storage import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).where("kept").select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share; a long passage stays in one of them."""
    cut = lines.cut_widespread_lines(docs)
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    return cut.select(*[new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col(f"doc.`{f.name}`") for f in docs.schema])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return jaccard.keep_one_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until every source has its target share."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids under the production vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    return bpe.encode_texts(docs.select("doc_id", "text", "source", "lang"), path).select(
        "doc.doc_id", "doc.source", "doc.lang", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
