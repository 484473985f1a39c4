"""The whole corpus pipeline, and the jobs over a tables folder.  All texts are made up for the tests."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from requestscope.llm import bpe, classifier, jaccard, langid, mixing, quality, sharding


def plain(rng, words=90):
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(12)
    passage = plain(rng, 60)
    copied = plain(rng)
    texts = {i: plain(rng) for i in range(60)}
    texts |= {100 + i: f"{passage}\n{plain(rng)}" for i in range(3)}
    texts |= {200: copied, 201: copied, 202: copied + " end"}
    texts |= {300 + i: plain(rng).replace(" ", " ### ") for i in range(4)} | {400: None, 401: "", 402: "too short"}
    rows = [(i, t, "en", f"src{i % 4}", len(t or ""), "x") for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, lang string, source string, n_chars int, size string").write.parquet(
        f"{folder}/documents.parquet")
    return folder, texts, passage


def test_every_stage_takes_effect(spark, tables):
    folder, texts, passage = tables
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == columns
        found[name] = docs.collect()
    good = {i for i in texts if i < 300}
    assert {r["doc_id"] for r in found["quality rules"]} == good == {r["doc_id"] for r in found["line dedup"]}
    assert [r["doc_id"] for r in found["line dedup"] if passage in r["text"]] == [100]
    assert all(r["n_chars"] == len(r["text"]) for r in found["line dedup"])
    assert sorted(r["doc_id"] for r in found["near duplicates"]) == sorted(good - {201, 202})
    mixed = found["source mix"]
    assert {r["doc_id"] for r in mixed} <= good - {201, 202} and len(mixed) == pytest.approx(1.5 * 63, rel=0.1)


def test_pipeline_ends_in_token_ids(spark, tables):
    folder, texts, _ = tables
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "source", "lang", "token_ids"]
    assert all(r["token_ids"] and r["doc_id"] < 300 for r in rows.collect())
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


JOBS = [(mixing.source_mix, "doc_id size source_size target taken"), (bpe.token_digests, "doc_id n_tokens ids_sha256 decoded_sha256"),
        (sharding.document_shards, "doc_id size text_crc32 law shard slot grown_shard"),
        (quality.quality_verdicts, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
        (jaccard.near_duplicates, "doc_id n_shingles component_id"), (langid.document_languages, "doc_id held_out lang_pred score"),
        (classifier.document_quality, "doc_id held_out score predicted")]


@pytest.mark.parametrize("job, columns", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_return_every_document(spark, data_dir, job, columns):
    folder = f"{data_dir}/sf0.001"
    found = job(spark, folder)
    assert set(columns.split()) <= set(found.columns)
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    if "held_out" in found.columns:
        parts, rest = (4, 2) if job is langid.document_languages else (5, 0)
        assert all(r["held_out"] == (remainder(r["doc_id"], parts) == rest) and 0 <= r["score"] <= 1 for r in rows)
    if job is classifier.document_quality:
        labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").where(F.col("quality").isNotNull()).collect()}
        held = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
        assert sum(r["predicted"] == labels[r["doc_id"]] for r in held) >= 0.8 * len(held)
