"""The pipeline from documents to sequences, and the published columns of the corpus jobs, on made-up documents."""

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from scalehouse.llm import jobs

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")

STORY = "The old bridge over the river was closed in spring because the water had risen above its lower stones number {}"
ITEM = "Which of the seven northern lakes was the first one to freeze over completely during that long and bitter winter season"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    long = " ".join(f"{w}{k}" for k in range(60) for w in ("stone", "water", "field"))
    texts = {
        1: long, 2: long, 3: long + " end", 4: f"A quiz. {ITEM}? Nobody knew.", 5: None, 6: "", 7: "?! 123",
        8: "Write to ann@example.org or call +49 30 1234567 from 10.0.0.1 with 4111 1111 1111 1111 today please",
    } | {k: " ".join(STORY.format(k * 7 + j) + f" {k}x{j}" for j in range(3)) for k in range(10, 16)}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en" if k > 8 else None, "made-up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_every_stage_takes_effect(spark, folder):
    path, _ = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, path)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert {5, 6, 7}.isdisjoint(kept["language"]) and {1, 2, 3, 4, 8} <= set(kept["language"])
    assert {1, 2, 3} & set(kept["near_duplicates"]) == {1}
    assert set(kept["near_duplicates"]) - set(kept["benchmark_leaks"]) == {4}
    masked = kept["personal_data"][8]
    assert not re.search(r"ann@|1234567|10\.0\.0\.1|4111", masked.text) and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in packed} == set(kept["personal_data"])


def test_stages_take_documents_without_text(spark, folder):
    path, _ = folder
    empty = spark.read.parquet(f"{path}/documents.parquet").where("doc_id in (5, 6)")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert {r.doc_id for r in stage(spark, empty, path).collect()} in ({5, 6}, {5})


def test_published_columns(spark, folder):
    path, texts = folder
    for job, parts, part in ((jobs.document_languages, 4, 2),):
        rows = job(spark, path).collect()
        assert {r.doc_id: r.held_out for r in rows} == {k: zlib.crc32(str(k).encode()) % parts == part for k in texts}
        assert {r.doc_id for r in rows if r.lang_pred == "und"} == {5, 6, 7}
    found = {r.doc_id: r for r in jobs.document_personal_data(spark, path).collect()}
    assert (found[8].n_email, found[8].n_ip, found[8].n_card, found[8].n_phone) == (1, 1, 1, 1)
    assert found[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    text = texts[8]
    parts = {"email": "ann@example.org", "phone": "+49 30 1234567", "ip": "10.0.0.1", "card": "4111 1111 1111 1111"}
    spans = ",".join(f"{kind}:{text.index(p)}:{text.index(p) + len(p)}" for kind, p in parts.items())
    assert found[8].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    repeats = {r.doc_id: r for r in jobs.documents_without_repeats(spark, path).collect()}
    assert (repeats[1].n_removed, repeats[2].n_removed, repeats[3].n_removed) == (0, 180, 180)
    assert repeats[3].kept_sha256 == hashlib.sha256(b"end").hexdigest()
