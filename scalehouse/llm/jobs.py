"""Corpus jobs: each applies one operator to a whole table in a folder and returns its published columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalehouse.llm import (
    centroid_clustering,
    decontaminate,
    embedding_dedup,
    html_extract,
    language_id,
    lexical_search,
    minhash_dedup,
    packing,
    pii,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)

#: Addresses whose verdict is settled; the longest fitting rule wins.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """A fixed share of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents")
    model = language_id.train(docs.where(~_held_out(4, 2)))
    return language_id.identify(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_read(spark, folder, "documents"))
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format("base")), 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed into the corpus."""
    return url_filter.judge(_read(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones."""
    return decontaminate.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(~_held_out(5, 0))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack(_read(spark, folder, "documents"), tokenizer_file())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages of earlier documents are removed."""
    kept = substring_dedup.remove_repeats(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that are nearly equal."""
    return embedding_dedup.near_duplicate_vectors(_read(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash_dedup.near_duplicates(_read(spark, folder, "documents"), n=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract_text(_read(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it exceeds a context of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_read(spark, folder, "documents"), model).withColumn("over_limit", F.col("n_tokens") > 4096)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(lexical_search.build_index(_read(spark, folder, "documents")), _read(spark, folder, "benchmark"), 50)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of vectors, with each vector's distance and its centroid's digest."""
    placed = centroid_clustering.cluster(_read(spark, folder, "embeddings"))
    return placed.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
