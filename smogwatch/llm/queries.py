"""The corpus operators applied to the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import (boosting, bpe, clustering, language, lines, mixing, near_duplicates, rules, scoring, search,
                           token_files, toxicity, vectors)
from smogwatch.session import run_folder, table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes that they decode to."""
    coder = bpe.ByteBPE(spark, bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    coded = _read(spark, data_dir, "documents").select("doc_id", coder.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = _read(spark, data_dir, "documents").withColumn("held_out", _fold("doc_id", 3) == 1)
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return (language.with_language(docs.select("doc_id", "held_out", "text"), model, score="score")
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document and whether it and its source pass."""
    return (rules.with_quality_verdict(_read(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "source", "failure_rate"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from two thirds of the labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = toxicity.sample_labels(_read(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1))
    model = toxicity.fit_toxicity(docs.join(F.broadcast(labels), "doc_id"))  # a few thousand ids
    score = F.col("score")
    return (toxicity.with_toxicity(docs, model, score="score")
            .select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), score, (score >= 0.7).cast("int").alias("predicted")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give each one's place and checksum."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


# Shares of all tokens that a training mix should have.
MIX_TARGETS = {"good": 0.9, "low_quality": 0.08, "toxic": 0.02}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of about 4,000 labelled documents of each domain: toxic, or else good or low quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "low_quality")
    known = labels.select("doc_id", domain.alias("domain")).dropna()
    sample = language.sample_per_label(known, "domain", F.col("doc_id"), 4_000)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should be taken for the target shares of good, low-quality and toxic text."""
    docs = _read(spark, data_dir, "documents")
    return mixing.mix(docs, labelled_domains(docs, _read(spark, data_dir, "labels")), MIX_TARGETS)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that nearly equal an earlier line of any document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document under a model of nine tenths of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "text")
    model = scoring.fit_language_model(docs.where("NOT held_out"))
    return (scoring.with_log_probability(docs, model, ["doc_id", "held_out"])
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that links of cosine 0.9 or more join, and the links of each."""
    return vectors.near_vectors(_read(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), k=10)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding and how close it lies to the cluster's centroid."""
    return clustering.cluster_vectors(_read(spark, data_dir, "embeddings"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = boosting.sample_labels(_read(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2))
    model = boosting.fit_trees(docs.join(F.broadcast(labels), "doc_id"))  # at most some 20,000 ids
    score = F.col("score")
    return (boosting.with_quality(docs, model, score="score")
            .select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), score, (score >= 0.7).cast("int").alias("predicted")))
