"""Documents to training tokens: language, repeated lines, near copies, mix and token ids.

Run it with ``run(spark, folder)``, where the folder holds the tables ``documents`` and ``labels``. Each stage
takes the documents that the one before kept, written to the cluster's shared checkpoint folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import bpe, language, lines, mixing, near_duplicates
from smogwatch.llm.queries import MIX_TARGETS, labelled_domains, tokenizer_file
from smogwatch.llm.storage import cut
from smogwatch.session import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without letters or without a clear language go."""
    found = language.with_language(docs, language.fit_languages(docs))
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= 0.5)
    return found.where(clear).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly equal an earlier one; documents that had no other lines go."""
    left = lines.without_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles.

    Of rows that repeat an id and its text one stays; rows without an id all stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.unionByName(docs.where("doc_id IS NULL")).select(*COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out low-quality and toxic text to at most its target share; the good text stays, none is repeated."""
    labelled = labelled_domains(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))  # rows without an id have one too
    taken = mixing.mix(keyed, labelled, MIX_TARGETS, doc_id="key", whole="good").where("copies > 0").select("key")
    return keyed.join(taken, "key", "left_semi").select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each whole text."""
    return bpe.with_token_ids(docs, bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mix", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
