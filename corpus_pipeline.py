"""Prepare a corpus for training: from raw documents to token files.

Each stage takes all documents that the one before it kept.  What a stage
returns is written as Parquet and read again, so a lost executor repeats no
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnia.llm.language import keep_known_languages
from somnia.llm.leaks import drop_leaks
from somnia.llm.near_duplicates import drop_near_duplicates
from somnia.llm.source_mix import mix_sources
from somnia.llm.tables import read_corpus
from somnia.llm.token_files import encode_corpus
from somnia.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaks(docs, read_corpus(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files in the mixture's random order and return where each document begins."""
    return encode_corpus(docs, by_id=False)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmark_leaks", clean_of_benchmark),
    ("source_mix", mixed),
    ("token_files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the index of the token files."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
