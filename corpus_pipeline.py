"""Prepare a corpus for training: drop poor texts and copies, remove leaks of test items, pack.

Each stage takes the session, the documents its predecessor kept and the folder of the other
tables.  Every stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.contamination import contaminated, with_matches
from feedwright.llm.exact_copies import drop_copies
from feedwright.llm.near_copies import drop_near_copies
from feedwright.llm.packing import pack
from feedwright.llm.quality import fit_quality, quality_score
from feedwright.session import store

QUALITY = 0.7


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the labels, scores 0.7 or more."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(model) >= QUALITY)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which leaks of benchmark items cover less than one word in twenty."""
    matches = "_benchmark_matches"
    found = with_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into=matches)
    return found.filter(~contaminated(matches)).drop(matches)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, laid into sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_similar_texts),
    ("benchmark leaks", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus")
    return docs
