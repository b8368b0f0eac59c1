"""Draw the documents that look most like a target collection, by importance resampling.

Words (and runs of them) are hashed into buckets by CRC-32.  How much more frequent a bucket is in
the target than in the documents is its gain; a document weighs the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest scores draws without replacement, with
chances in proportion to the exponential of the weights.

The checksums of a batch are computed together: its distinct features are grouped by length, the
bytes of each group form a matrix, and every column of it brings all checksums one byte further.
Texts are read and hashed once; counting and scoring read the stored buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.contamination import words_of
from feedwright.llm.running_total import with_running_total
from feedwright.session import store

BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
_TEXTS_AT_ONCE = 500


def _crc_table() -> np.ndarray:
    """What each value of the lowest byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def crc32_of(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature, computed for all features of one length at a time."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    out = np.zeros(len(features), np.uint32)
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(same):
            matrix = np.frombuffer(b"".join([features[i] for i in same.tolist()]), np.uint8).reshape(len(same), -1)
            crc = np.full(len(same), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(matrix.T):
                crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
            out[same] = ~crc
    return out


def features_of(words: list[bytes], max_run: int = MAX_RUN) -> list[bytes]:
    """All runs of 1 to ``max_run`` consecutive words, joined by a space, repeats included."""
    runs = (map(b" ".join, zip(*(islice(words, k, None) for k in range(size)), strict=False)) for size in range(2, max_run + 1))
    return [*words, *chain.from_iterable(runs)]


def _stored_as(buckets: int) -> np.dtype:
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


def with_buckets(documents: DataFrame, text: str = "text", buckets: int = BUCKETS, max_run: int = MAX_RUN) -> DataFrame:
    """``doc_id, n_words, n_features, buckets``: the buckets of each text's features, in a binary column.

    Null texts have no words.  A table without ``doc_id`` gives null ids.
    """
    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def to_buckets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for first in range(0, len(texts), _TEXTS_AT_ONCE):
                found = [words_of(value) for value in texts.iloc[first:first + _TEXTS_AT_ONCE]]
                sizes = [len(words) for words in found]
                found = [features_of(words, max_run) for words in found]
                distinct = list(set().union(*found))
                bucket = dict(zip(distinct, (crc32_of(distinct) % np.uint32(buckets)).tolist(), strict=True))
                out += [(size, len(features), np.fromiter(map(bucket.__getitem__, features), _stored_as(buckets), len(features)).tobytes())
                        for size, features in zip(sizes, found, strict=True)]
            yield pd.DataFrame(out, columns=["n_words", "n_features", "buckets"])

    doc_id = F.col("doc_id") if "doc_id" in documents.columns else F.lit(None).cast("long").alias("doc_id")
    return documents.select(doc_id, to_buckets(F.col(text)).alias("found")).select("doc_id", "found.*")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many features of all rows fall into each bucket, one row for every bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for some in batches:
            total += np.bincount(np.frombuffer(b"".join(some["buckets"]), _stored_as(buckets)), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    counted = rows.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    every = rows.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    return every.join(counted, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """1000 times the logarithm of how much likelier each bucket is in the target, with one added to every count."""
    seen, wanted = bucket_counts(documents, buckets), bucket_counts(target, buckets).withColumnRenamed("n", "t")
    rows = seen.join(wanted, "bucket").orderBy("bucket").collect()  # one row per bucket, whatever the input
    s, t = (np.array([r[k] for r in rows], np.int64) for k in ("n", "t"))
    ratio = (t + 1.0) * (s.sum() + buckets) / ((s + 1.0) * (t.sum() + buckets))
    return [math.floor(1000 * math.log(x)) for x in ratio.tolist()]


def mean_gain(gains: list[int], column: str = "buckets") -> Column:
    """The mean gain of a document's features, rounded down; 0 without features."""
    sc = SparkSession.active().sparkContext
    shared = sc.broadcast(np.array(gains, np.int64))
    stored_as = _stored_as(len(gains))

    @F.pandas_udf("long")
    def mean(values: pd.Series) -> pd.Series:
        found = (np.frombuffer(v, stored_as) for v in values)
        return pd.Series([int(shared.value[own].sum()) // len(own) if len(own) else 0 for own in found], dtype="int64")

    return mean(F.col(column))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel draw that only the id and the seed decide, rounded down; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")


def importance_ranks(documents: DataFrame, target: DataFrame, text: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS,
                     buckets: int = BUCKETS, max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score, rank``; rank is null unless the document is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, those
    with the highest scores; equal scores go by the smaller ``doc_id``.
    """
    own = store(with_buckets(documents, text, buckets, max_run), "feature-buckets")
    gains = bucket_gains(own, with_buckets(target, text, buckets, max_run), buckets)
    scored = own.select("doc_id", "n_features", (F.col("n_words") >= min_words).cast("long").alias("counts"), mean_gain(gains).alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    drawn = own.filter(F.col("n_words") >= min_words).count() * percent // 100
    placed = with_running_total(scored, "counts", "before", [F.desc("counts"), F.desc("score"), F.asc("doc_id")])
    rank = F.when((F.col("counts") == 1) & (F.col("before") < drawn), F.col("before") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; rows that share an id stay or go together."""
    drawn = importance_ranks(documents, target, **options).filter("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return documents.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")


def resampled_documents(spark, base_dir: str) -> DataFrame:
    """Rank the tenth of the documents that is drawn for its likeness to the benchmark's texts."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return importance_ranks(documents, spark.read.parquet(f"{base_dir}/benchmark.parquet").select("text"))
