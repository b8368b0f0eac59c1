"""Near duplicates by SimHash and a hierarchical index in Gray order.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are linked, and
linked texts form groups.  Each distinct fingerprint is looked at once, however many texts have it.

Two fingerprints that differ in at most d bits agree on at least one of d + 1 slices, so Spark
brings together what agrees on a slice.  A slice value that too many fingerprints share is sliced
again over its other bits.  Within a task the fingerprints are sorted by Gray rank, which puts
similar ones side by side, and runs of them become the nodes of a tree: a node keeps the bits all
its members share.  Pairs of nodes descend together and are dropped as soon as their shared bits
differ too often, or when all their members are known to be connected.  A task gives back one link
for each fingerprint to its group, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedwright.operators.components import connected_components
from feedwright.session import store

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BUCKET_ROWS = 200_000
_FANOUT = 8
_CHUNK = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set when more than half of the shingle hashes set it.

    Shingles are runs of ``shingle_words`` lower-cased words, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size)), strict=False))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, total, _CHUNK):
        n = min(_CHUNK, total - start)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, n), repeat(SEED)), ">u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(x, shingle_words) for x in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(F.col(text))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Tree over fingerprints sorted by bucket and Gray rank; joins within buckets only."""

    def __init__(self, prints: np.ndarray, buckets: np.ndarray, max_bits: int):
        self.prints, self.buckets, self.max_bits = prints, buckets, max_bits
        self.root = np.arange(len(prints))
        # Of each level, from the leaves up: members' common ones, their varying bits, first and last leaf.
        self.levels = [(prints, np.zeros_like(prints), self.root, self.root)]
        while len(self.levels[-1][0]) > 1:
            ones, varying, first, last = self.levels[-1]
            starts = np.arange(0, len(ones), _FANOUT)
            all_ones = np.bitwise_and.reduceat(ones, starts)
            any_ones = np.bitwise_or.reduceat(ones | varying, starts)
            self.levels.append((all_ones, all_ones ^ any_ones, first[starts],
                                last[np.minimum(starts + _FANOUT, len(ones)) - 1]))

    def _roots(self, x: np.ndarray) -> np.ndarray:
        while (self.root[x] != x).any():
            x = self.root[x]
        return x

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self._roots(a), self._roots(b)
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.root, b, a)
        self.root = self._roots(self.root)

    def _single(self) -> list[np.ndarray]:
        """For each node of each level, the one root of all its members, or -1."""
        out = [self.root]
        for ones, _, _, _ in self.levels[1:]:
            starts = np.arange(0, len(out[-1]), _FANOUT)
            low, high = np.minimum.reduceat(out[-1], starts), np.maximum.reduceat(out[-1], starts)
            out.append(np.where(low == high, low, -1))
        return out

    def _near(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ones, varying, first, last = self.levels[level]
        differences = np.bitwise_count((ones[a] ^ ones[b]) & ~(varying[a] | varying[b]))
        return (differences <= self.max_bits) & (self.buckets[first[b]] <= self.buckets[last[a]])

    def connect(self) -> np.ndarray:
        """The root of every fingerprint's group: groups are what links of ``max_bits`` connect."""
        if not len(self.prints):
            return self.root
        side = np.arange(len(self.prints) - 1)
        side = side[self._near(0, side, side + 1)]
        self._unite(side, side + 1)
        single = self._single()
        top = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > _CHUNK // _FANOUT**2:  # in parts, so that memory stays bounded
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            known = (single[level][a] >= 0) & (single[level][a] == single[level][b])
            a, b = a[~known], b[~known]
            if not level:
                self._unite(a, b)
                if len(a):
                    single = self._single()
                continue
            i, j = np.divmod(np.arange(_FANOUT**2), _FANOUT)
            a, b = (a[:, None] * _FANOUT + i).ravel(), (b[:, None] * _FANOUT + j).ravel()
            inside = (b < len(self.levels[level - 1][0])) & ((a < b) | (a == b) & (level > 1))
            a, b = a[inside], b[inside]
            near = self._near(level - 1, a, b)
            if near.any():
                stack.append((level - 1, a[near], b[near]))
        return self.root


def _slices(bits: int, parts: int) -> list[int]:
    """The set bits of ``bits`` dealt into ``parts`` masks of neighbouring bits."""
    own = [k for k in range(64) if bits >> k & 1]
    return [sum(1 << k for k in part.tolist()) for part in np.array_split(own, parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def whole_buckets(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by bucket, regrouped into parts of about ``rows`` rows that never divide a bucket."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            every = pd.concat(held)
            last = every[["mask", "value"]].iloc[-1]
            ended = int(((every["mask"] != last["mask"]) | (every["value"] != last["value"])).sum())
            if ended:
                yield every.iloc[:ended]
            held = [every.iloc[ended:]]
    if sum(map(len, held)):
        yield pd.concat(held)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``print`` at most ``max_bits`` apart."""
    def sliced(rows: DataFrame, mask: int) -> DataFrame:
        """Rows agreeing on ``mask``, once for each slice of the other bits."""
        masks = [_signed(mask | x) for x in _slices(~mask & (1 << 64) - 1, max_bits + 1)]
        return (rows.select("print", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
                .withColumn("value", F.col("print").bitwiseAND(F.col("mask"))))

    ready, open_ = [], sliced(prints, 0)
    while True:
        full = (open_.groupBy("mask", "value").count().filter(F.col("count") > bucket_rows)
                .select("mask", "value"))
        full = store(full, "full-buckets")
        masks = [r["mask"] for r in full.select("mask").distinct().collect()]  # few: one per slicing
        if not masks:
            ready.append(open_)
            break
        ready.append(open_.join(full, ["mask", "value"], "left_anti"))
        again = store(open_.join(full, ["mask", "value"], "left_semi"), "sliced-again")
        parts = [sliced(again.filter(F.col("mask") == m), m & (1 << 64) - 1) for m in masks]
        open_ = parts[0]
        for part in parts[1:]:
            open_ = open_.unionByName(part)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_buckets(batches, bucket_rows):
            own = rows["print"].to_numpy(np.int64).view(np.uint64)
            bucket = rows.groupby(["mask", "value"], sort=False).ngroup().to_numpy()
            order = np.lexsort((gray_rank(own), bucket))
            own = own[order]
            root = GrayIndex(own, bucket[order], max_bits).connect()
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": own[linked].view(np.int64), "b": own[root[linked]].view(np.int64)})

    every = ready[0]
    for part in ready[1:]:
        every = every.unionByName(part)
    return (every.repartition("mask", "value").sortWithinPartitions("mask", "value")
            .mapInPandas(link, "a long, b long").distinct())


def _groups_of(rows: DataFrame, max_bits: int) -> DataFrame:
    """The group of every distinct fingerprint: ``print, component_id, lowest``, its smallest doc_id and fingerprint."""
    firsts = store(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = store(fingerprint_links(firsts.select("print"), max_bits), "fingerprint-links")
    edges = links.select(F.col("a").cast("string"), F.col("b").cast("string"))
    groups = connected_components(edges, edges.select(F.explode(F.array("a", "b")).alias("node")))
    named = store(firsts.join(groups.select(F.col("node").cast("long").alias("print"), "component"), "print", "left")
                  .withColumn("component", F.coalesce("component", F.col("print").cast("string"))), "groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"), F.min("print").alias("lowest"))
    return named.join(smallest, "component").select("print", "component_id", "lowest")


def near_groups(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest doc_id of the group, null if none has an id.  Texts without
    words share fingerprint 0 and are linked like any others.
    """
    rows = store(documents.select("doc_id", simhash(text, shingle_words).alias("print")), "fingerprints")
    return rows.join(_groups_of(rows, max_bits), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, all columns as they were.

    Rows that share a doc_id count as one document.  Rows without one are documents of their own,
    and one of them stays where nobody in the group has an id.
    """
    rows = store(documents.select("doc_id", simhash(text, shingle_words).alias("print")), "fingerprints")
    groups = store(_groups_of(rows, max_bits), "fingerprint-groups")
    kept = rows.join(groups, "print").filter("doc_id = component_id").select("doc_id")
    named = documents.join(kept, "doc_id", "left_semi").select(documents.columns)
    if rows.filter("doc_id is null").isEmpty():
        return named
    own = "_fingerprint"
    lowest = groups.filter("component_id is null and print = lowest").select(F.col("print").alias(own))
    return named.unionByName(documents.filter("doc_id is null").withColumn(own, simhash(text, shingle_words))
                             .join(lowest, own, "left_semi").dropDuplicates([own]).select(documents.columns))


def near_copies(spark, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_groups(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
