"""Importance resampling against plain loops.  All texts are made up for these tests."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from feedwright.llm import resampling


def test_checksums_of_all_lengths():
    draw = random.Random(2)
    features = [draw.randbytes(draw.choice([0, 1, 2, 7, 7, 7, 300])) for _ in range(500)]
    assert resampling.crc32_of(features).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.crc32_of([]).tolist() == []


@pytest.mark.parametrize(("max_run", "buckets"), [(1, 50), (3, 70_000)])
def test_ranks_match_plain_loops(spark, max_run, buckets):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["Zug", "été", "stone", "the", "x1"], k=draw.randrange(1, 40))) for _ in range(80)]
    texts = [None, "", " .\n", *texts, *texts[:9], "word " * 20_000]
    target = ["the stone", None, "Stone of the été"]
    big = 2 ** 60 + 1
    docs = spark.createDataFrame([(big + i, t, 1, 1) for i, t in enumerate(texts)], "doc_id long, text string, rank int, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")

    def features(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets for k in range(1, max_run + 1) for i in range(len(words) - k + 1)]

    s, t = (Counter(f for text in some for f in features(text)) for some in (texts, target))
    rows = []
    for i, text in enumerate(texts):
        own = features(text)
        gains = [math.floor(1000 * math.log((t[f] + 1) * (s.total() + buckets) / ((s[f] + 1) * (t.total() + buckets)))) for f in own]
        weight = sum(gains) // len(own) if own else 0
        draws = int(hashlib.sha256(f"7:{big + i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draws + 0.5) / 2 ** 32)))
        rows.append([big + i, len(own), weight, score, None])
    enough = sorted((r for r, text in zip(rows, texts, strict=True) if len((text or "").split()) >= 10), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[:len(enough) * 30 // 100], 1):
        row[4] = rank
    options = {"percent": 30, "min_words": 10, "buckets": buckets, "max_run": max_run, "seed": 7}
    found = resampling.importance_ranks(docs, wanted, **options).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, rows))
    drawn = resampling.resample(docs, wanted, **options)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == {r[0] for r in rows if r[4]}


def test_nothing_to_draw_from(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "three")], "doc_id long, text string")
    nothing = docs.limit(0)
    assert resampling.resample(nothing, docs).count() == 0
    assert [r["rank"] for r in resampling.importance_ranks(docs, nothing, min_words=1, percent=50).collect()].count(1) == 1
