"""Spelling variants against brute force over all pairs.  All words are made up for these tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from feedwright.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_length, min_count, ratio):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= min_length and k >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b is not None and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_match_brute_force(spark):
    draw = random.Random(11)
    words = []
    for size in (2, 3, 6, 7):
        for _ in range(60):
            words += ["".join(draw.choices("aé𝄞b", k=size))] * draw.choice([1, 2, 3, 15, 80])
    words += ["aaaaaaab"] * 2 + ["aaaaaaaab"] * 11 + ["aaaaaaaaab"] * 60 + [None, None, ""]
    rows = spark.createDataFrame([(w, w) for w in words], "word string, form string").repartition(3)
    found = spelling.spelling_variants(rows, min_length=2, min_count=2, ratio=5).collect()
    want = expected(words, 2, 2, 5)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_very_long_words_and_no_words(spark):
    long = "ab" * 30_000
    rows = spark.createDataFrame([(long,)] * 2 + [(long[:-1],)] * 20, "word string")
    assert {(r["form"] == long[:-1], r["n_near"]) for r in spelling.spelling_variants(rows, min_count=2).collect()} == {(True, 1), (False, 1)}
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("Été ÉTÉ, naïve-x2y×z ŁódŹ",), (None,), ("",), ("1 2",)], "text string")
    found = [r[0] for r in rows.select(spelling.letter_runs(F.col("text"))).collect()]
    assert found == [["Été", "ÉtÉ", "naïve", "x", "y×z", "ód"], [], [], []]
