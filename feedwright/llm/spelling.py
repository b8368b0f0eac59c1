"""Group spelling variants of words: each word's usual form is a much more frequent word one edit away.

Pairs of words that differ by one inserted, deleted or replaced character are found with
asymmetric chunks.  The shorter word of a pair gives two disjoint chunks, its first and its second
half; the longer one gives its grams of the same size with their places.  One edit can spoil only
one of the chunks and moves the other by one place at most, so joining chunks with equal grams
within one place finds every pair.  The edit distance is checked inside the join, so candidates
that fail it never leave the task.  A word gives at most ten grams, however long it is: grams
farther than one place from both chunks cannot match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import store

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5


def letter_runs(text: Column | str) -> Column:
    """Every maximal run of Latin letters in a text, repeats included; A to Z become lower case.

    A null text has none.
    """
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0)), F.expr("cast(array() as array<string>)"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the words (one row per occurrence) that are long and frequent enough."""
    return (words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def near_pairs(counts: DataFrame) -> DataFrame:
    """Pairs of distinct words one edit apart, each pair once: ``a, a_n, b, b_n``.

    Takes ``word, n``; words have two characters or more.
    """
    sized = counts.select("word", "n", F.char_length("word").alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    chunks = sized.select(
        F.col("word").alias("a"), F.col("n").alias("a_n"), "length", F.explode(F.array(*(
            F.struct(place.alias("place"), F.substring("word", place + 1, half).alias("chunk")) for place in (F.lit(0), half)))).alias("part")
    ).select("a", "a_n", "length", "part.*")

    # The other word is as long as the chunks' word or longer by one character.
    longer = sized.select("word", "n", F.col("length").alias("own"), F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("length"))
    places = F.filter(F.array_distinct(F.array(F.lit(0), F.lit(1), half - 1, half, half + 1)), lambda at: at + half <= F.col("own"))
    grams = longer.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), "own", F.col("length").alias("b_length"),
        F.explode(F.transform(places, lambda at: F.struct(at.alias("at"), F.substring("word", at + 1, half).alias("gram")))).alias("part")
    ).select("b", "b_n", "own", "b_length", "part.*")

    within_one = (F.col("length") == F.col("b_length")) & (F.col("chunk") == F.col("gram")) & (F.abs(F.col("at") - F.col("place")) <= 1)
    once = (F.col("length") < F.col("own")) | (F.col("a") < F.col("b"))
    return (chunks.join(grams, within_one & once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends.

    A form is at least ``RATIO`` times as frequent as its word, so chains are short and have no
    circles; each step doubles how far a word has come.
    """
    reached = store(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = store(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in its column ``word``; null words are passed over, and
    other columns are ignored.  Only words of ``min_length`` characters and ``min_count``
    occurrences take part.  A word's form is its most frequent near word, the first in code-point
    order of equally frequent ones, if that has at least ``ratio`` times its occurrences; else null.
    ``root`` follows the forms to the last one.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("words need two characters, and forms twice the occurrences")
    counts = store(word_counts(words, min_length, min_count), "word-counts")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    usual = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("order"), "near"))
    linked = store(near_pairs(counts).select(both.alias("link")).select("link.*").groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n_near"), F.min(usual).alias("usual"))
                   .select("word", "n_near", F.col("usual.near").alias("form"), (-F.col("usual.order")).alias("form_n")), "near-words")
    return counts.join(linked, "word", "left").join(_roots(linked.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
