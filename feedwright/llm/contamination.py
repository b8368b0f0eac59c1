"""Find and remove test items of a benchmark that leaked into documents.

The items' words go into one generalised suffix automaton.  A document streams through it word
by word, and the automaton knows at every word the longest run ending there that some item
contains.  Runs of ``window`` words or more are leaks, and so is a whole item shorter than that.

The benchmark is read in blocks of at most ``block_words`` words, so the automaton that every
task holds stays small whatever the size of the benchmark; the documents pass every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import store

WINDOW = 13
COVERAGE = 20  # a document is contaminated when a leak covers one word in this many
BLOCK_WORDS = 250_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_WORDS_ONLY = bytes(b if _WORD.match(bytes([b])) else 32 for b in range(256)).lower()
_MATCHES = "n_words long, spans array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS_ONLY).split()


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching half-open spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


class ItemAutomaton:
    """Suffix automaton over the word sequences of many items."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[int, set[str | None]] = {}  # items by the state of a window or short item
        read = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)])
                for item, text in items]
        for _, words in read:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in read:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.owners.setdefault(self._up_to(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.owners.setdefault(state, set()).add(item)
        # The nearest state on the way to the root, itself included, that stands for a short item.
        self.short = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = state in self.owners and self.length[state] < window
            self.short[state] = state if own else self.short[self.link[state]]

    def _up_to(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the item read so far; returns the state of the longer prefix."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            state = self._add(self.length[last] + 1, {}, 0)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last < 0:
                return state
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[state] = known
                return state
        else:
            state = -1
        copy = self._add(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        if state < 0:
            return copy
        self.link[state] = copy
        return state

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans of ``words`` inside any window of an item, and the items with such a window."""
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        following, link, length, short = self.next, self.link, self.length, self.short
        state = run = 0
        for at, word in enumerate(map(self.vocabulary.get, words), 1):
            while state and word not in following[state]:
                state = link[state]
                run = length[state]
            if word not in following[state]:
                continue
            state = following[state][word]
            run += 1
            if run >= self.window:
                found |= self.owners[self._up_to(state, self.window)]
                if spans and spans[-1][1] >= at - run and spans[-1][0] <= at - run:
                    spans[-1] = spans[-1][0], at
                else:
                    spans.append((at - run, at))
            item = short[state]
            while item:
                if length[item] <= run:
                    found |= self.owners[item]
                    spans.append((at - length[item], at))
                item = short[link[item]]
        return merged(spans), found


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``block_words`` words; the driver holds one block at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset="text").toLocalIterator():
        block.append((item, text))
        size += len(words_of(text))
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def with_matches(documents: DataFrame, benchmark: DataFrame, into: str = "matches", text: str = "text",
                 window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column of what each document shares with ``benchmark`` (item_id, text).

    ``n_words`` counts the document's words, ``spans`` lists start and end word of each leak one
    after another, and ``items`` the ids of the items found.  Null texts have no words, and null
    item ids count as leaks but are not listed.  Items that share an id are one item.  A column
    already called ``into`` is replaced.
    """
    sc = documents.sparkSession.sparkContext

    def matcher(block: list) -> object:
        items = sc.broadcast(block)

        @F.pandas_udf(_MATCHES)
        def match(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            automaton = ItemAutomaton(items.value, window)
            for texts, earlier in batches:
                rows = []
                for value, spans, known in zip(texts, earlier["spans"], earlier["items"], strict=True):
                    words = words_of(value)
                    own, found = automaton.matches(words)
                    own = merged([*own, *zip(spans[::2], spans[1::2], strict=True)])
                    rows.append((len(words), [x for span in own for x in span],
                                 sorted({*known, *(x for x in found if x is not None)})))
                yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        return match

    out = documents.withColumn(into, F.expr(
        "named_struct('n_words', 0L, 'spans', cast(array() as array<long>), 'items', cast(array() as array<string>))"))
    for n, block in enumerate(_blocks(benchmark, block_words)):
        if n:  # so that no task holds two automata
            out = store(out, "benchmark-matches")
        out = out.withColumn(into, matcher(block)(F.col(text), F.col(into)))
    return out


def n_hit(matches: str = "matches") -> Column:
    """How many words of a document lie inside leaks."""
    return F.aggregate(
        F.col(f"{matches}.spans"), F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")),
        lambda s, x: F.struct((s["sum"] + s["sign"] * x).alias("sum"), (-s["sign"]).alias("sign")))["sum"]


def contaminated(matches: str = "matches", coverage: int = COVERAGE) -> Column:
    """Whether leaks cover at least one word in ``coverage``."""
    hit = n_hit(matches)
    return (hit > 0) & (hit * coverage >= F.col(f"{matches}.n_words"))


def without_leaks(text: str = "text", matches: str = "matches") -> Column:
    """The text with every leak cut out, from its first to its last word."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        out = []
        for value, spans in zip(texts, found["spans"], strict=True):
            if value is not None and len(spans):
                raw = value.encode()
                at = [m.span() for m in _WORD.finditer(raw)]
                keep, last = [], 0
                for start, end in zip(spans[::2], spans[1::2], strict=True):
                    keep.append(raw[last:at[start][0]])
                    last = at[end - 1][1]
                value = b"".join([*keep, raw[last:]]).decode()
            out.append(value)
        return pd.Series(out, dtype=object)

    return cut(F.col(text), F.col(matches))


def benchmark_matches(spark, base_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is too much.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return with_matches(documents, benchmark).select(
        "doc_id", "matches.n_words", n_hit().alias("n_hit"), F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
