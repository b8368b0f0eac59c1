"""Text quality scores from a generalised additive model with pairwise interactions.

Every text becomes a few numbers (character classes, repetition, word and line shape).  The
model holds one lookup table per number and one small grid per chosen pair of numbers; cyclic
boosting fills them, one shallow tree after another.  A score is the sum of the table entries a
text falls into, so scoring is a handful of vectorised additions and needs no shuffle.

The model is fitted on the driver from at most ``sample_rows`` labelled rows, taken in the order
of a hash of their ids.  Only their feature rows travel, so the driver's share is bounded
whatever the size of the corpus; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import combinations, islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "stop": b".,;:!?",
    "exclaim": b"!",
    "line_end": b"\n",
}
FEATURES = ("log_bytes", *_BYTE_CLASSES, "non_ascii", "entropy", "word_bytes", "short_words",
            "distinct_words", "repeated_neighbours", "repeated_lines")


def text_features(texts: Iterable[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text counts as empty, an empty one gives zeros."""
    rows = []
    masks = np.zeros((256, len(_BYTE_CLASSES) + 1))
    for k, members in enumerate(_BYTE_CLASSES.values()):
        masks[list(members), k] = 1
    masks[128:, -1] = 1
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        words = raw.split()
        if not words:
            rows.append(np.zeros(len(FEATURES)))
            continue
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        p = counts[counts > 0] / len(raw)
        lines = [x for x in raw.split(b"\n") if x]
        n = len(words)
        rows.append(np.concatenate((
            [np.log(len(raw))], counts @ masks / len(raw),
            [-(p * np.log(p)).sum(), sum(map(len, words)) / n, sum(len(w) < 4 for w in words) / n,
             len(set(words)) / n, sum(map(eq, words, islice(words, 1, None))) / n,
             1 - len(set(lines)) / len(lines)])))
    return np.array(rows).reshape(-1, len(FEATURES))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value for every bin of a tree of ``depth`` cuts fitted to gradients per bin."""
    if depth and len(g) > 1:
        left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate((_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)))
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quadrants: its gain and the leaf value of every cell."""
    def quadrants(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        a, rows, columns = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack((a, rows - a, columns - a, low[-1, -1] - rows - columns + a))

    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    qg, qh = quadrants(g), quadrants(h)
    gain = _gain(qg, qh).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaves = _leaf(qg[:, i, j], qh[:, i, j]).reshape(2, 2)
    steps = np.repeat(np.repeat(leaves, (i + 1, g.shape[0] - i - 1), 0), (j + 1, g.shape[1] - j - 1), 1)
    return float(gain[i, j]), steps


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features; ``edges`` cut the features into bins."""

    intercept: float = 30.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row."""
        total = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], "right")]
        for (a, b), grid in self.pair_tables.items():
            total += grid[np.searchsorted(self.pair_edges[a], features[:, a], "right"),
                          np.searchsorted(self.pair_edges[b], features[:, b], "right")]
        return _sigmoid(total)


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
                       bins: int = 48, pairs: int = 6, pair_bins: int = 8) -> AdditiveModel:
    """Fit the tables by cyclic boosting, first the single features, then the strongest pairs.

    With no rows at all nothing speaks against any text, and the model scores everything 1.
    """
    if not len(labels):
        return AdditiveModel()
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    width = features.shape[1]
    model.edges = [_cuts(features[:, k], bins) for k in range(width)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    binned = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(model.edges)]
    total = np.full(len(labels), model.intercept)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(total)
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, own in enumerate(binned):
            g, h = (np.bincount(own, x, len(model.tables[k])) for x in gradients())
            step = rate * _tree(g, h, depth=2)
            model.tables[k] += step
            total += step[own]

    model.pair_edges = [_cuts(features[:, k], pair_bins) for k in range(width)]
    coarse = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(model.pair_edges)]

    def grid(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        g, h = (np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in gradients())
        return *_cross(g, h), cell

    strength = {(a, b): grid(a, b)[0] for a, b in combinations(range(width), 2)}
    chosen = sorted(strength, key=strength.get, reverse=True)[:pairs]
    model.pair_tables = {(a, b): np.zeros((len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1))
                         for a, b in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            _, step, cell = grid(*pair)
            model.pair_tables[pair] += rate * step
            total += rate * step.ravel()[cell]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model to ``labels`` (doc_id, quality 0/1) of ``documents`` (doc_id, text).

    Uses at most ``sample_rows`` labelled rows; rows with a null id or label teach nothing.
    """
    chosen = (labels.select("doc_id", "quality").dropna()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(text)))

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", features("text").alias("x")).limit(sample_rows).collect())
    return fit_additive_model(np.array([r["x"] for r in rows]).reshape(-1, len(FEATURES)),
                              np.array([r["quality"] for r in rows], dtype=float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The model's score of a text column, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts)))

    return score(F.col(text))


def in_fold(doc_id: str, fold: int, folds: int = 4) -> Column:
    """Whether a document falls into one of ``folds`` fixed parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark, base_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out part.

    Returns ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.7.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = fit_quality(documents, labels.filter(~in_fold("doc_id", 2)))
    return (documents.select("doc_id", in_fold("doc_id", 2).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
