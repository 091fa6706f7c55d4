"""Quality scores of documents from gradient-boosted trees over text statistics.

The trees are grown on feature histograms of a bounded, reproducible sample of labelled
documents. All trees have the same depth and lie flattened in arrays, so a whole Arrow batch
walks down a tree in a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from jobsift.llm import hashing
from jobsift.storage import ship_package

STATISTICS = [
    "log_bytes", "log_words", "bytes_per_word", "upper_share", "digit_share", "markup_share",
    "bar_share", "exclamation_share", "stop_share", "other_punctuation_share", "wide_share",
    "words_per_line", "distinct_words", "distinct_pairs", "distinct_lines",
]
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*<>", b"|", b"!", b".,;:?",
            b"\"'()+-/=@[\\]^_`{}~", bytes(range(128, 256))]


def document_statistics(texts) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a null text counts as empty."""
    data = hashing.encode(texts)
    out = np.zeros((len(data), len(STATISTICS)))
    member = np.zeros((256, len(_CLASSES)))
    for k, chars in enumerate(_CLASSES):
        member[list(chars), k] = 1
    for a, b in hashing.blocks(data):
        words, at = hashing.word_hashes(data[a:b])
        for i in range(a, b):
            text, own = data[i], words[at[i - a]: at[i - a + 1]]
            counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            size, n = max(len(text), 1), max(len(own), 1)
            lines = [x for x in text.split(b"\n") if x.strip()]
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[i] = [np.log1p(len(text)), np.log1p(len(own)), len(text) / n,
                      *(counts @ member / size), len(own) / max(len(lines), 1),
                      len(np.unique(own)) / n, (len(np.unique(pairs)) + 1) / n,
                      len(set(lines)) / max(len(lines), 1)]
    return out


@dataclass
class Trees:
    """Complete binary trees as arrays: inner node ``i`` has the children ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.15,
        bins: int = 64, ridge: float = 1.0, min_weight: float = 2.0) -> Trees:
    """Boost ``n_trees`` trees on the logistic loss.

    Without rows of both labels the model is constant: the share of label 1, or 0.5 without rows.
    """
    inner = 2 ** depth - 1
    share = min(max(y.mean(), 0.001), 0.999) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    score, found = np.full(n, base), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            cut = np.full(inner, bins)
            for j in range(width):
                cell = (node - first) * bins + binned[:, j]
                g, h = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(1)
                        for w in (gradient, weight))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge)
                        - all_g ** 2 / (all_h + ridge))
                gain[(h < min_weight) | (all_h - h < min_weight)] = 0
                at = gain[:, : len(edges[j])].argmax(1) if len(edges[j]) else np.zeros(count, int)
                top = gain[np.arange(count), at]
                for k in np.flatnonzero(top > best):
                    best[k], feature[first + k], cut[first + k] = top[k], j, at[k]
                    threshold[first + k] = edges[j][at[k]]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > cut[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, weight))
        value = rate * g / (h + ridge)
        score += value[leaf]
        found.append((feature, threshold, value))
    return Trees(base, *(np.stack(part) for part in zip(*found)))


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
          **settings) -> Trees:
    """Fit the trees on documents with a non-null ``quality`` (0 or 1) in ``labels``.

    ``max_labelled`` bounds the expected number of labels used; beyond it, a fixed share of the
    ids is taken by hash, so the same tables always give the same model.
    """
    ship_package(documents.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, max_labelled / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    statistics = pandas_udf(lambda text: pd.Series(list(document_statistics(text))), "array<double>")
    rows = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "quality", statistics("text").alias("x")).toPandas()
            .sort_values(["doc_id", "quality"]))
    x = np.stack(rows.x.to_list()) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit(x, rows.quality.to_numpy(dtype=float), **settings)


def quality_score(trees: Trees, text: str | Column = "text") -> Column:
    """Score of each text, 0 to 1; higher means label 1 is likelier. Null and empty texts get one too."""
    return pandas_udf(lambda t: pd.Series(trees.predict(document_statistics(t))), "double")(text)
