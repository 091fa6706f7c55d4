"""Language of texts: first the language family, then the language within it.

Texts are counts of hashed byte trigrams of their lower-case form. Linear classifiers separate the
families; within a family, one linear support vector machine per pair of languages votes.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from jobsift.llm import hashing
from jobsift.storage import ship_package

#: ISO 639-1 codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi", "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk", "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu", "iranian": "fa ku ps tg", "indic": "bn gu hi mr ne pa si ur", "semitic": "ar he mt",
}
FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
SLOTS = 4096
_LETTER = re.compile(r"[^\W\d_]")


def trigram_counts(texts) -> np.ndarray:
    """One row of unit length per text: square roots of its hashed trigram counts."""
    out = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for i, data in enumerate(hashing.encode([t.lower() if isinstance(t, str) else None for t in texts])):
        a = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
        if len(a) > 2:
            slot = ((a[:-2] * 0x10000 + a[1:-1] * 0x100 + a[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
            out[i] = np.sqrt(np.bincount(slot, minlength=SLOTS) / len(slot))
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights, then bias, of a linear machine with squared hinge loss; ``y`` is -1 or 1.

    Both classes weigh the same. Accelerated gradient steps of a fixed safe size.
    """
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = v = np.zeros(x.shape[1] + 1, dtype=np.float32)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v[:-1] + v[-1])) * weight * y
        gradient = -2 * np.append(slack @ x, slack.sum()) + ridge * np.append(v[:-1], 0)
        new = (v - gradient / (4 + ridge)).astype(np.float32)
        v, w = new + np.float32(t / (t + 3)) * (new - w), new
    return w


@dataclass
class Model:
    families: list[list[str]]
    top: np.ndarray  # a machine per family against all others
    pairs: dict[tuple[str, str], np.ndarray]  # positive: the first language

    def predict(self, texts) -> list[tuple[str, float]]:
        """Language and score of each text; ``und`` with score 0 for texts without a letter."""
        out = [("und", 0.0)] * len(texts)
        some = [i for i, t in enumerate(texts) if isinstance(t, str) and _LETTER.search(t)]
        for start in range(0, len(some) if self.families else 0, 1000):
            rows = some[start: start + 1000]
            x = trigram_counts([texts[i] for i in rows])
            margin = x @ self.top[:, :-1].T + self.top[:, -1]
            family = margin.argmax(axis=1)
            wins = {p: x @ w[:-1] + w[-1] for p, w in self.pairs.items()}
            for k, i in enumerate(rows):
                votes = {code: [0, 0.0] for code in self.families[family[k]]}
                for a, b in itertools.combinations(votes, 2):
                    m = float(wins[a, b][k])
                    votes[a if m > 0 else b][0] += 1
                    votes[a][1] += m
                    votes[b][1] -= m
                best = max(votes, key=lambda c: votes[c])
                lead = [votes[best][1] / max(len(votes) - 1, 1)] * (len(votes) > 1)
                lead += [float(margin[k, family[k]])] * (len(self.families) > 1)
                out[i] = best, float(1 / (1 + np.exp(-4 * min(lead, default=1.0))))
        return out


def train(documents: DataFrame, max_per_language: int = 1500) -> Model:
    """Learn from the whole texts of ``documents(doc_id, text, lang)`` with a non-null ``lang``.

    ``max_per_language`` bounds the expected number of texts used of each language, taken by hash
    of the id, so the same table always gives the same model.
    """
    ship_package(documents.sparkSession)
    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (
        lang, int(1_000_000 * min(1.0, max_per_language / n)))]) if counts else F.create_map()
    vector = pandas_udf(lambda t: pd.Series([r.astype("<f2").tobytes() for r in trigram_counts(t.tolist())]),
                        "binary")
    rows = ((known.where(draw < limit[F.col("lang")]) if counts else known.limit(0))
            .select("doc_id", "lang", vector("text").alias("x")).toPandas().sort_values(["doc_id", "lang"]))
    x = np.frombuffer(b"".join(rows.x), dtype="<f2").reshape(-1, SLOTS).astype(np.float32)
    lang = rows.lang.to_numpy()
    codes = sorted(set(lang))
    family = {c: FAMILY.get(c, c) for c in codes}
    names = sorted(set(family.values()))
    own = np.array([family[c] for c in lang])
    top = np.array([fit_svm(x, np.where(own == n, 1, -1)) for n in names]).reshape(len(names), SLOTS + 1)
    groups = [[c for c in codes if family[c] == n] for n in names]
    pairs = {}
    for a, b in (p for g in groups for p in itertools.combinations(g, 2)):
        either = (lang == a) | (lang == b)
        pairs[a, b] = fit_svm(x[either], np.where(lang[either] == a, 1, -1))
    return Model(groups, top, pairs)


def language(model: Model, text: str | Column = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each text; null texts and such without letters: ``und``."""
    return pandas_udf(lambda t: pd.DataFrame(model.predict(t.tolist()), columns=["lang", "score"]),
                      "lang string, score double")(text)
