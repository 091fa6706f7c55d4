"""Log-probabilities of texts under a backoff n-gram model kept as a weighted automaton.

Every word, pair and triple of words in the training texts counts, so the model grows with the corpus.
It is never gathered in one place: texts are held in blocks, each block asks the others how often its own
n-grams occur, and walks the part of the automaton that these span. A state is a context; its arcs are
the words seen after it, and its failure arc leads, at a price, to the context without its first word.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm import hashing
from jobsift.storage import arrow_batches, run_dir, ship_package, write_parquet

ORDER = 3
CAUTION = 3.0  # the higher, the more often a context must be seen before it outweighs a shorter one
BLOCK = 4 << 20  # bytes of text whose n-grams are counted together
BUCKET = 1 << 20  # n-grams that are added up together, about
STRETCH = 64  # words of a text that are walked one after the other
END = np.uint64(0x0E0F0D0C0B0A0908)  # the token after the last word of every text


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal weight lie side by side, as the upper ones hardly differ."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``_pack`` has compressed."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block of texts: its distinct words, and all texts as indexes into them."""
    held, size = [], 0
    for batch in batches:
        texts = hashing.encode(batch.text)
        for a, b in hashing.blocks(texts):
            words, at = hashing.word_hashes(texts[a:b])
            held.append((np.insert(words, at[1:], END), np.diff(at) + 1,
                         batch.doc_id.iloc[a:b].tolist(), batch.train.iloc[a:b].tolist()))
            size += sum(map(len, texts[a:b]))
            if size >= BLOCK:
                yield _block(held)
                held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[tuple[np.ndarray, np.ndarray, list, list]]) -> pd.DataFrame:
    """The row of a block from the words, word counts, ids and training marks of its texts.

    Frequent words have small indexes, which take less space.
    """
    tokens, lengths, doc_ids, train = zip(*held)
    lengths, train = np.concatenate(lengths), list(itertools.chain(*train))
    words, codes, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    index = np.empty(len(words), dtype=np.int32)
    index[order] = np.arange(len(words))
    return pd.DataFrame({
        "block": [uuid.uuid4().hex], "doc_ids": [list(itertools.chain(*doc_ids))], "train": [train],
        "lengths": [lengths], "n_tokens": [int(lengths.sum())], "n_train": [int(lengths[train].sum())],
        "words": [_pack(words[order])], "codes": [_pack(index[codes])]})


@dataclass
class Grams:
    """The distinct n-grams of one length in a block of texts, sorted by context and last word."""

    context: np.ndarray  # number of the n-gram without its last word
    word: np.ndarray  # number of the last word
    lower: np.ndarray  # number of the n-gram without its first word
    at: np.ndarray  # for each token the n-gram that ends there, -1 near the start of a text
    key: np.ndarray  # fingerprint, the same in all blocks
    count: np.ndarray  # occurrences in training texts: of this block, or of all once they are known
    asked: np.ndarray  # n-grams that other blocks may have, by fingerprint
    shared: np.ndarray  # whether other blocks do have them


def _grams(row, order: int) -> list[Grams]:
    """The n-grams of a block up to a length, with the counts of all blocks as far as ``row`` has them.

    An n-gram with a part that no other block has is in no other block either, and isn't asked for.
    """
    words, codes = _unpack(row.words, np.uint64), _unpack(row.codes, np.int32)
    train, place = np.repeat(np.asarray(row.train, dtype=bool), row.lengths), _places(row.lengths)
    none = np.zeros(len(words), dtype=np.int64)
    levels: list[Grams] = []
    for n in range(1, order + 1):
        if n == 1:
            context, word, lower, at, key = none, np.arange(len(words)), none, codes, words
            asked = word
        else:
            short, full = levels[-1], np.flatnonzero(place >= n - 1)
            arcs, found = np.unique(short.at[full - 1].astype(np.int64) * len(words) + codes[full],
                                    return_inverse=True)
            context, word = np.divmod(arcs, len(words))
            lower, at = np.zeros(len(arcs), dtype=np.int64), np.full(len(codes), -1, dtype=np.int32)
            lower[found], at[full] = short.at[full], found
            key = hashing.mix(hashing.mix(short.key[context]) + words[word])
            asked = np.flatnonzero(short.shared[context] & short.shared[lower])
        asked = asked[np.argsort(key[asked], kind="stable")]
        count, shared = np.bincount(at[train & (at >= 0)], minlength=len(key)), np.zeros(len(key), dtype=bool)
        answer = getattr(row, f"counts{n}", None)
        if answer is not None:
            total = np.concatenate([_unpack(a, np.int64) for a in answer])
            shared[asked] = total >= 0
            count[asked] = np.where(total >= 0, total, count[asked])
        levels.append(Grams(context, word, lower, at, key, count, asked, shared))
    return levels


def _places(lengths: np.ndarray) -> np.ndarray:
    """The place of each token in its text, from 0."""
    return np.arange(np.sum(lengths)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _ask(order: int, buckets: int):
    """The n-grams of ``order`` words that each block asks for, cut into ranges of fingerprints."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grams = _grams(row, order)[-1]
                key, count = grams.key[grams.asked], grams.count[grams.asked]
                bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(key)] if len(key) else [0]
                yield pd.DataFrame({
                    "block": row.block, "bucket": bucket[cuts[:-1]],
                    "keys": [_pack(key[a:b]) for a, b in itertools.pairwise(cuts)],
                    "counts": [_pack(count[a:b]) for a, b in itertools.pairwise(cuts)]})
    return run


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """What all blocks together count for the n-grams of a bucket; -1 where only one block has it."""
    keys = [_unpack(k, np.uint64) for k in asked["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate([_unpack(c, np.int64) for c in asked["counts"]])).astype(np.int64)
    answer = np.where(np.bincount(at) > 1, total, -1)[at]
    ends = np.cumsum([len(k) for k in keys])
    first = np.arange(len(keys)) == 0
    return pd.DataFrame({
        "block": asked["block"], "bucket": asked["bucket"],
        "counts": [_pack(answer[b - len(k): b]) for k, b in zip(keys, ends)],
        "n_known": first * np.sum(total > 0), "n_once": first * np.sum(total == 1)})


@dataclass
class Automaton:
    """State 0 is the empty context, state ``1 + g`` the n-gram ``g``, shorter n-grams first."""

    n_words: int
    arcs: np.ndarray  # state * n_words + word, sorted
    log_p: np.ndarray
    target: np.ndarray
    fail: np.ndarray
    price: np.ndarray  # log-probability of the failure arc

    @staticmethod
    def build(levels: list[Grams], single: np.ndarray) -> Automaton:
        """From n-grams with their counts, and the probabilities of single words.

        A context that was seen ``c`` times leaves ``CAUTION / (CAUTION + sqrt(c))`` to the shorter one.
        """
        n_words, p = len(single), single
        arcs, log_p = [np.arange(n_words)], [np.log10(single)]
        target = [np.where(levels[0].count > 0, 1 + np.arange(n_words), 0)]
        fail, price, start = [np.zeros(1 + n_words, dtype=np.int64)], [np.zeros(1)], 1
        for short, grams in itertools.pairwise(levels):
            left = CAUTION / (CAUTION + np.sqrt(short.count))
            price.append(np.log10(left))
            seen = np.maximum(short.count, 1)[grams.context]
            p = (1 - left[grams.context]) * grams.count / seen + left[grams.context] * p[grams.lower]
            some = np.flatnonzero(grams.count)
            arcs.append((start + grams.context[some]) * n_words + grams.word[some])
            log_p.append(np.log10(p[some]))
            lower, start = start, start + len(short.count)
            if grams is levels[-1]:  # the longest n-grams are no contexts
                target.append(lower + grams.lower[some])
            else:
                target.append(start + some)
                fail.append(lower + grams.lower)
        return Automaton(n_words, *map(np.concatenate, (arcs, log_p, target, fail, price)))

    def score(self, words: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log-probability of every token, read from left to right; ``place`` is that in its text.

        The state depends on the last words only. So long texts are walked in stretches, all at once,
        each from as many words before it as a context has.
        """
        out = np.zeros(len(words))
        start = np.flatnonzero(place % STRETCH == 0)
        end = np.append(start[1:], len(words))
        at = np.where(place[start] > 0, start - (ORDER - 1), start)
        state = np.zeros(len(at), dtype=np.int64)
        while len(at):
            log_p, todo = np.zeros(len(at)), np.arange(len(at))
            while len(todo):
                key = state[todo] * self.n_words + words[at[todo]]
                arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
                hit = self.arcs[arc] == key
                log_p[todo[hit]] += self.log_p[arc[hit]]
                state[todo[hit]] = self.target[arc[hit]]
                todo = todo[~hit]
                log_p[todo] += self.price[state[todo]]
                state[todo] = self.fail[state[todo]]
            own = at >= start
            out[at[own]] = log_p[own]
            go = at + 1 < end
            at, start, end, state = at[go] + 1, start[go], end[go], state[go]
        return out


def _score(n: int, known: int, once: int):
    """Scores of the texts of each block; ``n`` training tokens have ``known`` words, ``once`` of them once."""
    # what single words give up for unseen ones: as much as words seen once have
    discount = min(max(once, 0.5) / max(known, 1), 0.75)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                levels = _grams(row, ORDER)
                total, codes = levels[0].count, levels[0].at
                base = np.log10((total + 0.1) / (n + 0.1 * (known + 1)))
                single = np.where(total > 0, total - discount, discount * known) / n if n else np.ones(len(total))
                score = Automaton.build(levels, single).score(codes, _places(row.lengths))
                firsts = np.cumsum(row.lengths) - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(row.doc_ids), dtype=object), "n_tokens": row.lengths,
                    "n_known": np.add.reduceat((total > 0)[codes].astype(np.int64), firsts),
                    "train_tokens": n, "base_score": np.add.reduceat(base[codes], firsts),
                    "score": np.add.reduceat(score, firsts)})
    return run


def score_texts(documents: DataFrame, train: Column) -> DataFrame:
    """Score every row of ``documents(doc_id, text)`` by a model learnt from the rows where ``train`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words, A-Z in
    lower case, and one end; a null or empty text is just an end. ``score`` is the model's log10
    probability, in which all words that no training text has are one event; ``base_score`` is that of
    single words with 0.1 added to each count. Without training rows both are 0. Null and repeated
    ids stay as they are.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "ngram_lm")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    with arrow_batches(spark, 1000):
        blocks = write_parquet(
            documents.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")).mapInPandas(
                _encode, f"block string, doc_ids array<{id_type}>, train array<boolean>, lengths array<bigint>, "
                         "n_tokens bigint, n_train bigint, words binary, codes binary"), f"{folder}/blocks")
    tokens, n = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_train")]).first()
    counted = blocks
    with arrow_batches(spark, 1):
        for order in range(1, ORDER + 1):
            answers = write_parquet(
                counted.mapInPandas(_ask(order, 1 + tokens // BUCKET),
                                    "block string, bucket bigint, keys binary, counts binary")
                .groupBy("bucket").applyInPandas(
                    _answer, "block string, bucket bigint, counts binary, n_known bigint, n_once bigint"),
                f"{folder}/counts{order}")
            if order == 1:
                words = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_known", "n_once")]).first()
            counted = counted.join(answers.groupBy("block").agg(
                F.array_sort(F.collect_list(F.struct("bucket", "counts")))["counts"].alias(f"counts{order}")),
                "block", "left")
        return write_parquet(counted.mapInPandas(
            _score(n, *words), f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                               "base_score double, score double"), f"{folder}/scores")
