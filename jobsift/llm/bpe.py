"""Byte-pair encoding of whole texts with a lexicon automaton for frequent words.

Reads tokenizer files of the ``tokenizers`` library that lower-case text, split it by a pattern
and merge bytes with an end-of-word mark. The frequent words of the corpus are compiled into a
minimal acyclic automaton: words that end alike share states, and each word's number, summed up
along its path, finds its ids. Executors map the automaton into memory. Words it doesn't hold
are merged pair by pair, so the result is exact for every text.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.hashing import blocks
from jobsift.storage import run_dir, share_file, ship_package, write_parquet

END = "</w>"
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"  # Unicode White_Space
MEMO_WORDS = 150_000  # words remembered by a Python worker; beyond it, it starts anew


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Merger:
    """Splits and merges text as one tokenizer file says."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width, self.none = len(self.vocab) + 1, len(merges)
        self.merged = np.array([self.vocab[x + y] for x, y in merges])
        key = np.array([self.vocab[x] * self.width + self.vocab[y] for x, y in merges])
        self.pair_rank = np.argsort(key, kind="stable")
        self.pair_key = key[self.pair_rank]
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", SPACE[1:-2]))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.byte_ids = np.array([self.vocab[c] for c in byte_symbols()])
        self.end_ids = np.array([self.vocab[c + END] for c in byte_symbols()])

    @staticmethod
    def normalise(text: str) -> str:
        """NFC, then lower case character by character."""
        text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower()

    def merge(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece: again and again, its pair of lowest rank is merged, leftmost first.

        All pieces are merged together, one pair each in every step.
        """
        out: list[list[int]] = [[] for _ in pieces]
        data = [p.encode("utf-8", "surrogatepass") for p in pieces]
        length = np.array([len(d) for d in data], dtype=np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(data), dtype=np.uint8)]
        ends = np.cumsum(length) - 1
        ids[ends] = self.end_ids[np.frombuffer(b"".join(d[-1:] for d in data), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), length)
        rank = np.full(len(ids), self.none)  # of the pair that begins here

        def look_up(at: np.ndarray) -> None:
            key = ids[at] * self.width + ids[at + 1]
            found = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
            rank[at] = np.where(self.pair_key[found] == key, self.pair_rank[found], self.none)

        look_up(np.flatnonzero(owner[1:] == owner[:-1]))
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            count = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, first), count)
            over = best == self.none
            if over.any():
                done, at = ids[over].tolist(), 0
                for i, n in zip(owner[first][over[first]].tolist(), count[over[first]].tolist()):
                    out[i] = done[at: at + n]
                    at += n
                ids, owner, rank, best = (x[~over] for x in (ids, owner, rank, best))
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == best)
            hit = hit[np.concatenate(([True], owner[hit[1:]] != owner[hit[:-1]]))]
            ids[hit] = self.merged[rank[hit]]
            keep = np.ones(len(ids), dtype=bool)
            keep[hit + 1] = False
            rank[hit] = self.none
            hit -= np.arange(len(hit))  # where they are once the right halves are gone
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            after = hit[hit + 1 < len(ids)]
            look_up(after[owner[after] == owner[after + 1]])
            before = hit[hit > 0] - 1
            look_up(before[owner[before] == owner[before + 1]])
        return out

    def words(self, words: list[str]) -> list[list[int]]:
        """Ids of each normalised stretch of text without white space."""
        pieces = [self.pieces.findall(w) for w in words]
        merged = iter(self.merge([p for own in pieces for p in own]))
        return [[i for _ in own for i in next(merged)] for own in pieces]


class Lexicon:
    """A minimal acyclic automaton over the UTF-8 bytes of words, with a list of ids per word.

    Arcs are sorted by ``256 * state + byte``. ``skip`` of an arc counts the words that sort
    before those behind it, so the sum along a path is the word's number.
    """

    @staticmethod
    def build(entries: dict[str, list[int]]) -> bytes:
        words = sorted((w.encode("utf-8", "surrogatepass"), ids) for w, ids in entries.items() if w)
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (is a word's end, ((byte, target), ..))

        def settle(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            return known[key]

        path, last = [[False, []]], b""
        for word, _ in [*words, (b"", None)]:
            same = next((i for i, (x, y) in enumerate(zip(word, last)) if x != y), min(len(word), len(last)))
            while len(path) > same + 1:
                done = settle(path.pop())
                path[-1][1].append((last[len(path) - 1], done))
            path += [[False, []] for _ in word[same:]]
            path[-1][0] = path[-1][0] or bool(word)
            last = word
        root = settle(path[0])
        below = np.zeros(len(states), dtype=np.int64)
        arcs = []
        for state, (final, out) in enumerate(states):  # targets come before their sources
            count = int(final)
            for byte, target in out:
                arcs.append((256 * state + byte, target, count))
                count += below[target]
            below[state] = count
        arc = np.array(sorted(arcs), dtype=np.int64).reshape(-1, 3)
        final = np.array([s[0] for s in states], dtype=np.int64)
        ends = np.cumsum([0] + [len(ids) for _, ids in words])
        ids = np.array([i for _, ids in words for i in ids], dtype=np.int64)
        parts = [arc[:, 0], arc[:, 1], arc[:, 2], final, ends, ids]
        return np.concatenate([[root], [len(p) for p in parts], *parts]).astype("<i8").tobytes()

    def __init__(self, path: str):
        data = np.memmap(path, dtype="<i8", mode="r")
        self.root, sizes = int(data[0]), np.cumsum([7, *data[1:7]])
        self.key, self.target, self.skip, self.final, self.ends, self.ids = (
            data[a:b] for a, b in zip(sizes, sizes[1:]))

    def find(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of those of the words that the automaton holds; all words walk at once."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        if not data or not len(self.key):
            return {}
        text = np.frombuffer(b"".join(data), dtype=np.uint8)
        length = np.array([len(d) for d in data])
        start = np.cumsum(length) - length
        state, number = np.full(len(data), self.root), np.zeros(len(data), dtype=np.int64)
        alive, step = np.flatnonzero(length > 0), 0
        found = [alive[:0]]
        while len(alive):
            key = 256 * state[alive] + text[start[alive] + step]
            arc = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            ok = self.key[arc] == key
            alive, arc = alive[ok], arc[ok]
            state[alive] = self.target[arc]
            number[alive] += self.skip[arc]
            step += 1
            over = length[alive] == step
            found.append(alive[over][self.final[state[alive[over]]] == 1])
            alive = alive[~over]
        return {words[i]: self.ids[self.ends[number[i]]: self.ends[number[i] + 1]].tolist()
                for i in np.concatenate(found).tolist()}


class Encoder:
    """Encodes batches of texts; remembers words between batches."""

    def __init__(self, spec: str, lexicon: str):
        self.merger, self.lexicon = Merger(spec), Lexicon(lexicon)
        self.spaces = regex.compile(SPACE)
        self.separators = re.compile("[\x1c-\x1f]")  # white space for str.split alone
        self.memo: dict[str, tuple[str, str, int]] = {}

    def entry(self, ids: list[int]) -> tuple[str, str, int]:
        return " ".join(map(str, ids)), " ".join(self.merger.tokens[i] for i in ids), len(ids)

    def split(self, text: str) -> list[str]:
        """Normalised words; special tokens, which are looked for in the raw text, stay apart."""
        parts = self.merger.specials.split(text) if "<|" in text else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append("\n" + part)  # no word has white space, so this is never one
            else:
                part = self.merger.normalise(part)
                out += self.spaces.split(part) if self.separators.search(part) else part.split()
        return out

    def learn(self, new: list[str]) -> None:
        """Put words into the memo: from the lexicon, or merged if it doesn't hold them."""
        held = self.lexicon.find(new)
        rest = [w for w in new if w not in held and w[:1] != "\n"]
        held |= zip(rest, self.merger.words(rest))
        for w in new:
            self.memo[w] = self.entry(held[w] if w in held else [self.merger.special[w[1:]]])

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        """For each text the number of ids, the ids in decimal, and the decoded text."""
        split = [self.split(t or "") for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        self.learn(list(set().union(*split).difference(self.memo)))
        for words in split:
            hits = [e for e in map(self.memo.__getitem__, words) if e[2]]
            yield (sum([e[2] for e in hits]), " ".join([e[0] for e in hits]),
                   " ".join([e[1] for e in hits]))


@functools.lru_cache(maxsize=1)
def _encoder(spec_file: str, lexicon_file: str) -> Encoder:
    with open(SparkFiles.get(spec_file), encoding="utf-8") as f:
        return Encoder(f.read(), SparkFiles.get(lexicon_file))


def frequent_words(documents: DataFrame, n: int) -> list[str]:
    """At most ``n`` lower-case words of ``documents(text)``: those more frequent than all others.

    Words are counted over all texts. How many words have each count tells the least count that at
    most ``n`` words reach, so only these are sent to the driver.
    """
    spark = documents.sparkSession
    words = documents.select(F.explode(F.split(F.lower("text"), r"[\t-\r ]+")).alias("word"))
    words = write_parquet(words.groupBy("word").count(), f"{run_dir(spark, 'bpe')}/words")
    sizes = words.groupBy("count").agg(F.count("*").alias("words"))
    reached = sizes.withColumn("reached", F.sum("words").over(Window.orderBy(F.desc("count"))))
    least = reached.where(F.col("reached") <= n).agg(F.min("count")).first()[0]
    return [r.word for r in words.where(F.col("count") >= least).collect()] if least else []


def encode(documents: DataFrame, tokenizer_file: str, lexicon_words: int = 50_000) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row of ``documents(doc_id, text)``.

    ``ids`` are the decimal ids joined by spaces, equal to those of the ``tokenizers`` library
    without added special tokens; ``decoded`` is what its ``decode`` makes of them, special
    tokens included. A null text is empty: no ids and an empty decoded text. Null and repeated
    ids stay as they are. Characters newer than Unicode 16 may be split differently.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    merger = Merger(spec)
    words = [w for w in frequent_words(documents, lexicon_words) if w and merger.normalise(w) == w]
    lexicon = Lexicon.build(dict(zip(words, merger.words(words))))
    names = [f"{kind}-{uuid.uuid4().hex}" for kind in ("tokenizer", "lexicon")]
    for name, data in zip(names, (spec.encode("utf-8"), lexicon)):
        spark.sparkContext.addFile(share_file(spark, name, data))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(*names)
        for batch in batches:
            texts, ids = batch.text.tolist(), batch.doc_id
            for a, b in blocks([t or "" for t in texts]):
                rows = pd.DataFrame(encoder(texts[a:b]), columns=["n_tokens", "ids", "decoded"])
                rows.insert(0, "doc_id", ids.iloc[a:b].array)
                yield rows

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_tokens bigint, ids string, decoded string")
