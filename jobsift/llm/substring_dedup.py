"""Removal of long byte strings that occur more than once in a corpus.

Any two equal strings of ``length`` bytes share a position of a difference cover: a sparse set of
offsets in which every distance occurs. So first only the strings at cover positions are sorted,
one hash bucket at a time, and marked if repeated. From the repeated ones, longer strings are sorted
next. A repeated longer string settles all strings inside it, and only its first place takes part in
the last sort, that of all strings near a repeated cover position. Strings are compared by 64-bit
fingerprints, so no task holds more than one bucket of numbers, and never the text of others.

Passages that repeat word for word are found in the same way: each word is written as a code of
eight bytes, so a passage of 50 words is a string of 400 bytes, however long its words are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from jobsift.llm import hashing
from jobsift.llm.membership import members
from jobsift.storage import run_dir, ship_package, write_parquet

PERIOD = 273
COVER = [1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256]
BLOCK = 1 << 19  # positions that a task holds at a time, and the rest of the last text
WORD_BYTES = 8  # of the code that stands for a word
_BASE = 0xD6E8FEB86659FD93
_WORD = re.compile(rb"[^ \t-\r]+")


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` bytes that begin at each position where so many are left."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    part, size = hashing.BYTE_CODES[data], 1  # of the ``size`` bytes at each position
    total, done = np.zeros(len(data) - length + 1, dtype=np.uint64), 0
    while True:
        if length & size:
            total = total * np.uint64(pow(_BASE, size, 1 << 64)) + part[done: done + len(total)]
            done += size
        if 2 * size > length:
            return hashing.mix(total)
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


def word_codes(text: bytes) -> bytes:
    """The words of a text, each as a code of ``WORD_BYTES`` bytes; A-Z count as a-z."""
    return hashing.word_hashes([text])[0].tobytes()


def _repeated(hashes: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the strings that occur more than once, and for each that of the string's first place.

    Places are ordered by row, then offset.
    """
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    often = np.zeros(len(order), dtype=bool)
    often[1:] |= same
    often[:-1] |= same
    hit = order[often]
    hit = hit[np.lexsort((offsets[hit], rows[hit], hashes[hit]))]
    new = np.ones(len(hit), dtype=bool)
    new[1:] = hashes[hit[1:]] != hashes[hit[:-1]]
    return hit, hit[np.maximum.accumulate(np.where(new, np.arange(len(hit)), 0))]


def _marks(hit: np.ndarray, first: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets of repeated strings; those of later places than the first are stored as ``-1 - offset``."""
    later = (rows[hit] != rows[first]) | (offsets[hit] != offsets[first])
    return np.where(later, -1 - offsets[hit], offsets[hit]).astype(np.int32)


def _packed(bucket: np.ndarray, parts: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket, with the bytes of its part of each column."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(parts + 1))
    some = np.flatnonzero(np.diff(ends))
    out = pd.DataFrame({"bucket": some})
    for name, values in columns.items():
        values = values[order]
        out[name] = [values[ends[k]: ends[k + 1]].tobytes() for k in some]
    return out


def _bucketed(choose: Callable, length: int, parts: int, view: Callable[[bytes], bytes]):
    """Emit the fingerprints at the positions that ``choose`` names, packed by hash bucket.

    Of strings that occur more than once in ``BLOCK`` positions, only the first place goes to the hash
    bucket. All their places are marked as repeated here and dealt by row, so a string that very many
    texts share does not fill one bucket.
    """
    def pack(found: list) -> Iterator[pd.DataFrame]:
        hashes, rows, at = (np.concatenate(x) for x in zip(*found))
        found.clear()
        hit, first = _repeated(hashes, rows, at)
        if len(hit):
            yield _packed(rows[hit] % parts, parts, hashes=np.zeros((len(hit), 0), dtype=np.uint8),
                          rows=rows[hit], offsets=_marks(hit, first, rows, at))
        sent = np.ones(len(hashes), dtype=bool)
        sent[hit] = False
        sent[first] = True
        hashes = hashes[sent]
        yield _packed((hashes >> np.uint64(33)).astype(np.int64) % parts, parts,
                      hashes=hashes, rows=rows[sent], offsets=at[sent])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, total = [], 0
        for batch in batches:
            marks = [batch[c] for c in batch.columns if c not in ("row", "text")]
            for row, text, *known in zip(batch.row, batch.text, *marks):
                data = view(hashing.encode([text])[0])
                if len(data) < length:
                    continue
                at = choose(len(data), *map(_offsets, known))
                if len(at):
                    hashes = string_hashes(np.frombuffer(data, dtype=np.uint8), length)
                    found.append((hashes[at], np.full(len(at), row), at.astype(np.int32)))
                    total += len(at)
                if total >= BLOCK:
                    yield from pack(found)
                    total = 0
        if found:
            yield from pack(found)
    return run


def _repeats(parts: int):
    """Sort one bucket; returns the marks of its repeated strings, packed by the part their row belongs to."""
    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        marked = bucket.hashes.str.len() == 0
        hashes, rows, offsets = (np.frombuffer(b"".join(bucket.loc[~marked, c]), dtype=t) for c, t in (
            ("hashes", np.uint64), ("rows", np.int64), ("offsets", np.int32)))
        hit, first = _repeated(hashes, rows, offsets)
        marks = np.concatenate((_marks(hit, first, rows, offsets),
                                np.frombuffer(b"".join(bucket.loc[marked, "offsets"]), dtype=np.int32)))
        rows = np.concatenate((rows[hit], np.frombuffer(b"".join(bucket.loc[marked, "rows"]), dtype=np.int64)))
        return _packed(rows % parts, parts, rows=rows, marks=marks)
    return run


def _by_row(part: pd.DataFrame) -> pd.DataFrame:
    """The marks of each row of one part."""
    rows, marks = (np.frombuffer(b"".join(part[c]), dtype=t) for c, t in (("rows", np.int64), ("marks", np.int32)))
    order = np.argsort(rows, kind="stable")
    rows, marks = rows[order], marks[order]
    starts = np.flatnonzero(np.diff(rows, prepend=rows[:1] - 1))
    return pd.DataFrame({"row": rows[starts], "marks": [
        marks[i:j].tobytes() for i, j in zip(starts, [*starts[1:], len(rows)])]})


def _offsets(marks) -> np.ndarray:
    """All marks of a text; none for null."""
    return np.frombuffer(marks or b"", dtype=np.int32).astype(np.int64)


def _places(marks: np.ndarray) -> np.ndarray:
    """The distinct offsets that the marks stand for."""
    return np.unique(np.where(marks < 0, -1 - marks, marks))


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a stretch of ``width`` that begins at one of the ``starts``."""
    begun = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    ended = np.bincount(np.clip(starts + width, 0, size), minlength=size + 1)
    return np.cumsum(begun - ended)[:size] > 0


def _lost(short, long, length: int, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated string, by the marks of one text."""
    return (_covered(_places(_offsets(short)), length, size)
            | _covered(_places(_offsets(long)), length + PERIOD - 1, size))


def _lost_with_words(text: bytes, short, long, length: int) -> np.ndarray:
    """Which bytes belong to repeated passages, by the marks of the text's word codes.

    White space goes with the word before it.
    """
    starts = [m.start() for m in _WORD.finditer(text)]
    words = _lost(short, long, length, WORD_BYTES * len(starts)).reshape(-1, WORD_BYTES).all(axis=1)
    return np.repeat([False, *words], np.diff([0, *starts, len(text)]))


def _is_among(rows: DataFrame):
    """A test of the column ``row`` that is true for all given rows and for few others."""
    test = members(rows, "row")
    return pandas_udf(lambda row: pd.Series(test(row.to_numpy())), "boolean")("row")


def _find(texts: DataFrame, choose: Callable, length: int, view: Callable, path: str) -> DataFrame:
    """``(row, marks)``: the chosen positions whose strings occur more than once."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInPandas(_bucketed(choose, length, parts, view),
                               "bucket bigint, hashes binary, rows binary, offsets binary")
    found = packed.groupBy("bucket").applyInPandas(_repeats(parts), "bucket bigint, rows binary, marks binary")
    return write_parquet(found.groupBy(F.col("bucket").alias("part")).applyInPandas(
        _by_row, "row bigint, marks binary"), path)


def _find_repeats(texts: DataFrame, length: int, view: Callable[[bytes], bytes], folder: str) -> DataFrame:
    """``(row, short, long)``: where strings of ``length`` bytes and longer ones repeat in what ``view`` shows.

    Joins are merge joins: a broadcast one would put the test of rows and the next search into one task,
    with a Python worker each.
    """
    reach = PERIOD - 1
    cover = np.zeros(PERIOD, dtype=bool)
    cover[COVER] = True

    def cover_positions(size: int) -> np.ndarray:
        return np.flatnonzero(np.resize(cover, size - length + reach + 1))

    def long_positions(size: int, anchors: np.ndarray) -> np.ndarray:
        at = _places(anchors)
        return at[at + length + reach <= size]

    def open_positions(size: int, anchors: np.ndarray, long: np.ndarray) -> np.ndarray:
        starts = size - length + 1
        return np.flatnonzero(_covered(_places(anchors) - reach, PERIOD, starts)
                              & ~_covered(-1 - long[long < 0], PERIOD, starts))

    anchors = _find(texts, cover_positions, length - reach, view, f"{folder}/anchors")
    near = texts.where(_is_among(anchors)).join(anchors.toDF("row", "anchors").hint("merge"), "row")
    long = _find(near, long_positions, length + reach, view, f"{folder}/long").toDF("row", "long")
    short = _find(near.join(long.hint("merge"), "row", "left"), open_positions, length, view,
                  f"{folder}/short").toDF("row", "short")
    return short.join(long, "row", "full")


def remove_repeats(documents: DataFrame, length: int = 400, into: str = "rest",
                   words: int | None = None) -> DataFrame:
    """``documents`` with a struct column ``rest``: what is left of each ``text``.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also begins anywhere else, in
    the same text or another; all texts are judged as given. ``rest`` has ``kept`` (the remaining
    bytes), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``text`` (``kept`` as text,
    without characters that lost some of their bytes). Null texts are empty;
    texts shorter than ``length`` stay whole. Repeated rows are repeats of each other. All other
    columns pass through; where they have a ``rest``, ``into`` names the new column. ``length`` must be over 273.

    With ``words``, passages of so many words that also begin anywhere else go too, with the white space
    after each word; A-Z count as a-z. ``words`` must be over 34.
    """
    code_length = WORD_BYTES * (words or PERIOD)
    if min(length, code_length) < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}, words at least {-(-PERIOD // WORD_BYTES)}")
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "substring_dedup")
    columns = documents.columns
    key = F.xxhash64(*[documents[c].cast("string") for c in columns if c in ("doc_id", "text")])
    documents = documents.select(key.alias("row"), F.struct(*[documents[c] for c in columns]).alias("doc"))
    texts = documents.select("row", "doc.text")
    repeats = _find_repeats(texts, length, bytes, folder)
    if words:
        passages = _find_repeats(texts, code_length, word_codes, f"{folder}/words")
        repeats = repeats.join(passages.toDF("row", "short_words", "long_words"), "row", "full")
    else:
        repeats = repeats.select("*", *[F.lit(None).cast("binary").alias(c) for c in ("short_words", "long_words")])
    repeats = write_parquet(repeats, f"{folder}/repeats")

    @pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, text string")
    def cut(text: pd.Series, short: pd.Series, long: pd.Series, short_words: pd.Series,
            long_words: pd.Series) -> pd.DataFrame:
        out = []
        for data, *marks in zip(hashing.encode(text), short, long, short_words, long_words):
            kept, spans = data, 0
            if any(marks):
                lost = _lost(*marks[:2], length, len(data))
                if any(marks[2:]):
                    lost |= _lost_with_words(data, *marks[2:], code_length)
                kept = np.frombuffer(data, dtype=np.uint8)[~lost].tobytes()
                spans = int(lost[0]) + int((lost[1:] & ~lost[:-1]).sum())
            out.append((kept, len(data), len(data) - len(kept), spans, kept.decode("utf-8", "ignore")))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans", "text"])

    test = _is_among(repeats)
    data = F.coalesce(F.col("doc.text").cast("binary"), F.lit(b""))
    whole = documents.where(~test).select("doc.*", F.struct(
        data.alias("kept"), F.length(data).cast("bigint").alias("n_bytes"),
        F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"),
        F.coalesce("doc.text", F.lit("")).alias("text")).alias(into))
    parted = (documents.where(test).join(repeats.hint("merge"), "row", "left")
              .select("doc.*", cut("doc.text", "short", "long", "short_words", "long_words").alias(into)))
    return whole.union(parted)
