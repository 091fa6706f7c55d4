"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn, then pairs of a user and an assistant turn, or no turn at
all. The cheapest edits that lead there are found by iterative-deepening A*: a depth-first search that takes
edits in ASCII order under a cost bound, which rises until a path fits; a table of failed states keeps it from
searching any of them twice with no more budget. The first path that fits is the cheapest, and of several the
first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.storage import ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"  # the search relies on their ASCII order
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: What came last: nothing, a system, a user or an assistant turn.
_AFTER = {"s": 1, "u": 2, "a": 3}
_NEXT = (2, 2, 3, 2)  # state after the user or assistant turn that can follow
_ROLE = {2: "user", 3: "assistant"}
_CLOSING = ("", INSERT * 2, INSERT, "")  # inserts that complete a conversation which ends in each state
BLOCK = 48  # turns searched at once; longer conversations are searched block by block, last block first
_INFINITE = 1 << 60


def _fits(turn: str, state: int) -> int | None:
    """The state after keeping a turn, None where its role can't stand."""
    after = _AFTER.get(turn.lower())
    return after if after == _NEXT[state] or (after == 1 and state == 0) else None


@lru_cache(maxsize=100_000)
def _search(turns: str, state: int, rest: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and last state of the cheapest way through ``turns``, with ``rest`` to pay by last state.

    A turn is the first letter of its role, upper case if its text is cut off, or ``-`` if it has to go.
    """
    least = [min(rest)]  # cost that no path can avoid from each turn on
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE_COST if turn == "-" or turn.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}
    higher = _INFINITE

    def visit(i: int, state: int, budget: int, edits: list[str]) -> int | None:
        """The last state of the first path within ``budget``, whose edits are left in ``edits``."""
        nonlocal higher
        need = rest[state] if i == len(turns) else least[i]
        if need > budget:
            higher = min(higher, bound + need - budget)
            return None
        if i == len(turns):
            return state
        if failed.get((i, state), -1) >= budget:
            return None
        turn, after = turns[i], _NEXT[state]
        extra = TRUNCATED_COST if turn.isupper() else 0
        steps = [(DELETE, DELETE_COST, i + 1, state), (INSERT, INSERT_COST, i, after)]
        if turn != "-":
            kept = _fits(turn, state)
            if kept is not None:
                steps.append((KEEP, extra, i + 1, kept))
            steps.append((REROLE, REROLE_COST + extra, i + 1, after))
        for edit, cost, j, reached in steps:
            edits.append(edit)
            last = visit(j, reached, budget - cost, edits)
            if last is not None:
                return last
            edits.pop()
        failed[i, state] = budget
        return None

    bound = least[0]
    while True:
        edits: list[str] = []
        last = visit(0, state, bound, edits)
        if last is not None:
            return bound, "".join(edits), last
        bound, higher = higher, _INFINITE
        failed.clear()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and ASCII-least string of the cheapest edits that repair a conversation."""
    rest = tuple(len(inserts) * INSERT_COST for inserts in _CLOSING)
    blocks = [turns[i: i + BLOCK] for i in range(0, len(turns), BLOCK)]
    ways, paid = [], 0
    for block in reversed(blocks):
        low = min(rest)
        paid += low
        way = [_search(block, state, tuple(r - low for r in rest)) for state in range(4)]
        ways.append(way)
        rest = tuple(w[0] for w in way)
    state, edits = 0, []
    for way in reversed(ways):
        edits.append(way[state][1])
        state = way[state][2]
    return paid + rest[0], "".join(edits) + _CLOSING[state]


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, str, str, np.ndarray]]:
    """Key, initials, faults and numbers of the turns of each conversation, whose rows stand together."""
    key, held = None, []
    for batch in batches:
        keys, numbers, numbered = batch.conv.to_numpy(), batch.turn.to_numpy(), ~batch.no_turn.to_numpy()
        initials, faults = "".join(batch.initial), "".join(batch.fault)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            if held and keys[a] != key:
                yield key, *map("".join, zip(*(h[:2] for h in held))), np.concatenate([h[2] for h in held])
                held = []
            if b > a:
                key = keys[a]
                held.append((initials[a:b], faults[a:b], numbers[a:b][numbered[a:b]]))
    if held:
        yield key, *map("".join, zip(*(h[:2] for h in held))), np.concatenate([h[2] for h in held])


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for conv, initials, faults, numbers in _conversations(batches):
        cost, audit = cheapest_edits("".join(
            "-" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults)))
        gaps = int(numbers[-1] - numbers[0]) - int((numbers[1:] != numbers[:-1]).sum()) if len(numbers) else 0
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
        rows.append((conv, gaps, *map(faults.count, "bdt"), illegal, cost, audit))
        if len(rows) == 5000:
            yield pd.DataFrame(rows)
            rows = []
    yield pd.DataFrame(rows, columns=range(8))


def _keyed(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
                        ).withColumn("digest", F.xxhash64("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for every conversation.

    Reads ``turns(conv_id, turn, role, text)``; a null role or text is one space. Turns are taken by number, null
    numbers first, then by role and by a digest of the text. A turn counts under its first fault: blank (white
    space only), duplicate (role and text seen earlier) or truncated (ends without ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that can't follow each other. ``audit`` has one
    letter for each edit: Delete, Insert, Keep, Rerole. Blank and repeated turns must go.

    Texts stay out of this step. A conversation passes through one task as a few bytes for each turn.
    """
    ship_package(turns.sparkSession)
    keyed = _keyed(turns)
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    initial = F.substring("role", 1, 1)
    narrow = keyed.select(
        "conv", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNull().alias("no_turn"), "role", "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    # equal turns are matched by text as well as by conversation, so that long conversations spread over tasks
    copies = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.desc("no_turn"), "turn"))
    order = ["conv", F.desc("no_turn"), "turn", "role", "digest", "copy"]
    marked = narrow.withColumn("copy", copies).withColumn("fault", F.when(
        (F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return (marked.repartition("conv").sortWithinPartitions(*order)
            .select("conv", "turn", "no_turn", "initial", "fault")
            .mapInPandas(_plans, "conv string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                 "illegal bigint, cost bigint, audit string")
            .withColumn("conv", F.col("conv").cast(conv_type)).withColumnRenamed("conv", "conv_id"))


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's edits, which stand before its turns, to the turns as they pass."""
    audit, at, state, conv, position = "", 0, 0, None, 0
    rows: list[tuple] = []

    def insert() -> None:
        nonlocal at, state, position
        while audit[at: at + 1] == INSERT:
            state, at, position = _NEXT[state], at + 1, position + 1
            rows.append((conv, position, INSERT, _ROLE[state], ""))

    for batch in batches:
        for own, is_turn, role, text in zip(batch.conv, batch.is_turn, batch.role, batch.text):
            if not is_turn:
                audit, at, state, conv, position = text, 0, 0, own, 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = _fits(role[:1], state) if edit == KEEP else _NEXT[state]
                    position += 1
                    rows.append((conv, position, edit, role if edit == KEEP else _ROLE[state], text))
            insert()
        yield pd.DataFrame(rows, columns=range(5))
        rows.clear()


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: the turns of all repaired conversations.

    ``plans`` is the result of ``plan_repairs`` for the same turns. The rows of a conversation stand together
    and in order; one that loses all turns has no row. Texts are streamed, so long conversations need no memory.
    """
    ship_package(turns.sparkSession)
    heads = plans.select(F.col("conv_id").cast("string").alias("conv"), F.lit(None).cast("long").alias("turn"),
                         F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"),
                         F.lit(None).cast("long").alias("digest"), F.lit(False).alias("is_turn"))
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return (heads.unionByName(_keyed(turns).withColumn("is_turn", F.lit(True)))
            .repartition("conv").sortWithinPartitions("conv", "is_turn", "turn", "role", "digest")
            .select("conv", "is_turn", "role", "text")
            .mapInPandas(_repaired, "conv string, position bigint, edit string, role string, text string")
            .withColumn("conv", F.col("conv").cast(conv_type)).withColumnRenamed("conv", "conv_id"))


def digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the ``role:text`` lines of each conversation in the result of ``repair``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for own, position, role, text in zip(batch.conv, batch.position, batch.role, batch.text):
                if position == 1:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=range(2))
        if digest is not None:
            yield pd.DataFrame([(conv, digest.hexdigest())])

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.select(F.col("conv_id").cast("string").alias("conv"), "position", "role", "text")
            .mapInPandas(run, "conv string, sha256 string")
            .select(F.col("conv").cast(conv_type).alias("conv_id"), "sha256"))
