"""Repair of conversations, against a plain search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from jobsift.llm import conversation_repair as repair


def cheapest(turns):
    """Cost, audit and repaired turns, by taking the cheapest and then ASCII-least edits first."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if (i, roles) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + more, audit + "R", i + 1, roles + new[0], (*out, (new, text))))


def plain(turns):
    """All figures of one conversation, from its ``(turn, role, text)`` in order."""
    marked, seen = [], set()
    for _, role, text in turns:
        role, text = role if role is not None else " ", text if text is not None else " "
        words = text.encode().split()
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1][-1:] not in (b".", b"!", b"?") else "")
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit, out = cheapest(marked)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", None, "É.", "Done. \t", "x" * 3000 + "."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    talks = {i: [(turn if rng.random() < 0.9 else None, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4
                  else f"Text {turn}.") for turn in sorted(rng.sample(range(20), rng.randrange(1, 9)))]
             for i in range(150)}
    talks[None] = [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hi.")]
    talks = {i: [t for t in rows if t[0] is not None] + [t for t in rows if t[0] is None][:1] for i, rows in talks.items()}
    rows = [(i, *turn, 0) for i, own in talks.items() for turn in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, conv int").repartition(3)
    plans = repair.plan_repairs(turns).cache()
    digests = {r.conv_id: r.sha256 for r in repair.digests(repair.repair(turns, plans)).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in plans.collect()}
    assert got == {i: plain(sorted(own, key=lambda t: (t[0] is not None, t[0] or 0))) for i, own in talks.items()}


def test_long_conversations_are_repaired_in_blocks():
    rng = random.Random(4)
    for n in (47, 48, 49, 130):
        turns = [rng.choice([("user", "a", ""), ("assistant", "b", ""), ("user", "c", "truncated"), ("x", "", "blank")])
                 for _ in range(n)]
        symbols = "".join("-" if f == "blank" else r[0].upper() if f else r[0] for r, _, f in turns)
        assert repair.cheapest_edits(symbols) == cheapest(turns)[:2]
    cost, audit = repair.cheapest_edits("ua" * 20_000 + "u")
    assert (cost, audit) == (2, "K" * 40_000 + "D")


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    plans = repair.plan_repairs(turns)
    assert plans.count() == 0 and repair.digests(repair.repair(turns, plans)).count() == 0
