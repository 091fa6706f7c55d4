"""Removals by filters in every order, against a plain replay of each order. All texts are made up."""

import itertools
import random

from jobsift.llm import queries

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(rows):
    """The letters of the filters that each row fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        smaller = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": smaller}
        out.append({f for f, hit in tests.items() if hit})
    return out


def replay(rows, labels):
    """All figures, found by applying the filters one after another."""
    labels = [x for x in labels if x[0] is not None]
    fails, good, toxic = failed(rows), {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    result = {}
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shares[f] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in mine) - len(gone), sum(d[1] == {f} for d in mine),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return result


def audited(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return queries.audit_filters(spark, str(folder)).collect()


def test_figures_equal_a_replay_of_every_order(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", "A b", "x" * 3000, "É ß\x0bİ\f#"] + [" ".join(
        rng.choices(["alpha", "Beta", "GAMMA", "d|", *(f"w{i}" for i in range(90))], k=rng.choice([8, 60, 90])))
        for _ in range(25)]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "news", "web"])) for i in range(120)]
    rows += [rows[7], rows[7], (None, texts[9], "web"), (None, texts[9], "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 110, 2)] + [(None, 1, 1)]
    got = audited(spark, tmp_path, rows, labels)
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in got} == replay(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_no_documents_no_rows(spark, tmp_path):
    assert audited(spark, tmp_path, [], []) == []
