"""Operators that compare texts with each other, against brute force. All texts are made up."""

import itertools
import random
import re

import pytest

import corpus_pipeline
from jobsift.llm import components, decontamination, near_dedup, substring_dedup

SCHEMA = "doc_id bigint, text string, score int"


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    base = [[word() for _ in range(rng.randrange(3, 150))] for _ in range(25)]
    out = [None, "", " \n", "one", "One", "a b c"]
    for words in base:
        for _ in range(rng.randrange(1, 8)):
            copy = [word() if rng.random() < 0.02 else w for w in words]
            out.append(" ".join(copy if rng.random() < 0.7 else words))
    return out


def test_groups_equal_those_of_all_pairs(spark, texts):
    sets = [shingles(t, 5) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(rows).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(3, text, 1), (3, text, 1), (None, text, 2), (None, None, 3)], SCHEMA)
    got = near_dedup.near_duplicate_groups(rows).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(
        map(str, [(3, 26, 3), (3, 26, 3), (None, 26, 3), (None, 0, None)]))
    for f in (near_dedup.near_duplicate_groups, substring_dedup.remove_repeats):
        assert f(rows.limit(0)).count() == 0


def test_repeated_rows_and_copies_without_id_keep_their_text_once(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(150)) for _ in range(4))
    rows = spark.createDataFrame(
        [(3, a, 1), (3, a, 1), (4, a + " end", 1), (None, b, 1), (None, b, 1), (None, b + " end", 1), (None, c, 1),
         (5, c, 1), (3, d, 1), (6, None, 1), (6, None, 1), (7, "", 1), (None, None, 1), (None, "", 1)],
        "doc_id bigint, text string, n_chars int")
    left = corpus_pipeline.keep_one_of_near_copies(spark, rows, "")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_strings(spark, left, "").collect()]
    one_of_b = next(t for i, t in got if i is None and t)
    assert one_of_b in (b, b + " end")
    assert sorted(map(str, got)) == sorted(map(str, [
        (3, a), (None, one_of_b), (5, c), (3, d), (6, None), (7, ""), (None, None), (None, "")]))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201)]
    random.Random(2).shuffle(edges)
    got = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    names = {r.node: r.component for r in got}
    assert len(names) == 41 + 30 + 2 and len(set(names.values())) == 3
    assert len({names[i] for i in range(41)}) == 1


def test_removed_bytes_equal_a_plain_search(spark):
    rng = random.Random(4)
    piece = lambda n: "".join(rng.choices("abcdefghij é\n", k=n))
    passages = [piece(n) for n in (290, 300, 301, 420, 900)]
    texts = [None, "", "ab" * 400, piece(2000)]
    texts += [piece(rng.randrange(400)) + rng.choice(passages) + piece(rng.randrange(300)) for _ in range(25)]
    texts += [texts[3], texts[3][200:1500] + piece(50), piece(9) + texts[3][700:1015], texts[3][1400:1710]]
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - 299):
            seen[d[i: i + 300]] = seen.get(d[i: i + 300], 0) + 1
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.rest for r in substring_dedup.remove_repeats(rows, 300).collect()}
    for i, d in enumerate(data):
        gone = [False] * (len(d) + 1)
        for j in range(len(d) - 299):
            if seen[d[j: j + 300]] > 1:
                gone[j: j + 300] = [True] * 300
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert got[i].n_spans == sum(g and not h for g, h in zip(gone, [False, *gone]))


def test_repeated_passages_of_fifty_short_words_are_cut(spark):
    rng = random.Random(6)  # all words are made up for the test
    words = lambda n: ["".join(rng.choices("abcdefghijé", k=rng.randrange(1, 7))) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 58)]
    assert max(len(" ".join(p).encode()) for p in passages) < 300
    texts = [None, "", " \n", " a" * 70]
    for p in passages * 2:
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in [*words(30), *p, *words(20)]))
    texts += ["\n" + " ".join(passages[2]).upper().replace("É", "é"), " ".join(words(9) + passages[3])]
    split, seen = [re.findall(r"[^ \t-\r]+[ \t-\r]*", t or "") for t in texts], {}
    plain = [[w.strip().lower() for w in s] for s in split]
    windows = [[tuple(p[i: i + 50]) for i in range(len(p) - 49)] for p in plain]
    for w in itertools.chain(*windows):
        seen[w] = seen.get(w, 0) + 1
    expected = []
    for text, parts, own in zip(texts, split, windows):
        gone = {j for i, w in enumerate(own) if seen[w] > 1 for j in range(i, i + 50)}
        lead = (text or "")[:len(text or "") - len("".join(parts))]
        expected.append(lead + "".join(w for j, w in enumerate(parts) if j not in gone) if gone else text)
    assert sum(e != t for e, t in zip(expected, texts)) == 9
    rows = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_strings(spark, rows, "").collect()}
    assert got == {i: (e, len(e or "")) for i, e in enumerate(expected)}


def test_repeated_strings_stage_needs_one_python_worker_a_task(spark):
    text = "".join(random.Random(3).choices("abcdef ", k=900))
    rows = spark.createDataFrame([(1, text + "x", 901), (2, text + "y", 901)], "doc_id bigint, text string, n_chars int")
    plan = corpus_pipeline.cut_repeated_strings(spark, rows, "")._jdf.queryExecution().executedPlan().toString()
    above, steps = [], 0  # the nodes over the current one, with their depth
    for depth, node in re.findall(r"^([ :]*[+:]- )(\w+)", plan, re.M):
        above = [(d, n) for d, n in above if d < len(depth)]
        if "Python" in node or "Pandas" in node:
            task = [n for _, n in above]
            task = task[max([i for i, n in enumerate(task) if "Exchange" in n], default=0):]
            assert not [n for n in task if "Python" in n or "Pandas" in n]
            steps += 1
        above.append((len(depth), node))
    assert steps >= 3


def test_leaks_equal_a_plain_search(spark, texts):
    items = [None, "", "one", texts[20], texts[30] + " x", " ".join((texts[40] or "").split()[:12])]
    long = [(i, f"{texts[i - 1] or ''} {t or ''} {texts[i - 2] or ''}", 0) for i, t in enumerate(texts)]
    docs = [*long, (900, "one", 0), (901, None, 0), (None, texts[20], 0), (None, texts[20], 0)]
    expected = set()
    for doc_id, text, _ in docs:
        for item, known in enumerate(shingles(t, 5) for t in items):
            both = len(known & shingles(text, 5))
            if known and 100 * both >= 80 * len(known):
                expected.add((doc_id, item, len(known), both))
    got = decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(
        list(enumerate(items)), "item_id bigint, text string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected and len(expected) > 5


def test_benchmark_stage_judges_every_row_by_its_text(spark, tmp_path):
    rng = random.Random(12)
    item, clean = (" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(30)) for _ in range(2))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = spark.createDataFrame([(1, clean, 1), (1, f"so {item} end", 1), (None, item, 1), (None, None, 1), (2, "", 1)],
                                 "doc_id bigint, text string, item int").repartition(5)
    got = corpus_pipeline.drop_leaked_benchmarks(spark, rows, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, clean, 1), (None, None, 1), (2, "", 1)]))
    assert corpus_pipeline.drop_leaked_benchmarks(spark, rows.where("text = ''"), str(tmp_path)).count() == 1
    assert corpus_pipeline.drop_leaked_benchmarks(spark, rows.limit(0), str(tmp_path)).count() == 0


def test_repeated_strings_stage_keeps_a_column_named_like_its_own(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=900))
    rows = spark.createDataFrame([(1, text + "x", 901, "r"), (2, text + "y", 901, "s")],
                                 "doc_id bigint, text string, n_chars int, rest string")
    got = corpus_pipeline.cut_repeated_strings(spark, rows, "").collect()
    assert sorted(map(tuple, got)) == [(1, "x", 1, "r"), (2, "y", 1, "s")]
