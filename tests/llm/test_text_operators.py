"""Operators that judge or encode single texts, against plain versions. All texts are made up."""

import gc
import itertools
import json
import math
import os
import random
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsift.llm import bpe, html_text, language_id, ngram_lm, quality_classifier, quality_rules, url_trust

ODD = [None, "", " ", "\n\t", "a", "É ß İ ΑΣ", "x" * 3000, "one two three. " * 400, "<|endoftext|> a's 12 $$$"]


def documents(spark, texts, schema="doc_id bigint, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(spark, tokenizer_file):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("aàbß's 1²\n$.<|>TheЖ中") for _ in range(80)) for _ in range(150)]
    known = Tokenizer.from_file(tokenizer_file)
    got = {r.doc_id: r for r in bpe.encode(documents(spark, texts), tokenizer_file, 50).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert (got[i].ids, got[i].n_tokens) == (" ".join(map(str, ids)), len(ids))
        assert got[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_encoding_an_empty_table(spark, tokenizer_file):
    assert bpe.encode(documents(spark, []), tokenizer_file).count() == 0


def test_lexicon_finds_its_words_only_and_shares_suffixes(tmp_path):
    words = {"".join(p) + "tion": [i, i + 1] for i, p in enumerate(itertools.product("abc", repeat=4))}
    path = tmp_path / "lexicon"
    path.write_bytes(bpe.Lexicon.build(words))
    lexicon = bpe.Lexicon(str(path))
    assert lexicon.find([*words, "tion", "aaaa", "aaaations", ""]) == words
    assert len(lexicon.final) < 12


def test_python_workers_hold_the_words_of_one_encoder(tokenizer_file, tmp_path, monkeypatch):
    monkeypatch.setattr(bpe.SparkFiles, "get", str)
    files = [str(tmp_path / name) for name in "ab"]
    for file in files:
        with open(file, "wb") as f:
            f.write(bpe.Lexicon.build({}))
    first = weakref.ref(bpe._encoder(tokenizer_file, files[0]))
    encoder = bpe._encoder(tokenizer_file, files[1])
    gc.collect()
    assert first() is None
    many = " ".join(map(str, range(200_000)))
    assert next(encoder([many]))[0] >= 200_000
    assert next(encoder(["7"]))[0] == 1 and len(encoder.memo) == 1


def test_language_is_found_for_texts_not_learnt_from(spark):
    words = {"en": "the of and with that", "de": "der und nicht mit eine", "fr": "les des avec dans une",
             "es": "los del con para una"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words[code].split(), k=20)), code)
            for i, code in enumerate(list(words) * 40)]
    schema = "doc_id bigint, text string, lang string"
    model = language_id.train(spark.createDataFrame(rows[:120] + [(None, None, None)], schema))
    got = model.predict([r[1] for r in rows[120:]])
    assert [g[0] for g in got] == [r[2] for r in rows[120:]]
    assert model.predict([None, "", "12 !?"]) == [("und", 0.0)] * 3
    assert language_id.train(spark.createDataFrame([], schema)).predict(["the"]) == [("und", 0.0)]


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).random((2000, 4))
    y = ((x[:, 1] > 0.4) & (x[:, 3] < 0.7)).astype(float)
    trees = quality_classifier.fit(x[:1500], y[:1500])
    assert ((trees.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97


def test_quality_scores_of_odd_texts(spark):
    texts = ODD + ["Plain words of a calm text."] * 30 + ["$$$ ### BUY!! %%%"] * 30
    labels = spark.createDataFrame([(i, int(i < 39)) for i in range(9, 69)], "doc_id bigint, quality int")
    docs = documents(spark, texts)
    trees = quality_classifier.train(docs, labels)
    got = [r[0] for r in docs.orderBy("doc_id").select(quality_classifier.quality_score(trees)).collect()]
    assert all(0 <= s <= 1 for s in got) and min(got[9:39]) > 0.7 > 0.3 > max(got[39:])
    assert quality_classifier.train(docs, labels.limit(0)).predict(np.zeros((1, 15)))[0] == 0.5


def test_repeated_words_equal_a_plain_count(spark):
    rng = random.Random(7)
    texts = ODD + [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    rows = quality_rules.apply_rules(documents(spark, texts)).orderBy("doc_id").select("quality.*").collect()
    for text, row in zip(texts, rows):
        words = (text or "").encode().split()
        windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(hit))
        assert ("n_words" in row.failed) == (len(words) < 20)


def test_probabilities_after_any_context_sum_to_one():
    rng = np.random.default_rng(2)
    learnt = np.append(rng.choice([1, 2, 3, 4], 4999, p=[0.6, 0.3, 0.09, 0.01]), 6)  # 6 ends the text
    asked = np.array(list(itertools.product(range(1, 6), range(1, 6), range(1, 7))))  # 5 is in no training text
    row = next(ngram_lm._block([(
        np.append(learnt, asked.ravel()).astype(np.uint64), np.array([5000] + [3] * 150),
        list(range(151)), [True] + [False] * 150)]).itertuples())
    levels = ngram_lm._grams(row, 3)
    count = levels[0].count
    single = np.where(count > 0, 0.9 * count / 5000, 0.1)
    log_p = ngram_lm.Automaton.build(levels, single).score(levels[0].at, ngram_lm._places(row.lengths))
    assert np.allclose((10 ** log_p[5000:].reshape(25, 6, 3)[:, :, 2]).sum(axis=1), 1)


def plain_scores(learnt, texts):
    """Log-probabilities by the definition: each context leaves a part to the context without its first word."""
    def tokens(text):
        return [*(text or "").lower().encode().split(), None]

    count = Counter(tuple(t[i: i + n]) for t in map(tokens, learnt) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    single = [c for gram, c in count.items() if len(gram) == 1]
    discount = min(max(single.count(1), 0.5) / len(single), 0.75)

    def p(context, word):
        if not context:
            return (count[(word,)] - discount if (word,) in count else discount * len(single)) / sum(single)
        seen = count[context]
        left = ngram_lm.CAUTION / (ngram_lm.CAUTION + seen ** 0.5)
        return (1 - left) * count[(*context, word)] / max(seen, 1) + left * p(context[1:], word)

    return [sum(math.log10(p(tuple(t[max(i - 2, 0): i]), t[i])) for i in range(len(t))) for t in map(tokens, texts)]


@pytest.mark.parametrize("bucket", [50, 1 << 20])
def test_scores_equal_the_definition_however_texts_are_spread(spark, monkeypatch, bucket):
    monkeypatch.setattr(ngram_lm, "BUCKET", bucket)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randrange(400))) for _ in range(60)]
    texts += [None, "", "w1", "W1 new w2 w3", "only here twice only here twice", texts[3], texts[3]]
    docs = documents(spark, texts).repartition(7)
    got = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    want = plain_scores([t for i, t in enumerate(texts) if i % 4], texts)
    assert np.allclose([got[i] for i in range(len(texts))], want)


def test_scoring_an_empty_table(spark):
    assert ngram_lm.score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_scores_of_odd_texts(spark):
    docs = documents(spark, ODD + ["the cat of the house"] * 20)
    got = {r.doc_id: r for r in ngram_lm.score_texts(docs, F.col("doc_id") > 5).collect()}
    assert len(got) == 29 and got[0].n_tokens == 1 and got[28].n_known == 6
    assert all(r.score <= 0 and r.base_score <= 0 for r in got.values())
    assert got[28].score > got[28].base_score
    assert {r.score for r in ngram_lm.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_article_without_side_elements(spark):
    page = ("<html><body><div class='top-menu'>Home</div><nav>Menu</nav><article><h1>A &amp; B{0}</h1>"
            "<p>Some <b>bo</b>ld text {0}<br>more<aside>Ad</aside><div class='comments'>Me too</div></article>"
            "<script>var t='</p>';</script><footer>&copy;</footer></body></html>")
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(5)]
    rows += [(5, None, None), (6, "http://b.org", ""), (7, "http://b.org/x", "<p>Only<p>text")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"A & B{i} Some bold text {i} more" for i in range(5)} | {5: "", 6: "", 7: "Only text"}


def test_articles_with_inner_wrappers_are_whole(spark):
    lead = ("<body><article><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body><p>Long body text {0}"
            "</div></article></body>")
    parts = "<body><article><h1>Title {0}</h1><section>One {0}</section><section>Two {0}</section></article></body>"
    rows = [(i, f"http://a.org/{i}", lead.format(i)) for i in range(4)]
    rows += [(i, f"http://b.org/{i}", parts.format(i)) for i in range(4, 8)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Title {i} Lead {i} Long body text {i}" for i in range(4)} | {
        i: f"Title {i} One {i} Two {i}" for i in range(4, 8)}


def test_repeated_headings_and_telling_class_names_inside_articles(spark):
    page = ("<body><div class=top-share>Share</div><article><h1>Title {0}</h1><h2>Method</h2><p>We did {0}</p>"
            "<div class='market-share'>A third {0}</div><div class='share-bar'>Send {0}</div>"
            "<div class='post-comments'>Nice {0}</div></article></body>")
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Title {i} Method We did {i} A third {i}" for i in range(6)}
    assert html_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_only_words_above_the_rest_are_gathered(spark):
    docs = documents(spark, ["a a a b b c d", "a B c", None])
    assert set(bpe.frequent_words(docs, 2)) == {"a", "b"} and set(bpe.frequent_words(docs, 4)) == {"a", "b", "c", "d"}
    assert set(bpe.frequent_words(docs, 1)) == {"a"} and bpe.frequent_words(documents(spark, ["x y"]), 1) == []


def test_text_that_the_pages_of_a_host_repeat_is_left_out(spark):
    page = ("<body><div class=x1><ul><li><a>Home</a><li><a>Shop</a></ul></div>{1}<div class=x2><h1>Title {0}</h1>"
            "<p>Body {0}</div>{2}<div class=x3>Call us</div></body>")
    note, reply = "<div class=x4>Closed on Monday</div>", "<div class=x5><b>Written by</b><p>Name {}{}</p></div>"
    rows = [(i, f"http://a.org/{i}", page.format(i, note * (i > 1), "".join(reply.format(i, j) for j in range(i + 1))))
            for i in range(6)]
    rows += [(i, f"http://copies.org/{i}", "<body><div>All the same</div></body>") for i in range(6, 10)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: " ".join([f"Title {i} Body {i}", *(f"Name {i}{j}" for j in range(i + 1))])
                   for i in range(6)} | {i: "All the same" for i in range(6, 10)}


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    rows = [(1, "http://Good.org/a?x", "<a href='http://near.net/'>"), (2, "http://near.net/", None),
            (3, "http://farm.net/x", "<a href=http://bad.com/de/1>"), (4, "http://bad.com/de/1#t", ""),
            (5, None, None), (6, "no url", ""), (7, "http://lone.net", "")]
    got = {r.page_id: r for r in url_trust.judge_urls(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"),
        {"org/": "allow", "com/de/": "block", "good.org/b": "block"}).collect()}
    assert {i: r.verdict for i, r in got.items()} == {
        1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    assert (got[1].host, got[1].path, got[1].rule, got[5].host) == ("good.org", "/a", "org/", "")


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(i, f"http://h{i}.net/", f"<a href='http://h{i + 1}.net/'>") for i in range(14)]
    rows += [(14, "http://h14.net/", "<a href='http://bad.com/'>"), (15, "http://bad.com/", ""),
             (16, "http://x.net/", "<a href='http://y.net/'>"), (17, "http://y.net/", "<a href='http://x.net/'>")]
    got = {r.page_id: r.verdict for r in url_trust.judge_urls(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), {"com/": "block"}).collect()}
    assert got == {i: "block" if i < 16 else "allow" for i in range(18)}
