"""Main text of web pages, found through the template that the pages of a host share.

The elements of a page and the texts of its blocks are tokens, told apart by the elements around them.
Tokens that occur equally often on every page of a host form an equivalence class. A text belongs to the
template if an element around it is in its class: wherever that element stands, the same text stands in
it. What remains are the slots, whose content varies between pages; it is extracted, less the elements
whose names say that they serve navigation, adverts, notices, forms or comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.url_trust import host_of
from jobsift.storage import arrow_batches, run_dir, ship_package, write_parquet

SIDE_ELEMENTS = set(
    "head nav header footer aside form script style noscript template button select textarea iframe svg "
    "dialog menu object".split())
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|"
    r"newsletter|subscribe|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|comments?|replies|disqus|"
    r"related|share|sharing|social|widget)(?:$|[\s_-])", re.I)
#: Inside an article such a word has to lead the name, as "market-share" is no share button; comments are told anywhere.
ARTICLE_SIDE_NAMES = re.compile(
    SIDE_NAMES.pattern.replace(r"(?:^|[\s_-])", r"(?:^|\s)", 1) + r"|(?:^|[\s_-])(?:comments?|replies)(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
PLAIN = INLINE | {"p", "li"}  # often left open, so what follows would seem to stand inside them
MIN_PAGES = 3  # that share a class; fewer may agree by chance
PAGES_AT_ONCE = 1000  # in one Arrow batch; each brings its host's template
_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|template|noscript)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Element(NamedTuple):
    name: str
    token: int  # equal for elements with equal names, classes and roles in equal surroundings
    parent: int
    block: int  # the nearest element that is not inline, or itself
    aside: bool
    article: bool


def _digest(*parts: object) -> int:
    data = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _parse(page: str) -> tuple[list[Element], list[tuple[str | None, int, str]]]:
    """All elements, the page itself first, and ``(tag, element, text before the tag)`` in order.

    An end tag closes all that was opened inside its element; one without a start is passed over.
    """
    elements, parts = [Element("", 0, 0, 0, False, False)], []
    stack, last = [0], 0
    for m in _TAG.finditer(page):
        text, last = page[last: m.start()], m.end()
        name = (m[3] or "").lower()
        parts.append((name or None, stack[-1], text))  # comments and scripts don't end a block
        if not name:
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].name == name:
                    del stack[i:]
                    break
        elif name not in VOID and not m[4].rstrip().endswith("/"):
            found = {k.lower(): a or b or c for k, a, b, c in _NAME.findall(m[4])} if m[4] else {}
            up = elements[stack[-1]]
            names = ARTICLE_SIDE_NAMES if up.article else SIDE_NAMES
            aside = (up.aside or name in SIDE_ELEMENTS or found.get("role", "").lower() in SIDE_ROLES
                     or (name not in ARTICLE and name not in ("body", "html") and any(
                         names.search(found.get(k, "")) for k in ("class", "id"))))
            token = up.token if name in PLAIN else _digest(
                up.token, name, found.get("class", ""), found.get("role", ""))
            elements.append(Element(name, token, stack[-1], up.block if name in INLINE else len(elements),
                                    aside, up.article or name in ARTICLE))
            stack.append(len(elements) - 1)
    parts.append((None, stack[-1], page[last:]))
    return elements, parts


def _block_texts(elements: list[Element], parts: list[tuple[str | None, int, str]]) -> dict[int, int]:
    """The token of each block's own text, for blocks with text outside side elements."""
    texts: dict[int, list[str]] = defaultdict(list)
    for _, at, text in parts:
        if not elements[at].aside and text and not text.isspace():
            texts[elements[at].block].append(text)
    return {b: _digest("text", elements[b].token, " ".join("".join(t).split())) for b, t in texts.items()}


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and token: pages, a digest of its occurrence vector in two sums, and the range of page keys."""
    for batch in batches:
        found: dict[tuple[str, int, bool], list[int]] = {}
        for host, key, page in zip(batch.host, batch.page_key, batch.html):
            elements, parts = _parse(page)
            count = Counter((e.token, False) for e in elements if e.name not in PLAIN)
            count.update((t, True) for t in _block_texts(elements, parts).values())
            mixed = {n: _digest(key, n) for n in set(count.values())}
            for (token, is_text), n in count.items():
                entry = found.setdefault((host, token, is_text), [0, 0, 0, key, key])
                entry[0] += 1
                entry[1] += mixed[n] & 0x7FFFFFFF
                entry[2] += mixed[n] >> 31 & 0x7FFFFFFF
                entry[3], entry[4] = min(entry[3], key), max(entry[4], key)
        yield pd.DataFrame([(*k, *v) for k, v in found.items()],
                           columns=["host", "token", "is_text", "pages", "v", "w", "low", "high"])


def main_text(page: str | None, template: dict[int, int] | None) -> str:
    """Text of the page's slots without side elements; ``template`` maps tokens to their classes.

    Without a template the article counts, or else the whole page. A heading that every article has stays
    if the text beside it varies.
    """
    elements, parts = _parse(page or "")
    fixed = set()
    if template:
        blocks = _block_texts(elements, parts)
        for block, token in blocks.items():
            of, at = template.get(token), block
            while of is not None and template.get(elements[at].token) != of and at:
                at = elements[at].parent
            if of is not None and template.get(elements[at].token) == of:
                fixed.add(block)
        varied = {elements[block].parent for block in blocks.keys() - fixed}
        fixed -= {b for b in fixed if elements[b].name in HEADINGS and elements[b].article and elements[b].parent in varied}
    only_article = not template and any(e.article for e in elements)
    out = []
    for tag, at, text in parts:
        element = elements[at]
        if not element.aside and element.block not in fixed and (element.article or not only_article):
            out.append(text)
        if tag is not None and tag not in INLINE:
            out.append(" ")
    return " ".join(html.unescape("".join(out)).split())


def _templates(pages: DataFrame) -> DataFrame:
    """``(host, tokens, classes)``: the classes with elements and texts on at least half of a host's pages.

    Hosts on whose pages no text varies have none.
    """
    tokens = (pages.where("html <> ''").select("host", "html", F.xxhash64("html").alias("page_key"))
              .mapInPandas(_tokens, "host string, token bigint, is_text boolean, pages bigint, v bigint, w bigint, "
                                    "low bigint, high bigint")
              .groupBy("host", "token", "is_text").agg(*[F.sum(c).alias(c) for c in ("pages", "v", "w")],
                                                       F.min("low").alias("low"), F.max("high").alias("high")))
    tokens = write_parquet(tokens, f"{run_dir(pages.sparkSession, 'html_text')}/tokens")
    hosts = tokens.groupBy("host").agg(F.max("pages").alias("of_host"), F.count_if("is_text").alias("of_texts"))
    classes = (tokens.where(f"pages >= {MIN_PAGES} and low <> high")
               .groupBy("host", "pages", F.xxhash64("pages", "v", "w").alias("class"))
               .agg(F.collect_list("token").alias("tokens"), F.count_if("is_text").alias("texts"))
               .where("texts > 0 and texts < size(tokens)"))
    return (classes.join(hosts, "host").where("2 * pages >= of_host")
            .groupBy("host", "of_texts").agg(F.sum("texts").alias("texts"), F.flatten(F.collect_list(
                F.expr("transform(tokens, t -> struct(t as token, class as class))"))).alias("both"))
            .where("texts < of_texts")
            .select("host", F.col("both.token").alias("tokens"), F.col("both.class").alias("classes")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space becomes one space, and blocks are joined by one
    space. Null and empty pages have an empty text. Pages without a host share a template, too; where
    a host has too few pages for one, a page's article or body counts. Equal rows get equal results.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "html_text")
    pages = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    templates = write_parquet(_templates(pages), f"{folder}/templates")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, dict[int, int] | None] = {}
            texts = []
            for host, page, tokens, classes in zip(batch.host, batch.html, batch.tokens, batch.classes):
                if host not in known:
                    known[host] = None if tokens is None else dict(zip(tokens.tolist(), classes.tolist()))
                texts.append(main_text(page, known[host]))
            yield batch[["page_id", "url"]].assign(text=texts)

    id_type = pages.schema["page_id"].dataType.simpleString()
    with arrow_batches(spark, PAGES_AT_ONCE):
        return write_parquet(pages.join(templates, "host", "left")
                             .mapInPandas(run, f"page_id {id_type}, url string, text string"), f"{folder}/texts")
