"""A small, forgiving HTML tree for use inside Arrow-batched Python tasks.

Captured pages are often cut off, leave tags unclosed or put ``</p>`` inside scripts.
The standard library's tokenizer reads all of that; this module turns its events into
a tree the way a browser would for these cases: void elements never open, an end tag
closes the nearest open element of its name (and is ignored when none is open), a new
``<li>`` or ``<p>`` closes an open one, and script and style text is kept out of
element text.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
AUTO_CLOSE = {"li": {"li"}, "p": {"p"}}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str):
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    @staticmethod
    def _attrs(pairs) -> dict:
        out: dict = {}
        for k, v in pairs:
            out.setdefault(k, v)
        return out

    def handle_starttag(self, tag, attrs):
        closes = AUTO_CLOSE.get(tag)
        if closes and self.cur.tag in closes:
            self.cur = self.cur.parent
        node = Node(tag, self._attrs(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, self._attrs(attrs), self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    """The document tree of ``html`` (an empty tree for NULL)."""
    b = _TreeBuilder()
    if html:
        b.feed(html)
        b.close()
    return b.root


def iter_elements(node: Node):
    """Descendant elements of ``node`` in document order."""
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def find_all(node: Node, pred) -> list[Node]:
    return [n for n in iter_elements(node) if pred(n)]


def find_first(node: Node | None, pred) -> Node | None:
    if node is None:
        return None
    for n in iter_elements(node):
        if pred(n):
            return n
    return None


def find_last(node: Node | None, pred) -> Node | None:
    if node is None:
        return None
    found = None
    for n in iter_elements(node):
        if pred(n):
            found = n
    return found


def text(node: Node | None) -> str:
    """Text nodes below ``node`` joined with nothing between; script and style left out."""
    if node is None:
        return ""
    parts: list[str] = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            parts.append(n)
        elif n.tag not in RAW_TEXT:
            stack.extend(reversed(n.children))
    return "".join(parts)


def fragment_text(html: str | None) -> str | None:
    """Plain text of an HTML fragment; NULL stays NULL."""
    if html is None:
        return None
    return text(parse(html))


def tag_is(name: str):
    return lambda n: n.tag == name


def has_class(tag: str, cls: str):
    return lambda n: n.tag == tag and cls in n.classes()


def attr_is(tag: str, name: str, value: str):
    return lambda n: n.tag == tag and n.get(name) == value
