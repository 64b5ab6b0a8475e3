"""A small, tolerant HTML tree for the page extraction jobs.

Built on the standard library's ``html.parser`` so it runs on any executor.
It supports only what the extraction jobs need: elements with attributes,
text with entities decoded, document order and a few lookups.  Malformed or
cut-off markup never raises; unclosed elements are closed at the end.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Elements that close an open element of the same kind (or listed kinds) when they start.
AUTO_CLOSE = {
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "li": {"li"},
    "thead": {"tbody", "thead", "tr", "td", "th"},
    "tbody": {"tbody", "thead", "tr", "td", "th"},
}
PLAYER_ID = re.compile(r"playerId=(\d+)")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "text")

    def __init__(self, tag: str | None, attrs: dict | None = None, parent: "Node | None" = None,
                 text: str | None = None):
        self.tag = tag
        self.attrs = attrs or {}
        self.children: list[Node] = []
        self.parent = parent
        self.text = text

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendants (elements and text) in document order, self first."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def find_all(self, tag: str | tuple[str, ...], cls: str | None = None, stop_at: str | None = None):
        """Descendant elements with ``tag`` (and class ``cls``), in document order.

        With ``stop_at``, descendants inside a nested ``stop_at`` element are skipped.
        """
        tags = (tag,) if isinstance(tag, str) else tag
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if node.tag is None:
                continue
            if node.tag in tags and (cls is None or cls in node.classes):
                out.append(node)
            if stop_at and node.tag == stop_at:
                continue
            stack.extend(reversed(node.children))
        return out

    def find(self, tag, cls: str | None = None):
        found = self.find_all(tag, cls)
        return found[0] if found else None

    def get_text(self) -> str:
        return "".join(n.text for n in self.iter() if n.tag is None and n.text)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.cur = self.root

    def _close(self, tags: set[str]) -> None:
        # Close the innermost open element among ``tags`` if it is within the current table scope.
        node = self.cur
        while node is not None and node.tag not in ("#document",):
            if node.tag in tags:
                self.cur = node.parent
                return
            if node.tag in ("table",):
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in AUTO_CLOSE:
            self._close(AUTO_CLOSE[tag])
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != "#document":
            if node.tag == tag:
                self.cur = node.parent
                return
            node = node.parent

    def handle_data(self, data):
        self.cur.children.append(Node(None, parent=self.cur, text=data))


def parse(html: str | None) -> Node:
    """Parse markup into a tree; never raises."""
    b = _Builder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:
        pass
    return b.root


def text(node: Node | None) -> str:
    """Text of an element with tags removed and outer white space trimmed."""
    return node.get_text().strip() if node is not None else ""


def player_id_from(value: str | None) -> str | None:
    """Digits after ``playerId=`` in a link or URL, else None."""
    m = PLAYER_ID.search(value or "")
    return m.group(1) if m else None
