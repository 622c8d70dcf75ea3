"""A lenient, linear-time HTML parser that builds a tree of block elements.

Block elements become nodes. The text between them, including inline markup, becomes a leaf, like
an anonymous box in a browser. Missing and unmatched end tags are handled with the usual error recovery.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pitwall.llm.page_labels import Label, classify_element

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
# These carry no information about page structure, so they are excluded from tag counts.
_EMPHASIS_TAGS = frozenset("b code em i mark strong sub sup u".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _UNRENDERED_TAGS
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_EXTERNAL_URL = re.compile(r"(?:https?:)?//", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node if `tag` is empty. Text nodes track their own character and inline tag counts."""

    tag: str
    parent: Node | None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    outward_links: int = 0


def parse(page: str) -> list[Node]:
    """Return the visible nodes of a page in document order, starting with the body."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing, name, attributes = markup.groups()
        if name is None or (tag := name.lower()) in _IMPLIED_TAGS:
            continue
        if closing:
            builder.end(tag)
        elif tag not in _UNRENDERED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = _END_TAG_PATTERNS[tag].search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
    builder.add_text(page[pos:])
    return builder.finish()


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated first because `int` rejects them."""
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _INVISIBLE_STYLE.search(attributes["style"]) is not None
        )
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._nodes = [Node("body", None)]
        self._open = self._nodes[:]
        self._open_tags: Counter[str] = Counter()
        self._hidden: Node | None = None
        # The block where the current link was opened. An unclosed link ends when this block closes.
        self._link_in: Node | None = None
        self._run: list[str] = []
        self._link_chars = self._tags = self._link_tags = self._outward_links = 0

    def add_text(self, raw_text: str) -> None:
        if self._hidden is None:
            self._run.append(text := _decode_entities(raw_text))
            if self._link_in:
                self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        if tag not in _INLINE_TAGS and tag not in _WIDGET_TAGS:
            while (
                open_tag := self._open[-1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._pop()
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_boilerplate = (
            tag in _INLINE_TAGS
            and classify_element(tag, attributes, in_article=True) is Label.FURNITURE
        )
        if (
            tag in _WIDGET_TAGS
            or self._hidden
            or is_boilerplate
            or _is_hidden(attributes)
        ):
            if not raw_attributes.endswith("/"):
                self._push(Node(tag, None))
                self._hidden = self._hidden or self._open[-1]
        elif tag in _INLINE_TAGS:
            self._tags += tag not in _EMPHASIS_TAGS
            if tag == "a" and (
                "href" in attributes or not attributes.keys() & {"name", "id"}
            ):
                self._link_in = self._open[-1]
                self._link_tags += 1
                self._outward_links += (
                    _EXTERNAL_URL.match(attributes.get("href", "")) is not None
                )
        else:
            self._end_run()
            self._push(self._attach(Node(tag, self._open[-1], attributes)))

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "a":
            self._link_in = None
        elif tag in ("p", "br"):
            self.add_text(" ")

    def finish(self) -> list[Node]:
        self._end_run()
        return self._nodes

    def _attach(self, node: Node) -> Node:
        node.parent.children.append(node)
        self._nodes.append(node)
        return node

    def _push(self, node: Node) -> None:
        self._open.append(node)
        self._open_tags[node.tag] += 1

    def _pop(self) -> Node:
        if self._hidden is None:
            self._end_run()
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if node is self._hidden:
            self._hidden = None
        if node is self._link_in:
            self._link_in = None
        return node

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            block = next(
                (node for node in reversed(self._open) if node.parent), self._nodes[0]
            )
            text_node = self._attach(
                Node("", block, text=text, chars=len(text), tags=self._tags)
            )
            text_node.link_chars, text_node.link_tags = (
                min(self._link_chars, text_node.chars),
                self._link_tags,
            )
            text_node.outward_links = self._outward_links
        self._run.clear()
        self._link_chars = self._tags = self._link_tags = self._outward_links = 0
