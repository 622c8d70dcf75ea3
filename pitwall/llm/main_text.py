"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each node's density
is its characters per tag, discounted by its link ratio. The article is the node with the largest sum
of child densities. The minimum density on the path from the body to that node is the threshold that
other parts of the article must reach.

Labels from `page_labels` adjust the scores. Definite boilerplate counts as link text and is never
output, possible boilerplate is down-weighted, and content marked up as the article is boosted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.dom import Node, parse
from pitwall.llm.page_labels import (
    HEADING_TAGS,
    Label,
    is_article,
    is_main,
    classify_element,
)
from pitwall.llm.tasks import map_texts, encode_utf8

_PROSE_TAGS = HEADING_TAGS | {"", "p", "blockquote", "pre"}
_LIST_TAGS = frozenset(["ul", "ol", "dl"])
# Within an article, these elements and their descendants count as content regardless of link density.
_CONTENT_TAGS = _PROSE_TAGS | _LIST_TAGS | {"table", "figure"}

# Score multiplier, applied once for being in an article or main element and again for having a headline.
# An h2 counts as half a headline.
_LABEL_BONUS = 4.0
# Density multiplier for each label.
_LABEL_WEIGHTS = {
    Label.NONE: 1.0,
    Label.HINT: 0.25,
    Label.FRAME: 0.125,
    Label.FURNITURE: 0.0,
}
# Lower bound on the page's link ratio, since the density formula degenerates on pages without links.
_MIN_LINK_RATIO = 0.1
# A link block is mostly link text, with nothing longer than a caption between the links.
_LINK_BLOCK_SHARE, _CAPTION_CHARS = 0.7, 40
# A sibling included only for having the same signature must reach this fraction of the article's score.
_COMPETING_NODE_RATIO = 0.5


class Page:
    """A DOM tree with per-node `density`, the `densest` node and the density `threshold` along its path.

    Each node's counts are updated in place to the totals for its subtree.
    """

    def __init__(self, source: str):
        self.nodes = parse(source)
        self.body = self.nodes[0]
        self._read_labels()
        self._add_up()
        link_ratio = max(
            self.body.link_chars / max(self.body.chars, 1), _MIN_LINK_RATIO
        )
        self.density = {
            node: _composite_density(node, link_ratio) if self._weight[node] else 0.0
            for node in self.nodes
        }
        self.densest = max(self.nodes, key=self._score)
        self._path = dict.fromkeys(_self_and_ancestors(self.densest))
        self.threshold = min(self.density[node] for node in self._path)

    def _read_labels(self) -> None:
        """Label each node and assign it the minimum label weight among itself and its ancestors."""
        self._label, self._declared = {self.body: Label.NONE}, set()
        for node in self.nodes[1:]:
            label = self._label[node] = classify_element(
                node.tag, node.attributes, node.parent in self._declared
            )
            if self._label[node.parent] is Label.FURNITURE:
                self._label[node] = Label.FURNITURE
            elif label is not Label.FURNITURE and (
                node.parent in self._declared or _is_article_or_main(node)
            ):
                self._declared.add(node)
        self._label |= dict.fromkeys(
            [*self._empty_frames(), *self._remarks()], Label.FURNITURE
        )
        self._weight = {self.body: 1.0}
        for node in self.nodes[1:]:
            self._weight[node] = min(
                self._weight[node.parent], _LABEL_WEIGHTS[self._label[node]]
            )

    def _empty_frames(self) -> list[Node]:
        """Return `FRAME` nodes that can't contain the article: it is declared elsewhere, or they have little text."""
        frames = [node for node in self.nodes if self._label[node] is Label.FRAME]
        containers, text_counts = set(), Counter()
        for node in reversed(self.nodes[1:] if frames else []):
            if node in containers or (
                node in self._declared and _is_article_or_main(node)
            ):
                containers.update((node, node.parent))
            text_counts[node.parent] += text_counts[node] + (
                node.chars > node.link_chars
            )
        unrelated = (
            set(frames) - containers - self._declared if self._declared else set()
        )
        return [
            frame
            for frame in frames
            if frame in unrelated
            or (frame not in containers and text_counts[frame] < 2)
        ]

    def _remarks(self) -> list[Node]:
        """Return nested articles that are comments or teasers rather than the outer article's main text."""
        article_by_node = {self.body: None}
        prose_chars = Counter()
        nested = {}
        for node in self.nodes[1:]:
            article_by_node[node] = (
                node if node.tag == "article" else article_by_node[node.parent]
            )
            if node.tag == "article" and article_by_node[node.parent]:
                nested.setdefault(article_by_node[node.parent], []).append(node)
            elif (
                node.parent.tag not in HEADING_TAGS
                and self._label[node] is not Label.FURNITURE
            ):
                prose_chars[article_by_node[node]] += node.chars - node.link_chars
        return [
            node
            for outer, inner in nested.items()
            if prose_chars[outer] > _CAPTION_CHARS
            and (len(inner) > 1 or prose_chars[inner[0]] <= prose_chars[outer])
            for node in inner
        ]

    def _add_up(self) -> None:
        """Aggregate counts bottom-up, recording which nodes contain prose and each node's first text node."""
        self._prosaic: set[Node] = set()
        self._opening: dict[Node, Node] = {}
        for node in reversed(self.nodes[1:]):
            if not self._weight[node]:
                node.link_chars, node.link_tags = node.chars, node.tags
            elif node.text or node in self._opening:
                self._opening[node.parent] = self._opening.setdefault(node, node)
                if node in self._prosaic or (
                    node.text and node.chars - node.link_chars > _CAPTION_CHARS
                ):
                    self._prosaic.update((node, node.parent))
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + bool(node.tag)
            node.parent.link_tags += node.link_tags
            node.parent.outward_links += node.outward_links

    def _score(self, node: Node) -> float:
        """Return the label-weighted sum of child densities, with article and headline bonuses applied."""
        density_sum = sum(
            self.density[child] * self._weight[child] for child in node.children
        )
        has_subheading = node is not self.body and any(
            child.tag == "h2" for child in node.children[:-1]
        )
        return density_sum * _LABEL_BONUS ** (
            (node in self._declared) + (_has_headline(node) or has_subheading / 2)
        )

    def text(self) -> str:
        selected, content_nodes = self._content(), set()
        for previous, node in pairwise(self.nodes):
            if node.parent in selected and self._stays(
                node, previous, node.parent in content_nodes
            ):
                selected.add(node)
            if node.parent in content_nodes or (
                node.tag in _CONTENT_TAGS and node not in self._path
            ):
                content_nodes.add(node)
        return " ".join(
            node.text for node in self.nodes if node.text and node in selected
        )

    def _content(self) -> set[Node]:
        """Return the roots of the subtrees that make up the article."""
        if self.densest is self.body:
            # The article has no container element, so evaluate each child of the body separately.
            candidates = (node for node in self.body.children if self._may_join(node))
            return {
                node for node in candidates if node.tag != "div" or self._is_dense(node)
            }
        articles = [
            node for node in self._path if is_article(node.tag, node.attributes)
        ]
        root = articles[-1] if articles else self.densest
        headline = self._headline_before(root)
        headline_path = set(_self_and_ancestors(headline))
        selected = {root}
        if articles and headline and root.parent is not self.body:
            # An explicit article element can only be missing a standalone headline directly before it.
            previous = root.parent.children[: root.parent.children.index(root)][-1:]
            selected.update(
                node
                for node in previous
                if node in headline_path and node.chars == headline.chars
            )
        # Search the content root's siblings for more content, moving up the tree until the headline is covered.
        is_complete = bool(articles)
        for current, parent in pairwise(_self_and_ancestors(root)):
            if is_main(current.tag, current.attributes):
                break
            if not is_complete:
                selected.update(self._other_parts(current, parent, headline_path))
                is_complete = (
                    parent in headline_path if headline else len(parent.children) > 1
                )
            min_score = _COMPETING_NODE_RATIO * self._score(current)
            matches = (
                node
                for node in parent.children
                if node is not current
                and _node_signature(node) == _node_signature(current)
            )
            dense_matches = (
                node
                for node in matches
                if self._is_dense(node) and self._score(node) >= min_score
            )
            selected.update(filter(self._may_join, dense_matches))
        return selected

    def _headline_before(self, root: Node) -> Node | None:
        """Return the last top-ranked heading before `root`, if it outranks any heading that `root` starts with."""
        own_heading = self._opening_heading(root)
        best = None
        for node in self.nodes:
            if node is root:
                break
            if (
                node.tag in ("h1", "h2")
                and self._weight[node] >= self._weight[root]
                and not node.link_chars
            ):
                best = best if best and best.tag < node.tag else node
        if own_heading is None or best is None:
            return best
        # If the content has its own heading, a nested h1 whose only common ancestor is the body is the site title.
        ancestor = next(
            node for node in _self_and_ancestors(best) if node in self._path
        )
        return (
            best
            if best.tag < own_heading.tag
            and (ancestor is not self.body or best.parent is ancestor)
            else None
        )

    def _other_parts(
        self, current: Node, parent: Node, headline_path: set[Node]
    ) -> Iterator[Node]:
        """Yield content siblings from the headline onward. Prose in the same container skips the threshold."""
        siblings = [
            node
            for node in parent.children
            if node is not current and self._may_join(node)
        ]
        has_container = parent is not self.body
        if headline_path:
            siblings = self._from_first(siblings, parent, headline_path)
        elif self._opening_heading(current) and current.tag != "section":
            siblings = self._from_first(siblings, parent, {current})
            # Directly under the body, a block with a heading is only extended if a longer sibling follows it.
            if not has_container and all(
                node.chars <= current.chars for node in siblings
            ):
                return
        for node in siblings:
            is_related = (
                has_container + bool(headline_path) + (node in self._prosaic) >= 2
            )
            is_matching_section = node.tag == "section" and _node_signature(
                node
            ) == _node_signature(current)
            if (
                is_related
                or is_matching_section
                or node in headline_path
                or self._is_dense(node)
            ):
                yield node

    @staticmethod
    def _from_first(
        siblings: list[Node], parent: Node, start_nodes: set[Node]
    ) -> list[Node]:
        """Drop the siblings that precede the first child in `start_nodes`, if there is one."""
        start_index = next(
            (
                index
                for index, node in enumerate(parent.children)
                if node in start_nodes
            ),
            0,
        )
        preceding = set(parent.children[:start_index])
        return [node for node in siblings if node not in preceding]

    def _may_join(self, node: Node) -> bool:
        """Return whether a node outside the article's element is eligible for inclusion."""
        if (
            self._label[node] >= Label.FRAME
            or self._is_link_block(node)
            or self._is_thread(node)
        ):
            return False
        return (
            self._label[node] is Label.NONE
            or self._is_chapter(node)
            or self._is_dense(node)
        )

    def _stays(self, node: Node, previous: Node, in_content: bool) -> bool:
        """Return whether to keep an article node. The threshold only applies to labelled or link-heavy nodes."""
        if node in self._path:
            return True
        if self._label[node] >= Label.FRAME:
            return False
        if in_content:
            return True
        if node.tag in _LIST_TAGS and self._is_menu(node, previous):
            return False
        check_density = self._label[node] is Label.HINT and not (
            self._has_prose(node) or self._is_chapter(node)
        )
        if not check_density and node.tag not in _CONTENT_TAGS:
            check_density = self._is_link_block(node) and not any(
                child.tag for child in node.children
            )
        return not check_density or self._is_dense(node)

    def _is_dense(self, node: Node) -> bool:
        return self.density[node] * _LABEL_WEIGHTS[self._label[node]] >= self.threshold

    def _is_link_block(self, node: Node) -> bool:
        if node in self._prosaic or (node.tag or node.parent.tag) in _PROSE_TAGS:
            return False
        return node.link_tags > 1 and node.link_chars >= _LINK_BLOCK_SHARE * node.chars

    def _is_menu(self, node: Node, previous: Node) -> bool:
        """Return whether a node contains only internal links and is not preceded by a heading or colon."""
        has_intro = previous.text and (
            previous.parent.tag in HEADING_TAGS or previous.text.endswith(":")
        )
        return (
            node.link_tags > 1
            and node.link_chars == node.chars
            and not (node.outward_links or has_intro)
        )

    def _has_prose(self, node: Node) -> bool:
        has_paragraph = any(child.tag == "p" for child in node.children)
        return node in self._prosaic or (
            has_paragraph and not self._is_link_block(node)
        )

    def _is_chapter(self, node: Node) -> bool:
        return (
            node.tag == "section" or bool(self._opening_heading(node))
        ) and not self._is_link_block(node)

    def _is_thread(self, node: Node) -> bool:
        """Return whether a node resembles a comment thread: mostly entries that start with a link (the author)."""
        entries = [
            child
            for child in node.children
            if len(child.children) > 1 and child in self._opening
        ]
        comments = [
            entry
            for entry in entries
            if self._opening[entry].link_chars * 2 > self._opening[entry].chars
        ]
        return (
            node.tag != "table"
            and len(comments) > 1
            and 2 * sum(entry.chars for entry in comments) > node.chars
        )

    def _opening_heading(self, node: Node) -> Node | None:
        first_text = self._opening.get(node)
        return (
            first_text.parent
            if first_text and first_text.parent.tag in HEADING_TAGS
            else None
        )


def _composite_density(node: Node, page_link_ratio: float) -> float:
    if not node.chars:
        return 0.0
    chars = node.chars
    link_chars = node.link_chars
    tags = max(node.tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(
            (chars + 1) / max(link_chars, 1) * tags / max(node.link_tags, 1), base
        )
    )


def _self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _node_signature(node: Node) -> tuple[str, str | None]:
    return (
        node.tag,
        node.attributes.get("class")
        or (node.tag != "section" and node.attributes.get("id"))
        or None,
    )


def _is_headline(node: Node) -> bool:
    return node.tag == "h1" and not node.link_chars


def _has_headline(node: Node) -> bool:
    return (
        node.parent is not None
        and len(node.children) > 1
        and any(map(_is_headline, node.children))
    )


def _is_article_or_main(node: Node) -> bool:
    return is_article(node.tag, node.attributes) or is_main(node.tag, node.attributes)


def main_text(html: str) -> str:
    """Return a page's article text in document order, with whitespace collapsed to single spaces."""
    return Page(html).text()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, the main `text` extracted from `html`, and `n_chars` for each row of `pages`.

    Null, empty or boilerplate-only HTML produces an empty string. Density ties go to the earlier node.
    Null ids, null urls and duplicate rows are preserved, and other columns are ignored. There is no limit
    on page length or nesting depth. Empty input produces empty output. Requires no shuffle.
    """

    def extract_batch(batch: pa.RecordBatch) -> list[Sequence]:
        texts = [
            main_text(html.decode("utf-8-sig", errors="replace"))
            for html in encode_utf8(batch["html"])
        ]
        return [batch["page_id"], batch["url"], texts, [len(text) for text in texts]]

    sources = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html"
    )
    return map_texts(
        sources,
        "html",
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint",
    )
