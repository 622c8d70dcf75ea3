"""Detect boilerplate HTML elements from their tags, ARIA roles, class names and ids.

Text density cannot distinguish a long comment or cookie notice from prose, so markup is also used, graded by
reliability: `ad-slot` is always boilerplate, while `market-share` could just as well be an article section.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import IntEnum
from functools import lru_cache

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and ARIA roles that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in class names and ids: boilerplate, page layout, ambiguous words (either of those, or an
# article's topic), and neutral words for structure or position, which carry no signal on their own.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts comment commentlist comments consent
    cookie disqus gdpr newsletter popup promo replies sponsor sponsored""".split()
)
_LAYOUT_WORDS = frozenset(
    """aside breadcrumb breadcrumbs footer masthead modal nav navbar navigation pager pagination sidebar
    signup subscribe toolbar topbar widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "banner cookies copyright foot menu notice recommended related reply share sharing side social".split()
)
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons col column container content global
    icons inline inner item items left link links list main media mobile outer page panel post posts primary
    right row secondary section site slot stories text this thread tools top unit user wrap wrapper""".split()
)
# Names such as `has-sidebar`, `tag-cookies` or `comments-open` describe an element's properties, not its role.
_QUALIFIERS = frozenset(
    "allowed category closed enabled free has no open tag with without".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Label(IntEnum):
    NONE = 0
    # Possible boilerplate. Lowers the element's density score.
    HINT = 1
    # Boilerplate unless it contains the article, e.g. a form that wraps the whole page.
    FRAME = 2
    FURNITURE = 3


def is_article(tag: str, attributes: Mapping[str, str]) -> bool:
    return tag == "article" or attributes.get("itemprop") == "articleBody"


def is_main(tag: str, attributes: Mapping[str, str]) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def classify_element(
    tag: str, attributes: Mapping[str, str], in_article: bool
) -> Label:
    """Label an element. Page headers are boilerplate; article headers are not, as they hold the headline."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return Label.FURNITURE
    if tag == "form":
        return Label.FRAME
    if not attributes or is_main(tag, attributes):
        return Label.NONE
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return Label.FURNITURE
    class_labels = [
        _classify_name(name, in_article) for name in attributes.get("class", "").split()
    ]
    # Heading and section ids are often link anchors derived from the title, so they are less reliable.
    id_label = (
        Label.NONE
        if tag in HEADING_TAGS
        else _classify_name(attributes.get("id", ""), in_article)
    )
    is_article_section = id_label is Label.FRAME and tag == "section" and in_article
    return max([*class_labels, Label.HINT if is_article_section else id_label])


@lru_cache(maxsize=4096)
def _classify_name(name: str, in_article: bool) -> Label:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if words & _QUALIFIERS:
        return Label.NONE
    strong_matches = words & (
        _BOILERPLATE_WORDS | _LAYOUT_WORDS | (set() if in_article else {"header"})
    )
    if not strong_matches and not words & _AMBIGUOUS_WORDS:
        return Label.NONE
    if words <= strong_matches | _AMBIGUOUS_WORDS | _NEUTRAL_WORDS:
        return Label.FURNITURE if words & _BOILERPLATE_WORDS else Label.FRAME
    return Label.FRAME if strong_matches else Label.HINT
