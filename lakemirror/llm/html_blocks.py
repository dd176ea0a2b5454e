"""Parse a web page into blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label"
    " mark nobr picture q rp rt ruby s samp script small source span strike strong style sub sup"
    " time tt u var wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class names, ids and roles that indicate boilerplate, the article, or the main region.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog disclaimer discussion foot footer gdpr header legal login"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply respond search share sharing side sidebar signup social"
    " sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_REGION_WORDS = frozenset("content main".split())
# Class names that describe a state or topic rather than a role, e.g. "has-sidebar" or "tag-social".
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with role flags derived from its own tag and attributes."""

    tag: str
    parent: Element | None
    depth: int
    named_furniture: bool = False
    named_article: bool = False
    named_region: bool = False
    has_attributes: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first) and blocks in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas the stdlib parser may reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(slots=True)
class _OpenTag:
    """An open tag, its nearest block-level element, and whether its text is hidden or a link."""

    tag: str
    element: Element
    is_unseen: bool
    is_link: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", None, 0)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._end_implied_by(tag)
        elif tag == "a":
            self.handle_endtag("a")
        enclosing = self._open[-1]
        if is_block and not enclosing.is_unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            return

        attributes = dict(attrs)
        tokens = (
            _tokenize_attributes(attributes)
            if attrs and tag not in ("html", "body")
            else frozenset()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not tokens.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_hidden = (
            tag in _NON_RENDERED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        element = enclosing.element
        if is_block:
            element = Element(
                tag,
                element,
                element.depth + 1,
                named_furniture=is_boilerplate,
                named_article=tag == "article" or not tokens.isdisjoint(_ARTICLE_WORDS),
                named_region=tag == "main" or not tokens.isdisjoint(_REGION_WORDS),
                has_attributes=bool(attrs),
            )
            self.elements.append(element)
        is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenTag(tag, element, enclosing.is_unseen or is_hidden, is_link)
        )
        self._open_counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].is_unseen:
            self.end_block()
        while self._open_counts[tag]:
            if self._open[-1].tag not in _INLINE_TAGS:
                self.end_block()
            closed = self._open.pop()
            self._open_counts[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        enclosing = self._open[-1]
        if not enclosing.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if enclosing.is_link else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(Block(text, link_density, self._open[-1].element))
        self._pieces, self._link_chars = [], 0

    def _end_implied_by(self, tag: str) -> None:
        while True:
            current_tag = self._open[-1].element.tag
            closes_paragraph = current_tag == "p" and tag not in _NON_RENDERED_TAGS
            if not closes_paragraph and tag not in _IMPLICITLY_CLOSED_BY.get(
                current_tag, ()
            ):
                return
            self.handle_endtag(current_tag)


def _tokenize_attributes(attributes: dict) -> frozenset[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        map(
            str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
        )
    )


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
