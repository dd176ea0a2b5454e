"""Derive markup evidence, features and adjacency for a page's text blocks from its DOM tree."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np

from lakemirror.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# Block features and their weights before training. Positive weights indicate content.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "length": 2.0,
    "link_share": -10.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.3,
    "is_heading": 0.5,
    "is_title": 4.0,
    "nearness_to_densest_element": 4.0,
    "before_title": -1.5,
    "has_footer_marks": -2.0,
}

# Markup evidence levels, ordered from definite boilerplate to definite article content.
FURNITURE, BESIDE_ARTICLE, UNKNOWN, IN_NAMED_ARTICLE, IN_ARTICLE = range(5)

# Elements that only format text. Their text is attributed to the enclosing container.
_TEXT_LEVEL_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_ROOT_TAGS = ("", "html", "body")
_SENTENCE_TERMINATORS = tuple('.?!"”»。')


class PageLayout:
    def __init__(self, html: str):
        self._elements, self.blocks = parse_blocks(html)
        self._holder = self._find_holders()
        self._titled = self._above(
            b.element for b in self.blocks if b.element.tag == "h1"
        )
        self._furniture = self._find_furniture()
        self._prose = self._prose_within(
            b for b in self.blocks if b.element not in self._furniture
        )
        self._article = self._find_article()
        self._in_article = self._below([self._article])
        self._divs_deep = self._divs_below(self._find_densest())
        self._title = self._find_title()

    def evidence(self) -> np.ndarray:
        return np.array(
            [self._evidence(idx) for idx in range(len(self.blocks))], np.int64
        )

    def features(self) -> np.ndarray:
        rows = [self._features(idx, block) for idx, block in enumerate(self.blocks)]
        return np.array(rows, float).reshape(len(rows), len(PRIOR_WEIGHTS))

    def neighbours(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges between blocks that should share a label, with weights of at most 1.

        Each block is linked to the previous block, with a weight that decays with tree distance.
        Text-level blocks are also linked to the previous sibling with the same tag when other
        blocks lie between them.
        """
        last_idx_by_key = {}
        for idx, block in enumerate(self.blocks):
            if idx:
                containers = (
                    self._holder[self.blocks[idx - 1].element],
                    self._holder[block.element],
                )
                yield idx - 1, idx, 1 / (1 + _tree_distance(*containers)) ** 2
            sibling_key = block.element.parent, block.element.tag
            if (
                block.element.tag in _TEXT_LEVEL_TAGS
                and last_idx_by_key.get(sibling_key, idx) < idx - 1
            ):
                yield last_idx_by_key[sibling_key], idx, 0.5
            last_idx_by_key[sibling_key] = idx

    def _evidence(self, idx: int) -> int:
        element = self.blocks[idx].element
        if element in self._furniture and idx != self._title:
            return FURNITURE
        if element not in self._in_article:
            return BESIDE_ARTICLE if self._article and idx != self._title else UNKNOWN
        if self._article.tag == "article":
            return IN_ARTICLE
        return IN_NAMED_ARTICLE if self._article.named_article else UNKNOWN

    def _features(self, idx: int, block: Block) -> tuple[float, ...]:
        """Return the block's feature values in ``PRIOR_WEIGHTS`` order."""
        text = block.text
        tag = block.element.tag
        is_title = idx == self._title
        return (
            1,
            min(math.log(len(text)) / math.log(400), 1),
            0 if is_title else block.link_share**3,
            text.endswith(_SENTENCE_TERMINATORS),
            tag == "p",
            tag in HEADING_TAGS,
            is_title,
            (1 + self._divs_deep.get(self._holder[block.element], math.inf)) ** -2,
            idx < self._title,
            len(text) < 300 and ("©" in text or "·" in text),
        )

    def _find_holders(self) -> dict[Element, Element]:
        """Map each element to its text container. Leaf divs without attributes act as paragraphs."""
        parents = {element.parent for element in self._elements}
        containers = {}
        for element in self._elements:
            is_plain_div = element.tag == "div" and not element.has_attributes
            is_paragraph = (
                is_plain_div
                and element not in parents
                and element.parent.tag not in _ROOT_TAGS
            )
            is_text_level = is_paragraph or element.tag in _TEXT_LEVEL_TAGS
            containers[element] = (
                containers[element.parent] if is_text_level else element
            )
        return containers

    def _find_furniture(self) -> set[Element]:
        """Return elements marked as boilerplate and their descendants, ignoring page wrappers."""
        text_lengths = self._prose_within(self.blocks)
        content_ancestors = self._titled | self._above(
            e for e in self._elements if e.tag == "main"
        )
        in_article = self._below(e for e in self._elements if e.tag == "article")

        def is_boilerplate(element: Element) -> bool:
            # A nested article is treated as a comment on the outer one.
            is_comment = element.tag == "article" and element.parent in in_article
            has_most_text = 2 * text_lengths[element] > text_lengths[self._elements[0]]
            is_wrapper = (
                element in content_ancestors
                and has_most_text
                and element.tag != "header"
            )
            return (element.named_furniture or is_comment) and not is_wrapper

        return self._below(filter(is_boilerplate, self._elements))

    def _find_article(self) -> Element | None:
        """Return the element most clearly marked up as the article or the main content region."""
        total_length = self._prose[self._elements[0]]
        articles = [e for e in self._elements if e.tag == "article" and self._prose[e]]
        large_elements = [
            e for e in self._elements if 2 * self._prose[e] >= total_length > 0
        ]
        candidates = (
            [e for e in articles if e in self._titled or len(articles) == 1]
            or [e for e in large_elements if e.tag == "article"]
            or [e for e in large_elements if e.named_article]
            or [e for e in large_elements if e.named_region]
        )
        return max(candidates, key=lambda e: (self._prose[e], e.depth), default=None)

    def _find_densest(self) -> list[Element]:
        """Return the container with the most direct text, plus siblings with a comparable score."""
        direct_text_lengths = Counter()
        for block in self.blocks:
            is_in_scope = not self._article or block.element in self._in_article
            if is_in_scope and block.element not in self._furniture:
                direct_text_lengths[
                    self._holder[block.element]
                ] += _non_link_text_length(block)

        def score(element: Element) -> float:
            title_proximity = 2 * (element in self._titled) + (
                element.parent in self._titled
            )
            return direct_text_lengths[element] * (1 + title_proximity)

        best = max(direct_text_lengths, key=score, default=None)
        siblings = (
            e
            for e in direct_text_lengths
            if e.parent is best.parent and e.tag == best.tag
        )
        return [element for element in siblings if 2 * score(element) >= score(best)]

    def _find_title(self) -> int:
        """Return the index of the article's title block, or -1 if there is none."""
        content_start = next(
            (idx for idx, b in enumerate(self.blocks) if b.element in self._divs_deep),
            0,
        )
        heading_indices = [
            idx
            for idx, block in enumerate(self.blocks)
            if block.element.tag == "h1"
            if block.element not in self._furniture or block.element in self._in_article
        ]
        return min(
            heading_indices, key=lambda idx: abs(idx - content_start), default=-1
        )

    def _divs_below(self, roots: Iterable[Element]) -> dict[Element, int]:
        """Map the roots and their descendants to their div nesting depth below the root."""
        depths = dict.fromkeys(roots, 0)
        for element in self._elements:
            if element.parent in depths:
                depths[element] = depths[element.parent] + (element.tag == "div")
        return depths

    def _prose_within(self, blocks: Iterable[Block]) -> Counter:
        text_lengths = Counter()
        for block in blocks:
            text_lengths[block.element] += _non_link_text_length(block)
        for element in reversed(self._elements):
            text_lengths[element.parent] += text_lengths[element]
        return text_lengths

    def _above(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        ancestors = set()
        for element in elements:
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        return ancestors

    def _below(self, elements: Iterable[Element | None]) -> set[Element]:
        """Return the given elements and all their descendants."""
        descendants = set(elements) - {None}
        for element in self._elements:
            if element.parent in descendants:
                descendants.add(element)
        return descendants


def _non_link_text_length(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_share))


def _tree_distance(first: Element, second: Element, max_distance: int = 8) -> int:
    """Return the path length between two elements in the tree, capped at ``max_distance``."""
    distance = 0
    while first is not second and distance < max_distance:
        if first.depth < second.depth:
            first, second = second, first
        first = first.parent
        distance += 1
    return distance
