"""Extract the main text of web pages using a minimum cut over their text blocks.

Each text block is a graph node. A logistic classifier and the page's markup determine the cost of
dropping it (its capacity from the source) and of keeping it (its capacity to the sink). Edges
connect blocks that are consecutive or close in the DOM tree. Solving for maximum flow gives the
minimum-cost labelling of the whole page, in which ambiguous blocks take their neighbours' label.
Extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.arrays import from_list_array
from lakemirror.llm.html_layout import FURNITURE, IN_ARTICLE, PRIOR_WEIGHTS, PageLayout
from lakemirror.llm.min_cut import find_min_cut_source_side
from lakemirror.llm.optimize import logistic, minimize
from lakemirror.llm.tasks import per_text

# Content log-odds added by each markup evidence level, ordered from boilerplate to article.
_EVIDENCE_LOG_ODDS = np.array([-30.0, -4.0, 0.0, 3.0, 6.0])
# Log-odds are multiplied by this factor and rounded to get integer capacities.
_CAPACITY_SCALE = 32


@dataclass(frozen=True)
class ContentExtractor:
    """Classifier weights and the penalty for labelling two blocks of one element differently."""

    weights: np.ndarray = field(
        default_factory=lambda: np.array(list(PRIOR_WEIGHTS.values()))
    )
    smoothness: float = 2.0

    def main_text(self, html: str) -> str:
        layout = PageLayout(html)
        # Only the difference between a block's drop and keep costs (its log-odds) affects the cut.
        log_odds = (
            layout.features() @ self.weights + _EVIDENCE_LOG_ODDS[layout.evidence()]
        )
        net_capacities = np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist()
        edges = (
            (u, v, round(edge_weight * self.smoothness * _CAPACITY_SCALE))
            for u, v, edge_weight in layout.neighbours()
        )
        is_content = find_min_cut_source_side(net_capacities, edges)
        return " ".join(
            block.text for block, keep in zip(layout.blocks, is_content) if keep
        )


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 1_000,
    max_blocks: int = 20_000,
    l2_penalty: float = 0.2,
) -> ContentExtractor:
    """Train the classifier on blocks with unambiguous markup, for use on pages that lack it.

    Uses a hash-based sample of at most ``max_pages`` distinct pages and ``max_blocks`` blocks.
    ``l2_penalty`` regularizes the weights toward the prior, which is returned unchanged if there
    are no training examples.
    """
    hashed_pages = pages.select("html", F.xxhash64("html").alias("draw"))
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    sample = hashed_pages.join(F.broadcast(sampled_hashes), "draw").dropDuplicates(
        ["draw"]
    )
    schema = "blocks array<struct<is_content: boolean, features: array<double>>>"
    blocks = per_text(sample, _extract_training_blocks, schema, "html")["blocks"]
    examples = sample.select("draw", F.posexplode(blocks).alias("no", "block"))
    examples = examples.orderBy(F.xxhash64("draw", "no")).limit(max_blocks)
    examples = examples.select("block.*").toArrow()
    prior = ContentExtractor()
    if not examples.num_rows:
        return prior
    features = from_list_array(examples["features"])[0].reshape(examples.num_rows, -1)
    is_content = examples["is_content"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        l2_gradient = l2_penalty * (weights - prior.weights)
        loss = np.mean(np.logaddexp(0, log_odds) - log_odds * is_content)
        gradient = (logistic(log_odds) - is_content) @ features / len(features)
        return (
            loss + l2_gradient @ (weights - prior.weights) / 2,
            gradient + l2_gradient,
        )

    return replace(prior, weights=minimize(objective, prior.weights))


def extract_main_text(pages: DataFrame, extractor: ContentExtractor) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page, parsed from its full HTML.

    Character references are decoded, whitespace is collapsed, and content blocks are joined with a
    space in document order. Null, empty and boilerplate-only pages yield an empty string. Blocks
    with equal keep and drop costs are dropped. Duplicate rows and null ids each get an output row.
    """
    extracted = per_text(
        pages,
        lambda htmls: {
            "text": [extractor.main_text(html) for html in htmls.to_pylist()]
        },
        "text string",
        "html",
    )
    return pages.select("page_id", "url", extracted["text"].alias("text"))


def _extract_training_blocks(htmls: pa.Array) -> dict:
    def build_examples(layout: PageLayout) -> list[tuple[bool, list[float]]]:
        blocks = zip(layout.evidence().tolist(), layout.features().tolist())
        confident_levels = FURNITURE, IN_ARTICLE
        return [
            (evidence == IN_ARTICLE, row)
            for evidence, row in blocks
            if evidence in confident_levels
        ]

    return {"blocks": [build_examples(PageLayout(html)) for html in htmls.to_pylist()]}
