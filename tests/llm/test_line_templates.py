"""Tests for line template mining on synthetic logs and notices, and against a pure-Python reference."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from lakemirror.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm.support import collect_sorted_by_id, documents, prose, words
from tests.support.compare import get_physical_plan, collect_sorted_rows


def reference_clean_texts(texts, tree):
    def mask_numbers(line):
        tokens = tuple(
            "<*>" if re.search("[0-9]", token) else token for token in line.split()
        )
        return tokens if set(tokens) != {"<*>"} else tuple(line.split())

    def get_token_keys(pattern):
        leaf = len(pattern), *(
            re.sub(".*[0-9].*", "<*>", t) for t in pattern[: tree.leading_tokens]
        )
        return [(leaf, *indexed_token) for indexed_token in enumerate(pattern)]

    def infer_template(pattern):
        supports = [support_by_key[key] for key in get_token_keys(pattern)]
        num_fixed = max(
            math.ceil(len(pattern) * Fraction(str(tree.similarity))),
            tree.leading_tokens + 1,
        )
        core_support = sorted(supports, reverse=True)[:num_fixed][-1]
        min_support = max(core_support // 2 + 1, tree.min_documents)
        fields = tuple(
            token if n >= min_support else "<*>" for token, n in zip(pattern, supports)
        )
        return fields if core_support >= tree.min_documents else None

    text_patterns = {
        (text, mask_numbers(line))
        for text in texts
        for line in text.split("\n")
        if line.split()
    }
    support_by_key = Counter(
        key for _, pattern in text_patterns for key in get_token_keys(pattern)
    )
    texts_by_template = defaultdict(set)
    for text, pattern in text_patterns:
        texts_by_template[infer_template(pattern)].add(text)
    recurring = {
        key
        for key, matches in texts_by_template.items()
        if key and len(matches) >= tree.min_documents
    }

    def should_keep(line):
        return not line.split() or infer_template(mask_numbers(line)) not in recurring

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_varying_words_and_numbers_become_wildcards(spark):
    notice = "Posted by the editors of this site every week"
    texts = [
        f"Posted by {name} on {i} May in the forum\n{prose(i)}\n\n{notice}"
        for i, name in enumerate(words(0, 6))
    ]
    docs_df = documents(spark, texts)
    assert set(
        collect_sorted_rows(find_recurring_lines(docs_df), "template", "n_texts")
    ) == {
        ("Posted by <*> on <*> May in the forum", 6),
        (notice, 6),
    }
    cleaned_df = drop_template_lines(docs_df)
    assert collect_sorted_by_id(cleaned_df, "text") == [
        prose(i) + "\n" for i in range(6)
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(cleaned_df))


def test_preserves_duplicate_texts_repeats_within_a_text_and_numeric_lines(spark):
    texts = (
        [prose(0)] * 9
        + ["Again and again\n" * 9]
        + [f"{i} 1{i} 2{i}" for i in range(9)]
    )
    assert collect_sorted_by_id(
        drop_template_lines(documents(spark, [*texts, None])), "text"
    ) == [*texts, None]


def test_keep_first_preserves_template_in_first_text_and_its_duplicates(spark):
    texts = [f"Page {page} of the archive" for page in (0, 1, 2, 3, 4, 0)]
    cleaned_df = drop_template_lines(documents(spark, texts), keep_first=True)
    assert collect_sorted_by_id(cleaned_df, "text") == [
        texts[0],
        "",
        "",
        "",
        "",
        texts[0],
    ]


@pytest.mark.parametrize("tree", [TemplateTree(), TemplateTree(1, 0.5, 3)])
def test_matches_reference_implementation_on_random_lines(spark, tree):
    rng = random.Random(1)

    def generate_line():
        tokens = rng.choices(
            ["a", "b", "7", "x9", *"cdefgh"],
            [12, 3, 1, 1, *[1] * 6],
            k=rng.randint(0, 7),
        )
        return rng.choice([" ", "\t", "  "]).join(tokens) + rng.choice(["", "\r"])

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(150)]
    expected = reference_clean_texts(texts, tree)
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.95
    assert (
        collect_sorted_by_id(drop_template_lines(documents(spark, texts), tree), "text")
        == expected
    )
