"""Remove templated boilerplate lines shared by many documents, using a log-template parse tree.

The tree has a fixed depth: lines are grouped by token count and then by their leading tokens, and
tokens containing a digit are masked up front. Within a leaf, a token's support is the number of
documents that have it at the same position. Tokens with the highest support are kept, and the rest
become wildcards. For example, ``Posted by Ann on 3 May`` and ``Posted by Bob on 9 May`` both map to
the template ``Posted by <*> on <*> May``, regardless of input order.

Only built-in DataFrame functions are used, and no leaf or template is collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.joins import keyed, row_key, bloom_prefilter, with_group_aggregates
from lakemirror.salting import join_salted, salt_bitmask_agg
from lakemirror.scratch import materialize

WILDCARD_TOKEN = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    ``leading_tokens`` is the tree depth below the token-count level. A template keeps at least the
    fraction ``similarity`` of a line's tokens, and at least one token beyond the leading ones. It is
    recurring if it appears in at least ``min_documents`` distinct texts; exact duplicates count once.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return one row for each line that matches a recurring template.

    The columns are the document's ``row`` key, the zero-based ``line_no``, the ``template``, the
    number of distinct texts containing it (``n_texts``) and their minimum row key (``first_row``).
    """
    lines = materialize(_select_candidate_lines(documents, tree))
    masked_lines = lines.groupBy("shape", "leaf", "masked").agg(
        F.count_distinct("row.text_hash").alias("n_texts"), salt_bitmask_agg("row")
    )
    masked_lines = materialize(
        masked_lines.withColumn("size", F.size(F.split("masked", " ")))
    )
    templates = _extract_templates(masked_lines, tree).join(
        masked_lines.select("shape", "salts"), "shape"
    )
    parsed = join_salted(
        lines.select("row", "line_no", "shape"), templates, ["shape"], "row"
    )
    return with_group_aggregates(
        materialize(
            parsed.withColumn("template_id", _digest("template")).drop("shape")
        ),
        ["template_id"],
        "row",
        F.count_distinct("row.text_hash").alias("n_texts"),
        F.min("row").alias("first_row"),
        having=f"n_texts >= {tree.min_documents}",
    ).drop("template_id")


def drop_template_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove the lines that match a recurring template from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped``, the line numbers in
    ``dropped_lines`` and the input row as the struct ``document``. With ``keep_first``, matching lines
    are kept in the text with the smallest id, so a group of near-duplicates retains one copy.

    Texts are split on line feeds, and retained lines are unchanged. Blank lines are always kept, as
    are lines that only repeat within one text or its exact duplicates. A null text stays null and has
    no lines; a text with all lines removed becomes empty. Duplicate rows and rows with null ids each
    produce an output row.
    """
    recurring = find_recurring_lines(documents, tree)
    if keep_first:
        recurring = recurring.filter("row.text_hash != first_row.text_hash")
    dropped = recurring.groupBy("row").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped")
    )
    joined = keyed(documents).join(dropped, "row", "left")
    with_lines = joined.select(
        "document",
        F.split("document.text", "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines"),
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped_lines"
    )
    return with_lines.select(
        "document.doc_id",
        F.array_join(
            F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
        "document",
    )


def _tokens(line_col: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_replace(line_col, r"[\x09-\x0D]", " "), " "), ""
    )


def _mask_numeric_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike("[0-9]"), WILDCARD_TOKEN).otherwise(token),
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.md5(text_col))


def _select_candidate_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Select and mask the lines that may recur. The text of other lines is never shuffled."""
    lines = documents.select(row_key().alias("row"), "text").select(
        "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "tokens", _tokens("line")
    )
    prefix = _mask_numeric_tokens(F.slice("tokens", 1, tree.leading_tokens))
    lines = lines.withColumn("leaf", F.xxhash64(F.array_size("tokens"), prefix)).drop(
        "tokens"
    )
    leaf_counts = lines.groupBy("leaf").agg(
        F.count_distinct("row.text_hash").alias("n_texts")
    )
    candidates = bloom_prefilter(
        lines, leaf_counts.filter(F.col("n_texts") >= tree.min_documents), "leaf"
    )

    # Leave all-numeric lines, such as table rows, unmasked so they only match their own duplicates.
    has_fixed_token = F.col("line").rlike(r"(?<!\S)[^\s0-9]++(?!\S)")
    tokens = F.when(has_fixed_token, _mask_numeric_tokens(_tokens("line"))).otherwise(
        _tokens("line")
    )
    masked = candidates.select(
        "row", "line_no", "leaf", F.array_join(tokens, " ").alias("masked")
    )
    return masked.withColumn("shape", _digest("masked"))


def _extract_templates(masked_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the template of each distinct masked line that has enough frequent tokens."""

    def explode_tokens(df: DataFrame) -> DataFrame:
        tokens = df.select(
            "*", F.posexplode(F.split("masked", " ")).alias("place", "token")
        )
        return tokens.withColumn("cell", F.xxhash64("leaf", "place", "token"))

    def min_fixed_tokens(n_tokens: Column) -> Column:
        min_by_similarity = F.ceil(
            n_tokens * F.lit(tree.similarity).cast("decimal(7,6)")
        ).cast("int")
        return F.least(
            n_tokens, F.greatest(min_by_similarity, F.lit(tree.leading_tokens + 1))
        )

    token_support = (
        explode_tokens(masked_lines)
        .groupBy("cell")
        .agg(F.sum("n_texts").alias("support"))
    )
    frequent = materialize(token_support.filter(F.col("support") >= tree.min_documents))

    # Most lines in a large leaf are prose that only shares a prefix. Filter them out before any join.
    prefiltered = bloom_prefilter(
        explode_tokens(masked_lines).select("shape", "size", "cell"), frequent, "cell"
    )
    candidates = prefiltered.groupBy("shape", "size").count()
    candidates = candidates.filter(F.col("count") >= min_fixed_tokens(F.col("size")))
    candidate_tokens = explode_tokens(
        materialize(masked_lines.join(candidates, "shape", "left_semi"))
    )

    support_lookup = (
        candidate_tokens.groupBy("cell")
        .agg(salt_bitmask_agg("shape"))
        .join(frequent, "cell")
    )
    lines = (
        join_salted(candidate_tokens, support_lookup, ["cell"], "shape", "left")
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "cells"
            )
        )
    )
    kth_support = F.element_at(
        F.sort_array("cells.support", asc=False), min_fixed_tokens(F.size("cells"))
    )
    template_tokens = F.zip_with(
        "cells",
        F.array_repeat(kth_support, F.size("cells")),
        lambda cell, kth: F.when(2 * cell.support > kth, cell.token).otherwise(
            WILDCARD_TOKEN
        ),
    )
    return lines.filter(kth_support.isNotNull()).select(
        "shape", F.array_join(template_tokens, " ").alias("template")
    )
