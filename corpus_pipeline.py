"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory. All but the last stage preserve the input columns, including
any extra ones. Rows are evaluated by their text, so ids may be null or duplicated. Null text is
treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.llm.corpus import Corpus
from lakemirror.llm.decontamination import drop_contaminated
from lakemirror.llm.line_templates import drop_template_lines
from lakemirror.llm.near_duplicates import drop_near_duplicates
from lakemirror.llm.packing import pack_pieces
from lakemirror.llm.quality import drop_low_quality, fit_line_labeller
from lakemirror.llm.queries import SEQUENCE_TOKENS, checksummed_pieces
from lakemirror.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    return drop_low_quality(
        docs, fit_line_labeller(docs, Corpus(spark, sf_dir).labels())
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that become blank as a result.

    Each template is kept in one text. Otherwise a cluster of near-duplicates would lose all its
    lines here, before the next stage can keep a representative.
    """
    cleaned_df = drop_template_lines(docs, keep_first=True)
    is_unchanged = F.col("n_dropped") == 0
    updated_document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField("n_chars", n_chars)
    document = F.when(is_unchanged, F.col("document")).otherwise(updated_document)
    retained_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return retained_df.select(document.alias("document")).select("document.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingle similarity is at least 0.8.

    Each cluster keeps the document with the smallest id, as a single row even if it is duplicated.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
