"""Queries that run each operator on a corpus directory with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.llm.corpus import Corpus
from lakemirror.llm.decontamination import benchmark_overlap
from lakemirror.llm.html_extraction import extract_main_text, fit_extractor
from lakemirror.llm.language_id import fit_language_model, identify_languages
from lakemirror.llm.line_templates import drop_template_lines
from lakemirror.llm.lm_scoring import fit_recurrent_lm, score_documents
from lakemirror.llm.minmax_hashing import MinMaxHasher
from lakemirror.llm.near_duplicates import near_duplicate_groups
from lakemirror.llm.packing import tokenize_and_split, pack_pieces
from lakemirror.llm.quality import fit_line_labeller, evaluate_quality
from lakemirror.llm.substrings import remove_repeats

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line labeller on the corpus labels and evaluate the quality of every document."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    labeller = fit_line_labeller(documents, corpus.labels())
    return evaluate_quality(documents, labeller).drop("line_is_content")


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more distinct texts."""
    texts_df = Corpus(spark, data_dir).documents().select("doc_id", "text")
    return drop_template_lines(texts_df).drop("document")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matching items."""
    corpus = Corpus(spark, data_dir)
    return benchmark_overlap(corpus.documents(), corpus.benchmark(), window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    documents = Corpus(spark, data_dir).documents()
    held_out = _is_held_out(5)
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log-probability, holding out 10% of the documents from training."""
    documents = Corpus(spark, data_dir).documents()
    held_out = _is_held_out(10)
    model = fit_recurrent_lm(documents.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = Corpus(spark, data_dir).pages()
    texts_df = extract_main_text(pages, fit_extractor(pages))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    deduplicated_df = remove_repeats(Corpus(spark, data_dir).documents(), window=35)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    pieces = checksummed_pieces(Corpus(spark, data_dir).documents())
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity of at least 0.8."""
    documents = Corpus(spark, data_dir).documents()
    return near_duplicate_groups(
        documents, MinMaxHasher(shingle_words=4), min_percent=80
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces with the production tokenizer and add a CRC-32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag the held-out fold. A null id yields null, so its row is in neither split."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")
