"""Identify languages hierarchically: first the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs on character n-grams. A classifier for two
related languages is trained on only those two, so all its weights go toward separating them. Each
classifier is trained in its own task, and prediction requires no shuffle.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.frames import create_local_df
from lakemirror.llm.arrays import from_list_array, to_list_array
from lakemirror.llm.optimize import logistic
from lakemirror.llm.svm import SparseRows, fit_svm
from lakemirror.llm.tasks import per_text

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 3
# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Chosen so that a margin of 1, the SVM training target, maps to 95% confidence.
_CONFIDENCE_SLOPE = 3.0

Languages = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with SVM weights for each one-vs-one class pair."""

    families: Sequence[Languages]
    machines: Mapping[tuple[Languages, Languages], np.ndarray]

    def predict(self, texts: pa.Array) -> dict:
        features = extract_ngram_features(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            family_indices, family_confidence = self._vote(features, self.families)
            family_indices[np.diff(features.bounds) == 0] = -1
            for index in np.unique(family_indices[family_indices >= 0]):
                family, mask = self.families[index], family_indices == index
                predictions, confidence = self._vote(
                    features, [(language,) for language in family]
                )
                languages[mask] = np.array(family, object)[predictions[mask]]
                scores[mask] = (family_confidence * confidence)[mask]
        return {"lang_pred": languages, "score": scores}

    def _vote(
        self, features: SparseRows, classes: Sequence[Languages]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its lowest pairwise confidence, which breaks ties."""
        shape = len(classes), len(features.bounds) - 1
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for first, second in combinations(range(len(classes)), 2):
            margins = features.dot(self.machines[classes[first], classes[second]])
            for class_idx, class_margins in ((first, margins), (second, -margins)):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        confidence = logistic(_CONFIDENCE_SLOPE * min_margins)
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(shape[1])]


def fit_language_model(
    documents: DataFrame,
    max_per_language: int = 1_500,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_per_language`` distinct texts per label.

    Texts are sampled by hash. Rows with a null ``lang`` or no letters are ignored; if no rows
    remain, the model is empty.
    """
    labelled = documents.select(F.col("lang").cast("string"), "text")
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    thresholds = _compute_sample_thresholds(labelled, max_per_language)
    family_groups = _group_by_family(thresholds, families)
    class_pairs = list(combinations(family_groups, 2))
    class_pairs += [
        ((a,), (b,)) for family in family_groups for a, b in combinations(family, 2)
    ]
    if not class_pairs:
        return LanguageModel(family_groups, {})

    lookup_rows = [
        (lang, cutoff, _get_classifier_memberships(lang, class_pairs))
        for lang, cutoff in thresholds.items()
    ]
    schema = (
        "lang string, cut long, entries array<struct<contest: int, is_first: boolean>>"
    )
    language_lookup = F.broadcast(
        create_local_df(documents.sparkSession, lookup_rows, schema)
    )
    sample = (
        labelled.join(language_lookup, "lang")
        .filter("draw <= cut")
        .dropDuplicates(["lang", "draw"])
    )
    ngram_features = per_text(
        sample, _ngram_feature_columns, "columns array<int>, values array<float>"
    )
    examples = sample.select("draw", "entries", ngram_features.alias("grams"))
    examples = examples.select("draw", "grams.*", F.inline("entries"))
    trained = examples.groupBy("contest").applyInArrow(
        _train_pairwise_classifier, "contest int, weights binary"
    )
    classifiers = {
        class_pairs[idx]: np.frombuffer(raw, np.float32)
        for idx, raw in trained.collect()
    }
    return LanguageModel(family_groups, classifiers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and a ``score`` in [0, 1] for each document, using only its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Exact ties resolve to the first language in sorted order. Duplicate rows and null ids
    each get an output row.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction = per_text(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return a unit vector per text: the square roots of its hashed letter n-gram frequencies.

    Non-letters are treated as spaces, so the n-grams also capture word boundaries.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    joined = padding + padding.join(texts.to_pylist()) + padding
    letters = _build_lowercase_table()[
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ]
    padded_lengths = pc.utf8_length(texts).to_numpy() + len(padding)
    key_type = np.min_scalar_type(len(texts) + 1 << FEATURE_BITS)
    key_offsets = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    text_keys = np.repeat(key_offsets[:-1], padded_lengths)

    hashes = np.zeros(len(text_keys), np.uint32)
    keys = []
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes + letters[len(padding) - lag :][: len(hashes)]
        ) * _HASH_MULTIPLIER
        keys.append((text_keys | hashes >> 32 - FEATURE_BITS)[hashes != 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(keys, key_offsets)
    totals = np.repeat(np.diff(np.append(0, counts.cumsum())[bounds]), np.diff(bounds))
    columns = (keys % (1 << FEATURE_BITS)).astype(np.int64)
    return SparseRows(columns, np.sqrt(counts / totals).astype(np.float32), bounds)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.zeros_like(code_points)
    letters = code_points[np.char.isalpha(code_points.view("U1"))]
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _compute_sample_thresholds(labelled: DataFrame, sample_size: int) -> dict[str, int]:
    """Return the largest of each language's ``sample_size`` smallest text hashes.

    Ranks in two stages to avoid moving all rows of a language to one partition.
    """
    hashes = labelled.select("lang", "draw").distinct()
    num_partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for partition_cols in (["lang", F.pmod("draw", F.lit(num_partitions))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        hashes = hashes.withColumn("rank", rank).filter(F.col("rank") <= sample_size)
    return dict(hashes.groupBy("lang").agg(F.max("draw")).collect())


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[Languages]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    grouped = {}
    for label in sorted(labels):
        code = re.split("[-_]", label.lower())[0]
        grouped.setdefault(
            family_by_code.get(label) or family_by_code.get(code, code), []
        ).append(label)
    return [tuple(members) for members in grouped.values()]


def _get_classifier_memberships(
    language: str, class_pairs: Sequence[tuple[Languages, Languages]]
) -> list[dict]:
    return [
        {"contest": idx, "is_first": language in first}
        for idx, (first, second) in enumerate(class_pairs)
        if language in first + second
    ]


def _ngram_feature_columns(texts: pa.Array) -> dict:
    features = extract_ngram_features(texts)
    return {
        "columns": to_list_array(features.columns.astype(np.int32), features.bounds),
        "values": to_list_array(features.values, features.bounds),
    }


def _train_pairwise_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("draw", "ascending"), ("is_first", "ascending")])
    columns, bounds = from_list_array(examples["columns"])
    features = SparseRows(columns, from_list_array(examples["values"])[0], bounds)
    weights = fit_svm(features, examples["is_first"].to_numpy(), 1 << FEATURE_BITS)
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )
