"""Tests for two-level language identification, using synthetic languages built from syllables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lakemirror.frames import create_local_df
from lakemirror.llm.language_id import (
    fit_language_model,
    extract_ngram_features,
    identify_languages,
)
from tests.llm.support import collect_sorted_by_id, documents
from tests.support.compare import collect_sorted_rows

# Related languages share all but two of their syllables.
SYLLABLES = {
    "da": "en er de ska lig ved og af øj",
    "nb": "en er de ska lig ved og av øy",
    "es": "la os que ra do men te ción ñ",
    "pt-BR": "la os que ra do men te ção nh",
    "el": "το κα ος νη λι με",
}


def generate_text(language, seed, num_words=60):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(generate_text("da", seed), "da") for seed in range(1000, 1400)]
    return fit_language_model(
        make_labelled_df(spark, [*rows, (None, "xx"), ("12", "yy"), ("a", None)]), 30
    )


def test_trains_classifiers_between_and_within_families(model):
    assert model.families == [("da", "nb"), ("el",), ("es", "pt-BR")]
    assert len(model.machines) == 3 + 2


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    expected = [language for language in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(language, 100 + i).upper() for i, language in enumerate(expected)
    ]
    assert (
        collect_sorted_by_id(
            identify_languages(documents(spark, texts), model), "lang_pred"
        )
        == expected
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 3 \U0001f600 ½",
        generate_text("es", 0, 2000) + " " + generate_text("nb", 0, 30_000),
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score > 0.5"
    ) == [
        *((doc_id, "und", False) for doc_id in range(3)),
        (3, "nb", True),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("abc", "en")], ("en", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    predictions_df = identify_languages(
        documents(spark, ["x"]), fit_language_model(make_labelled_df(spark, rows))
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]


def test_features_have_unit_norm_and_are_independent_of_batch():
    single = extract_ngram_features(pa.array(["Añb, c"]))
    batched = extract_ngram_features(pa.array(["xy", "Añb, c", "z"]))
    row_slice = slice(*batched.bounds[1:3])
    assert (batched.columns[row_slice] == single.columns).all() and (
        batched.values[row_slice] == single.values
    ).all()
    assert np.linalg.norm(single.values) == pytest.approx(1)
