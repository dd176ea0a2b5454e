"""Tests for the corpus pipeline stages, using synthetic documents with known defects."""

import pytest

import corpus_pipeline
from lakemirror.llm.corpus import Corpus
from lakemirror.scratch import materialize
from tests.llm.support import prose, words, write_corpus


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    benchmark_item = " ".join(words(99, 15))
    texts = {
        doc_id: f"{prose(doc_id)}\nPosted by user{doc_id} on day {doc_id}"
        for doc_id in range(8)
    }
    texts |= {
        10: "%%% ".join(words(10, 80)),
        11: "!! ".join(words(11, 80)).upper(),
        12: "Too short.",
    }
    texts |= {20: prose(20, 300), 21: prose(20, 300), 22: prose(20, 300) + " More."}
    texts |= {30: f"{prose(30)} {benchmark_item}."}
    texts |= {doc_id: prose(40) + " Again." * (doc_id - 40) for doc_id in range(40, 47)}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(0, 1, 0), (1, 1, 0), (10, 0, 0)],
        benchmark=[(1, benchmark_item)],
    )
    docs_df = Corpus(spark, corpus_dir).documents()
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        rows = docs_df.collect()
        assert all(row.n_chars == len(row.text) and row.kept == "kept" for row in rows)
        stage_outputs[name] = {row.doc_id: row.text for row in rows}

    assert texts.keys() - stage_outputs["quality_rules"].keys() == {10, 11, 12}
    assert [stage_outputs["line_dedup"][doc_id] for doc_id in range(8)] == [
        texts[0],
        *map(prose, range(1, 8)),
    ]
    assert stage_outputs["line_dedup"][40] == texts[40]
    assert {20, 21, 22} & stage_outputs["near_dedup"].keys() == {20}
    assert stage_outputs["near_dedup"].keys() - stage_outputs[
        "decontamination"
    ].keys() == {30}
    assert stage_outputs["decontamination"].keys() >= {*range(8), 20, 40}
    pieces = corpus_pipeline.packing(spark, docs_df, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == stage_outputs["decontamination"].keys()


@pytest.mark.parametrize("data", ["odd_corpus", "empty_corpus"])
def test_full_pipeline_handles_edge_case_rows_and_empty_tables(spark, request, data):
    pieces_df = corpus_pipeline.run(spark, request.getfixturevalue(data))
    expected = {None, 12, 13, 14, *range(16, 24)} if data == "odd_corpus" else set()
    assert {piece.doc_id for piece in pieces_df.collect()} == expected
