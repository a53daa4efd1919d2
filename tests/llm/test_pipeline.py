"""End-to-end tests for the corpus pipeline. All documents and the email address are synthetic."""

import random
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from joulebook.llm.queries import WORD_TOKENIZER
from joulebook.llm.vocabularies import ID_TYPE, tokenizer_path
from joulebook.sources.workspace import get_shared_folder
from tests.llm.corpora import (
    make_labelled_corpus,
    make_edge_case_rows,
    prose,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    corpus = make_labelled_corpus(200)
    duplicate_text = prose(rng, 400)
    pii_text = prose(rng, 80)
    injected_rows = [
        (1000 + n, f"Subscribe to the letter\n{prose(rng, 90)}") for n in range(10)
    ]
    injected_rows += [
        (2000, duplicate_text),
        (2001, f"{duplicate_text}\nSubscribe to the letter"),
        (3000, f"{pii_text} kim@mail.example"),
    ]
    stage_inputs = {}
    shared_dir = Path(get_shared_folder(spark))
    tables_before = set(shared_dir.rglob("_SUCCESS"))

    def spy_on_stage(name, stage, session, docs, folder):
        stage_inputs[name] = docs.dtypes, docs.collect()
        return stage(session, docs, folder)

    stages = [
        (name, partial(spy_on_stage, name, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(
        spark,
        write_documents(tmp_path, corpus + injected_rows + make_edge_case_rows(10_000)),
    ).collect()
    assert [
        table.parent.name[:7]
        for table in set(shared_dir.rglob("_SUCCESS")) - tables_before
    ] == ["packing"]

    source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert all(dtypes == source_df.dtypes for dtypes, _ in stage_inputs.values())
    _, rows = stage_inputs["packing"]
    assert all(
        row.score == row.spans == "mine"
        and (row.text is None or row.n_chars == len(row.text))
        for row in rows
    )
    texts = {
        row.doc_id: row.text
        for row in rows
        if row.doc_id is not None and row.doc_id >= 0
    }
    expected = {doc_id: text for doc_id, text, is_good in corpus if is_good} | {
        2000: duplicate_text,
        3000: f"{pii_text} [EMAIL]",
    }
    assert texts == expected | {
        doc_id: text.partition("\n")[2] for doc_id, text in injected_rows[:10]
    }

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in rows}
    for doc_id, text in texts.items():
        token_ids = b"".join(
            chunk.token_ids
            for chunk in sorted(chunk for chunk in chunks if chunk.doc_id == doc_id)
        )
        assert np.frombuffer(token_ids, ID_TYPE).tolist() == [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Return a function that runs one stage on a small corpus, and the edge-case rows included in that corpus."""
    edge_case_rows = make_edge_case_rows(10_000)
    folder = write_documents(
        tmp_path_factory.mktemp("awkward-corpus"),
        make_labelled_corpus(100) + edge_case_rows,
    )

    def run_stage(name: str) -> list:
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
        )
        return result_df.where("doc_id IS NULL OR doc_id < 0").collect()

    return run_stage, edge_case_rows


@pytest.mark.parametrize("name", ["line_dedup", "pii"])
def test_text_rewriting_stages_leave_edge_case_rows_unchanged(awkward, name):
    run_stage, edge_case_rows = awkward
    assert Counter(row[:2] for row in run_stage(name)) == Counter(edge_case_rows)


def test_classifier_stage_keeps_prose_regardless_of_id_or_length(awkward):
    run_stage, edge_case_rows = awkward
    actual = Counter(row[:2] for row in run_stage("quality_classifier"))
    assert (
        Counter(row for row in edge_case_rows if len(row[1] or "") > 100)
        <= actual
        <= Counter(edge_case_rows)
    )


def test_near_dedup_stage_deduplicates_identical_rows_and_blank_texts(awkward):
    run_stage, edge_case_rows = awkward
    expected = {row for row in edge_case_rows if row[0] == -3 or (row[1] or "").split()}
    assert Counter(row[:2] for row in run_stage("simhash_near_dedup")) == Counter(
        expected
    )


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(awkward):
    run_stage, edge_case_rows = awkward
    chunks = run_stage("packing")
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in edge_case_rows
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
