"""Tests for the two quality filters: heuristic rules with an isolation forest, and the classifier."""

import re
from collections import Counter
from functools import reduce
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from joulebook.llm import queries
from joulebook.llm.isolation_forest import (
    IsolationForest,
    average_path_length,
    grow_tree,
    path_lengths,
)
from joulebook.llm.quality_classifier import (
    ClassifierSettings,
    QualityModel,
    hashed_features,
    score_quality,
    train_classifier,
)
from joulebook.llm.quality_rules import (
    find_best_threshold,
    judge_by_rules,
    text_statistics,
)
from tests.llm.corpora import (
    documents,
    make_labelled_corpus,
    make_labels_df,
    make_edge_case_rows,
    write_documents,
)


def reference_statistics(text: str) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "a ",
                "é😀 ",
                "a b c d ",
                "x x x x x ",
                "\n",
                " \n",
                "<#>",
                " ",
                "\x1c",
                "\r",
            ]
        )
    )
)
def test_text_statistics_match_reference(parts):
    text = "".join(parts * 2 + parts[::-1])
    assert text_statistics(text.encode())[:5] == reference_statistics(text)


def test_isolation_forest_ranks_outliers_even_on_constant_feature():
    rng = np.random.default_rng(0)
    forest = IsolationForest(
        [grow_tree(rng.normal(size=(64, 3)) * [1, 1, 0], 6, (n,)) for n in range(60)],
        64,
    )
    inlier_score, borderline_score, outlier_score, novelty_score = forest.score(
        np.array([[0, 0, 0], [2.5, 0, 0], [50, 0, 0], [0, 0, 0.1]])
    )
    assert inlier_score < borderline_score < outlier_score
    assert novelty_score > borderline_score
    assert [average_path_length(size) for size in (1, 2, 3)] == pytest.approx(
        [0, 1, 5 / 3]
    )


def test_best_threshold_is_midpoint_between_classes():
    assert (
        find_best_threshold([(400, 1, 90), (450, 0, 1), (500, 1, 9), (701, 0, 20)])
        == 0.6
    )
    assert find_best_threshold([(400, 1, 5)]) == find_best_threshold([]) == 1


def test_rules_drop_unlabelled_low_quality_text_and_keep_prose(spark, tmp_path):
    corpus = make_labelled_corpus(700)
    rows = corpus[:350] + [row[:2] for row in corpus[350:]] + make_edge_case_rows()
    results = queries.rule_verdicts(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in results) == Counter(
        (row[0], *reference_statistics(row[1] or "")) for row in rows
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    kept_by_id = {row.doc_id: row.kept for row in results}
    assert (
        np.mean([kept_by_id[doc_id] == is_good for doc_id, _, is_good in corpus[350:]])
        >= 0.98
    )
    assert kept_by_id[-5], "length alone is no anomaly"


def test_falls_back_to_base_rules_without_labels(spark):
    results = judge_by_rules(
        documents(spark, make_labelled_corpus(20) + make_edge_case_rows(10)),
        make_labels_df(spark, []),
    ).collect()
    assert all(row.kept != row.base_failed for row in results)


def test_classifier_predicts_holdout_set_without_label_leakage(spark, tmp_path):
    corpus = make_labelled_corpus(500)
    holdout_ids = {
        doc_id for doc_id, *_ in corpus if crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_corpus = [
        (doc_id, text, is_good ^ (doc_id in holdout_ids))
        for doc_id, text, is_good in corpus
    ]
    rows = flipped_corpus + [(*row, None) for row in make_edge_case_rows()]
    scored_rows = queries.quality_scores(
        spark, write_documents(tmp_path, rows)
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert {doc_id for doc_id, *_ in corpus if by_id[doc_id].held_out} == holdout_ids
    assert (
        np.mean(
            [by_id[doc_id].predicted == corpus[doc_id][2] for doc_id in holdout_ids]
        )
        >= 0.98
    )
    assert by_id[-5].predicted == 1


def test_training_ignores_row_order_and_duplicates(spark, spread_spark):
    corpus = make_labelled_corpus(40)
    small_settings = ClassifierSettings(
        hash_bits=10, max_examples=30, shards=2, rounds=1
    )
    model = train_classifier(
        documents(spark, corpus), make_labels_df(spark, corpus), small_settings
    )
    retrained_model = train_classifier(
        documents(spread_spark, corpus[::-1] * 2),
        make_labels_df(spread_spark, corpus * 2),
        small_settings,
    )
    assert model.embeddings.any()
    assert np.array_equal(
        QualityModel.from_bytes(retrained_model.to_bytes()).embeddings, model.embeddings
    )


def test_empty_input_returns_no_rows_and_neutral_model(spark):
    empty_docs_df = documents(spark, [])
    empty_labels_df = make_labels_df(spark, [])
    assert judge_by_rules(empty_docs_df, empty_labels_df).collect() == []
    model = train_classifier(empty_docs_df, empty_labels_df)
    assert score_quality(empty_docs_df, model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "any text")]), model).first().score == 0.5
    )


def reference_features(text: str, hash_bits: int) -> list[int]:
    words = text.encode().split()
    words = [
        b"(ditto)" if i and word == words[i - 1] else word
        for i, word in enumerate(words)
    ]
    code_points = [*map(ord, b" ".join([b"", *words, b""]).decode())] if words else []
    ngrams = [
        symbols[start : start + size]
        for symbols, sizes in (([*map(crc32, words)], (1, 2)), (code_points, (3, 4, 5)))
        for size in sizes
        for start in range(len(symbols) - size + 1)
    ]
    return [
        reduce(lambda acc, x: (acc + x) * 0x9E3779B1, ngram, 0) % 2**32
        >> 32 - hash_bits
        for ngram in ngrams
    ]


@given(st.text("ab é😀\n", max_size=60), st.sampled_from([0, 3, 1000]))
def test_hashed_features_match_reference_for_any_block_size(text, block_bytes):
    actual = [
        row
        for block in hashed_features(text, 18, block_bytes)
        for row in block.tolist()
    ]
    assert sorted(actual) == sorted(reference_features(text, 18))


def test_sgd_step_follows_numerical_gradient_of_reference_score(spark):
    rng = np.random.default_rng(0)
    text = "one two two three"
    initial_params = [rng.normal(size=shape) for shape in ((32, 3), (3, 2), 2)]

    def reference_score(embeddings, output, bias) -> float:
        exp_logits = np.exp(
            embeddings[reference_features(text, 5)].mean(axis=0) @ output + bias
        )
        return exp_logits[1] / exp_logits.sum()

    assert score_quality(
        documents(spark, [(1, text)]), QualityModel(*initial_params)
    ).first().score == pytest.approx(reference_score(*initial_params))
    model = QualityModel(*(values.copy() for values in initial_params))
    model.descend(text, 1, output_rate=1, embedding_rate=1)
    for param_index, updated_param in enumerate(vars(model).values()):
        gradient = np.zeros(updated_param.shape)
        for index in np.ndindex(updated_param.shape):
            perturbed_params = [values.copy() for values in initial_params]
            perturbed_params[param_index][index] += 1e-7
            gradient[index] = (
                np.log(
                    reference_score(*perturbed_params)
                    / reference_score(*initial_params)
                )
                / 1e-7
            )
        step = updated_param - initial_params[param_index]
        assert step / np.linalg.norm(step) == pytest.approx(
            gradient / np.linalg.norm(gradient), abs=1e-4
        )


def test_path_lengths_match_recursive_traversal():
    rng = np.random.default_rng(1)
    tree = grow_tree(rng.normal(size=(64, 3)), 5, (1,))
    points = rng.normal(0, 2, size=(200, 3))

    def reference_path_length(point: np.ndarray, node: int = 0) -> float:
        feature, low, high, threshold, remaining_length = tree[node]
        if feature < 0:
            return remaining_length
        value = point[int(feature)]
        return 1 + (high - low) / (
            max(high, value) - min(low, value)
        ) * reference_path_length(point, 2 * node + 1 + (value > threshold))

    assert path_lengths(tree, points) == pytest.approx(
        [reference_path_length(point) for point in points]
    )
