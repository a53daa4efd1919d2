"""Test the filter audit against applying every permutation of the filters to the rows."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from joulebook.llm import queries, queries_sql
from joulebook.llm.filter_audit import (
    FILTERS,
    audit_filter_orders,
    flag_filter_failures,
)
from joulebook.llm.shapley import shapley_coefficients, solve_exactly
from joulebook.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_labelled_corpus,
    make_edge_case_rows,
)


def test_solve_exactly_handles_zero_pivot():
    assert solve_exactly([[0, 3], [7, 1]], [[1], [1]]) == [
        [Fraction(2, 21)],
        [Fraction(1, 3)],
    ]


@pytest.mark.parametrize("n_players", [1, 2, 3, 5, 6])
def test_shapley_coefficients_match_summed_marginal_contributions(n_players):
    payoffs = [0, *random.Random(n_players).choices(range(10**15), k=2**n_players - 1)]
    expected = [0] * n_players
    for order in permutations(range(n_players)):
        coalition = 0
        for player in order:
            expected[player] += payoffs[coalition | 1 << player] - payoffs[coalition]
            coalition |= 1 << player
    assert [
        sum(map(int.__mul__, coeffs, payoffs))
        for coeffs in shapley_coefficients(n_players)
    ] == expected


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(queries_sql.FILTER_INTERACTIONS).arrow())
    assert_same_rows(queries.filter_interactions(spark, small_dir), expected)


def test_failure_flags_at_thresholds_and_on_edge_cases(spread_spark):
    def make_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    boundary_texts = [
        make_words(199),
        f"\x0b{make_words(200)}\n",
        "a a b B",
        "a a b b",
        "a a a b b",
        "A" + "é" * 49,
        "A" + "É" * 48,
    ]
    rows = [
        *enumerate(boundary_texts, 500),
        (600, boundary_texts[0]),
        (601, "5%"),
        (None, "5%"),
    ]
    rows += [*(row[:2] for row in make_labelled_corpus(40)), *make_edge_case_rows()]

    def get_expected_flags(doc_id: int | None, text: str) -> tuple:
        words = text.encode().split()
        lower_id_texts = (
            other or ""
            for other_id, other in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        )
        has_excess_caps = 100 * sum("A" <= char <= "Z" for char in text) > 2 * len(text)
        has_symbols = any(symbol in text for symbol in "#$%&*|")
        return (
            doc_id,
            len(words) < 200,
            2 * len(set(words)) < len(words),
            has_excess_caps,
            has_symbols,
            text in lower_id_texts,
        )

    actual = flag_filter_failures(documents(spread_spark, rows)).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in FILTERS.values())) for row in actual
    ) == Counter(get_expected_flags(doc_id, text or "") for doc_id, text in rows)
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"mine"}


def test_step_counts_match_sequential_filtering_for_every_order(spread_spark):
    rng = random.Random(1)
    filter_ids = "XYZ"
    origins = ["hot"] * 4 + ["", None, "rare"]
    rows = [
        (rng.choice(origins), *rng.choices([True, False, None], k=4))
        for _ in range(300)
    ]
    df = create_small_df(
        spread_spark,
        rows,
        "origin string, X boolean, Y boolean, Z boolean, part boolean",
    )
    actual = audit_filter_orders(
        df, dict(zip(filter_ids, filter_ids)), "origin", {"prized_lost": col("part")}
    ).collect()

    assert (
        len({(row.part, row.filter_order, row.step) for row in actual})
        == len(actual)
        == 3 * 6 * 3
    )
    for step in actual:
        outcomes = [
            ({filter_id for filter_id, fails in zip(filter_ids, row[1:]) if fails}, row)
            for row in rows
        ]
        outcomes = [
            (failed, row[4]) for failed, row in outcomes if (row[0] or "") == step.part
        ]
        prior_filters, filter_id = (
            set(step.filter_order[: step.step - 1]),
            step.filter_order[step.step - 1],
        )
        removed = [
            is_tracked
            for failed, is_tracked in outcomes
            if filter_id in failed and not failed & prior_filters
        ]
        assert (step.removed, step.prized_lost) == (len(removed), removed.count(True))
        assert step.kept == sum(
            not failed & {*prior_filters, filter_id} for failed, _ in outcomes
        )
        assert step.redundant == sum(
            filter_id in failed and bool(failed & prior_filters)
            for failed, _ in outcomes
        )
        assert step.unique_fails == sum(failed == {filter_id} for failed, _ in outcomes)
        assert step.shapley == sum(
            row.removed
            for row in actual
            if (row.part, row["filter"]) == (step.part, filter_id)
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filter_orders(
            flag_filter_failures(documents(spark, [])), part_col="host"
        ).collect()
        == []
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters"):
        audit_filter_orders(documents(spark, []), dict.fromkeys("ABCDEFGH", lit(True)))
