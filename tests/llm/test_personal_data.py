"""Test PII detection and redaction. All addresses, card numbers, phone numbers and identifiers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from joulebook.llm import queries
from joulebook.llm.personal_data import propagate_confidence, find_personal_data
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    uses_python_workers,
    write_documents,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + idx % 2), 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), priority, f"{pii_type}:{match.start()}:{match.end()}")
        for priority, (pii_type, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.cd",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "😀",
        "é",
        "\n",
        "1",
        "٣",
    ]
    fragments += ["10.0.0.1", "1.2.3.256", "007"]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "+30569309025904",
        "0" * 12,
        "9" * 12,
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 14)))) for n in range(600)
    ] + make_edge_case_rows()
    result_df = queries.personal_data_spans(spark, write_documents(tmp_path, rows))
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        spans = ",".join(reference_spans(text or ""))
        expected[
            doc_id,
            *map(spans.count, PII_RULES),
            sha256(spans.encode()).hexdigest(),
            spans,
        ] += 1
    for row in result_df.collect():
        actual[
            *row[:6],
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith("identifier")
            ),
        ] += 1
    assert actual == expected
    assert not uses_python_workers(result_df)


def test_bootstraps_new_formats_and_patterns_from_seeds(spread_spark):
    rng, cases = random.Random(1), []

    def add_case(template: str, value: str, placeholder: str | None = None) -> None:
        text = f"{prose(rng, 40)} 😀 {template} {prose(rng, 10)}"
        cases.append(
            (len(cases), text.format(value), text.format(placeholder or value))
        )

    for n in range(12):
        add_case("Ring me on {} today.", f"+1 555 010 99{n:02}", "[PHONE]")
        add_case("The {}.", f"user{n}@mail.example", "[EMAIL]")
    for n in range(5):
        add_case("Ring me on {} today.", f"(555) 010-88{n:02}", "[IDENTIFIER]")
        add_case("Pager: {} now.", f"(555) 010-88{n:02}", "[IDENTIFIER]")
        add_case("Order number {} shipped.", f"77001{n}")
    add_case("Pager: {} now.", "PG-55017", "[IDENTIFIER]")
    # Patterns are also learned from five-character seeds, and the context word is matched in full at any length.
    for letter in "abc":
        add_case("X" + "y" * 60 + " {}.", f"{letter}@b.c", "[EMAIL]")
    add_case("X" + "y" * 60 + " {}.", "handle_17", "[IDENTIFIER]")
    add_case("Z" + "y" * 60 + " {}.", "handle_18")
    add_case("Quoting {} anywhere.", "PG-55017", "[IDENTIFIER]")
    add_case("The {}.", "ISO-9001")
    add_case("Ring me on {} today.", "Monday")
    add_case("Overlap {} here.", "4111111111111111@1.2.3.4", "[EMAIL]")
    cases += [(doc_id, text, text or "") for doc_id, text in make_edge_case_rows(10)]
    cases += [
        (-9, text, text)
        for text in (
            "7" * 200_000,
            "a" * 200_000 + " @",
            "1 " * 100_000,
            "a-" * 100_000 + " 1",
        )
    ]
    cases += [(-8, "é 10.0.0.1," * 5000, "é [IP]," * 5000), cases[24]]

    actual = find_personal_data(documents(spread_spark, cases)).collect()
    assert Counter(
        (row.doc_id, row.text, row.redacted_text) for row in actual
    ) == Counter(cases)
    assert {row.places for row in actual} == {"mine"}


def test_confidence_propagation_matches_reference_iteration(spark):
    # Each pattern shares four values with the previous one and adds four new ones, so each iteration advances one hop.
    patterns = {
        step: {f"v{n}" for n in range(4 * step, 4 * step + 8)} for step in range(5)
    }
    patterns |= {
        10 * copy + step: values for copy in (1, 2) for step, values in patterns.items()
    }
    patterns[99] = {"v0", "v1", "v2", *(f"noise{n}" for n in range(20))}
    seeds = dict.fromkeys(["v0", "v1", "v2", "v3"], 1.0)
    confidences, prev_count = seeds, 0
    while len(confidences) > prev_count:
        error_probs, prev_count = {}, len(confidences)
        for values in patterns.values():
            scores = [confidences[value] for value in values & confidences.keys()]
            if (
                len(scores) >= 3
                and (
                    pattern_confidence := sum(scores)
                    / (len(scores) + 0.2 * (len(values) - len(scores)))
                )
                >= 0.7
            ):
                error_probs |= {
                    value: error_probs.get(value, 1) * (1 - 0.9 * pattern_confidence)
                    for value in values
                }
        confidences = {
            value: 1 - error_prob for value, error_prob in error_probs.items()
        } | seeds

    edges = (
        (0, phrase, value) for phrase, values in patterns.items() for value in values
    )
    edges_df = create_small_df(spark, edges, "side int, phrase long, value string")
    assert dict(
        propagate_confidence(
            edges_df, edges_df.where(edges_df.value.isin(*seeds))
        ).collect()
    ) == pytest.approx(confidences)
    assert confidences.keys() == {f"v{n}" for n in range(24)}


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
