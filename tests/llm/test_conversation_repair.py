"""Test conversation repair against a search over all edit scripts. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from joulebook.llm import min_plus, rank_convergence, role_edits
from joulebook.llm.conversation_repair import (
    REPAIR_COUNT_COLUMNS,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from joulebook.llm.rank_convergence import propagate_in_chunks, propagate_in_lanes
from joulebook.llm.role_edits import MOVES, START, EditCosts
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def classify_turn(idx: int, text: bytes) -> str | None:
        if not text.strip():
            return "blank"
        if turns[idx] in turns[:idx]:
            return "duplicate"
        return None if text.strip()[-1] in b".!?" else "truncated"

    return [classify_turn(idx, text.encode()) for idx, (_, text) in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, list]:
    """Search edit scripts in (cost, audit) order for the first that consumes all turns and matches the role pattern."""
    faults = get_turn_faults(turns)
    queue = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, n_consumed, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_consumed, initials[-1:]) in visited
        ):
            continue
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        visited.add((n_consumed, initials[-1:]))
        edits = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        if n_consumed < len(turns):
            edits.append(("D", costs.delete, []))
        if n_consumed < len(turns) and faults[n_consumed] in (None, "truncated"):
            penalty = costs.truncated if faults[n_consumed] else 0
            edits.append(("K", penalty, [turns[n_consumed]]))
            edits += [
                ("R", penalty + costs.rerole, [(role, turns[n_consumed][1])])
                for role in ("user", "assistant")
            ]
        for op, edit_cost, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    n_consumed + (op != "I"),
                    result + added,
                ),
            )


def brute_force_repair(rows: list[tuple]) -> tuple[dict, dict]:
    """Return the expected reports and repaired turns, both keyed by conversation ID."""
    grouped = defaultdict(list)
    reports = {}
    repaired = {}
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, conv_rows in grouped.items():
        turns, turn_ids = [row[2:] for row in sorted(conv_rows)], {
            turn for has_id, turn, *_ in conv_rows if has_id
        }
        cost, audit, repaired[conv_id] = find_min_cost_repair(turns)
        reports[conv_id] = (
            max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
            *map(get_turn_faults(turns).count, ["blank", "duplicate", "truncated"]),
            sum(
                prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(turns)
            ),
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired[conv_id])).encode()).hexdigest(),
        )
    return reports, repaired


def make_random_turns(
    rng: random.Random, conv_id: int | None, count: int
) -> list[tuple]:
    roles = ["user", "assistant", "system", "tool", "admin", None]
    endings = [".", "? \n", "!", ""]
    edge_case_texts = [None, "", " \x0b\n", "Same.", "Cut é"]
    return [
        (
            conv_id,
            rng.choice([None, idx - 1, idx + 3]) if rng.random() < 0.1 else idx,
            rng.choice(roles) if rng.random() < 0.3 else roles[idx % 2],
            (
                rng.choice(edge_case_texts)
                if rng.random() < 0.2
                else f"Line {idx}{rng.choice(endings)}"
            ),
        )
        for idx in range(count)
    ]


@pytest.fixture(scope="module")
def logs() -> list[tuple]:
    rng = random.Random(5)
    rows = [
        row
        for conv_id in [None, *range(120)]
        for row in make_random_turns(rng, conv_id, rng.randint(1, 9))
    ]
    rows += make_random_turns(rng, 200, 400)
    # With a single role both parities cost the same, so this conversation's cost vectors never converge.
    rows += [(201, idx, "user", f"Hello {idx}?") for idx in range(41)]
    rows += [
        (-1, 0, "system", "Be brief."),
        *[(-1, 1, "user", "Again.")] * 30,
        (-1, 7, "assistant", "Well. " * 10**6),
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes", [{}, {"chunk_turns": 3, "chunks_per_task": 6}], ids=["whole", "in chunks"]
)
def test_reports_and_repaired_turns_match_brute_force(spread_spark, logs, sizes):
    repairs = repair_conversations(
        with_conflicting_columns(create_small_df(spread_spark, logs, TURNS_SCHEMA)),
        **sizes,
    )
    reports, repaired = brute_force_repair(logs)
    assert {
        row.conv_id: row[1:] for row in build_repair_report(repairs).collect()
    } == reports

    actual = defaultdict(list)
    for row in sorted(
        get_repaired_turns(repairs).collect(), key=lambda row: (row.chunk, row.place)
    ):
        actual[row.conv_id].append((row.role, row.text))
        assert (row.edit == "I") == (row.text == "")
    assert actual == {conv_id: turns for conv_id, turns in repaired.items() if turns}


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=7, insert=1, truncated=1)]
)
def test_trace_finds_min_cost_and_audit_for_all_short_conversations(costs):
    turn_types = [
        *product(range(4), [role_edits.SOUND, role_edits.TRUNCATED]),
        (role_edits.USER, role_edits.BLANK),
    ]
    conversations = [
        conv for length in range(1, 5) for conv in product(turn_types, repeat=length)
    ]
    codes = role_edits.encode_turn(*np.concatenate(conversations).T)
    bounds = np.cumsum([0, *map(len, conversations)])
    _, moves, move_costs, exit_states = costs.trace(codes, bounds, costs.closing, START)
    for conv, (start, end) in zip(conversations, pairwise(bounds), strict=True):
        turns = [
            ("suax"[role], [f"{n}.", f"{n}", None, ""][fault])
            for n, (role, fault) in enumerate(conv)
        ]
        closing_cost = costs.closing[exit_states[end - 1]]
        audit = "".join(MOVES[move] for move in moves[start:end]) + "I" * (
            closing_cost // costs.insert
        )
        assert (
            move_costs[start:end].sum() + closing_cost,
            audit,
        ) == find_min_cost_repair(turns, costs)[:2]


def test_low_cost_insertions_match_audit_positions(spark):
    costs = EditCosts(rerole=9, delete=9, insert=1)
    turns = {
        1: [("system", "Hi.")],
        2: [("assistant", "A."), ("assistant", "B."), ("user", "C.")],
        3: [("tool", "D.")],
    }
    rows = [
        (conv_id, idx, *turn)
        for conv_id, conv in turns.items()
        for idx, turn in enumerate(conv)
    ]
    actual = sorted(
        get_repaired_turns(
            repair_conversations(create_small_df(spark, rows, TURNS_SCHEMA), costs)
        ).collect()
    )
    expected = [
        turn for conv in turns.values() for turn in find_min_cost_repair(conv, costs)[2]
    ]
    assert [(row.role, row.text) for row in actual] == expected


@pytest.mark.parametrize("ceiling", [3, 10**9], ids=["forgetful", "never converging"])
def test_lane_propagation_matches_sequential_scan(ceiling):
    rng, batch_sizes = np.random.default_rng(0), []
    deltas = rng.integers(-1, 3, 5000)
    is_known = np.arange(5000) % 1700 == 0

    def step(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        batch_sizes.append(len(indices))
        return np.minimum(values + deltas[indices, None], ceiling)

    expected = []
    for idx in range(len(deltas)):
        expected.append(
            0 if is_known[idx] else min(expected[-1] + deltas[idx - 1], ceiling)
        )
    assert (
        propagate_in_lanes(step, is_known, np.zeros((len(deltas), 1), int))[
            :, 0
        ].tolist()
        == expected
    )
    assert ceiling > 3 or sum(batch_sizes) < 1.5 * len(deltas)


def test_chunk_propagation_is_correct_when_all_initial_guesses_are_wrong(spread_spark):
    chunks_df = spread_spark.range(12).selectExpr(
        "nullif(id DIV 7, 0) AS chain", "id AS place"
    )
    result_df = propagate_in_chunks(
        chunks_df,
        lambda chunk, value: [value[0] + chunk["place"]],
        [100],
        chunks_per_task=3,
    )
    expected = [100 + sum(range(idx // 7 * 7, idx)) for idx in range(12)]
    assert [row.entering[0] for row in result_df.orderBy("place").collect()] == expected


@pytest.mark.parametrize("length", [1, 2, 7, 100])
def test_chunk_transition_matrices_match_stepwise_evaluation(length):
    costs = EditCosts()
    bounds = np.array([0, length])
    rng = np.random.default_rng(length)
    for codes, exit_costs in zip(
        rng.integers(16, size=(30, length)), rng.integers(12, size=(30, 4)), strict=True
    ):
        [entry_costs] = costs.step_back(
            codes[:1], costs.costs_ahead(codes, bounds, exit_costs)[:1]
        )
        assert (
            min_plus.normalize_costs(
                (costs.least_prices(codes) + exit_costs).min(axis=1)
            )
            == min_plus.normalize_costs(entry_costs)
        ).all()
        exit_states = [
            costs.trace(codes, bounds, exit_costs, entry_state)[-1][-1]
            for entry_state in range(4)
        ]
        assert (
            costs.routes(codes, exit_costs)
            == role_edits.ONE_HOT_STATE_COSTS[exit_states]
        ).all()


def test_non_converging_conversations_take_four_passes_per_direction(
    spread_spark, monkeypatch
):
    # A single-role conversation and a long run of blank turns. Each spans 30 blocks and stays dependent on its
    # boundary values throughout.
    rows = [(1, idx, "user", f"Hello {idx}?") for idx in range(721)]
    rows += [
        (None, 0, "user", "Hi."),
        *((None, idx, "assistant", "") for idx in range(1, 720)),
    ]
    rows += [
        (None, 720, "assistant", "At last."),
        *make_random_turns(random.Random(2), 2, 60),
    ]
    store_calls = []
    original_store = rank_convergence.store
    monkeypatch.setattr(
        rank_convergence,
        "store",
        lambda *args: store_calls.append(args) or original_store(*args),
    )
    repairs = repair_conversations(
        create_small_df(spread_spark, rows, TURNS_SCHEMA),
        chunk_turns=3,
        chunks_per_task=8,
    )
    assert {
        row.conv_id: row[1:] for row in build_repair_report(repairs).collect()
    } == brute_force_repair(rows)[0]
    assert len(store_calls) == 8


def test_expected_conversation_without_turns_reports_zero_counts(spark):
    repairs = repair_conversations(create_small_df(spark, [], TURNS_SCHEMA))
    assert build_repair_report(repairs).collect() == []
    [row] = build_repair_report(
        repairs, expected=create_small_df(spark, [(4,), (4,)], "conv_id long")
    ).collect()
    assert tuple(row) == (4, *[0] * len(REPAIR_COUNT_COLUMNS), "", sha256().hexdigest())
