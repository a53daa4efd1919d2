"""Shapley values as exact constrained least squares (Charnes, Golany, Keane and Rousseau, 1988).

The values are the additive model that best fits all coalition payoffs under the Shapley kernel, subject to
efficiency: they sum to the payoff of the grand coalition. A coalition is a bitmask with one bit per player.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import comb, factorial

type Matrix = Sequence[Sequence[Fraction | int]]


def solve_exactly(matrix: Matrix, rhs: Matrix) -> Matrix:
    """Solve a nonsingular linear system for each column of ``rhs``, using Gauss-Jordan elimination on rationals."""
    rows = [
        [Fraction(value) for value in (*left, *right)]
        for left, right in zip(matrix, rhs, strict=True)
    ]
    for col in range(len(rows)):
        pivot_row = rows.pop(next(i for i in range(col, len(rows)) if rows[i][col]))
        unit_row = [value / pivot_row[col] for value in pivot_row]
        rows = [
            [
                value - row[col] * unit_value
                for value, unit_value in zip(row, unit_row, strict=True)
            ]
            for row in rows
        ]
        rows.insert(col, unit_row)
    return [row[len(rows) :] for row in rows]


def kernel_weight(coalition: int, n_players: int) -> Fraction:
    """Return a coalition's Shapley kernel weight. The empty and grand coalitions act as constraints and get 0."""
    size = coalition.bit_count()
    if size in (0, n_players):
        return Fraction(0)
    return Fraction(n_players - 1, comb(n_players, size) * size * (n_players - size))


def shapley_coefficients(n_players: int) -> list[list[int]]:
    """Return, per player, the coefficients on the coalition payoffs that give its Shapley value times ``n_players!``.

    The normal matrix is the same for every game and the right-hand side is linear in the payoffs. Solving once, with
    one right-hand side per coalition, therefore covers any number of games.
    """
    players = range(n_players)
    coalitions = range(1 << n_players)
    weights = [
        [kernel_weight(mask, n_players) * (mask >> player & 1) for mask in coalitions]
        for player in players
    ]
    masks_by_player = [
        [mask for mask in coalitions if mask >> player & 1] for player in players
    ]
    normal_matrix = [
        [sum(row[mask] for mask in masks) for masks in masks_by_player]
        for row in weights
    ]
    # The last equation is the efficiency constraint, and the last unknown is its Lagrange multiplier.
    kkt_matrix = [*([*row, 1] for row in normal_matrix), [1] * n_players + [0]]
    *solution, _ = solve_exactly(
        kkt_matrix, [*weights, [int(mask == coalitions[-1]) for mask in coalitions]]
    )
    return [
        [int(coefficient * factorial(n_players)) for coefficient in row]
        for row in solution
    ]
