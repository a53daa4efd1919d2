"""Route the same rows through many deep subtrees using rank-encoded feature values.

Each node is packed into a 64-bit *step*. From high bits to low, it holds the left child's index, the complement of the
lowest rank that goes right, and the predictor. Adding a row's rank carries into the child index exactly when the row
goes right.
"""

import numpy as np

from joulebook.models.branches import Bundle
from joulebook.models.nodes import LEAF, TYPE_PREDICTOR_INDEX, left_child
from joulebook.models.rows import dense_rank_values
from joulebook.schema import PREDICTORS

_CHILD_SHIFT = 32
# Predictor indices in a step are one-based. Zero marks a leaf, which points to itself.
_RANK_SHIFT = len(PREDICTORS).bit_length()
_PREDICTOR_MASK = (1 << _RANK_SHIFT) - 1
# Small enough for a chunk to stay in the CPU cache for the whole traversal.
_TRAVERSAL_CHUNK_SIZE = 1 << 13
_LEVELS_PER_ITERATION = 4


def _encode_steps(
    left_indices: np.ndarray, min_right_ranks: np.ndarray, predictor: int
) -> np.ndarray:
    """Encode steps that lead to ``left_indices``, or to the next index for ranks of at least ``min_right_ranks``."""
    return (
        ((left_indices + 1) << _CHILD_SHIFT)
        - (min_right_ranks << _RANK_SHIFT)
        + predictor
        + 1
    )


class RankedRows:
    """Rows that are rank-encoded once and reused across subtrees. Missing values always go left."""

    def __init__(self, rows: np.ndarray):
        self._distinct = []
        self._ranks = np.empty(rows["values"].shape, np.uint32)
        for predictor, values in enumerate(rows["values"].T):
            distinct, self._ranks[:, predictor] = dense_rank_values(
                np.fmax(values, -np.inf)
            )
            self._distinct.append(distinct)
        self._ranks <<= _RANK_SHIFT

    def _steps(self, nodes: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Encode each node as a step. A property type split becomes two thresholds, with four children appended."""
        steps = np.arange(len(nodes)) << _CHILD_SHIFT
        split_indices = np.flatnonzero(nodes["predictor"] != LEAF)
        predictors = nodes["predictor"][split_indices]
        values = nodes["value"][split_indices]
        left_indices = names.searchsorted(left_child(names.take(split_indices)))
        for predictor, distinct in enumerate(self._distinct):
            selected = np.flatnonzero(predictors == predictor)
            steps[split_indices[selected]] = _encode_steps(
                left_indices[selected],
                distinct.searchsorted(values[selected], "right"),
                predictor,
            )

        selected = np.flatnonzero(predictors == TYPE_PREDICTOR_INDEX)
        type_codes = self._distinct[TYPE_PREDICTOR_INDEX]
        extra_indices = len(nodes) + 4 * np.arange(len(selected))
        steps[split_indices[selected]] = _encode_steps(
            extra_indices,
            type_codes.searchsorted(values[selected]),
            TYPE_PREDICTOR_INDEX,
        )
        upper_bound_steps = _encode_steps(
            extra_indices + 2,
            type_codes.searchsorted(values[selected], "right"),
            TYPE_PREDICTOR_INDEX,
        )
        left_steps = steps[left_indices[selected]]
        right_steps = steps[left_indices[selected] + 1]
        return np.append(
            steps,
            np.column_stack([left_steps, upper_bound_steps, right_steps, left_steps]),
        )

    def leaves(self, nodes: np.ndarray, bundle: Bundle) -> np.ndarray:
        """Return the index in ``nodes`` of the leaf that each row in the bundle reaches."""
        names = np.ascontiguousarray(nodes["name"])
        ranks = self._ranks.ravel()
        steps = self._steps(nodes, names)
        row_steps = steps.take(names.searchsorted(bundle.names)).repeat(bundle.sizes)
        for start in range(0, len(row_steps), _TRAVERSAL_CHUNK_SIZE):
            chunk = slice(start, start + _TRAVERSAL_CHUNK_SIZE)
            step = row_steps[chunk]
            row_offsets = bundle.members[chunk] * len(PREDICTORS) - 1
            active = np.arange(start, start + len(step))
            while n_remaining := np.count_nonzero(
                is_split := step & _PREDICTOR_MASK > 0
            ):
                if 3 * n_remaining < 2 * len(step):
                    row_steps[active], remaining = step, is_split.nonzero()[0]
                    step = step.take(remaining)
                    row_offsets = row_offsets.take(remaining)
                    active = active.take(remaining)
                for _ in range(_LEVELS_PER_ITERATION):
                    rank_indices = step & _PREDICTOR_MASK
                    rank_indices += row_offsets
                    step += ranks.take(rank_indices)
                    step >>= _CHILD_SHIFT
                    step = steps.take(step)
            row_steps[active] = step
        return np.right_shift(row_steps, _CHILD_SHIFT, out=row_steps)
