"""Find exact splits, without shuffling rows, for the top nodes of each tree (``trunks``) that are too large for a task.

Each pass over the rows builds a histogram of every predictor for each pending node. That gives the gain of every
threshold between two bins, and an upper bound on the gain inside a bin. The next pass subdivides only the bins whose
bound reaches the best gain, until each holds a single value. The resulting split matches that of a sort-based search.
All pending nodes of all trees share the same passes.

Most splits are unbalanced, so only the lighter child's histogram is built from its rows. The heavier child (``heir``)
gets its histogram by subtracting that from the parent's. Histograms are stored in a table between passes and are never
collected to the Spark driver.
"""

import pickle
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from joulebook.models import nodes as tree_nodes
from joulebook.models.nodes import (
    LEAF,
    MIN_INHERITED_ERROR_RATIO,
    NODE_DTYPE,
    ROOT,
    TOLERANCE,
    TYPE_PREDICTOR_INDEX,
    ColumnCache,
    TreeEnsemble,
    SplitCandidates,
    split_gain,
)
from joulebook.models.routing import Router
from joulebook.models.rows import dense_rank_values, iter_row_arrays
from joulebook.operators.sampling import sample_exactly
from joulebook.sources.workspace import Scratch
from joulebook.workers import Batches, flatten_binary_array, map_arrow_partitions

_BIN_BITS = 7
_EDGE_SAMPLE = 1 << 13
# Predictors whose initial bins form at most this many combinations share a joint histogram.
_JOINT_BINS = 1 << 11
# Limits on the broadcast size of a pass, and on the number of partial histograms a task merges per node.
_NODES_PER_PASS = 1 << 14
_MERGED_AT_ONCE = 1 << 10
_BATCH_BYTES = 1 << 20
# Evaluating fewer split searches than this takes less time than launching a task.
_FEW_SEARCHES = 32
# Assumed maximum rounding error of histogram subtraction, relative to the squared error computed directly from rows.
_ROUNDING = 1e-12

# Sums of weights, deviations from the node mean (``excess``) and squared deviations, for values in [``low``, ``high``].
_SUMS = [
    ("low", "<f8"),
    ("high", "<f8"),
    ("weight", "<f8"),
    ("excess", "<f8"),
    ("squares", "<f8"),
]
# ``cell`` is the histogram key: the parent index (a predictor, or later a bin) times 2**32, plus the sub-bin index.
_TALLY = np.dtype([("cell", "<i8"), *_SUMS])
_BIN = np.dtype(
    [("predictor", "<i8"), *_SUMS, ("weight_before", "<f8"), ("excess_before", "<f8")]
)
_TALLIES_OF_NODE = pa.schema({"name": pa.int64(), "tallies": pa.binary()})
# A node followed by any children, its ``bins`` and ``tallied_error`` as in ``_SplitSearch``, and its initial histogram
# (``kept``) if the search identified by ``name`` needs it. A finalized node has empty bins.
_OUTCOME = pa.schema(
    {
        "nodes": pa.binary(),
        "bins": pa.binary(),
        "tallied_error": pa.float64(),
        "name": pa.int64(),
        "kept": pa.binary(),
    }
)


class _SplitSearch(NamedTuple):
    """A pending node and the candidate bins that may contain or border its best split (None before the first pass).

    ``heir`` is the heavier sibling, if it needs this node's histogram for subtraction. ``tallied_error`` is the squared
    error of the nearest ancestor whose histogram was built directly from rows.
    """

    node: np.ndarray
    bins: np.ndarray | None = None
    heir: np.ndarray | None = None
    tallied_error: float = 0.0


def compute_initial_bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Compute each predictor's first-pass bin edges from sample quantiles. The edges do not affect the fitted trees."""
    [sample] = iter_row_arrays(
        sample_exactly(rows, _EDGE_SAMPLE, "key").toArrow().to_batches()
    )
    quantiles = np.linspace(0, 1, 1 << _BIN_BITS)
    edges = []
    for values in sample["values"].T:
        distinct = np.unique(values)
        edges.append(
            distinct
            if len(distinct) <= len(quantiles)
            else np.quantile(values, quantiles, method="lower")
        )
    return edges


def _merged(tallies: np.ndarray) -> np.ndarray:
    tallies = tallies.take(np.argsort(tallies["cell"], kind="stable"))
    starts = np.flatnonzero(np.diff(tallies["cell"], prepend=-1))
    merged = tallies.take(starts)
    for field, _ in _SUMS:
        merged[field] = (
            {"low": np.minimum, "high": np.maximum}
            .get(field, np.add)
            .reduceat(tallies[field], starts)
        )
    return merged


def _init_histogram(
    parent_indices: np.ndarray | int, steps: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zeroed histogram with the value range of each occupied cell, and each value's index into it."""
    n_steps = steps.max(initial=0) + 1
    cell_ids, indices = tree_nodes.numbered(parent_indices * n_steps + steps)
    histogram = np.zeros(len(cell_ids), _TALLY)
    histogram["cell"] = cell_ids // n_steps << 32 | cell_ids % n_steps
    for field, reducer, initial in (
        ("low", np.minimum, np.inf),
        ("high", np.maximum, -np.inf),
    ):
        reducer.at(bounds := np.full(len(cell_ids), initial), indices, values)
        histogram[field] = bounds
    return histogram, indices


def _sum_by_index(
    indices: np.ndarray, size: int, packed_stats: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum statistics by index. ``packed_stats`` holds ``weight + 1j * excess``, so a single scan sums both."""
    np.add.at(sums := np.zeros(size, complex), indices, packed_stats)
    return sums, np.bincount(indices, squares, size)


def _fill_histogram(
    template: np.ndarray, indices: np.ndarray, *stats: np.ndarray
) -> bytes:
    sums, squares = _sum_by_index(indices, len(template), *stats)
    nonempty = (sums.real > 0).nonzero()[0]
    histogram = template.take(nonempty)
    sums = sums.take(nonempty)
    histogram["weight"], histogram["excess"], histogram["squares"] = (
        sums.real,
        sums.imag,
        squares.take(nonempty),
    )
    return histogram.tobytes()


class _JointBins(NamedTuple):
    """Initial bins of predictors that are aggregated jointly: first by each row's ``combination`` of bins, then by bin.

    ``places[p, c]`` is the index, in the zeroed histogram ``blank``, of predictor ``p``'s bin in combination ``c``.
    """

    blank: np.ndarray
    combination: np.ndarray
    places: np.ndarray

    def filled(self, row_indices: np.ndarray, *stats: np.ndarray) -> bytes:
        sums = _sum_by_index(
            self.combination.take(row_indices).astype(np.intp),
            self.places.shape[1],
            *stats,
        )
        nonempty = (sums[0].real > 0).nonzero()[0]
        per_predictor = (
            np.concatenate([stat.take(nonempty)] * len(self.places)) for stat in sums
        )
        return _fill_histogram(
            self.blank, self.places.take(nonempty, axis=1).ravel(), *per_predictor
        )


def _joint_bins(columns: ColumnCache, edges: list[np.ndarray]) -> list[_JointBins]:
    templates, codes, groups = {}, {}, []
    for predictor, bin_edges in enumerate(edges):
        values = columns[predictor]
        bin_ids = (
            values.astype(int)
            if predictor == TYPE_PREDICTOR_INDEX
            else np.searchsorted(bin_edges, values)
        )
        templates[predictor], indices = _init_histogram(predictor, bin_ids, values)
        codes[predictor] = indices.astype(np.min_scalar_type(len(templates[predictor])))
    while codes:
        max_combinations = max(
            _JOINT_BINS, min(len(templates[predictor]) for predictor in codes)
        )
        selected, combination, indices = tree_nodes.combine_low_cardinality_columns(
            codes, max_combinations
        )
        group_templates, codes = [templates[predictor] for predictor in selected], {
            key: codes[key] for key in codes.keys() - selected
        }
        offsets = np.cumsum([0, *map(len, group_templates[:-1])])
        groups.append(
            _JointBins(
                np.concatenate(group_templates), combination, indices + offsets[:, None]
            )
        )
    return groups


class _BinnedRows(ColumnCache):
    """Rows with their initial joint bins (``groups``). Predictors are rank-encoded and decoded on first access."""

    def __init__(self, rows: np.ndarray, edges: list[np.ndarray]):
        columns = ColumnCache(rows)
        self.n_rows = len(rows)
        self.groups = _joint_bins(columns, edges)
        self._ranked = {
            name: dense_rank_values(columns[name])
            for name in (*range(len(edges)), "fold")
        }
        self.update({name: columns[name] for name in ("key", "label")})

    def __missing__(self, name: str | int) -> np.ndarray:
        distinct, ranks = self._ranked[name]
        # Restore the canonical dtype: an unpickled array has a copy of it, which makes ``ufunc.at`` many times slower.
        self[name] = distinct.view(distinct.dtype.type).take(ranks)
        return self[name]


def _iter_binned_rows(
    batches: Batches, edges: list[np.ndarray]
) -> Iterator[_BinnedRows]:
    """Deserialize batches produced by ``bin_rows``, or bin raw batches on the fly."""
    for first_batch in (batches := iter(batches)):
        if "binned" in first_batch.schema.names:
            yield from (
                pickle.loads(record.as_buffer()) for record in first_batch["binned"]
            )
        else:
            yield from (
                _BinnedRows(rows, edges)
                for rows in iter_row_arrays(chain([first_batch], batches))
            )


def bin_rows(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Bin the rows once for all passes, into ``binned`` records of a few megabytes that total under half the input size."""

    def serialize_batches(batches: Batches) -> Batches:
        for binned in _iter_binned_rows(batches, edges):
            yield pa.record_batch(
                {"binned": [pickle.dumps(binned, pickle.HIGHEST_PROTOCOL)]}
            )

    return map_arrow_partitions(rows, serialize_batches, "binned binary")


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map doubles to integers, preserving order. Equal-width bins of these separate any two values within ten passes."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> 63, ~bits, bits | np.uint64(1 << 63))


def _subdivide_bins(
    bins: np.ndarray, columns: ColumnCache, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a zeroed histogram of sub-bins, plus the histogram index and row index of each value that falls in one."""
    low = bins["low"].copy()
    high = bins["high"].copy()
    parts = []
    low_ints = _to_sortable_ints(low)
    widths = ((_to_sortable_ints(high) - low_ints) >> _BIN_BITS) + np.uint64(1)
    for predictor in np.unique(bins["predictor"][low < high]).tolist():
        predictor_bins = np.flatnonzero((bins["predictor"] == predictor) & (low < high))
        values = columns[predictor].take(row_indices)
        in_range = np.flatnonzero(
            (low[predictor_bins[0]] <= values) & (values <= high[predictor_bins[-1]])
        )
        bin_indices = predictor_bins.take(
            np.searchsorted(high[predictor_bins[:-1]], values := values.take(in_range))
        )
        in_bin = np.flatnonzero(low.take(bin_indices) <= values)
        bin_indices = bin_indices.take(in_bin)
        values = values.take(in_bin)
        sub_bins = (
            (_to_sortable_ints(values) - low_ints.take(bin_indices))
            // widths.take(bin_indices)
        ).astype(np.int64)
        parts.append(
            (bin_indices, sub_bins, values, row_indices.take(in_range.take(in_bin)))
        )
    *histogram_args, row_indices = map(np.concatenate, zip(*parts, strict=True))
    return *_init_histogram(*histogram_args), row_indices


def _build_node_histograms(
    columns: _BinnedRows,
    grove: TreeEnsemble,
    ancestors: np.ndarray,
    searches: Mapping[int, _SplitSearch],
) -> Iterator[tuple[int, bytes]]:
    for node_id, row_indices in Router(ancestors, columns).reaching(searches):
        node, bins, *_ = searches[node_id]
        if bins is not None:
            template, bin_indices, row_indices = _subdivide_bins(
                bins, columns, row_indices
            )
        weight = grove.weights(node_id >> 32, columns, row_indices)
        if not len(in_bag := np.flatnonzero(weight > 0)):
            continue
        row_indices, weight = row_indices.take(in_bag), weight.take(in_bag)
        packed_stats, deviations = (
            weight.astype(complex),
            columns["label"].take(row_indices) - node["mean"].item(),
        )
        packed_stats.imag = weighted_deviations = np.multiply(
            weight, deviations, out=weight
        )
        squares = np.multiply(weighted_deviations, deviations, out=deviations)
        if bins is None:
            yield node_id, b"".join(
                group.filled(row_indices, packed_stats, squares)
                for group in columns.groups
            )
        else:
            yield node_id, _fill_histogram(
                template, bin_indices.take(in_bag), packed_stats, squares
            )


def _build_partition_histograms(
    batches: Batches, edges: list[np.ndarray], state: Broadcast
) -> Batches:
    for binned in _iter_binned_rows(batches, edges):
        histograms = _build_node_histograms(binned, *state.value)
        for first_record in histograms:
            buffer = [first_record]
            n_bytes = len(first_record[1])
            while n_bytes < _BATCH_BYTES and (record := next(histograms, None)):
                buffer.append(record)
                n_bytes += len(record[1])
            yield pa.record_batch(
                list(map(list, zip(*buffer, strict=True))), _TALLIES_OF_NODE
            )


def _histogram_to_bins(tallies: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Convert a histogram to bins with prefix sums, continuing from those of the subdivided ``parents``."""
    parent_indices = tallies["cell"] >> 32
    bins = parents.take(parent_indices)
    group_starts = np.searchsorted(parent_indices, parent_indices)
    for field, _ in _SUMS:
        bins[field] = tallies[field]
    for field in ("weight", "excess"):
        prefix_sums = np.cumsum(tallies[field]) - tallies[field]
        bins[f"{field}_before"] += (prefix_sums - prefix_sums[group_starts]) * (
            bins["predictor"] != TYPE_PREDICTOR_INDEX
        )
    return bins


def _recenter_histogram(tallies: np.ndarray, shift: np.ndarray) -> None:
    """Update the deviation sums in place for a center that is higher by ``shift``."""
    tallies["squares"] -= shift * (2 * tallies["excess"] - tallies["weight"] * shift)
    tallies["excess"] -= tallies["weight"] * shift


def _subtract_sibling_histogram(
    parent: np.ndarray, sibling: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Subtract a child's initial histogram from its parent's, whose center is ``shift`` above that child's mean."""
    remainder, sibling, indices = (
        parent.copy(),
        sibling.copy(),
        np.searchsorted(parent["cell"], sibling["cell"]),
    )
    _recenter_histogram(sibling, shift)
    for field in ("weight", "excess", "squares"):
        remainder[field][indices] -= sibling[field]
    return remainder[remainder["weight"] > 0]


def _init_node_bins(node: np.ndarray, tallies: np.ndarray) -> np.ndarray:
    """Set a node's statistics from its initial histogram, which is centered on an estimated mean, and return its bins."""
    first_histogram = tallies[tallies["cell"] >> 32 == 0]
    node["weight"] = first_histogram["weight"].sum()
    shift = first_histogram["excess"].sum() / node["weight"]
    node["value"] = node["mean"] = node["mean"] + shift
    node["sse"] = np.maximum(
        first_histogram["squares"].sum() - node["weight"] * shift**2, 0
    )
    _recenter_histogram(tallies, shift)
    predictors = np.zeros((tallies["cell"][-1] >> 32) + 1, _BIN)
    predictors["predictor"] = np.arange(len(predictors))
    return _histogram_to_bins(tallies, predictors)


def compute_gain_bounds(bins: np.ndarray, total_weight: float) -> np.ndarray:
    """Compute an upper bound on the gain of any threshold inside each bin or at its edges, given the node's weight.

    If all labels in a bin were equal, the gain would peak at an edge. By the Cauchy-Schwarz inequality, their variance
    can add at most the second term to its square root.
    """
    weight_before = bins["weight_before"]
    weight = bins["weight"]
    weight_after = total_weight - weight_before - weight
    cum_deviation = bins["excess_before"] + bins["excess"]
    edge_gain = np.maximum(
        split_gain(weight_before, total_weight - weight_before, bins["excess_before"]),
        split_gain(total_weight - weight_after, weight_after, cum_deviation),
    )
    bin_sse = np.maximum(
        bins["squares"] * (1 + TOLERANCE) - bins["excess"] ** 2 / weight, 0
    )
    bin_sse[bins["low"] == bins["high"]] = 0
    denominator = np.sqrt(weight_before * weight_after) + np.sqrt(
        (weight_before + weight) * (weight_after + weight)
    )
    return (
        np.sqrt(edge_gain) + np.sqrt(bin_sse * total_weight * weight) / denominator
    ) ** 2


def _refine_split_search(
    grove: TreeEnsemble, node: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the node and its remaining candidate bins or, once all are single-valued, the node with any children and None."""
    [total_weight], predictor = node["weight"], bins["predictor"]
    cum_weight = bins["weight_before"] + bins["weight"]
    cum_deviation = bins["excess_before"] + bins["excess"]
    next_bins = np.roll(bins, -1)
    is_type = predictor == TYPE_PREDICTOR_INDEX
    has_neighbour = (next_bins["predictor"] == predictor) & (
        next_bins["weight_before"] == cum_weight
    )
    has_indicator = bins["low"] > grove.trees["first_type"][node["name"] >> 32]
    is_valid = np.where(is_type, has_indicator, has_neighbour) & (
        np.minimum(cum_weight, total_weight - cum_weight) >= grove.min_side
    )
    gain = split_gain(cum_weight, total_weight - cum_weight, cum_deviation) * is_valid
    split_value = np.where(
        is_type,
        bins["low"],
        tree_nodes.midpoint_threshold(bins["high"], next_bins["low"]),
    )

    is_sampled = grove.draws(node["name"], grove.column_of(predictor, split_value))
    if (is_sampled & is_valid).any():
        min_gains = np.where(is_sampled, gain[is_sampled].max(), np.inf)
    else:
        # Any column may turn out to be the first that can split the node, so prune each against its own best gain.
        np.maximum.at(best_gains := np.zeros(predictor.max() + 1), predictor, gain)
        min_gains = best_gains[predictor] * ~is_type
    candidate_bins = bins[
        np.where(is_type, gain, compute_gain_bounds(bins, total_weight))
        >= min_gains * (1 - 2 * TOLERANCE)
    ]
    if (candidate_bins["low"] < candidate_bins["high"]).any():
        return node, candidate_bins

    grove.accept_best(
        node,
        [
            SplitCandidates(
                np.zeros(is_valid.sum(), int),
                predictor[is_valid],
                split_value[is_valid],
                gain[is_valid],
            )
        ],
    )
    if node["predictor"] == LEAF:
        return node, None
    [best_index] = np.flatnonzero(
        is_valid & (predictor == node["predictor"]) & (split_value == node["value"])
    )
    # The cumulative sums describe the left child of a threshold split, but the right child of a property type split.
    children = tree_nodes.create_leaves(
        tree_nodes.left_child(node["name"])
        + [is_type[best_index], ~is_type[best_index]]
    )
    children["weight"] = cum_weight[best_index], total_weight - cum_weight[best_index]
    children["mean"] = (
        node["mean"]
        + np.array([cum_deviation[best_index], -cum_deviation[best_index]])
        / children["weight"]
    )
    return np.append(node, children), None


def _merge_table_histograms(table: pa.Table) -> np.ndarray:
    return _merged(
        flatten_binary_array(table["tallies"].drop_null().combine_chunks())[0].view(
            _TALLY
        )
    )


def _merge(table: pa.Table) -> pa.Table:
    return table.select(["name", "source"])[:1].append_column(
        "tallies", [[_merge_table_histograms(table).tobytes()]]
    )


def _order_children_by_weight(children: np.ndarray) -> np.ndarray:
    """Return the lighter child, then the heavier one."""
    return children[np.argsort(children["weight"], kind="stable"), None]


def _outcome(
    grove: TreeEnsemble, search: _SplitSearch, tallies: np.ndarray, limit: int
) -> dict:
    """Refine a split search, retaining the node's initial histogram while it or its heavier child is still pending."""
    node, bins, _, ancestor_sse = search
    has_variance = node["sse"] > node["weight"] * (TOLERANCE * node["mean"]) ** 2
    nodes, bins = (
        _refine_split_search(grove, node, bins)
        if has_variance & grove.may_split(node)
        else (node, None)
    )
    result = {"nodes": nodes.tobytes(), "bins": b"", "tallied_error": ancestor_sse}
    if bins is not None:
        return result | {
            "bins": bins.tobytes(),
            "name": node["name"].item(),
            "kept": tallies.tobytes(),
        }
    if not (nodes["weight"][1:] > limit).any():
        return result
    light_child, heavy_child = _order_children_by_weight(nodes[1:])
    _recenter_histogram(tallies := tallies.copy(), heavy_child["mean"] - node["mean"])
    return result | {"name": light_child["name"].item(), "kept": tallies.tobytes()}


def _outcomes(
    grove: TreeEnsemble,
    search: _SplitSearch,
    tallies: np.ndarray,
    kept: np.ndarray,
    limit: int,
) -> Iterator[dict]:
    """Yield results for a search's node and its heavier sibling, from the new (``tallies``) and stored (``kept``) histograms."""
    node, bins, heavy_sibling, ancestor_sse = search._replace(node=search.node.copy())
    if bins is not None:
        bins = np.append(
            bins[bins["low"] == bins["high"]], _histogram_to_bins(tallies, bins)
        )
        bins = bins.take(np.lexsort([bins["low"], bins["predictor"]]))
        yield _outcome(grove, _SplitSearch(node, bins, None, ancestor_sse), kept, limit)
        return
    bins = _init_node_bins(node, tallies)
    if heavy_sibling is None or node["weight"] > limit:
        yield _outcome(
            grove, _SplitSearch(node, bins, None, node["sse"].item()), tallies, limit
        )
    if heavy_sibling is None:
        return
    sibling_histogram = _subtract_sibling_histogram(
        kept, tallies, heavy_sibling["mean"] - node["mean"]
    )
    bins = _init_node_bins(heavy_sibling := heavy_sibling.copy(), sibling_histogram)
    bins["squares"] += _ROUNDING * ancestor_sse
    if heavy_sibling["sse"] > MIN_INHERITED_ERROR_RATIO * ancestor_sse:
        yield _outcome(
            grove,
            _SplitSearch(heavy_sibling, bins, None, ancestor_sse),
            sibling_histogram,
            limit,
        )
    else:
        yield {"nodes": heavy_sibling.tobytes()}


def _choose_splits(table: pa.Table, state: Broadcast, limit: int) -> pa.Table:
    (ensemble, _, searches), node_id = state.value, table["name"][0].as_py()
    stored_histogram = b"".join(table["kept"].drop_null().to_pylist())
    if node_id not in searches:
        return pa.Table.from_pylist(
            [{"name": node_id, "kept": stored_histogram}], _OUTCOME
        )
    results = _outcomes(
        ensemble,
        searches[node_id],
        _merge_table_histograms(table),
        np.frombuffer(stored_histogram, _TALLY),
        limit,
    )
    return pa.Table.from_pylist(list(results), _OUTCOME)


def _one_pass(
    rows: DataFrame,
    n_tasks: int,
    edges: list[np.ndarray],
    state: Broadcast,
    limit: int,
    last: DataFrame | None,
) -> DataFrame:
    """Run one histogram pass and return each search's ``_OUTCOME`` rows. ``last`` is the previous pass's output."""
    histograms = map_arrow_partitions(
        rows,
        partial(_build_partition_histograms, edges=edges, state=state),
        "name long, tallies binary",
    )
    histograms = histograms.withColumn("source", spark_partition_id().cast("long"))
    while n_tasks > _MERGED_AT_ONCE:
        n_tasks = -(-n_tasks // _MERGED_AT_ONCE)
        bucketed = histograms.withColumn(
            "source", expr(f"source DIV {_MERGED_AT_ONCE}")
        )
        histograms = bucketed.groupBy("name", "source").applyInArrow(
            _merge, "name long, source long, tallies binary"
        )
    histograms = histograms.select(
        "name", "tallies", lit(None).cast("binary").alias("kept")
    )
    if last is not None:
        histograms = histograms.unionByName(
            last.select("name", "kept").dropna(subset="name"), allowMissingColumns=True
        )
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        len(state.value[-1]) // _FEW_SEARCHES + 1,
    )
    by_node = histograms.repartition(n_partitions, "name").groupBy("name")
    return by_node.applyInArrow(
        lambda table: _choose_splits(table, state, limit), from_arrow_schema(_OUTCOME)
    )


def _plan_next_pass(
    results: DataFrame, limit: int
) -> tuple[list[np.ndarray], list[_SplitSearch]]:
    """Return the nodes finalized by a pass, and the split searches to run next."""
    finalized, searches = [], []
    for packed_nodes, bins, ancestor_sse in (
        results.drop("name", "kept").dropna(subset="nodes").collect()
    ):
        node, children = np.split(np.frombuffer(packed_nodes, NODE_DTYPE), [1])
        if bins is None:
            searches.append(_SplitSearch(node))
        elif bins:
            searches.append(
                _SplitSearch(node, np.frombuffer(bins, _BIN), None, ancestor_sse)
            )
        else:
            finalized += [node, children[children["weight"] <= limit]]
        if (children["weight"] > limit).any():
            light_child, heavy_child = _order_children_by_weight(children)
            searches.append(_SplitSearch(light_child, None, heavy_child, ancestor_sse))
    return finalized, searches


def _count_trees_within_budget(
    trunks: np.ndarray, pending: Mapping[int, _SplitSearch], max_nodes: int
) -> int:
    """Count the leading trees whose finalized and pending nodes total at most ``max_nodes``. Always at least one."""
    sibling_ids = (
        search.heir["name"] for search in pending.values() if search.heir is not None
    )
    tree_sizes = np.bincount(
        np.unique(
            np.concatenate(
                [trunks["name"], np.fromiter(pending, np.int64), *sibling_ids]
            )
        )
        >> 32
    )
    return max(int(np.searchsorted(np.cumsum(tree_sizes), max_nodes, side="right")), 1)


def grow_top_trees(
    rows: DataFrame,
    grove: TreeEnsemble,
    edges: list[np.ndarray],
    mean: float,
    limit: int,
    max_nodes: int,
) -> np.ndarray:
    """Split all nodes with weight over ``limit``, subject to the stopping criteria. ``mean`` approximates the label mean.

    Nodes are counted after each pass, and trailing trees are dropped as needed to stay within ``max_nodes``. The result
    therefore holds all top nodes of the leading trees, and the caller resumes from the first dropped tree.
    """
    spark_context = rows.sparkSession.sparkContext
    n_tasks = rows.rdd.getNumPartitions()
    roots = tree_nodes.create_leaves(np.arange(len(grove.trees)) << 32 | ROOT)
    roots["mean"] = mean
    top_nodes, pending = roots[:0], {
        int(root["name"][0]): _SplitSearch(root) for root in roots[:, None]
    }
    results, scratch_spaces = None, []
    try:
        while pending:
            searches = {
                node_id: pending.pop(node_id)
                for node_id in list(islice(reversed(pending), _NODES_PER_PASS))
            }
            ancestors = top_nodes[
                np.searchsorted(
                    top_nodes["name"],
                    tree_nodes.get_ancestors(np.array(list(searches))),
                )
            ]
            state = spark_context.broadcast((grove, ancestors, searches))
            scratch_spaces.append(scratch := Scratch(rows.sparkSession))
            results = scratch.store(
                _one_pass(rows, n_tasks, edges, state, limit, results),
                "tallies",
                bulky=True,
            )
            state.destroy()
            if len(scratch_spaces) > 1:
                scratch_spaces.pop(0).release()
            finalized, next_searches = _plan_next_pass(results, limit)
            top_nodes = tree_nodes.concat_nodes([top_nodes, *finalized])
            pending |= {search.node["name"].item(): search for search in next_searches}
            if len(top_nodes) + 2 * len(pending) > max_nodes:
                end_id = _count_trees_within_budget(top_nodes, pending, max_nodes) << 32
                top_nodes, pending = top_nodes[top_nodes["name"] < end_id], {
                    node_id: pending[node_id] for node_id in pending if node_id < end_id
                }
                roots = roots[roots["name"] < end_id]
    finally:
        for scratch in scratch_spaces:
            scratch.release()
    # A root with no sampled rows has no histogram. Its weight is zero, so it is left for a single task to handle.
    return tree_nodes.concat_nodes(
        [top_nodes, roots[~np.isin(roots["name"], top_nodes["name"])]]
    )
