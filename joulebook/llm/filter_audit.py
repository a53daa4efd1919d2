"""Audit how many rows each filter in a cleaning pipeline removes, under every possible filter order.

Rows are aggregated once, to a count per group and set of failed filters. These counts determine how many rows each
*coalition* (subset) of filters removes. A step's removals are the difference between two coalitions, and a filter's
Shapley value is a least-squares fit over all coalitions, so no filter order is ever executed against the data.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from joulebook.functions.numbers import constant
from joulebook.llm.frames import text_or_empty, unwrap_rows, wrap
from joulebook.llm.shapley import shapley_coefficients
from joulebook.llm.spans import bind_once
from joulebook.operators.joins import salted_lookup_join
from joulebook.sources.workspace import store

# Flag columns added by ``flag_filter_failures``, keyed by the letter that identifies each filter in an order.
FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}
MAX_FILTERS = 7
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, player: int, before: int>>"


def flag_filter_failures(
    docs: DataFrame,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 2,
    symbol_pattern: str = "[#$%&*|]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with five boolean columns indicating which ``FILTERS`` each document fails.

    Words are case-sensitive, and the uppercase percentage is the share of A-Z among all code points. Null text is
    treated as empty, so it is too short and a duplicate of other empty texts. ``is_copy`` is true when a document with
    a smaller id has the same text, so a repeated row is not a duplicate of itself, and a null id is neither flagged
    nor treated as the original. Texts of any length are read once, in full, and are never shuffled.
    """
    text = text_or_empty(text_col)

    def build_word_flags(words: Column) -> Column:
        n_words, n_distinct = (
            F.size(arr).cast("long") for arr in (words, array_distinct(words))
        )
        is_repetitive = 100 * n_distinct < min_distinct_percent * n_words
        return struct(
            (n_words < min_words).alias("too_short"), is_repetitive.alias("repetitive")
        )

    n_uppercase = octet_length(text) - octet_length(regexp_replace(text, "[A-Z]+", ""))
    flagged_df = wrap(
        docs,
        without=text_col,
        id=col(id_col),
        digest=unhex(sha2(text, 256)),
        words=bind_once(
            regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_word_flags
        ),
        shouting=100 * n_uppercase.cast("long")
        > max_uppercase_percent * length(text).cast("long"),
        has_symbols=text.rlike(symbol_pattern),
    )
    flagged_df = store(flagged_df, "filter-verdicts")
    originals_df = flagged_df.groupBy("digest").agg(
        F.min("id").alias("original"), count("digest").alias("n_copies")
    )
    originals_df = store(originals_df.where("n_copies > 1"), "copied-texts")
    return unwrap_rows(
        salted_lookup_join(
            flagged_df, originals_df, ["digest"], ["id"], counted_in="n_copies"
        ),
        too_short=col("words.too_short"),
        repetitive=col("words.repetitive"),
        shouting=col("shouting"),
        has_symbols=col("has_symbols"),
        is_copy=coalesce(col("id") > col("original"), lit(False)),
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def count_coalition_removals(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    group_key: Column,
    count_conditions: Sequence[Column],
) -> DataFrame:
    """Count the rows that each filter coalition removes, returning ``part``, ``n_rows`` and ``removals`` per group.

    ``removals[i][c]`` is the number of rows matching ``count_conditions[i]`` that coalition c removes. Coalitions are
    bitmasks in which bit j represents ``fail_conditions[j]``. Each group is partially aggregated before the shuffle,
    to one row per set of failed filters.
    """
    failure_mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions)
    )
    flagged_df = df.select(group_key, failure_mask, array(*count_conditions)).toDF(
        "part", "failed", "kinds"
    )
    counts = array(
        *(count_if(col("kinds")[i]) for i in range(len(count_conditions)))
    ).alias("tallies")
    mask_counts_df = flagged_df.groupBy("part", "failed").agg(
        count("failed").alias("n"), counts
    )
    groups_df = mask_counts_df.groupBy("part").agg(
        F.sum("n"), collect_list(struct("failed", "tallies"))
    )

    def count_removed(metric_idx: Column, coalition: Column) -> Column:
        removed_cells = F.filter(
            "cells", lambda cell: cell["failed"].bitwiseAND(coalition) != 0
        )
        return _total(
            transform(removed_cells, lambda cell: cell["tallies"][metric_idx])
        )

    metric_indices, coalitions = (
        sequence(lit(0), lit(size - 1))
        for size in (len(count_conditions), 1 << len(fail_conditions))
    )
    removals = transform(
        metric_indices,
        lambda i: transform(coalitions, lambda coalition: count_removed(i, coalition)),
    )
    return groups_df.toDF("part", "n_rows", "cells").select(
        "part", "n_rows", removals.alias("removals")
    )


def _steps(filter_ids: Sequence[str]) -> list[dict]:
    """List every step of every filter order, with its filter and the bitmask of filters applied before it."""
    return [
        {
            "filter_order": "".join(filter_ids[filter_idx] for filter_idx in order),
            "step": step + 1,
            "filter": filter_ids[order[step]],
            "player": order[step],
            "before": sum(1 << filter_idx for filter_idx in order[:step]),
        }
        for order in permutations(range(len(filter_ids)))
        for step in range(len(filter_ids))
    ]


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, Column | str] = FILTERS,
    part_col: str = "source",
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``. ``filters`` maps letters to failure conditions.

    Each row counts the input rows ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    already removed) and ``unique_fails`` (failing only its filter). Each entry in ``losses`` adds a column counting
    the removed rows that match its condition. ``shapley`` is the filter's Shapley value multiplied by the number of
    orders, which equals its total removals across all orders.

    Null conditions are treated as false, and a null ``part_col`` value as an empty string. Duplicate rows are counted
    individually. An empty input has no groups and so produces an empty result.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"Every order can be listed for 1 to {MAX_FILTERS} filters")
    losses, group_key = dict(losses or {}), coalesce(
        col(part_col).cast("string"), lit("")
    )
    fail_conditions = [
        col(condition) if isinstance(condition, str) else condition
        for condition in filters.values()
    ]
    removals_df = count_coalition_removals(
        df, fail_conditions, group_key, [lit(True), *losses.values()]
    )

    removal_counts = col("removals")[0]
    coefficients = constant(shapley_coefficients(len(filters)), "array<array<bigint>>")
    shapley_values = transform(
        coefficients,
        lambda weights: _total(zip_with(weights, removal_counts, lambda w, n: w * n)),
    )
    steps_df = removals_df.withColumn("values", shapley_values).select(
        "*", inline(constant(_steps(list(filters)), _STEPS_SCHEMA))
    )
    full_mask = lit((1 << len(filters)) - 1)
    filter_bit = expr("shiftleft(1, player)")
    prior_mask = col("before")

    def count_step_removals(metric_idx: int) -> Column:
        return (
            col("removals")[metric_idx][prior_mask + filter_bit]
            - col("removals")[metric_idx][prior_mask]
        )

    return steps_df.select(
        "part",
        "filter_order",
        "step",
        (col("n_rows") - removal_counts[prior_mask + filter_bit]).alias("kept"),
        count_step_removals(0).alias("removed"),
        (removal_counts[filter_bit] - count_step_removals(0)).alias("redundant"),
        (removal_counts[full_mask] - removal_counts[full_mask - filter_bit]).alias(
            "unique_fails"
        ),
        *(
            count_step_removals(metric_idx).alias(name)
            for metric_idx, name in enumerate(losses, 1)
        ),
        col("values")[col("player")].alias("shapley"),
        "filter",
    )
