"""Column expressions that find and replace text spans. Offsets are zero-based code points, with exclusive ends.

All run in near-linear time in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

# Spark scans a string from the start to find an offset, so long texts are split into blocks of 256 code points.
_BLOCK_BITS = 8


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In an array function's lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]


def _before(values: Column, index: Column, offset: Column | int = 1) -> Column:
    return coalesce(get(values, index - offset), lit(0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride at each step (Hillis-Steele scan)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, index: combine(value, _before(acc, index, stride))
        )

    return bind_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches: ``value``, ``start``, ``end`` and the gaps ``before`` and ``after``."""

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = _prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return bind_once(
        struct(values.alias("values"), split(text, pattern).alias("gaps")),
        build_matches,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by ``start``. Overlapping spans are merged and use the first one's replacement."""

    def rebuild_text(parts: Column) -> Column:
        blocks = parts["blocks"]
        max_ends = parts["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            first, last = (shiftright(offset, _BLOCK_BITS) for offset in (start, end))
            joined_blocks = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return substring(
                joined_blocks, start - shiftleft(first, _BLOCK_BITS) + 1, end - start
            )

        def build_segment(span: Column, index: Column) -> Column:
            start = _before(max_ends, index)
            return when(
                span["start"] >= start,
                concat(slice_text(start, span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}"), 0)
    parts = struct(
        blocks.alias("blocks"), _prefix_scan(spans["end"], greatest).alias("covered")
    )
    return when(size(spans) > 0, bind_once(parts, rebuild_text)).otherwise(text)
