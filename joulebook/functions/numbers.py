"""Row-wise arithmetic, bucketing and formatting."""

import json
from collections.abc import Mapping, Sequence
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    format_string,
    from_json,
    get,
    lit,
    nullif,
    try_divide,
    try_element_at,
    when,
)


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sending it to the JVM in a single call regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_label_index(label: Column, label_to_index: Mapping[str, float]) -> Column:
    """Look up a label's index, or null. Spark map lookups are linear scans, so labels are hashed into small buckets."""
    buckets = [{} for _ in range(len(label_to_index) // 4 + 1)]
    for name, index in label_to_index.items():
        buckets[crc32(name.encode()) % len(buckets)][name] = index
    bucket_id = (F.crc32(label) % len(buckets)).cast("int")
    return try_element_at(
        get(constant(buckets, "array<map<string, double>>"), bucket_id), label
    )


def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the value's 1-based bucket index. A value equal to a boundary falls in the lower bucket."""
    return sum(
        ((value > boundary).cast("int") for boundary in boundaries),
        when(value.isNotNull(), 1),
    )


def level_index(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a label in a short list of levels, or null if it is not listed."""
    return nullif(
        array_position(constant(list(levels), "array<string>"), value), lit(0)
    ).cast("int")


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the change from the baseline as a fraction of the baseline, or null if the baseline is zero."""
    return try_divide(value - baseline, baseline)


def percent_text(ratio: Column) -> Column:
    """Format a ratio as a percentage such as ``-31.2%``: one decimal, half-even rounding, no negative zero."""
    return when(
        ratio.isNotNull(), format_string("%.1f%%", bround(ratio * 100, 1) + 0.0)
    )
