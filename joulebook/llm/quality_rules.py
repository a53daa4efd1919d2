"""Filter low-quality text on word, symbol and repetition counts, using two fixed rules and an isolation forest."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, col, greatest, lit

from joulebook.llm.frames import get_valid_labels, text_or_empty
from joulebook.llm.isolation_forest import IsolationForest, grow_tree
from joulebook.operators.sampling import sample_exactly
from joulebook.sources.workspace import store
from joulebook.workers import make_row_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_short_words",
    "n_doubled_words",
)
# Isolation forest features as (numerator, denominator). Ratios keep a text from being an outlier just for its length.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_doubled_words", "n_words"),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SCORE_BINS = 1000


@dataclass(frozen=True)
class RuleSettings:
    """Rule thresholds and forest size. The forest is fitted on at most ``n_trees * rows_per_tree`` labelled rows."""

    min_words: int = 20
    max_repeat_percent: int = 30
    n_trees: int = 100
    rows_per_tree: int = 256
    seed: int = 0


def _count_repeated_window_words(word_ids: np.ndarray) -> int:
    """Count the words covered by windows that occur more than once. Prefix doubling assigns exact window ids."""
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        distinct, window_ids = np.unique(
            window_ids[:-width] * len(word_ids) + window_ids[width:],
            return_inverse=True,
        )
        if len(distinct) == len(window_ids):
            return 0
        width *= 2
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` of a UTF-8 text. Words are split on ASCII whitespace, and blank lines are ignored."""

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    return (
        len(words),
        int(word_lengths.sum()) - count_bytes(_CONTINUATION_BYTES),
        count_bytes(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_window_words(word_ids),
        len(lines),
        count_bytes(ascii_uppercase.encode()),
        count_bytes(punctuation.encode()),
        int(np.count_nonzero(word_lengths <= SHORT_WORD_BYTES)),
        int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
    )


def rule_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and ``STATISTICS``, which are all 0 for a null or empty text."""
    stats_udf = make_row_udf(
        docs.sparkSession,
        text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    stats_df = docs.select(
        col(id_col).alias("id"),
        stats_udf(text_or_empty(text_col).cast("binary")).alias("statistics"),
    )
    return stats_df.select(col("id").alias(id_col), "statistics.*")


def _compute_ratio_features() -> Column:
    return array(
        *(col(numer) / greatest(col(denom), lit(1)) for numer, denom in RATIO_FEATURES)
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES))


def fit_forest(good_docs: DataFrame, settings: RuleSettings) -> IsolationForest:
    """Fit the forest on a hash-based sample of good documents, so that common low-quality text is still anomalous."""
    features = good_docs.select("id", _compute_ratio_features().alias("shares"))
    sample = sample_exactly(
        features, settings.n_trees * settings.rows_per_tree, "id", settings.seed
    ).toArrow()
    size = min(settings.rows_per_tree, len(sample))
    if size < 2:
        return IsolationForest([], size)
    points = _to_feature_matrix(sample.sort_by("id")["shares"].combine_chunks())
    depth = math.ceil(math.log2(size))
    rng = np.random.default_rng(settings.seed)
    subsamples = (
        rng.choice(points, size, replace=False) for _ in range(settings.n_trees)
    )
    return IsolationForest(
        [
            grow_tree(rows, depth, (settings.seed, i))
            for i, rows in enumerate(subsamples)
        ],
        size,
    )


def find_best_threshold(histogram: Sequence[tuple[int, int, int]]) -> float:
    """Return the maximum score to keep, given rows of (score in thousandths rounded up, label, document count).

    The threshold minimizes misclassifications, taking the median candidate on ties. It is 1 with no bad documents.
    """
    counts = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for score_bin, label, n_docs in histogram:
        counts[label, score_bin] = n_docs
    bad_kept, good_kept = counts.cumsum(axis=1)
    errors = bad_kept + good_kept[-1] - good_kept
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        1.0
        if best_bins[-1] == _SCORE_BINS
        else int(best_bins[len(best_bins) // 2]) / _SCORE_BINS
    )


def judge_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleSettings = RuleSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Return each row's id and ``STATISTICS``, with ``base_failed``, ``anomaly_score`` and the ``kept`` flag.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Any other text is kept
    if its score is at or below a threshold calibrated on the labelled rows (1 good, 0 bad). Without at least two good
    rows and one bad row, only the base rules apply. Duplicate rows get the same result, and null ids are treated as
    unlabelled. Statistics are computed on the full text, without truncation.
    """
    too_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    df = store(
        rule_statistics(docs, id_col, text_col).toDF("id", *STATISTICS),
        "rule-statistics",
    )
    df = df.withColumn(
        "base_failed", (col("n_words") < settings.min_words) | too_repetitive
    )
    labelled = store(
        df.where("NOT base_failed").join(
            get_valid_labels(labels, id_col, label_col), "id"
        ),
        "labelled",
    )
    forest = docs.sparkSession.sparkContext.broadcast(
        fit_forest(labelled.where("label = 1"), settings)
    )

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.value.score(_to_feature_matrix(features)))

    binned_scores = labelled.select(
        ceil(score(_compute_ratio_features()) * _SCORE_BINS).alias("step"), "label"
    )
    threshold = find_best_threshold(
        binned_scores.groupBy("step", "label").count().collect()
    )
    df = df.withColumn("anomaly_score", score(_compute_ratio_features()))
    df = df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") <= threshold)
    )
    return df.withColumnRenamed("id", id_col)
