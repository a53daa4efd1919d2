"""Detect PII using fixed formats and by bootstrapping from their contexts (Agichtein and Gravano, 2000).

Format matches are the seeds. The words around an identifier form its context patterns, such as "call me _". Patterns
and identifiers are then scored alternately, and patterns that mostly match known identifiers are used to discover new
ones in formats that no rule covers. Uses only built-in Spark SQL functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from joulebook.llm.frames import row_key, text_or_empty, unwrap_rows, wrap
from joulebook.llm.spans import bind_once, find_matches, replace_spans
from joulebook.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from joulebook.sources.workspace import store

DISCOVERED_KIND = "identifier"
_WORD_PATTERN = r"\p{L}++"
_TWO_WORDS_PATTERN = r"^(?:\P{L}*+\p{L}*+){2}"
# No single pattern makes an identifier as certain as a seed, so confidence decays with each hop from the seeds.
_DAMPING = 0.9


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn).otherwise(
        False
    )


class PiiFormat(NamedTuple):
    """A regex pattern and the validator that its matches must pass."""

    pattern: str
    accepts: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and stack
# overflows in the regex engine on long runs of characters.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ip_address
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}
# Matches a token containing a digit, an at sign or an underscore, plus any digit groups that follow it.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9_@])(?<![A-Za-z0-9][./-])(?:\([0-9]++\) ?)?(?=(?:[A-Za-z]++[./-]?)*+[0-9_@])"
    r"[A-Za-z0-9_@]++(?:[./-][A-Za-z0-9_@]++|(?<=[0-9]) [0-9]++(?![A-Za-z_@]))*+"
)
_CANDIDATE_PATTERN = "|".join(
    [PII_FORMATS["email"].pattern, PII_FORMATS["phone"].pattern, _IDENTIFIER_PATTERN]
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern.

    At least a ``min_specificity`` fraction of the phrase's occurrences in the corpus must be next to a candidate,
    which excludes stop words like "the". The pattern must match at least ``min_support`` distinct known identifiers.
    Its confidence must also reach ``min_confidence``: this is the weighted mean confidence of the values it matches,
    where each unknown value counts as zero with weight ``unknown_weight``.

    A candidate is a match of one of the formats, or any other identifier-like token of at least ``min_length``
    characters, which excludes years and small amounts.
    """

    min_length: int = 6
    min_specificity: float = 0.5
    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.2


def _prefilter_search(text: Column, matches: Column) -> Column:
    """Skip evaluating ``matches`` if the text has no digit, underscore or at sign, since every match contains one."""
    return when(text.rlike("[0-9_@]"), matches).otherwise(array())


def _make_span(offsets: Column, kind: str) -> Column:
    order = lit([*PII_FORMATS, DISCOVERED_KIND].index(kind)).alias("order")
    return struct(
        offsets["start"].alias("start"),
        order,
        offsets["end"].alias("end"),
        lit(kind).alias("kind"),
    )


def find_format_spans(text: Column) -> Column:
    """Return the spans of all valid ``PII_FORMATS`` matches. An invalid match is not retried at a shorter length."""

    def find_spans_of_kind(kind: str) -> Column:
        valid_matches = F.filter(
            find_matches(text, PII_FORMATS[kind].pattern),
            lambda match: PII_FORMATS[kind].accepts(match["value"]),
        )
        return transform(valid_matches, lambda match: _make_span(match, kind))

    return _prefilter_search(text, concat(*map(find_spans_of_kind, PII_FORMATS)))


def _is_seed(value: Column) -> Column:
    return size(find_format_spans(value)) > 0


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _hash_phrase(*words: Column) -> Column:
    return when(words[0].isNotNull() & words[-1].isNotNull(), xxhash64(*words))


def _extract_context_phrases(match: Column) -> Column:
    """Return the hashed phrases around a match, indexed by side: one word before, two words before, two words after."""

    def hash_context(words: Column) -> Column:
        last, second_last = (
            try_element_at(words["before"], lit(index)) for index in (-1, -2)
        )
        return array(
            _hash_phrase(last),
            _hash_phrase(second_last, last),
            _hash_phrase(*(get(words["after"], n) for n in (0, 1))),
        )

    before = reverse(regexp_extract(reverse(match["before"]), _TWO_WORDS_PATTERN, 0))
    after = regexp_extract(match["after"], _TWO_WORDS_PATTERN, 0)
    return bind_once(
        struct(_words(before).alias("before"), _words(after).alias("after")),
        hash_context,
    )


def _extract_mentions(texts: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return one row per candidate occurrence: its document's ``key``, ``value``, ``start``, ``end`` and ``phrases``."""

    def to_mention(match: Column) -> Column:
        match_fields = (match[name].alias(name) for name in ("value", "start", "end"))
        return struct(*match_fields, _extract_context_phrases(match).alias("phrases"))

    def is_candidate(match: Column) -> Column:
        return (length(match["value"]) >= settings.min_length) | _is_seed(
            match["value"]
        )

    candidates = F.filter(find_matches(texts.text, _CANDIDATE_PATTERN), is_candidate)
    return store(
        texts.select(
            "key",
            inline(_prefilter_search(texts.text, transform(candidates, to_mention))),
        ),
        "mentions",
    )


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each target ``phrase`` across the whole corpus."""
    bigrams = bind_once(
        _words(col("text")),
        lambda words: arrays_zip(words, F.slice(words, 2, size(words))),
    )
    words = texts.select(inline(bigrams)).toDF("word", "next")
    phrases = words.select(
        explode(
            array(_hash_phrase(words.word), _hash_phrase(words.word, words.next))
        ).alias("phrase")
    )
    if fits_broadcast(target_phrases):
        phrases = phrases.join(broadcast(target_phrases), "phrase", "left_semi")
    return (
        phrases.groupBy("phrase")
        .agg(count("*").alias("occurrences"))
        .join(target_phrases, "phrase", "left_semi")
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the distinct edges between each ``value`` and its sufficiently specific patterns (``side``, ``phrase``)."""
    edges = mentions.select(
        "value", posexplode("phrases").alias("side", "phrase")
    ).where("phrase IS NOT NULL")
    edges = store(edges.groupBy("side", "phrase", "value").count(), "pattern-links")
    patterns = edges.groupBy("side", "phrase").agg(
        count("*").alias("values"), F.sum("count").alias("mentions")
    )
    patterns = store(patterns.where(col("values") >= settings.min_support), "patterns")
    pattern_counts = patterns.join(
        _count_phrases(texts, patterns.select("phrase")), "phrase"
    )
    specific_patterns = pattern_counts.where(
        col("mentions") >= col("occurrences") * settings.min_specificity
    )
    graph = lookup_join(edges, specific_patterns, ["side", "phrase"], ["value"]).where(
        "occurrences IS NOT NULL"
    )
    return store(graph.select("side", "phrase", "value"), "pattern-graph")


def propagate_confidence(
    graph: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Propagate confidence from the seed values through a pattern graph until an iteration finds no new values.

    Returns each known ``value`` and its ``confidence``.
    """
    known = seeds = store(
        seeds.select("value", lit(1.0).alias("confidence")).distinct(), "seeds"
    )
    prev_n_known = 0
    while (n_known := known.count()) > prev_n_known:
        prev_n_known = n_known
        support = count("confidence")
        n_unknown = count_if(isnull("confidence"))
        pattern_confidence = try_divide(
            F.sum("confidence"), support + n_unknown * settings.unknown_weight
        )
        patterns = lookup_join(graph, known, ["value"], ["phrase"]).groupBy(
            "side", "phrase"
        )
        patterns = patterns.agg(
            support.alias("support"), F.round(pattern_confidence, 9).alias("trust")
        )
        supported_patterns = patterns.where(col("support") >= settings.min_support)
        trusted_patterns = supported_patterns.where(
            col("trust") >= settings.min_confidence
        )
        matched = (
            lookup_join(graph, trusted_patterns, ["side", "phrase"], ["value"])
            .where("trust IS NOT NULL")
            .groupBy("value")
        )
        matched = matched.agg(
            (1 - product(1 - _DAMPING * col("trust"))).alias("confidence")
        )
        known = store(
            matched.join(seeds, "value", "left_anti").unionByName(seeds), "identifiers"
        )
    return known


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans``, an array of (``start``, ``end``, ``kind``), and ``redacted_text``, with placeholders like [EMAIL].

    Spans are sorted by start, with ties broken by ``PII_FORMATS`` order, and may overlap. A discovered value is tagged
    as an ``identifier`` wherever it occurs, regardless of context. A null or empty text has no spans and is redacted to
    an empty string. Patterns are scored on distinct values, so duplicate rows add no support; ids may be null.
    Time and memory are roughly linear in text length, regardless of the number of spans.
    """
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), text_or_empty(text_col).alias("text"))
    mentions = _extract_mentions(texts, settings)
    graph = _build_pattern_graph(texts, mentions, settings)
    is_seed = _is_seed(col("value"))
    discovered = propagate_confidence(graph, graph.where(is_seed), settings).where(
        ~is_seed
    )
    locations = lookup_join(
        mentions.drop("phrases"), discovered, ["value"], ["key"]
    ).where("confidence IS NOT NULL")
    locations = locations.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("places")
    )

    # Discovered identifiers are rare, so broadcast their locations when small enough to avoid shuffling the texts.
    rows = wrap(docs, key=key).join(
        broadcast_if_small(store(locations, "discoveries")), "key", "left"
    )
    text = text_or_empty(f"row.{text_col}")
    discovered_spans = transform(
        coalesce("places", array()),
        lambda offsets: _make_span(offsets, DISCOVERED_KIND),
    )
    rows = rows.withColumn(
        "spans", sort_array(concat(find_format_spans(text), discovered_spans))
    )
    return unwrap_rows(
        rows,
        spans=transform("spans", lambda span: span.dropFields("order")),
        redacted_text=replace_spans(
            text, col("spans"), lambda span: format_string("[%s]", upper(span["kind"]))
        ),
    )
