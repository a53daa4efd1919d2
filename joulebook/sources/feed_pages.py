"""Read and parse the downloaded JSON pages of the yearly feeds.

A *fetch* is one download of a page: ``fetch_id``, ``src_year``, ``page_no`` and the file's text in ``body``.
It is *readable* if the entire body is a single well-formed JSON array of objects. If a page has several readable
fetches, the one with the highest ``fetch_id`` is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_size,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode,
    raise_error,
    regexp_extract,
    when,
)

from joulebook.functions.aggregates import row_count
from joulebook.functions.numbers import constant
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.schema import FEED_FIELDS, NOT_AVAILABLE
from joulebook.sources.file_trees import read_files
from joulebook.sources.tables import write_table
from joulebook.sources.workspace import materialize

PAGE_KEY = ("src_year", "page_no")
FEED_ORDER = ("page_no", "record_no")

FEED_RECORD_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in FEED_FIELDS) + ">"
)
# The cheapest schema to parse that still distinguishes objects from other JSON values.
MINIMAL_RECORD_SCHEMA = "struct<property_id: string>"
_GENERIC_RECORD_SCHEMA = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_PAGE_FILE_PATTERN = r"/(-?\d+)/page-(-?\d+)-fetch-(-?\d+)\.json$"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of files named ``<year>/page-<page_no>-fetch-<fetch_id>.json`` as fetches.

    An empty file yields a fetch with an empty body.
    """
    pages = read_files(spark, folder, "*.json")
    return pages.select(
        *_parse_page_path(col("path")), col("content").cast("string").alias("body")
    )


def _parse_page_path(path: Column) -> list[Column]:
    valid_path = when(path.rlike(_PAGE_FILE_PATTERN), path).otherwise(
        raise_error(concat(lit("Misnamed page: "), path))
    )
    return [
        regexp_extract(valid_path, _PAGE_FILE_PATTERN, 3)
        .cast("bigint")
        .alias("fetch_id"),
        regexp_extract(valid_path, _PAGE_FILE_PATTERN, 1).cast("int").alias("src_year"),
        regexp_extract(valid_path, _PAGE_FILE_PATTERN, 2)
        .cast("bigint")
        .alias("page_no"),
    ]


def parse_fetches(
    fetches: DataFrame, record_schema: str = FEED_RECORD_SCHEMA
) -> DataFrame:
    """Add a ``records`` column with the objects of each body in order, or null if the fetch is unreadable.

    By default, Spark parses a single object as an array and ignores text after the closing bracket. The body is
    therefore wrapped in an envelope with a trailing sentinel, which is parsed at the expected position only if the
    body is exactly one complete array.
    """
    sentinel = "string(xxhash64(body))"
    envelope = concat(
        lit('{"items":['),
        "body",
        lit(',[{"property_id":"'),
        expr(sentinel),
        lit('"}]]}'),
    )
    parsed_envelope = from_json(
        envelope,
        f"items array<array<{record_schema}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = expr(
        f"_opened.broken IS NULL AND get(get(_opened.items, 1), 0)['property_id'] = {sentinel}"
        " AND forall(get(_opened.items, 0), record -> record IS NOT NULL)"
    )
    # Wrapping the expression in a generator parses the body once, however many downstream filters reference it.
    parsed = fetches.withColumn("_opened", explode(array(parsed_envelope)))
    return parsed.withColumn("records", when(is_valid, get("_opened.items", 0))).drop(
        "_opened"
    )


def is_readable() -> Column:
    """Return a condition that is true if a parsed fetch is readable."""
    return isnotnull("records")


def explode_page_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed fetches into one row per record, with its 1-based position and the feed fields as strings."""
    exploded = parsed.select(
        *PAGE_KEY, "fetch_id", posexplode("records").alias("position", "record")
    )
    return exploded.select(
        *PAGE_KEY, (col("position") + 1).alias("record_no"), "fetch_id", "record.*"
    )


def get_latest_readable_fetches(parsed: DataFrame) -> DataFrame:
    """Return the latest readable fetch of each page."""
    return first_per_key(parsed.where(is_readable()), PAGE_KEY, [desc("fetch_id")])


def load_feed_records(fetches: DataFrame, folder: str) -> DataFrame:
    """Return the records from the latest readable fetch of each page.

    The JSON is parsed once and staged in ``folder``. Unreadable fetches are quarantined, with their raw body, in its
    ``state=unreadable`` partition.
    """
    staged = parse_fetches(fetches).select(
        "fetch_id",
        *PAGE_KEY,
        "records",
        when(~is_readable(), col("body")).alias("body"),
        when(is_readable(), "readable").otherwise("unreadable").alias("state"),
    )
    readable = write_table(staged, folder, "state").where("state = 'readable'")
    # Only the keys are shuffled to find refetched pages, which are normally few enough to broadcast.
    refetched = (
        readable.groupBy(*PAGE_KEY)
        .agg(F.max("fetch_id").alias("used_id"), row_count())
        .where("n_rows > 1")
    )
    joined = lookup_join(
        readable, refetched.drop("n_rows"), PAGE_KEY, spread_by=["fetch_id"]
    )
    return explode_page_records(joined.where("used_id IS NULL OR used_id = fetch_id"))


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Label each fetch ``used``, ``superseded`` or ``unreadable``, and mark pages with no readable fetch as lost."""
    parsed = parse_fetches(fetches, MINIMAL_RECORD_SCHEMA)
    record_counts = materialize(
        parsed.select("fetch_id", *PAGE_KEY, array_size("records").alias("n_records"))
    )
    used_ids = (
        record_counts.where("n_records IS NOT NULL")
        .groupBy(*PAGE_KEY)
        .agg(F.max("fetch_id").alias("used_id"))
    )
    status = (
        when(isnull("n_records"), "unreadable")
        .when(col("fetch_id") == col("used_id"), "used")
        .otherwise("superseded")
    )
    return lookup_join(
        record_counts, used_ids, PAGE_KEY, spread_by=["fetch_id"]
    ).select(
        "fetch_id",
        *PAGE_KEY,
        status.alias("status"),
        "n_records",
        isnull("used_id").alias("page_lost"),
    )


def compute_field_coverage(fetches: DataFrame) -> DataFrame:
    """Per feed and top-level key, count the records that have it, fill it, or mark it as not available.

    Needed fields are listed even where no record has them, which is how a renamed field shows up.
    """
    # Shrink the shuffle by first reducing each value to a flag for whether it is the not-available marker.
    flags = expr(
        f"transform(records, record -> transform_values(record, (key, text) -> text = '{NOT_AVAILABLE}'))"
    )
    latest_fetches = get_latest_readable_fetches(
        parse_fetches(fetches, _GENERIC_RECORD_SCHEMA).withColumn("flags", flags)
    )
    records = latest_fetches.select("src_year", explode("flags").alias("record"))
    # Append a null entry to each record so that the same aggregation also counts the records.
    entries = records.select(
        "src_year", inline(array_append(map_entries("record"), lit(None)))
    )
    counts = materialize(
        entries.groupBy("src_year", col("key").alias("field_name")).agg(
            row_count("n_present"),
            count("value").alias("n_filled"),
            count_if("value").alias("n_not_available"),
        )
    )
    feed_totals = counts.where("field_name IS NULL").select(
        "src_year", col("n_present").alias("n_records")
    )
    required_fields = constant(list(FEED_FIELDS), "array<string>")
    count_cols = ("n_present", "n_filled", "n_not_available")
    field_counts = (
        counts.where("field_name IS NOT NULL")
        .join(
            feed_totals.select(
                "src_year", explode(required_fields).alias("field_name")
            ),
            ["src_year", "field_name"],
            "full",
        )
        .fillna(0, count_cols)
    )
    is_required = array_contains(required_fields, col("field_name")).alias("is_needed")
    coverage = lookup_join(
        field_counts, feed_totals, ["src_year"], spread_by=["field_name"]
    )
    return coverage.select(
        "src_year", "field_name", is_required, "n_records", *count_cols
    )
