"""Remove boilerplate lines that are shared by many documents, using only built-in Spark SQL functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from joulebook.llm.frames import WHITESPACE, row_key, text_or_empty, unwrap_rows, wrap
from joulebook.operators.joins import lookup_join
from joulebook.sources.workspace import store

# Use two hashes: at a trillion lines, a single 64-bit hash would cause collisions between rare and common lines.
_HASH_COLUMNS = ["hash_a", "hash_b"]


def normalise_line(line: Column) -> Column:
    """Trim ASCII whitespace from both ends and lowercase ASCII letters only."""
    stripped = btrim(line, lit(WHITESPACE))
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines that, once normalised, have at least ``min_length`` code points and ``min_documents`` documents.

    Adds ``kept_text`` (the remaining lines, unchanged and in order), ``n_lines`` and ``n_dropped``. Null or empty
    text counts as one empty line. Rows with the same id count as one document, as do all rows with a null id, but
    each row's text is still cleaned separately. Counting shuffles only line hashes and positions; each text is
    shuffled once for cleaning, regardless of its length.
    """
    join_key = row_key(id_col, text_col)
    lines = split(text_or_empty(text_col), "\n")
    lines_df = docs.select(join_key.alias("key"), lines.alias("lines")).select(
        "key", posexplode_outer("lines").alias("position", "line")
    )
    lines_df = lines_df.withColumn("line", normalise_line(col("line")))
    hashes_df = lines_df.select(
        "key",
        "position",
        xxhash64("line").alias("hash_a"),
        xxhash64(lit(1), "line").alias("hash_b"),
        (length("line") >= min_length).alias("long_enough"),
    )
    hashes_df = store(hashes_df, "line-hashes").where("long_enough")

    doc_counts_df = (
        hashes_df.select(*_HASH_COLUMNS, "key.id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .count()
    )
    joined_df = lookup_join(
        hashes_df,
        doc_counts_df.where(col("count") >= min_documents),
        _HASH_COLUMNS,
        ["key", "position"],
    )
    drop_positions_df = (
        joined_df.where("count IS NOT NULL")
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )

    # Most documents lose a line, so this table is never broadcast. A shuffle hash join avoids sorting the texts.
    df = wrap(docs, key=join_key).join(
        drop_positions_df.hint("shuffle_hash"), "key", "left"
    )
    df = df.withColumns(
        {
            "lines": split(text_or_empty(f"row.{text_col}"), "\n"),
            "dropped": coalesce("dropped", array()),
        }
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unwrap_rows(
        df,
        kept_text=array_join(
            transform(kept_positions, lambda position: get("lines", position)), "\n"
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )
