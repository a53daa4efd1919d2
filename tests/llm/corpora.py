"""Small test corpora. All words, addresses, numbers and low-quality text are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from joulebook.sources.tables import create_small_df

_SYLLABLES = "ka lo mi ren tu sha ver ol in est dra pé nü".split()
_FUNCTION_WORDS = "the of and to in a is".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "label",
    "count",
    "lines",
    "dropped",
    "places",
    "data",
    "host",
    "_salt",
    "a.b",
)


def word(chance: random.Random) -> str:
    if chance.random() < 0.3:
        return chance.choice(_FUNCTION_WORDS)
    return "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))


def prose(chance: random.Random, n_words: int) -> str:
    sentences = (
        " ".join(word(chance) for _ in range(10)) for _ in range(max(n_words // 10, 1))
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    words = [word(chance) for _ in range(n_words)]
    return chance.choice(
        [
            " | ".join(words),
            " ".join(token + chance.choice("#$%&*") * 3 for token in words),
            " ".join(f"{token.upper()}!!" for token in words),
            " ".join(token for token in words[::4] for _ in range(4)),
        ]
    )


def make_labelled_corpus(size: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """Generate ``(doc_id, text, quality)`` rows, about 20% of which are low quality."""
    rng = random.Random(seed)
    labels = [int(rng.random() > 0.2) for _ in range(size)]
    return [
        (doc_id, (prose if label else junk)(rng, rng.randint(40, 200)), label)
        for doc_id, label in enumerate(labels)
    ]


def make_edge_case_rows(n_long_text_words: int = 80_000) -> list[tuple]:
    """Build rows covering null and empty texts, null and duplicate IDs, a duplicate row and a very long text."""
    rng = random.Random(99)
    duplicate_text = prose(rng, 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\r\n"),
        (None, prose(rng, 50)),
        (None, None),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-4, "İstanbul ÄÖ 😀 é x\x00y\x1cz"),
        (-5, prose(rng, n_long_text_words)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, ...)`` rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        create_small_df(
            spark, (row[:2] for row in rows), "doc_id long, text string"
        ).coalesce(2)
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(
        spark, ((row[0], row[2]) for row in rows), "doc_id long, quality int"
    ).coalesce(1)


def write_table(
    data_dir: Path, name: str, rows: list[tuple], **types: pa.DataType
) -> str:
    """Write a table to a dataset directory and return the directory path."""
    records = [dict(zip(types, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(types)), data_dir / f"{name}.parquet"
    )
    return str(data_dir)


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    """Write ``documents`` with conflicting extra columns and ``labels`` for labelled rows. Return the dataset path."""
    write_table(
        data_dir,
        "labels",
        [row[::2] for row in rows if len(row) == 3],
        doc_id=pa.int64(),
        quality=pa.int32(),
    )
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "score", "spans"], pa.string())
    padded_rows = [
        (*row[:2], row[1] and len(row[1]) or None, *["mine"] * len(extra_columns))
        for row in rows
    ]
    return write_table(
        data_dir,
        "documents",
        padded_rows,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
        **extra_columns,
    )


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
