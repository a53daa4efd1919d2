import random
from collections import Counter

import duckdb
import pyarrow as pa

from joulebook.llm import queries, queries_sql
from joulebook.llm.line_dedup import drop_common_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    uses_python_workers,
)


def test_query_matches_reference_sql_without_python_workers(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.DEDUPLICATED_LINES).arrow())
    result_df = queries.deduplicated_lines(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert not uses_python_workers(result_df)


def test_uses_document_frequency_and_ascii_only_normalization(spread_spark):
    cases = [
        (1, "Menu\nown\n\n MENU\t\r\nÉté", "own\n\nÉté", 2),
        (2, "menu", "", 1),
        (None, "\nmenu\nété\n", "\nété\n", 1),
        (3, " menu\nété\nrare\nrare\nrare", " menu\nété\nrare\nrare\nrare", 0),
        (4, "rare\n\nmenu", "rare\n", 1),
        (4, "rare\n\nmenu", "rare\n", 1),
        (4, "menu\nrare", "rare", 1),
        (5, "menu\nkept\n" * 50_000, "kept\n" * 50_000, 50_000),
        *((doc_id, text, text or "", 0) for doc_id, text in make_edge_case_rows()),
    ]
    rows = drop_common_lines(documents(spread_spark, cases), min_documents=3).collect()
    assert Counter(
        (row.doc_id, row.text, row.kept_text, row.n_dropped) for row in rows
    ) == Counter(cases)
    assert all(row.n_lines == (row.text or "").count("\n") + 1 for row in rows)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def test_random_texts_match_reference_implementation(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("aAbÉé \t\r", k=rng.randint(0, 4))) for _ in range(150)
    ]
    rows = [
        (rng.choice([None, *range(80)]), "\n".join(rng.choices(lines, k=n % 7)))
        for n in range(120)
    ]

    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_freq = Counter(
        line
        for _, line in {
            (doc_id, normalize(line))
            for doc_id, text in rows
            for line in text.split("\n")
        }
    )
    expected_lines = (
        [
            line
            for line in text.split("\n")
            if not normalize(line) or doc_freq[normalize(line)] < 10
        ]
        for _, text in rows
    )
    actual = drop_common_lines(documents(spark, rows)).collect()
    assert Counter((*row[:2], row.kept_text) for row in actual) == Counter(
        (*row, "\n".join(doc_lines))
        for row, doc_lines in zip(rows, expected_lines, strict=True)
    )


def test_many_rows_with_null_ids_do_not_collide(spark):
    text_expr = "if(id % 2 = 0, concat('menu\\n', id), concat(id, '\\nmenu')) AS text"
    docs_df = spark.range(400_000).selectExpr(
        "id AS number", "if(id < 10, id, NULL) AS doc_id", text_expr
    )
    assert (
        drop_common_lines(docs_df).where("kept_text = string(number)").count()
        == 400_000
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
