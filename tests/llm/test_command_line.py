from joulebook.llm.__main__ import main
from joulebook.llm.queries import BYTE_TOKENIZER
from joulebook.llm.vocabularies import tokenizer_path
from tests.llm.corpora import make_edge_case_rows, write_documents


def test_encode_decode_round_trip_and_pack(spark, tmp_path):
    documents_path = (
        f"{write_documents(tmp_path, make_edge_case_rows(10))}/documents.parquet"
    )
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    main(["encode", documents_path, tokenizer_file, f"{tmp_path}/ids"])
    main(["decode", f"{tmp_path}/ids", tokenizer_file, f"{tmp_path}/texts"])
    main(["pack", documents_path, tokenizer_file, f"{tmp_path}/sequences"])
    rows = spark.read.parquet(f"{tmp_path}/texts").collect()
    assert [row.decoded_text for row in rows] == [
        text or "" for _, text in make_edge_case_rows(10)
    ]
    [sequence] = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sequence.n_tokens == sum(row.n_tokens + 1 for row in rows)
