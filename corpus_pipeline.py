"""Pipeline from raw documents to packed training sequences: classify, remove boilerplate, deduplicate, redact, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. Every stage except the last
preserves the input schema, including extra columns, and all stages accept an empty DataFrame.
Texts are never truncated, and ids may be null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from joulebook.llm import line_dedup, packing, personal_data, queries, simhash
from joulebook.llm.frames import repartition_small_input
from joulebook.llm.vocabularies import tokenizer_path
from joulebook.sources.tables import table_path
from joulebook.sources.workspace import Scratch


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the other columns in a struct so operator outputs cannot overwrite them."""
    return repartition_small_input(docs, "doc_id").select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )


def _restore_columns(
    nested_df: DataFrame, original_df: DataFrame, **overrides
) -> DataFrame:
    overrides = {"text": col("text")} | overrides
    return nested_df.select(
        *(
            overrides.get(name, col("others")[name]).alias(name)
            for name in original_df.columns
        )
    )


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    """Replace the text with the operator's output and update ``n_chars``. Null and unchanged texts are left as is."""
    changed_text = when(col(output) != col("text"), col(output))
    text = coalesce(changed_text, "text")
    n_chars = coalesce(length(changed_text), "others.n_chars")
    return _restore_columns(
        operator(_nest_other_columns(docs)), docs, text=text, n_chars=n_chars
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out the documents it rejects.

    Null text is scored as empty, the threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return _restore_columns(
        queries.classify_documents(_nest_other_columns(docs), sf_dir).where(
            "predicted = 1"
        ),
        docs,
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. All rows are kept, even if their text becomes empty.

    Rows with the same id count as one document, and null text stays null.
    """
    return _apply_text_operator(docs, line_dedup.drop_common_lines, "kept_text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash group. All texts without words form one group.

    Duplicate rows are reduced to one. Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    return simhash.drop_near_duplicates(repartition_small_input(docs, "doc_id"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. All rows are kept, including duplicates; null text stays null."""
    return _apply_text_operator(docs, personal_data.find_personal_data, "redacted_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per document piece with its token ids.

    Null text is treated as empty, and duplicate rows are packed once per occurrence.
    """
    pieces_df = packing.pack_sequences(
        repartition_small_input(docs, "doc_id"), tokenizer_path(queries.WORD_TOKENIZER)
    )
    return pieces_df.select(*queries.piece_columns(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet for the next stage to read.

    Each intermediate output is deleted once the next is written, so a completed run leaves no unredacted copies.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    previous_scratch = Scratch(spark)
    for name, stage in STAGES:
        output_scratch = Scratch(spark)
        with Scratch(spark):
            docs = output_scratch.store(stage(spark, docs, sf_dir), name)
        previous_scratch.release()
        previous_scratch = output_scratch
    return docs
