"""Queries that apply each operator to a full table in a dataset directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from joulebook.llm import (
    bpe,
    filter_audit,
    html_extraction,
    line_dedup,
    minhash,
    neighbours,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
)
from joulebook.llm.frames import repartition_small_input
from joulebook.llm.vocabularies import tokenizer_path
from joulebook.operators.joins import salted_lookup_join
from joulebook.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_ID_MODULUS = 100
HOLDOUT_ID_MODULUS = 5


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any metadata columns."""
    return repartition_small_input(
        spark.read.parquet(table_path(sf_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the human labels for a subset of documents: ``quality`` is 1 for good and 0 for bad."""
    return spark.read.parquet(table_path(sf_dir, "labels"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluating the classifier."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_ID_MODULUS == 0


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text digest."""
    cleaned = line_dedup.drop_common_lines(read_documents(spark, sf_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of four.
    """
    groups = simhash.near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    results = quality_rules.judge_by_rules(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, excluding itself, of each embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.where(col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    encoded = bpe.encode(
        read_documents(spark, sf_dir), tokenizer_path(BYTE_TOKENIZER), round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def piece_columns() -> list[Column | str]:
    """Return the columns for a packed piece's source span, position in its sequence and token id checksum."""
    return [
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return packing.pack_sequences(
        read_documents(spark, sf_dir), tokenizer_path(WORD_TOKENIZER)
    ).select(piece_columns())


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return html_extraction.extract_articles(
        repartition_small_input(
            spark.read.parquet(table_path(sf_dir, "pages")), "page_id"
        )
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII count per fixed format, a digest of those spans, and all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_FORMATS
        ),
        sha2(format_spans(filter_spans(*personal_data.PII_FORMATS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def classify_documents(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` using a classifier trained on the documents outside the holdout set."""
    train_labels = read_labels(docs.sparkSession, sf_dir).where(~is_held_out())
    return quality_classifier.score_quality(
        docs, quality_classifier.train_classifier(docs, train_labels)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being good, and whether it is at least 0.3."""
    scored = classify_documents(read_documents(spark, sf_dir), sf_dir)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def removed_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, and return each document's removal counts and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeats(read_documents(spark, sf_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source, count the total, good and toxic documents that each of five filters removes in every filter order."""
    flagged = filter_audit.flag_filter_failures(
        read_documents(spark, sf_dir).select("doc_id", "source", "text")
    )
    labels_by_doc = (
        read_labels(spark, sf_dir).where("doc_id IS NOT NULL").groupBy("doc_id")
    )
    labels = labels_by_doc.agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    joined = salted_lookup_join(flagged, labels, ["doc_id"], flagged.columns)
    return filter_audit.audit_filter_orders(
        joined, losses={"good_lost": col("good"), "toxic_lost": col("toxic")}
    )


def minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and the smallest id in its connected component.

    Documents are linked when their Jaccard similarity is at least 80%.
    """
    return minhash.near_duplicate_groups(
        read_documents(spark, sf_dir), minhash.MinHashSettings(shingle_words=4)
    )
