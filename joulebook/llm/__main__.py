"""Apply a single text operator to a Parquet table and write its full output as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from joulebook.llm import bpe, minhash, neighbours, packing, simhash
from joulebook.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from joulebook.llm.filter_audit import audit_filter_orders, flag_filter_failures
from joulebook.llm.html_extraction import extract_articles
from joulebook.llm.line_dedup import drop_common_lines
from joulebook.llm.personal_data import find_personal_data
from joulebook.llm.quality_classifier import score_quality, train_classifier
from joulebook.llm.quality_rules import judge_by_rules
from joulebook.llm.substring_dedup import remove_repeats
from joulebook.session import build_session
from joulebook.sources.workspace import Scratch


def _classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return score_quality(docs, train_classifier(docs, labels))


def _search(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    return neighbours.search(neighbours.build_index(vectors), queries)


def _pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    return packing.assemble_sequences(packing.pack_sequences(docs, tokenizer))


def _audit_filters(docs: DataFrame) -> DataFrame:
    return audit_filter_orders(flag_filter_failures(docs))


def _repair(turns: DataFrame) -> DataFrame:
    return get_repaired_turns(repair_conversations(turns))


def _report_repairs(turns: DataFrame) -> DataFrame:
    return build_repair_report(repair_conversations(turns))


class Command(NamedTuple):
    """A CLI subcommand: an operator and the name of its extra argument, if any (a second table or a tokenizer file)."""

    purpose: str
    operator: Callable[..., DataFrame]
    extra: str | None = None


COMMANDS = {
    "extract-articles": Command("the article of each web page", extract_articles),
    "judge-by-rules": Command(
        "rule statistics and a verdict per document", judge_by_rules, "labels"
    ),
    "classify-quality": Command(
        "the probability that each document is good", _classify, "labels"
    ),
    "drop-common-lines": Command(
        "each text without the lines that many share", drop_common_lines
    ),
    "drop-near-duplicates": Command(
        "one document of each group of near copies", simhash.drop_near_duplicates
    ),
    "group-by-minhash": Command(
        "each document's group of similar texts", minhash.near_duplicate_groups
    ),
    "audit-filters": Command(
        "what five filters remove from each source, in every order", _audit_filters
    ),
    "repair-conversations": Command(
        "the turns of each conversation after its cheapest repair", _repair
    ),
    "report-repairs": Command(
        "each conversation's faults and the edits that mend them", _report_repairs
    ),
    "remove-repeats": Command(
        "each text without long strings that occur twice", remove_repeats
    ),
    "redact": Command(
        "spans of personal data, and each text without them", find_personal_data
    ),
    "encode": Command("the byte-level BPE ids of each text", bpe.encode, "tokenizer"),
    "decode": Command("the text of each row of ids", bpe.decode, "tokenizer"),
    "pack": Command("padded training sequences", _pack, "tokenizer"),
    "search": Command("the ten nearest embeddings of each query", _search, "queries"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m joulebook.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="OPERATOR")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=f"Write {command.purpose}."
        )
        subparser.add_argument("table")
        if command.extra:
            subparser.add_argument("extra", metavar=command.extra)
        subparser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    spark = build_session()
    command = COMMANDS[options.name]
    inputs = [spark.read.parquet(options.table)]
    if command.extra:
        inputs.append(
            options.extra
            if command.extra == "tokenizer"
            else spark.read.parquet(options.extra)
        )
    with Scratch(spark):
        command.operator(*inputs).write.parquet(options.output)


if __name__ == "__main__":
    main()
