"""Command-line interface: run a job on the given paths, or a named query on a dataset directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from joulebook.jobs import exploration, merging, modelling, panel, planning, validation
from joulebook.operators.sampling import DEFAULT_SEED
from joulebook.plans.catalog import discover_queries
from joulebook.session import build_session
from joulebook.sources.tables import write_table
from joulebook.sources.workspace import Scratch

JOBS = {
    "build-panel": panel.build_panel,
    "clean-filings": panel.clean_filings,
    "merge-filings": merging.merge_filings,
    "hand-off-panel": panel.hand_off_panel,
    "import-panel": panel.import_panel,
    "explore-panel": exploration.explore_panel,
    "tune-forest": modelling.tune_forest,
    "compare-models": modelling.compare_models,
    "compare-from-filings": modelling.compare_from_filings,
    "validate-forest": validation.validate_forest,
    "model-from-filings": validation.model_from_filings,
    "segment-buildings": planning.segment_buildings,
    "set-targets": planning.set_targets,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_command(subparsers, name: str, function: Callable) -> None:
    """Register a subcommand whose positional arguments are the function's required parameters (all paths)."""
    subparser = subparsers.add_parser(
        name,
        help=_get_docstring_summary(function).replace("%", "%%"),
        description=inspect.getdoc(function),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif parameter.name == "seed":
            subparser.add_argument(
                "--seed",
                type=int,
                default=DEFAULT_SEED,
                help="for every random draw (%(default)s)",
            )
        elif parameter.name == "holdout_index":
            subparser.add_argument(
                "--holdout-index",
                help="Parquet table of test row ids (drawn if not given)",
            )
        elif parameter.name == "output":
            subparser.add_argument(
                "--output",
                help="where the query keeps its tables (a new shared folder if not given)",
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="replace PATH by the result, as Parquet"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="N",
        help="rows of the result to print (%(default)s)",
    )
    subparser.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="joulebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data set folder; see 'query --help'."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in discover_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    n_rows_to_show = options.pop("show")
    spark = build_session()
    with Scratch(spark):
        result_df = function(spark, **options)
        if save_path:
            result_df = write_table(result_df, save_path)
        result_df.show(n_rows_to_show, truncate=40)
