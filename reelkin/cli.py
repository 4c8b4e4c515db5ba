"""Command-line interface. Each command takes a SparkSession first; its other parameters become CLI arguments."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelkin import commands
from reelkin.jobs import catalog, pair_store, scoring
from reelkin.jobs.outcome import Outcome
from reelkin.session import build_session
from reelkin.sources.scratch import scratch_scope

COMMANDS: dict[str, Callable[..., Outcome]] = {
    "similar": scoring.similar_films,
    "publish-pairs": scoring.publish_pair_table,
    "score-documents": scoring.score_documents,
    "merge-catalog": catalog.merge_deliveries,
    "load-catalog": catalog.load_catalog,
    "ingest-credits": catalog.ingest_credits,
    "append-pairs": pair_store.load_append,
    "start-table": commands.start_table,
    "ingest-documents": commands.ingest_documents,
    "export-documents": commands.export_documents,
    "export-listings": commands.export_listings,
    "upsert-catalog": commands.upsert_catalog,
    "load-pair-files": commands.load_pair_files,
    "upsert-pairs": commands.upsert_pairs,
    "retitle-pairs": commands.retitle_pairs,
    "compact-pairs": commands.compact_pairs,
    "fit-vocabulary": commands.fit_vocabulary,
    "build-neighbors": commands.build_neighbors,
    "refresh-neighbors": commands.refresh_neighbors,
    "rebuild": commands.rebuild,
    "load-serving": commands.load_serving,
    "answer-baskets": commands.answer_baskets,
    "answer-searches": commands.answer_searches,
    "recommend": commands.recommend,
    "stage": commands.stage,
    "top-pairs": commands.top_pairs,
    "search": commands.search,
    "sql": commands.sql,
    "query": commands.query,
    "stream": commands.stream,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Film recommendations and catalog upkeep on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print this many rows (default: 20)",
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write all result rows to a new Parquet folder",
        )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, print its report and clean up its scratch tables."""
    options = dict(vars(args))
    job = COMMANDS[options.pop("command")]
    show_limit = options.pop("show")
    save_dir = options.pop("save")
    with scratch_scope(spark):
        result = job(spark, **options)
        result_df = result.rows
        if save_dir:
            result_df.write.parquet(save_dir)
            result_df = spark.read.parquet(save_dir)
        if show_limit:
            result_df.show(show_limit, truncate=60)
        if result.report:
            print(json.dumps(result.report))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, parsing arguments before starting Spark."""
    parser = build_parser()
    args = parser.parse_args(argv)
    with build_session(f"reelkin {args.command}") as spark:
        try:
            run_command(spark, args)
        except commands.UsageError as error:
            parser.error(str(error))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    nargs = "*" if parameter.annotation == Sequence[str] else None
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, nargs=nargs)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = int if parameter.annotation in (int, int | None) else str
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )
