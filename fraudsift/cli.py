"""CLI for running the study, loading or classifying exports, running queries and showing data."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudsift import queries
from fraudsift.plans.ingest import load_exports
from fraudsift.plans.serving import classify_exports
from fraudsift.plans.study import run_study
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.ingest import current_log, load_new_exports
from fraudsift.streaming.late_labels import decision_table

# Merge-on-read datasets, whose parts must be merged by id.
_KEYED_TABLES = {"current_log": current_log, "decisions": decision_table}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module_info.name and not name.startswith("_"):
                registry[name] = func
    return registry


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fraudsift").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("fraudsift")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "study":
        result = run_study(spark, args.input_dir, args.output_dir, args.seed)
    elif args.command == "load":
        result = load_exports(args.input_dir, OutputFolder(spark, args.output_dir))
    elif args.command == "load-new":
        result = load_new_exports(args.input_dir, OutputFolder(spark, args.output_dir))
    elif args.command == "classify":
        model_folder = OutputFolder(spark, args.model_dir)
        output = OutputFolder(spark, args.output_dir)
        result = classify_exports(model_folder, args.input_dir, output)
    elif args.command == "show":
        output = OutputFolder(spark, args.output_dir)
        name = args.dataset
        result = (
            _KEYED_TABLES[name](output).read()
            if name in _KEYED_TABLES
            else output.read(name)
        )
    else:
        result = _run_query(spark, args)
    result.show(args.rows, truncate=40)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_query_registry()[args.query]
    query_params = inspect.signature(query).parameters
    options = {
        name: vars(args)[name]
        for name in ("output_dir", "seed")
        if name in query_params
    }
    result = query(spark, args.data_dir, **options)
    if args.output_dir and "output_dir" not in query_params:
        return OutputFolder(spark, args.output_dir).write(args.query, result)
    return result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraudsift", description="Fraud analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=25, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    study = commands.add_parser(
        "study", help="run or resume the whole study on CSV exports"
    )
    load = commands.add_parser("load", help="load CSV exports into a typed table")
    load_new = commands.add_parser(
        "load-new", help="append the exports not loaded so far"
    )
    classify = commands.add_parser(
        "classify", help="apply a saved best classifier to CSV exports"
    )
    classify.add_argument("model_dir", help="the output folder of a study")
    for command in (study, load, load_new, classify):
        command.add_argument("input_dir", help="the folder of CSV files")
        command.add_argument("output_dir")

    run = commands.add_parser("run", help="run one query")
    run.add_argument("query", choices=get_query_registry(), metavar="query")
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.add_argument("--output-dir", help="where to keep the result")
    for command in (study, run):
        command.add_argument("--seed", type=int, default=0)

    show = commands.add_parser("show", help="print a dataset that a job has written")
    show.add_argument("output_dir")
    show.add_argument("dataset")
    return parser
