"""The command line for corpus queries: ``python -m fraudsift.llm QUERY DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudsift.llm import queries
from fraudsift.sources.outputs import OutputFolder


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in corpus queries, keyed by name."""
    return {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__
        and "data_dir" in inspect.signature(func).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result under the query name, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="fraudsift.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=get_query_registry())
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("fraudsift")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    query = get_query_registry()[args.query]
    writes_datasets = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": args.output_dir} if writes_datasets else {}
    result = query(spark, args.data_dir, **options)
    OutputFolder(spark, args.output_dir).write(args.query, result).show(truncate=40)


if __name__ == "__main__":
    main()
