"""Command-line interface: `trawline <job> --<location> ...` and `trawline query --name <query> --data-dir <dir>`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.jobs.searching import get_query_results
from trawline.session import build_session
from trawline.settings import NUM_RESULTS
from trawline.sources.folders import PartFolder
from trawline.sources.tables import publish
from trawline.streaming.runtime import Pace


def _discover_functions(
    package: str,
) -> Iterator[tuple[Callable, list[inspect.Parameter]]]:
    """Yield each public function in a package's modules that takes `spark` first, with its remaining parameters."""
    for module_info in pkgutil.iter_modules(importlib.import_module(package).__path__):
        module = importlib.import_module(f"{package}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and "spark" in parameters
            ):
                yield function, list(parameters.values())[1:]


QUERIES = {
    function.__name__: function
    for function, parameters in _discover_functions("trawline.queries")
    if [parameter.name for parameter in parameters] == ["data_dir"]
}


def query(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory, and publish the result or show its first rows."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        publish(result_df, output)
    else:
        result_df.show(truncate=60)


def search(
    spark: SparkSession, *, text: str, index: str, docs: str, results: int = NUM_RESULTS
) -> None:
    """Search a published index for one query and print the results."""
    hits_df = get_query_results(
        spark.range(1).select(F.lit(text).alias("query_text")), index, docs, results
    )
    for hit in sorted(hits_df.collect(), key=lambda hit: hit.rank):
        print(
            f"{hit.rank}. {hit.title or hit.url} ({hit.score:.3f})\n   {hit.url}\n   {' '.join(hit.snippet.split())}"
        )


def superseded(spark: SparkSession, *, location: str) -> None:
    """Print the output directories superseded by newer writes, so a retention policy can expire them."""
    for path in PartFolder(spark, location).superseded():
        print(path)


# A job is a function whose parameters, other than `spark`, are all keyword-only. They become its CLI options.
COMMANDS = {
    function.__name__.replace("_", "-"): function
    for package in ("trawline.jobs", "trawline.streaming")
    for function, parameters in _discover_functions(package)
    if all(parameter.kind is parameter.KEYWORD_ONLY for parameter in parameters)
} | {"query": query, "search": search, "superseded": superseded}


def _add_option(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    choices: list[str] | None,
) -> None:
    option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if option_type is Pace:
        parser.add_argument(
            "--interval",
            help='keep running, with a batch this often, such as "10 seconds"',
        )
        parser.add_argument(
            "--batch-limit", type=int, help="the most files or records in one batch"
        )
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif option_type in (str, int, float) and default is parameter.empty:
        parser.add_argument(flag, type=option_type, required=True, choices=choices)
    elif option_type in (str, int, float):
        parser.add_argument(
            flag,
            type=option_type,
            default=default,
            help=None if default is None else f"default: {default}",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trawline", description="Crawl, index, rank and search with Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(
                subparser,
                parameter,
                (
                    list(QUERIES)
                    if (function, parameter.name) == (query, "name")
                    else None
                ),
            )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("batch_limit"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trawline").setLevel(logging.INFO)
    result = COMMANDS[command](build_session(f"trawline {command}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
