"""Command-line interface: ``python -m plenaria <query> --input <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plenaria import catalog
from plenaria.plans.rules.assertions import RulesBroken
from plenaria.session import build_session
from plenaria.sources.footers import SchemaMismatch
from plenaria.sources.warehouse import Warehouse, replace

# Maps a query parameter's type annotation to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "DataFrame": {"metavar": "PATH"},
    "Sequence[str]": {"nargs": "+", "metavar": "NAME"},
    "Mapping[str, Rule]": {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = spark or build_session()
    try:
        if command == "follow":
            catalog.discover_streams()[options.pop("stream")].start(
                spark, **options
            ).awaitTermination()
        else:
            _run_query(spark, catalog.discover_queries()[command], **options).show(
                truncate=False
            )
    except (RulesBroken, SchemaMismatch) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _run_query(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    source: str,
    output: str | None,
    **options,
) -> DataFrame:
    """Run ``query`` and, if ``output`` is set, save the result there under its name. Jobs write their own output."""
    if path := options.get("rows"):
        reader = spark.read.options(header=True, multiLine=True, escape='"')
        options["rows"] = (
            reader.csv(path) if path.endswith(".csv") else spark.read.parquet(path)
        )
    if "output" in inspect.signature(query).parameters:
        return query(spark, source, output=output, **options)
    result_df = query(spark, source, **options)
    if output is None:
        return result_df
    warehouse = Warehouse(spark, output)
    warehouse.commit([replace(query.__name__, result_df)])
    return warehouse.read(query.__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plenaria", description="Run a query or job on a conference database."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, needs_output: bool = False
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            dest="source",
            required=True,
            metavar="FOLDER",
            help="where the tables are",
        )
        subparser.add_argument(
            "--output",
            required=needs_output,
            metavar="FOLDER",
            help="the warehouse to write to",
        )
        return subparser

    for name, query in sorted(catalog.discover_queries().items()):
        subparser = add_command(name, re.sub(r":\w+:|`", "", inspect.getdoc(query)))
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            if parameter.name != "output":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    required=required,
                    help=(
                        None
                        if required or parameter.default is None
                        else f"default: {parameter.default}"
                    ),
                    **_ARGPARSE_KWARGS_BY_TYPE[
                        parameter.annotation.removesuffix(" | None")
                    ],
                )

    follow_parser = add_command(
        "follow", "Run a stream on the deliveries in an inbox.", needs_output=True
    )
    follow_parser.add_argument("stream", choices=sorted(catalog.discover_streams()))
    follow_parser.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="holds <table>/delivery-* folders",
    )
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running at an interval such as "1 minute"',
    )
    return parser
