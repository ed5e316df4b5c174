"""Command-line interface: ``python -m plenaria.llm <query> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plenaria.llm import queries
from plenaria.session import build_session

COMMANDS = [
    queries.quality_outliers,
    queries.quality_scores,
    queries.language_model_scores,
    queries.boilerplate_free_texts,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.piece_encodings,
    queries.stored_token_ids,
    queries.mixture_shards,
    queries.converted_archives,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, writing its result to ``<output>/result`` and any generated files to ``<output>/files``."""
    parser = argparse.ArgumentParser(
        prog="plenaria.llm", description="Run one step of preparing a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query).splitlines()[0].replace("%", "%%"),
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="where the tables or archives are",
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="a new folder to write to"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    kwargs = (
        {"output": f"{options.output}/files"}
        if "output" in inspect.signature(options.query).parameters
        else {}
    )
    options.query(spark or build_session(), options.input, **kwargs).write.parquet(
        f"{options.output}/result"
    )


if __name__ == "__main__":
    main()
