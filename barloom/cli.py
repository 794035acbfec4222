"""Command-line interface for running a batch job, streaming job or query on a folder of input tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from barloom.commands import Jobs, LiveJobs
from barloom.queries.catalogue import get_query_catalogue
from barloom.session import create_session
from barloom.settings import QUICK_TRAINING, ResearchSettings, apply_overrides
from barloom.sources.publishing import publish

logger = logging.getLogger("barloom")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalogue().items():
            print(f"{name:32}{query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(args.master)
    if args.command == "live":
        _run_live(spark, args)
        return
    if args.command == "query":
        result = publish(
            get_query_catalogue()[args.name](spark, args.data),
            f"{args.output}/{args.name}",
        )
    else:
        jobs = Jobs(
            spark,
            args.data,
            args.output,
            _load_settings(args),
            args.day_files,
            args.csv_files,
        )
        result = getattr(jobs, args.command)()
    logger.info(
        "%s wrote its results under %s: %d rows",
        args.command,
        args.output,
        result.count(),
    )


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = f"{args.output}/live/{args.name}"
    jobs = LiveJobs(
        spark, args.data, args.output, _load_settings(args), args.source, folder
    )
    job, stream = getattr(jobs, args.name)()
    logger.info("following %s and writing under %s", args.source, folder)
    if args.every:
        job.writer(stream).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(stream)


def _load_settings(args: argparse.Namespace) -> ResearchSettings:
    settings = (
        ResearchSettings(training=QUICK_TRAINING) if args.quick else ResearchSettings()
    )
    return (
        apply_overrides(settings, json.loads(args.settings.read_text()))
        if args.settings
        else settings
    )


def _get_job_descriptions(cls: type) -> dict[str, str]:
    return {
        name: job.__doc__
        for name, job in vars(cls).items()
        if callable(job) and not name.startswith("_")
    }


def _parser() -> argparse.ArgumentParser:
    paths = argparse.ArgumentParser(add_help=False)
    paths.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, each named NAME.parquet",
    )
    paths.add_argument(
        "--output", required=True, help="folder under which results are written"
    )
    paths.add_argument("--master", help="Spark master; by default that of spark-submit")
    tuning = argparse.ArgumentParser(add_help=False)
    tuning.add_argument(
        "--settings",
        type=Path,
        help="JSON file with the settings that differ from the defaults",
    )
    tuning.add_argument(
        "--quick",
        action="store_true",
        help="train small ensembles after a short search",
    )
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--day-files",
        help="read day files from this folder instead of the day_files table",
    )
    files.add_argument(
        "--csv-files",
        help="read CSV files from this folder instead of the csv_files table",
    )
    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--source", required=True, help="folder in which the job's input files land"
    )
    stream.add_argument(
        "--every",
        help="keep running and look this often, such as '1 minute'; by default look once",
    )

    parser = argparse.ArgumentParser(
        prog="barloom", description="Market-bar research on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for name, description in _get_job_descriptions(Jobs).items():
        commands.add_parser(name, parents=[paths, files, tuning], help=description)
    live = commands.add_parser("live", help="Run a job on a stream.").add_subparsers(
        dest="name", required=True
    )
    for name, description in _get_job_descriptions(LiveJobs).items():
        live.add_parser(name, parents=[paths, stream, tuning], help=description)
    commands.add_parser("list", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", parents=[paths], help="Write the result of one ready-made query."
    )
    query.add_argument("name", choices=get_query_catalogue(), metavar="NAME")
    return parser
