"""Command-line interface: `shelfcast JOB --data LOCATION --out LOCATION`."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.jobs import JOBS, Job
from shelfcast.policy import Policy
from shelfcast.session import build_session
from shelfcast.sources.database import Database
from shelfcast.sources.stores import Location, open_store
from shelfcast.streaming.runner import DEFAULT_TRIGGER_CONFIG, TriggerConfig

# argparse settings for flags that are passed directly to the job parameter of the same name.
JOB_FLAGS = {
    "start": {
        "required": True,
        "help": "first order time to load; a bare date means midnight",
    },
    "end": {
        "required": True,
        "help": "last order time to load; a bare date means midnight",
    },
    "run_name": {
        "help": "name under which finished stages are recorded (default: the date range)"
    },
    "forecast": {"help": "table in --data with one predicted_qty per sku and day"},
    "plan": {"help": "purchase plan table in --data (default: the baseline plan)"},
    "budget": {
        "type": Decimal,
        "help": "money to spend (default: half of what the plan costs)",
    },
    "csv_folder": {
        "help": "where to export the plan as CSV (default: beside the table; a database needs one)"
    },
    "single_file": {
        "action": "store_true",
        "help": "write one file instead of one per task",
    },
    "split_files": {
        "action": "store_true",
        "help": "read each file with many tasks; needs strict quoting",
    },
    "places": {"type": int, "help": "products to list per month"},
    "trees": {"type": int, "nargs": "+", "help": "tree counts to compare"},
    "depths": {"type": int, "nargs": "+", "help": "tree depths to compare"},
}


def _parse_policy_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name not in {field.name for field in dataclasses.fields(Policy)}:
        raise argparse.ArgumentTypeError(f"{name} is not a policy setting")
    return name, json.loads(value)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("--data", required=True, help="folder or JDBC URL of the input")
    parser.add_argument(
        "--out", required=True, help="folder or JDBC URL for the results"
    )
    parser.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON file of settings for JDBC URLs",
    )
    if "policy" in parameters:
        parser.add_argument(
            "--set",
            type=_parse_policy_setting,
            action="append",
            metavar="NAME=VALUE",
            help="see Policy",
        )
    if "pace" in parameters:
        parser.add_argument(
            "--max-files",
            type=int,
            default=DEFAULT_TRIGGER_CONFIG.max_files,
            help="input files per batch",
        )
        parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
    for name in JOB_FLAGS:
        if name in parameters:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **JOB_FLAGS[name],
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasting and inventory planning."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _resolve_location(
    spark: SparkSession, text: str, config_path: Path | None
) -> Location:
    if not text.startswith("jdbc:"):
        return text
    return Database(
        spark, text, **(json.loads(config_path.read_text()) if config_path else {})
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Unless it writes its own output, save its result to a table named after the job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    job, spark = JOBS[args.job], build_session()
    parameters = inspect.signature(job).parameters
    data, out = (
        _resolve_location(spark, location, args.database)
        for location in (args.data, args.out)
    )
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in JOB_FLAGS
    }
    if "policy" in parameters:
        job_kwargs["policy"] = Policy(**dict(args.set or []))
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(args.max_files, args.every)
    if "out" in parameters:
        job(spark, data, out=out, **job_kwargs)
    else:
        open_store(spark, out).replace(args.job, job(spark, data, **job_kwargs))
