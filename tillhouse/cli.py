"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tillhouse.jobs import JOBS
from tillhouse.session import build_session
from tillhouse.sources import Warehouse

# Option parsers by type name. Order matters: the first name found in the annotation is used.
_OPTION_PARSERS = {
    "Mapping": json.loads,
    "Sequence": json.loads,
    "bool": json.loads,
    "datetime": datetime.fromisoformat,
    "date": date.fromisoformat,
    "float": float,
    "int": int,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command; `argv` defaults to `sys.argv[1:]`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            options = "".join(
                f" {option}={'(required)' if param.default is param.empty else param.default}"
                for option, param in _get_job_options(job).items()
            )
            print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    if not (args.input or args.warehouse):
        parser.error("give --input or --warehouse")
    writes_to_warehouse = "warehouse" in inspect.signature(job).parameters
    if args.input and args.warehouse and not writes_to_warehouse:
        parser.error(
            f"{args.job} changes no warehouse, so give it only one thing to read"
        )
    try:
        options = dict(_parse_option(job, raw_option) for raw_option in args.set)
        inspect.signature(job).bind(None, None, **options)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    warehouse = (
        Warehouse(spark, args.database, args.warehouse) if args.warehouse else None
    )
    if warehouse and args.catalogue_buckets:
        warehouse.bucket_catalogue(args.catalogue_buckets)
    if writes_to_warehouse:
        options["warehouse"] = warehouse
    result_df = job(spark, args.input or warehouse, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their options")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--input", help="folder of <table>.parquet inputs (default: the warehouse)"
    )
    run_parser.add_argument(
        "--warehouse", help="folder of the warehouse (default: a scratch copy)"
    )
    run_parser.add_argument(
        "--database", default="retail", help="the warehouse's name in the catalog"
    )
    run_parser.add_argument(
        "--catalogue-buckets", type=int, help="split a new catalogue, for streams"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    return parser


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.items()
    return {
        name: p
        for name, p in parameters
        if name not in ("spark", "source", "warehouse")
    }


def _parse_option(job: Callable, raw_option: str) -> tuple[str, object]:
    """Parse OPTION=VALUE into a name and a typed value; lists and mappings use JSON."""
    name, _, value = raw_option.partition("=")
    if name not in (options := _get_job_options(job)):
        raise ValueError(f"{job.__name__} has no option {name}")
    parsers = (
        parser
        for type_name, parser in _OPTION_PARSERS.items()
        if type_name in options[name].annotation
    )
    return name, next(parsers, str)(value)
