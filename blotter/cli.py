"""Command-line interface: `python -m blotter JOB DATA_DIR [options]`.

Options are generated from keyword-only parameters, so a new job only needs a catalog entry.
"""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from blotter.catalog import JOBS, Job
from blotter.session import build_session
from blotter.sources.storage import exists


def _get_argument_options(annotation: object) -> dict:
    """Return the `add_argument` options for a parameter's type annotation."""
    arg_types = (
        [annotation] if get_origin(annotation) is Sequence else get_args(annotation)
    )
    arg_type = arg_types[0] if arg_types else annotation
    if arg_type is bool:
        return {"action": "store_true"}
    if get_origin(arg_type) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if get_origin(arg_type) is Sequence:
        (item_type,) = get_args(arg_type)
        if item_type in (str, int):
            return {"type": item_type, "nargs": "+"}
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": arg_type}


def _add_job_subparser(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help="default: %(default)s" if parameter.default else None,
                **_get_argument_options(parameter.annotation),
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="blotter")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, optionally save its result as Parquet, and print the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(option) for option in ("job", "save", "show")
    )
    spark = build_session(f"blotter {job_name}")
    if output_path and exists(spark, output_path):
        raise SystemExit(f"{output_path} exists already")
    result_df = jobs[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows, truncate=False)
