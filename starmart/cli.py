"""Command-line interface that exposes each job as a subcommand and its keyword args as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from starmart.cleansing import jobs as cleansing
from starmart.growth import jobs as growth
from starmart.insights import jobs as insights
from starmart.learning import jobs as learning
from starmart.olap import jobs as olap
from starmart.olap.requests import Request
from starmart.plans import jobs as plans
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from starmart.session import build_session
from starmart.sources import jobs as sources
from starmart.sources.files import write_csv, write_json
from starmart.sources.folders import exists
from starmart.staging import jobs as staging
from starmart.streaming import jobs as streaming
from starmart.warehouse import jobs as warehouse

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


JOBS = discover_jobs(
    sources,
    growth,
    quality,
    cleansing,
    staging,
    warehouse,
    plans,
    reports,
    olap,
    insights,
    learning,
    streaming,
)

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_json,
}

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: lambda text: (
        datetime.now() if text == "now" else datetime.fromisoformat(text)
    ),
    Request: lambda text: Request(**json.loads(text)),
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    output_dir = options.pop("output")
    file_format = options.pop("format")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)

    spark = build_session(f"starmart {job_name}")
    if output_dir and exists(spark, output_dir):
        parser.error(f"{output_dir} exists already")
    result_df = jobs[job_name](spark, source, **options)
    if output_dir:
        _WRITERS[file_format](result_df, output_dir)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source_param, *keyword_params = inspect.signature(job).parameters.values()
        subparser.add_argument("source", metavar=source_param.name.upper())
        for param in keyword_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argparse_options(param)
            )
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument("--format", choices=list(_WRITERS), default="parquet")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _argparse_options(param: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` options from the type annotation of a job's keyword parameter."""
    param_type = param.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param.default is param.empty:
        base_options = {"required": True}
    else:
        base_options = {"default": param.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0], **base_options}
    if get_origin(param_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON", **base_options}
    return {"type": _CONVERTERS.get(param_type, param_type), **base_options}
