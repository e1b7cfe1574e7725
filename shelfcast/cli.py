"""Run any job from the command line: ``python -m shelfcast JOB INPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import CheckError, InputError
from shelfcast.plans import (
    baselines,
    evaluation,
    exploration,
    groupings,
    ingestion,
    network,
    per_series,
    pooled,
    publishing,
    sales_file,
)
from shelfcast.settings import DEFAULTS
from shelfcast.sources.tables import Table
from shelfcast.streaming import refresh, till_feed

_BATCH = (
    ingestion,
    exploration,
    per_series,
    groupings,
    baselines,
    pooled,
    network,
    sales_file,
    publishing,
    evaluation,
)
_STREAMING = (till_feed, refresh)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_BATCH, *_STREAMING)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        options = job_options(job, args.output, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"shelfcast {args.job}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        result = job(spark, args.input_dir, **options)
    except (InputError, CheckError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.output and "output_dir" not in options:
        result = Table(spark, f"{args.output}/{args.job}").replace(result).read()
    result.show(args.show, truncate=False)


def job_options(
    job: Callable[..., DataFrame], output_dir: str | None, assignments: Sequence[str]
) -> dict[str, Any]:
    """Build a job's keyword arguments from ``name=value`` strings, each overriding a job parameter or a setting."""
    parameters = inspect.signature(job).parameters
    options: dict[str, Any] = {"output_dir": output_dir, "settings": DEFAULTS}
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        (options if name in parameters else overrides)[name] = _parse_literal(raw_value)
    options["settings"] = _apply_overrides(DEFAULTS, overrides)
    return {name: value for name, value in options.items() if name in parameters}


def _parse_literal(text: str) -> Any:
    """Parse a Python literal such as a number or tuple, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _apply_overrides(settings: Any, overrides: dict[str, Any]) -> Any:
    """Return a copy of ``settings`` with overrides applied. Dotted paths like ``boosting.trees`` set nested fields."""
    values = {
        field.name: getattr(settings, field.name)
        for field in dataclasses.fields(settings)
    }
    for path, value in overrides.items():
        name, _, subpath = path.partition(".")
        if name not in values:
            raise ValueError(f"{name!r} is neither an option of this job nor a setting")
        values[name] = (
            _apply_overrides(values[name], {subpath: value}) if subpath else value
        )
    return type(settings)(**values)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "shelfcast",
        description="Hierarchical, probabilistic demand forecasting on Spark.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "input_dir",
        metavar="INPUT_DIR",
        help="the folder of input tables, or several separated by commas; the first to hold a table wins",
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="where to store tables; a rerun on the same folder resumes",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting or an option of the job, such as train_end=1885, boosting.trees=100 or stage=features",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="N",
        help="result rows to print (default: 10)",
    )
    return parser
