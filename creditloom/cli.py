"""Run one job from the command line and publish its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from creditloom.plans import (
    end_to_end,
    evaluation,
    exploration,
    features,
    ingest,
    quality,
    sampling,
    scoring,
    training,
)
from creditloom.session import session_builder
from creditloom.sources.filesystem import SharedPath
from creditloom.sources.versions import publish
from creditloom.streaming import (
    account_stats,
    applicants,
    decisions,
    deliveries,
    enquiries,
)

_PREPARATION_MODULES = (ingest, quality, features, exploration)
_MODELLING_MODULES = (sampling, training, scoring, evaluation)
_STREAMING_MODULES = (deliveries, account_stats, enquiries, applicants, decisions)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public (spark, data_dir) functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            end_to_end,
            *_PREPARATION_MODULES,
            *_MODELLING_MODULES,
            *_STREAMING_MODULES,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "data_dir", help="folder of the input tables or delivered files"
        )
        job_parser.add_argument(
            "output_dir", help="folder for the result and all other output"
        )
        if "run_date" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="the day to work as of, as yyyy-mm-dd (default: today)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, store its result in `<output_dir>/results/<job>`, and print the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    spark = session_builder().getOrCreate()
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    result_dir = SharedPath(spark, args.output_dir) / "results" / args.job
    publish(job(spark, **job_kwargs), result_dir).show(truncate=False)
