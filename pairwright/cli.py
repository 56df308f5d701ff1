"""Run one job: ``python -m pairwright <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pairwright.plans.catalogue import JOBS
from pairwright.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named on the command line, then write its result or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pairwright").setLevel(logging.INFO)

    result_df = job(
        build_session(f"pairwright {job.__name__}", settings=spark_conf), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pairwright", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common arguments, plus one option for each job parameter that has a default."""
    parser.add_argument("data_dir", help="the folder that the job reads")
    parser.add_argument(
        "--result-dir", help="a new folder to write the result to as Parquet"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is False:
            parser.add_argument(option, action="store_true")
        elif default is not parameter.empty:
            option_type = (
                get_args(parameter.annotation)[0] if default is None else type(default)
            )
            parser.add_argument(
                option, type=option_type, default=default, help="default: %(default)s"
            )
