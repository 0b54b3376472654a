"""Command-line job runner. A job's keyword parameters are exposed as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from shopspan.jobs import Job, get_all_jobs, log
from shopspan.session import build_session
from shopspan.sources.exports import export_parquet


def _get_job_parameters(job_func: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the session, data directory and ``out_dir``."""
    _, _, *parameters = inspect.signature(job_func).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "out_dir"]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    flag = f"--{parameter.name.replace('_', '-')}"
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=parameter.default,
        help=(
            None if is_required or parameter.default is None else "default: %(default)s"
        ),
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shopspan", description="Shop survival analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job_func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--out", help="folder for the result and whatever else is written"
        )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for parameter in _get_job_parameters(job_func):
            _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and show its first rows. With ``--out``, write all rows to ``<out>/result``.

    If given, ``jobs`` replaces the default shop analytics jobs.
    """
    jobs = jobs or get_all_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job_func = jobs[args.job]
    kwargs = {p.name: getattr(args, p.name) for p in _get_job_parameters(job_func)}
    if "out_dir" in inspect.signature(job_func).parameters:
        kwargs["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job_func(build_session(args.local), args.data, **kwargs)
    except FileNotFoundError as error:
        parser.exit(1, f"shopspan: {error}\n")
    if args.out:
        result = export_parquet(result, f"{args.out}/result")
    result.show()
