"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import inspect
import json
import os
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from replycast.jobs import get_all_jobs
from replycast.session import build_session

# Secrets are read from the environment, because a command line is visible to other users and ends up in logs.
SECRET_ENV_VAR = "REPLYCAST_SECRET"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, result_dir, n_rows = (
        options.pop(name) for name in ("job", "master", "result_dir", "show")
    )
    result_df = job(build_session(master), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(n_rows)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="replycast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "secret":
                subparser.set_defaults(secret=os.environ.get(SECRET_ENV_VAR))
                subparser.epilog = f"The secret is read from the environment variable {SECRET_ENV_VAR}."
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to show"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the ``add_argument`` kwargs for a job parameter from its type annotation and default."""
    param_type = parameter.annotation
    default = parameter.default
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    required = default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": default, "help": "default: %(default)s"}
    )
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if param_type in (str, int, float):
        return kwargs | {"type": param_type}
    if get_origin(param_type) is Sequence:
        return kwargs | {"type": get_args(param_type)[0], "nargs": "+"}
    if dataclasses.is_dataclass(default):
        return kwargs | {
            "type": lambda text: dataclasses.replace(default, **json.loads(text)),
            "metavar": "JSON",
        }
    return kwargs | {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:NAME",
        "help": "a Python object to import",
    }
