"""CLI entry point: ``python -m pricepanel JOB --data-dir DIR [options]``. Options come from the job's signature."""

import argparse
import datetime as dt
import inspect
import types
import typing
from collections.abc import Sequence

from pricepanel.jobs import JOBS
from pricepanel.session import build_session
from pricepanel.sources.warehouse import VERBATIM_CSV_OPTIONS

SAVE_OPTIONS = {"parquet": {}, "csv": {"header": True, **VERBATIM_CSV_OPTIONS}}


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` options for a job parameter, based on its type annotation and default."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(param_type) is Sequence:
        return options | {"nargs": "+", "type": typing.get_args(param_type)[0]}
    return options | {
        "type": (
            param_type.fromisoformat
            if param_type in (dt.date, dt.datetime)
            else param_type
        )
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricepanel",
        description="Run one job and show the first rows of its result.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argparse_options(parameter),
            )
        job_parser.add_argument(
            "--save-to",
            help="new folder to write the whole result to instead of showing it",
        )
        job_parser.add_argument(
            "--format", choices=SAVE_OPTIONS, default="parquet", help="for --save-to"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    output_path = arguments.pop("save_to")
    file_format = arguments.pop("format")
    result_df = job(build_session(), **arguments)
    if output_path:
        result_df.write.save(output_path, file_format, **SAVE_OPTIONS[file_format])
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
