"""Run any job from the command line: ``python -m tillwise JOB --input-dir DIR [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from tillwise.plans.catalog import JOBS
from tillwise.session import build_session
from tillwise.sources.builds import withdraw_build
from tillwise.sources.inputs import InputError, Locations
from tillwise.sources.schemas import INPUTS
from tillwise.sources.storage import own_scratch

# argparse settings for each job parameter annotation; other types are parsed as strings.
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    Sequence[int]: {"type": int, "nargs": "+"},
    datetime | None: {"type": datetime.fromisoformat},
}


def _table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in INPUTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {', '.join(INPUTS)}"
        )
    return name, path


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--result-dir",
            help="save the job's result to this new folder instead of previewing it",
        )
        job_parser.add_argument(
            "--table",
            metavar="NAME=PATH",
            type=_table_location,
            action="append",
            default=[],
            help="read an input table from a location of its own",
        )
        job_parser.add_argument(
            "--multiline",
            metavar="NAME",
            choices=INPUTS,
            action="append",
            default=[],
            help="let quoted fields span lines in the CSV of a table that has no free text of its own",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=(
                    None if parameter.default is parameter.empty else parameter.default
                ),
                **_OPTION_TYPES.get(parameter.annotation, {}),
            )
    summary = inspect.getdoc(withdraw_build)
    withdraw_parser = subparsers.add_parser(
        withdraw_build.__name__, help=summary, description=summary
    )
    withdraw_parser.add_argument("--published-dir", required=True)
    withdraw_parser.add_argument(
        "--number",
        type=int,
        required=True,
        help="the build_no that published_outputs lists",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    try:
        if (name := options.pop("job")) in JOBS:
            _run_job(name, **options)
        else:
            withdraw_build(build_session(), **options)
    except InputError as error:
        raise SystemExit(f"tillwise: {error}") from error


def _run_job(
    name: str,
    result_dir: str | None,
    table: list[tuple[str, str]],
    multiline: list[str],
    **options,
) -> None:
    if table or multiline:
        options["input_dir"] = Locations(options["input_dir"], dict(table), multiline)
    if options["input_dir"] is None and not options.get("published_dir"):
        raise InputError("name the inputs with --input-dir or --table")
    spark = build_session()
    with own_scratch(spark):
        result_df = JOBS[name](spark, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show()
