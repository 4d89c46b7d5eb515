"""CLI: ``python -m tallyard <job> ...`` or ``python -m tallyard report <name> ...``.

A job's options are derived from the keyword arguments of its ``run_*`` function.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tallyard import catalog
from tallyard.operators.columns import MissingColumnsError
from tallyard.session import build_session
from tallyard.sources.releases import publish


def _run_report(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None
) -> None:
    report_df = catalog.discover_reports()[name](spark, data_dir)
    if output is None:
        report_df.show(truncate=60)
    else:
        with publish(spark, output) as release:
            release.table(name, report_df)


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "").replace("%", "%%")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    # For both Sequence[str] and "str | None", the first type argument is the scalar type.
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    if value_type is bool:
        action = argparse.BooleanOptionalAction
        parser.add_argument(option, action=action, default=parameter.default)
        return
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        option,
        type=datetime.fromisoformat if value_type is datetime else value_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=None if is_required else parameter.default,
        help=None if is_required else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and a ``report`` subcommand."""
    parser = argparse.ArgumentParser(
        "tallyard", description="Customer and audience analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    raw_formatter = argparse.RawDescriptionHelpFormatter
    for name, job in sorted(catalog.discover_jobs().items()):
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(job),
            description=inspect.getdoc(job),
            formatter_class=raw_formatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)

    reports = dict(sorted(catalog.discover_reports().items()))
    subparser = subparsers.add_parser(
        "report",
        help="Show or publish one report on a folder of standard tables.",
        epilog="\n".join(
            f"{name}: {_get_help_summary(report)}" for name, report in reports.items()
        ),
        formatter_class=raw_formatter,
    )
    subparser.set_defaults(job=_run_report)
    subparser.add_argument("name", choices=reports, metavar="name")
    subparser.add_argument("--data-dir", required=True)
    subparser.add_argument(
        "--output", help="where to publish all rows; else the first are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    try:
        job(build_session(), **options)
    except MissingColumnsError as error:
        parser.exit(1, f"{error}\n")
