"""Command-line interface for running deployment jobs, reading their results and computing reports."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gantryflow import catalog
from gantryflow.deployment import JOBS, JOBS_WITH_RESULTS, Deployment
from gantryflow.session import open_session
from gantryflow.settings import (
    DEFAULTS,
    DESCRIPTIONS,
    Settings,
    SettingsError,
    parse_properties,
)
from gantryflow.streaming.expiry import PURGES


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument("--config", help="the properties file")
    config_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="add or override a setting",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for all rows as Parquet; without it the first are printed",
    )

    parser = argparse.ArgumentParser(
        "gantryflow", description="Analytics of vehicle passages at road checkpoints."
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[config_parser], help="start jobs from a properties file"
    )
    run.add_argument(
        "jobs",
        nargs="+",
        choices=["all", *JOBS],
        metavar="JOB",
        help="a name, or all for the core jobs",
    )
    run.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    run.set_defaults(command=_run)

    result = commands.add_parser(
        "result",
        parents=[config_parser, output_parser],
        help="read what a job has stored so far",
    )
    result.add_argument(
        "job", choices=JOBS_WITH_RESULTS, metavar="JOB", help="a job's name"
    )
    result.add_argument(
        "--live",
        action="store_true",
        help="leave out expired rows, and fill silence with zeros",
    )
    result.set_defaults(command=_result)

    purge = commands.add_parser(
        "purge", parents=[config_parser], help="remove the expired rows of stopped jobs"
    )
    purge.add_argument(
        "jobs",
        nargs="+",
        choices=PURGES,
        metavar="JOB",
        help=f"one of {', '.join(PURGES)}",
    )
    purge.set_defaults(command=_purge)

    obsolete = commands.add_parser(
        "obsolete",
        parents=[config_parser],
        help="list the folders that nothing reads any more",
    )
    obsolete.set_defaults(command=_obsolete)

    report = commands.add_parser(
        "report",
        parents=[output_parser],
        help="compute one result over a folder of tables",
    )
    report.add_argument(
        "name", choices=catalog.REPORTS, metavar="REPORT", help="a report's name"
    )
    report.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    report.set_defaults(command=_report)

    describe = commands.add_parser(
        "describe", help="explain what a job or report returns"
    )
    describe.add_argument(
        "name", choices=catalog.REPORTS, metavar="NAME", help="a job's or report's name"
    )
    describe.set_defaults(command=_describe)

    commands.add_parser(
        "list", help="show all reports, jobs and settings"
    ).set_defaults(command=_list)
    return parser


def _create_deployment(
    arguments: argparse.Namespace, app_name: str, drain: bool = False
) -> Deployment:
    spark = open_session(app_name)
    return Deployment(
        spark, Settings.load(spark, arguments.config, arguments.set), drain
    )


def _run(arguments: argparse.Namespace) -> None:
    deployment = _create_deployment(
        arguments, " ".join(arguments.jobs), arguments.drain
    )
    deployment.run(arguments.jobs)
    if "all" in arguments.jobs:
        deployment.summary().show(truncate=False)


def _result(arguments: argparse.Namespace) -> None:
    deployment = _create_deployment(arguments, f"result of {arguments.job}")
    _write_or_show(
        (
            deployment.live_result(arguments.job)
            if arguments.live
            else deployment.result(arguments.job)
        ),
        arguments.output,
    )


def _purge(arguments: argparse.Namespace) -> None:
    deployment = _create_deployment(arguments, "purge")
    for name in arguments.jobs:
        deployment.purge(name)


def _obsolete(arguments: argparse.Namespace) -> None:
    for folder in _create_deployment(arguments, "obsolete folders").obsolete_folders():
        print(folder)


def _report(arguments: argparse.Namespace) -> None:
    report = catalog.REPORTS[arguments.name]
    defaults, options = catalog.parameters(report), {}
    for name, raw_value in parse_properties("\n".join(arguments.set)).items():
        if name not in defaults:
            raise SettingsError(
                f"{arguments.name} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            options[name] = (
                raw_value if defaults[name] is None else type(defaults[name])(raw_value)
            )
        except ValueError as error:
            raise SettingsError(
                f"{name} must be a number, not {raw_value!r}"
            ) from error
    _write_or_show(
        report(open_session(arguments.name), arguments.data, **options),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _describe(arguments: argparse.Namespace) -> None:
    report = catalog.REPORTS[arguments.name]
    print(inspect.getdoc(report))
    if defaults := _format_defaults(report):
        print("\nParameters:", *defaults)


def _list(_: argparse.Namespace) -> None:
    lines = ['Reports, with their parameters. Those marked * are also jobs for "run".']
    for topic, reports in catalog.TOPICS.items():
        lines += ["", topic]
        for report in reports:
            marker = "*" if report.__name__ in JOBS else " "
            lines += [
                " ".join([marker, report.__name__, *_format_defaults(report)]),
                f"      {catalog.get_report_summary(report)}",
            ]
    lines += ["", "Settings of a deployment"]
    for name, description in DESCRIPTIONS.items():
        lines.append(
            f"  {name}: {description}"
            + (f" (default {DEFAULTS[name]})" if name in DEFAULTS else "")
        )
    print("\n".join(lines))


def _format_defaults(report: catalog.Report) -> list[str]:
    return [f"{name}={default}" for name, default in catalog.parameters(report).items()]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with status 2 on invalid arguments or settings."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except SettingsError as error:
        parser.error(str(error))
