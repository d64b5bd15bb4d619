"""Command-line interface. Each job and report is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from roadledger.catalog import JOBS, REPORTS
from roadledger.session import build_session
from roadledger.sources.targets import Target, overwrite_table, preview
from roadledger.streaming.jobs import telemetry_monitor
from roadledger.streaming.topics import Source

_LOCATION_HELP = (
    "a Parquet folder, or format=NAME followed by path=PATH and OPTION=VALUE words"
)

# Help text for options shared across commands.
_HELP = {
    "archive": "Parquet files with the columns of gps_pings",
    "checkpoint": "the folder in which the stream keeps its progress",
    "cutoff": "learn from the days before this one, and score the others",
    "data_dir": "the folder of tables, each called NAME.parquet",
    "days": "dates, as yyyy-MM-dd",
    "editions": "the folder of edited zone files, each called yyyyMMddTHHmmssZ_ID.json",
    "limit": "the speed limit in km/h",
    "min_ratio": "a fill is poor below this share of the baseline mileage",
    "model_dir": "the folder that keeps the trained versions",
    "multiline": "allow line breaks inside quotes; where there are any, each file takes one task",
    "output": "the Parquet folder that the job keeps up",
    "retention_days": "how long the topic keeps its records, and so how long the job must remember them",
    "root": "the landing area, which holds raw/ASSET/dt=DATE/",
    "score_only": "use the current version in --model-dir instead of training",
    "trigger": "the time between batches, as in '30 seconds', or 'catch-up' to stop at the end of the backlog",
    "zones": "the zone file, or a .parquet table of zones",
}

# Required on the CLI: Python callers can default to a scratch directory, but it is deleted when the command exits.
_OUTPUT_OPTIONS = ("target", "quarantine", "output", "root")


class _Place(argparse.Action):
    """Parse an option's values into a `Target` or `Source`, as specified by `const`."""

    def __call__(self, parser, namespace, words, option_string=None):
        try:
            if words[0].startswith("format=") and all("=" in token for token in words):
                options = dict(token.split("=", 1) for token in words)
                location = self.const(
                    options.pop("path", None), options.pop("format"), options
                )
            elif len(words) == 1:
                location = self.const(words[0])
            else:
                raise ValueError(f"expected {_LOCATION_HELP}")
        except ValueError as error:
            raise argparse.ArgumentError(self, str(error)) from error
        setattr(namespace, self.dest, location)


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default}
    )
    kwargs["help"] = _HELP.get(name, "")
    if option_type is bool:
        kwargs["action"] = "store_true"
    elif option_type in (Target, Source):
        kwargs.update(action=_Place, const=option_type, nargs="+", help=_LOCATION_HELP)
    else:
        if typing.get_origin(option_type) is list:
            option_type, kwargs["nargs"] = typing.get_args(option_type)[0], "+"
        kwargs["type"] = date.fromisoformat if option_type is date else option_type
        if kwargs.get("default") is not None:
            kwargs["help"] = f"{kwargs['help']} (default: %(default)s)".strip()
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _add_command(
    subparsers, function: Callable, required: Sequence[str] = ()
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(function=function)
    _spark, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        default = parameter.empty if parameter.name in required else parameter.default
        _add_option(parser, parameter.name, parameter.annotation, default)
    return parser


def build_parser(
    jobs: Sequence[Callable] = JOBS, reports: Sequence[Callable] = REPORTS
) -> argparse.ArgumentParser:
    """Build the parser for `roadledger run JOB ...` and `roadledger report REPORT ...`."""
    parser = argparse.ArgumentParser(
        prog="roadledger", description="Fleet analytics on Apache Spark."
    )
    groups = parser.add_subparsers(dest="kind", required=True)
    if jobs:
        run_parser = groups.add_parser("run", help="run a batch or streaming job")
        commands = run_parser.add_subparsers(metavar="JOB", required=True)
        for job in jobs:
            _add_command(
                commands,
                job,
                required=() if job is telemetry_monitor else _OUTPUT_OPTIONS,
            )
    commands = groups.add_parser(
        "report", help="print or save a report"
    ).add_subparsers(metavar="REPORT", required=True)
    for report in reports:
        _add_option(_add_command(commands, report), "save", Target, None)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command. Reports are printed unless `--save` specifies a table to overwrite."""
    options = vars((parser or build_parser()).parse_args(argv))
    kind = options.pop("kind")
    function = options.pop("function")
    save_target = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        f"roadledger {function.__name__}"
    )
    result = function(spark, **options)
    if save_target:
        overwrite_table(result, save_target)
    elif kind == "report":
        preview(result)
