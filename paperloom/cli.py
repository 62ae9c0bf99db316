"""Command-line interface: ``python -m paperloom JOB --data DIR [--out DIR] [options]``.

Every job becomes a subcommand, and its keyword-only parameters become the options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from paperloom.plans import (
    collect,
    enrich,
    evaluate,
    export,
    lookup,
    maintain,
    publish,
    recommend,
    report,
    search,
)
from paperloom.session import build_session
from paperloom.sources.scratch import scratch_scope
from paperloom.streaming import activity, ingest, serve
from paperloom.streaming.runner import Pace

_MODULES = (
    collect,
    publish,
    maintain,
    enrich,
    report,
    lookup,
    search,
    recommend,
    evaluate,
    export,
    ingest,
    activity,
    serve,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARG_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: instant,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, skipping types that cannot be parsed from arguments."""
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    element_type = next(iter(typing.get_args(annotation)), annotation)
    is_list = typing.get_origin(annotation) is Sequence
    if annotation is Pace:
        parser.add_argument(
            "--interval", help="keep running, such as every '60 minutes'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.name == "as_of":
        parser.add_argument(
            flag, type=instant, default=datetime.now(UTC), help="default: now"
        )
    elif element_type in _ARG_PARSERS and (
        is_list or annotation in (element_type, element_type | None)
    ):
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=_ARG_PARSERS[element_type],
            nargs="+" if is_list else None,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paperloom")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="the landed tables"
        )
        command.add_argument("--out", dest="out_dir", help="the tables that jobs write")
        command.add_argument(
            "--result", help="save the result here as Parquet, not on screen"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    result_path = options.pop("result")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("paperloom").setLevel(logging.INFO)

    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=60)
