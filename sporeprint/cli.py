"""Command-line interface: one subcommand per job, with options generated from the job's keyword arguments."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin, get_type_hints

from sporeprint.plans import (
    crawl,
    curation,
    datasets,
    deployment,
    estimates,
    evaluation,
    logged_outputs,
    pixels,
    runs,
    species_meta,
    training,
)
from sporeprint.session import build_session
from sporeprint.sources.catalog import OTHER_TABLES
from sporeprint.sources.fetchers import HttpFetcher
from sporeprint.sources.tables import Table
from sporeprint.streaming import ingest, monitoring
from sporeprint.workspace import log

_JOB_MODULES = (
    curation,
    species_meta,
    crawl,
    datasets,
    pixels,
    training,
    evaluation,
    deployment,
    logged_outputs,
    runs,
    estimates,
    ingest,
    monitoring,
)
_FETCH_OPTIONS = (
    "workers",
    "pause",
    "timeout",
    "max_bytes",
    "retries",
    "back_off",
    "max_back_off",
)
JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    data = dict(args.table) | ({OTHER_TABLES: args.data} if args.data else {})
    job = JOBS[args.job]
    result_df = job(spark, data, **job_options(job, args))
    if args.save:
        result_df = Table(spark, args.save).replace(result_df)
    if args.show:
        result_df.show(args.show, truncate=48)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sporeprint", description="Run one job; '<job> --help' lists its options."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="<job>")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        command.add_argument(
            "--data", metavar="DIR", help="folder that holds the input tables"
        )
        command.add_argument(
            "--table",
            metavar="NAME=PATH",
            type=_parse_key_value,
            action="append",
            default=[],
            help="one table",
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output-dir",
                metavar="DIR",
                required=True,
                help="folder for the job's files",
            )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="also store the returned rows as a Parquet table",
        )
        command.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        command.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_parse_key_value,
            action="append",
            default=[],
            help="for Spark",
        )
        _add_job_options(command, job)
    return parser


def job_options(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed command line."""
    parsed = vars(args)
    options = {"output_dir": args.output_dir} if "output_dir" in parsed else {}
    for name, default in (job.__kwdefaults__ or {}).items():
        if name == "fetcher":
            options[name] = (
                HttpFetcher(**{field: parsed[field] for field in _FETCH_OPTIONS})
                if parsed["live"]
                else None
            )
        elif dataclasses.is_dataclass(default):
            options[name] = type(default)(
                **{
                    field: parsed[_option_prefix(job, name) + field]
                    for field in vars(default)
                }
            )
        else:
            options[name] = parsed[name]
    return options


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    job_group = command.add_argument_group("job options")
    for name, default in (job.__kwdefaults__ or {}).items():
        if name == "fetcher":
            fetch_group = command.add_argument_group("fetching")
            fetch_group.add_argument(
                "--live",
                action="store_true",
                help="use the network instead of recorded responses",
            )
            _add_settings_options(fetch_group, HttpFetcher(), _FETCH_OPTIONS)
        elif dataclasses.is_dataclass(default):
            _add_settings_options(
                command.add_argument_group(name),
                default,
                list(vars(default)),
                _option_prefix(job, name),
            )
        else:
            _add_option(job_group, name, get_type_hints(job)[name], default)


def _option_prefix(job: Callable, name: str) -> str:
    """Return the argument name as an option prefix if the job takes several settings objects of the same type."""
    default_types = [type(default) for default in job.__kwdefaults__.values()]
    return f"{name}_" if default_types.count(type(job.__kwdefaults__[name])) > 1 else ""


def _add_settings_options(
    group, settings: object, names: Sequence[str], prefix: str = ""
) -> None:
    """Add options for a settings object, taking help text from the 'name: text' lines of its docstring."""
    help_by_field = dict(
        re.findall(r"^(\w+): (.*)$", inspect.getdoc(settings), re.MULTILINE)
    )
    hints = get_type_hints(type(settings))
    for name in names:
        _add_option(
            group,
            prefix + name,
            hints[name],
            getattr(settings, name),
            help_by_field.get(name, ""),
        )


def _add_option(
    group, name: str, hint: object, default: object, help_text: str = ""
) -> None:
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(hint) is Literal:
        kwargs = {"choices": get_args(hint)}
    elif get_origin(hint) in (tuple, Sequence):
        kwargs = {"type": get_args(hint)[0], "nargs": "*"}
    else:
        kwargs = {"type": hint if hint in (int, float) else str}
    group.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"{help_text} (default: %(default)s)",
        **kwargs,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an '='")
    return key, value
