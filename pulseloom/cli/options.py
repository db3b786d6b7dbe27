"""Shared CLI options and helpers that build configuration from parsed arguments."""

import re
from argparse import Action, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from pulseloom.config import (
    CURRENT_RULES,
    PROFILE_WINDOWS,
    RATIO_LIMIT,
    AlertRules,
    Windowing,
)
from pulseloom.session import build_session

MEGABYTE = 2**20

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return (function.__doc__ or "").partition("\n")[0]


def add_command(
    subparsers: Action, name: str, run: Callable[[Namespace], None]
) -> ArgumentParser:
    """Add a subcommand that calls `run` and uses its docstring summary as help text."""
    parser = subparsers.add_parser(
        name, help=get_docstring_summary(run), description=get_docstring_summary(run)
    )
    parser.set_defaults(run=run)
    spark_group = parser.add_argument_group("Spark")
    spark_group.add_argument("--master", help="not needed under spark-submit")
    spark_group.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    return parser


def session_from_args(args: Namespace) -> SparkSession:
    return build_session(master=args.master, settings=dict(args.conf))


def add_path_option(
    parser: ArgumentParser, flag: str, description: str, required: bool = True
) -> None:
    parser.add_argument(flag, required=required, metavar="PATH", help=description)


def add_number_option(
    parser: ArgumentParser, flag: str, default: float, description: str
) -> None:
    help_text = f"{description} (default: {default})"
    parser.add_argument(
        flag, type=type(default), default=default, metavar="N", help=help_text
    )


def add_duration_option(
    parser: ArgumentParser, flag: str, default: timedelta, description: str
) -> None:
    help_text = f"{description} (default: {default.total_seconds():g}s)"
    parser.add_argument(
        flag, type=duration, default=default, metavar="TIME", help=help_text
    )


def add_alert_rule_options(parser: ArgumentParser) -> None:
    add_number_option(
        parser, "--low-limit", CURRENT_RULES.low_limit, "rates below this are low"
    )
    add_number_option(
        parser, "--high-limit", CURRENT_RULES.high_limit, "rates from this up are fast"
    )


def alert_rules_from_args(args: Namespace) -> AlertRules:
    return AlertRules(args.low_limit, args.high_limit)


def add_window_options(parser: ArgumentParser, live: bool = True) -> None:
    """Add sliding-window options, plus lateness and clock skew options if `live` is true."""
    add_duration_option(
        parser, "--window", PROFILE_WINDOWS.length, "how long a window lasts"
    )
    add_duration_option(
        parser, "--slide", PROFILE_WINDOWS.slide, "the time between window starts"
    )
    if live:
        add_duration_option(
            parser, "--lateness", PROFILE_WINDOWS.lateness, "how long windows stay open"
        )
        help_text = "ignore records dated further ahead than this (default: no limit)"
        parser.add_argument(
            "--max-clock-lead", type=duration, metavar="TIME", help=help_text
        )
    else:
        parser.set_defaults(lateness=PROFILE_WINDOWS.lateness)


def windowing_from_args(args: Namespace) -> Windowing:
    return Windowing(args.window, args.slide, args.lateness)


def add_ratio_limit_option(parser: ArgumentParser) -> None:
    description = "suspect arrhythmia above this share of resting alerts"
    add_number_option(parser, "--ratio-limit", RATIO_LIMIT, description)


def duration(text: str) -> timedelta:
    """Parse a duration such as `500ms`, `15s`, `5m`, `1h` or `2d`."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 15s or 5m")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
