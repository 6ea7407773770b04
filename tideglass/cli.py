"""Command-line interface: each query and job is a subcommand, with its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from tideglass.plans.index import get_all_plans
from tideglass.session import build_session


def _parse_datetime(text: str) -> datetime:
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


def _pair(text: str) -> tuple[str, str]:
    first, second = text.split(":", 1)
    return first, second


_PARSERS = {datetime: _parse_datetime, date: date.fromisoformat, tuple[str, str]: _pair}


def _get_plan_parameters(plan: Callable) -> list[inspect.Parameter]:
    """Return a plan's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(plan).parameters.values())[1:]


def _iter_plan_options(plan: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield each option's name, type and default. A dataclass expands to one option per field."""
    for parameter in _get_plan_parameters(plan):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": "default: %(default)s"}
    if typing.get_origin(arg_type) is tuple:
        arg_type, *rest = typing.get_args(arg_type)
        kwargs["nargs"] = "*" if rest == [...] else 1 + len(rest)
    kwargs |= (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(prog="tideglass", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, plan in get_all_plans().items():
        description = inspect.getdoc(plan).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            allow_abbrev=False,
        )
        subparser.set_defaults(plan=plan)
        for option in _iter_plan_options(plan):
            _add_option(subparser, *option)
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def plan_arguments(
    plan: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, object]:
    """Build a plan's keyword arguments from its parsed options."""
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.default):
            return options[parameter.name]
        fields = dataclasses.fields(parameter.default)
        return type(parameter.default)(
            **{field.name: options[field.name] for field in fields}
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_plan_parameters(plan)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the selected plan and write or show its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tideglass").setLevel(logging.INFO)
    result_df = args.plan(build_session(), **plan_arguments(args.plan, args))
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(args.show, truncate=60)
