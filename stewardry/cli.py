"""Run any query, job or stream by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from stewardry import plans, queries, streaming
from stewardry.session import build_session
from stewardry.settings import Settings, SettingsError
from stewardry.sources.schemas import SchemaError

Command = Callable[..., DataFrame]

_OPTION_TYPES = {
    datetime | None: datetime.fromisoformat,
    int: int,
    int | None: int,
    str: str,
    str | None: str,
}


def discover_commands() -> dict[str, Command]:
    """Return the public plan, streaming and query functions that take a ``spark`` parameter, keyed by name."""
    commands = {}
    for package in (plans, streaming, queries):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and "spark" in inspect.signature(function).parameters
                ):
                    commands[name] = function
    return commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either write its result to Parquet or show the first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command, data_dir, output_path = (
        options.pop(name) for name in ("command", "data_dir", "save")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stewardry").setLevel(logging.INFO)
    try:
        settings = Settings(
            **{field.name: options.pop(field.name) for field in fields(Settings)}
        )
        result_df = command(build_session(), data_dir, settings, **options)
    except (SettingsError, SchemaError) as error:
        parser.exit(2, f"stewardry: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="the folder of the input")
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    for field in fields(Settings):
        _add_option(common_parser, field.name, field.type, field.default)

    parser = argparse.ArgumentParser(prog="stewardry", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in discover_commands().items():
        docstring = inspect.getdoc(command)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=docstring
        )
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: object, default: object
) -> None:
    """Add a CLI option for a setting or keyword-only parameter, skipping unsupported types."""
    flag = f"--{name.replace('_', '-')}"
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif option_type in _OPTION_TYPES:
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[option_type],
            default=default,
            help="default: %(default)s",
        )
