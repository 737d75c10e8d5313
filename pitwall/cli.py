"""Command-line interface: ``python -m pitwall COMMAND ...`` runs a query or job and shows the result.

Every public function in ``pitwall.plans`` that takes a SparkSession and returns a DataFrame is
exposed as a command. Required parameters become positional arguments and the rest become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from pitwall.plans import (
    audits,
    cleaning,
    diagnostics,
    end_to_end,
    evaluation,
    exploration,
    features,
    live,
    loading,
    maintenance,
    pre_race,
    records,
    training,
)
from pitwall.session import build_session

_PLAN_MODULES = (
    loading,
    exploration,
    cleaning,
    features,
    diagnostics,
    training,
    evaluation,
    end_to_end,
    pre_race,
    audits,
    records,
    maintenance,
    live,
)
_ARGUMENT_TYPES = {str: str, str | None: str, int: int}


def discover_commands(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public query and job functions in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(function.__annotations__)) == "spark"
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query or job, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="pitwall", description="Run a query or job on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            arg_type = _ARGUMENT_TYPES.get(parameter.annotation)
            if parameter.annotation is bool:
                action = argparse.BooleanOptionalAction
                command.add_argument(option, action=action, default=parameter.default)
            elif parameter.annotation == Sequence[str]:
                command.add_argument(option, nargs="+", default=parameter.default)
            elif arg_type and parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=arg_type)
            elif arg_type:
                command.add_argument(option, type=arg_type, default=parameter.default)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _PLAN_MODULES
) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(build_parser(modules).parse_args(argv))
    function, master, n_rows, path = map(
        arguments.pop, ("function", "master", "show", "save")
    )
    spark = build_session(master)
    result = function(spark, **arguments)
    if path is not None:
        result.write.parquet(path)
        result = spark.read.parquet(path)
    result.show(n_rows, truncate=40)
